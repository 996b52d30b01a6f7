"""Expected-result SQL (DuckDB dialect) for the replay jobs: a day's order requests
are validated and created, then the day's status commands are applied to the
old and new orders together."""

from cartwheel.operators.intake import ORDER_CHECKS_SQL
from cartwheel.operators.lifecycle import COMMAND_CTES_SQL

_REPLAY_CTES = ORDER_CHECKS_SQL + """,
all_orders AS (
    SELECT order_id, user_id, status, created_at, user_email FROM shop_orders
    UNION ALL
    SELECT order_id, user_id, 'CREATED', received_at, user_email FROM created
), all_lines AS (
    SELECT order_id, line_no, product_id, quantity FROM order_lines
    UNION ALL
    SELECT order_id, line_no, product_id, quantity FROM created_lines
), """ + COMMAND_CTES_SQL.format(action_filter="", orders="all_orders") + """,
final_orders AS (
    SELECT o.order_id, o.user_id,
           CASE WHEN w.d IS NOT NULL THEN 'COMPLETE' WHEN w.p IS NOT NULL THEN 'PENDING'
                ELSE o.status END AS status,
           o.created_at, o.user_email
    FROM all_orders o JOIN wins w ON w.order_id = o.order_id
)
"""

ORDERS_AFTER_REPLAY_SQL = _REPLAY_CTES + "SELECT * FROM final_orders"

STATISTICS_AFTER_REPLAY_SQL = _REPLAY_CTES + """
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM all_lines l
JOIN final_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

CATEGORY_STATISTICS_AFTER_REPLAY_SQL = _REPLAY_CTES + """,
sold AS (
    SELECT pc.category_id, SUM(l.quantity) AS sold
    FROM product_categories pc
    JOIN all_lines l ON l.product_id = pc.product_id
    JOIN final_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
    GROUP BY pc.category_id
), totals AS (
    SELECT c.category_name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
    FROM categories c LEFT JOIN sold s ON s.category_id = c.category_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, encode(category_name) ASC) AS INTEGER) AS rank,
       category_name, sold
FROM totals
"""

_AFTER_COMMANDS_CTES = "WITH " + COMMAND_CTES_SQL.format(action_filter="", orders="shop_orders") + """,
final_orders AS (
    SELECT o.order_id, o.user_id,
           CASE WHEN w.d IS NOT NULL THEN 'COMPLETE' WHEN w.p IS NOT NULL THEN 'PENDING'
                ELSE o.status END AS status,
           o.created_at, o.user_email
    FROM shop_orders o JOIN wins w ON w.order_id = o.order_id
)
"""

STATISTICS_AFTER_COMMANDS_SQL = _AFTER_COMMANDS_CTES + """
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l
JOIN final_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

QUEUE_AFTER_COMMANDS_SQL = _AFTER_COMMANDS_CTES + """
SELECT order_id AS id, user_email AS email FROM final_orders WHERE status = 'CREATED'
"""
