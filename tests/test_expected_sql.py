"""Operators against their expected-result SQL on the shared tables and the odd copy."""

import pytest

from cartwheel.operators import analytics, search
from cartwheel.operators import orders as ords
from cartwheel.operators import statistics as stats
from cartwheel.operators import store_checks
from cartwheel.sources.store import load_store
from tests.conftest import data_dir
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]

CASES = {
    "product_statistics": (stats.product_statistics, stats.PRODUCT_STATISTICS_SQL),
    "product_sold": (stats.product_sold, stats.PRODUCT_SOLD_SQL),
    "product_waiting": (stats.product_waiting, stats.PRODUCT_WAITING_SQL),
    "category_statistics": (stats.category_statistics, stats.CATEGORY_STATISTICS_SQL),
    "category_revenue": (stats.category_revenue, stats.CATEGORY_REVENUE_SQL),
    "order_totals": (ords.order_totals, ords.ORDER_TOTALS_SQL),
    "orders_to_deliver": (ords.orders_to_deliver, ords.ORDERS_TO_DELIVER_SQL),
    "orders_of_removed_users": (ords.orders_of_removed_users, ords.ORDERS_OF_REMOVED_USERS_SQL),
    "product_category_lists": (ords.product_category_lists, ords.PRODUCT_CATEGORY_LISTS_SQL),
    "daily_order_volume": (analytics.daily_order_volume, analytics.DAILY_ORDER_VOLUME_SQL),
    "monthly_product_sales": (analytics.monthly_product_sales, analytics.MONTHLY_PRODUCT_SALES_SQL),
    "unordered_products": (analytics.unordered_products, analytics.UNORDERED_PRODUCTS_SQL),
    "top_products_per_category": (
        analytics.top_products_per_category, analytics.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "distinct_buyers": (analytics.distinct_buyers, analytics.DISTINCT_BUYERS_SQL),
    "user_order_summary": (analytics.user_order_summary, analytics.USER_ORDER_SUMMARY_SQL),
    "heavy_hitter_products": (
        analytics.heavy_hitter_products, analytics.HEAVY_HITTER_PRODUCTS_SQL),
    "store_validate": (store_checks.store_validate, store_checks.STORE_VALIDATE_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    op, sql = CASES[name]
    path = data_dir(folder)
    assert_same(op(load_store(spark, path)), path, sql)
