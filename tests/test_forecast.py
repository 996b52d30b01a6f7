"""Forecasts beat repeating the last four weeks, on orders that they have not seen."""

from collections import Counter
from datetime import date, timedelta

import pytest

from cartwheel.operators.forecast import default_start, demand_forecast
from cartwheel.sources.store import read_table
from tests.conftest import data_dir, frame, rows, ts


@pytest.mark.parametrize("folder, weeks", [("sf0.001", 0), ("sf0.01", 0), ("sf0.01", 12), ("sf0.01", 40), ("odd", 0)])
def test_error_on_orders_left_out(spark, folder, weeks):
    orders, lines, products = (
        read_table(spark, data_dir(folder), t) for t in ("shop_orders", "order_lines", "products"))
    start = default_start(orders) - timedelta(weeks=weeks)
    actual, before = Counter(), Counter()
    for created, product, quantity in orders.join(lines, "order_id").select(
            "created_at", "product_id", "quantity").collect():
        day = (created.date() - start).days
        if -28 <= day < 28:
            (actual if day >= 0 else before)[product] += quantity
    known = orders.where(orders.created_at < start.isoformat())
    found = dict(rows(demand_forecast(orders, lines, products, start)))
    assert found == dict(rows(demand_forecast(known, lines, products, start)))
    ids = [r[0] for r in products.select("product_id").collect()]
    assert sorted(found) == sorted(ids) and min(found.values()) >= 0
    error = sum(abs(found[p] - actual[p]) for p in ids)
    assert error <= sum(abs(before[p] - actual[p]) for p in ids)
    assert error <= 0.9 * sum(actual[p] for p in ids)


def test_little_or_no_history(spark, shop):
    assert rows(demand_forecast(shop.orders, shop.order_lines, shop.products, date(2024, 1, 3))) == [
        (1, 6.0), (2, 5.0), (3, 2.0), (4, 0.0), (5, 0.0), (6, 0.0)]
    assert {u for _, u in rows(demand_forecast(
        frame(spark, "shop_orders", []), shop.order_lines, shop.products))} == {0.0}
    assert ts(3).date() == date(2024, 1, 3)
