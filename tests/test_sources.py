"""Sinks and sources: report round trips, documents, versioned tables, numbering."""

import json
import os
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from cartwheel.functions.numbering import number_rows
from cartwheel.operators import statistics as stats
from cartwheel.operators.store_checks import store_validate
from cartwheel.plans import orders, owner
from cartwheel.sources import reports
from cartwheel.sources.store import from_source
from tests.conftest import frame, rows


def test_delimited_report_keeps_awkward_names(spark, scratch):
    # Product names made up for the test.
    names = ["a|b", "comma, inside", 'quote "x"', "  padded  ", "", "line\nbreak", "Ünïcödé 商品"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, sold bigint")
    reports.write_delimited_report(df, f"{scratch}/r", ["name", "sold"])
    back = reports.read_delimited_report(spark, f"{scratch}/r", "name STRING, sold BIGINT")
    assert rows(back) == rows(df)


def _joined_parts(path):
    return "".join(p.read_text() for p in sorted(Path(path).glob("part-*")))


def test_json_document_is_its_part_files_in_order(spark, scratch):
    # Names made up for the test; one row is repeated.
    found = [("b", 1), ("line\nbreak", 2), (None, 3), ("b", 1)] + [(f"n{i}", i) for i in range(200)]
    df = spark.createDataFrame(found, "name string, sold bigint").repartition(5)
    reports.write_json_document(df, "statistics", f"{scratch}/doc")
    parsed = json.loads(_joined_parts(f"{scratch}/doc"))["statistics"]
    as_text = lambda pairs: sorted(map(repr, pairs))
    assert as_text((e.get("name"), e["sold"]) for e in parsed) == as_text(found)
    reports.write_json_document(df.where("sold < 0"), "statistics", f"{scratch}/none")
    assert json.loads(_joined_parts(f"{scratch}/none")) == {"statistics": []}


def test_owner_and_courier_reports_hold_the_returned_rows(spark, scratch):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    products = owner.product_statistics(spark, root, f"{scratch}/products")
    parsed = json.loads(_joined_parts(f"{scratch}/products/statistics_json"))["statistics"]
    assert sorted((e["name"], e["sold"], e["waiting"]) for e in parsed) == sorted(
        (r["name"], r["sold"], r["waiting"]) for r in products.collect())
    queue = orders.orders_to_deliver(spark, root, f"{scratch}/queue")
    parsed = json.loads(_joined_parts(f"{scratch}/queue"))["orders"]
    assert sorted(e["id"] for e in parsed) == sorted(
        r["id"] for r in queue.collect())


def test_source_columns_take_the_declared_names(spark):
    lines = spark.createDataFrame(
        [(9, 1, 5, 2), (4, 1, 6, 1), (7, 2, 5, 3)], "key int, orderKey int, item int, quantity int")
    found = from_source(
        lines, "order_lines", {"order_id": "orderKey", "product_id": "item"}, line_key="key")
    assert rows(found) == [(1, 0, 6, 1), (1, 1, 5, 2), (2, 0, 5, 3)]
    products = spark.createDataFrame([(1, "Tea", 2.5)], "ID int, NAME string, Price double")
    found = from_source(products, "products", {"product_id": "id"})
    assert found.columns == ["product_id", "name", "price"] and found.count() == 1


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7 % 5000).alias("k"))
    got = number_rows(df, [F.col("k")], "n", 100).collect()
    assert sorted((r["k"], r["n"]) for r in got) == [(k, 101 + k) for k in range(5000)]


def test_store_validate_reports_each_rule(spark, shop):
    broken = shop.replace(
        products=shop.products.union(frame(spark, "products", [(1, "APPLE", Decimal("-1"))])),
        order_lines=shop.order_lines.union(frame(spark, "order_lines", [(9, 0, 99, 0)])),
        orders=shop.orders.union(frame(spark, "shop_orders", [(5, 2, "LOST", None, "x")])),
    )
    got = set(rows(store_validate(broken)))
    assert ("products", "1", "duplicate key") in got
    assert ("products", "1", "duplicate name") in got
    assert ("products", "1", "bad price") in got
    assert ("order_lines", "9,0", "unknown product") in got
    assert ("order_lines", "9,0", "unknown order") in got
    assert ("order_lines", "9,0", "bad quantity") in got
    assert ("shop_orders", "5", "bad status") in got
    assert ("shop_orders", "5", "null") in got
    assert store_validate(shop).count() == 0


def test_store_validate_agrees_with_sql_on_a_broken_store(spark, scratch, shop):
    import os

    from cartwheel.operators.store_checks import STORE_VALIDATE_SQL
    from cartwheel.sources.store import load_store
    from tests.oracle import assert_same

    # A store with made-up broken rows, written as Parquet for both engines.
    broken = shop.replace(
        products=shop.products.union(frame(spark, "products", [(1, "APPLE", Decimal("-1"))])),
        order_lines=shop.order_lines.union(frame(spark, "order_lines", [(9, 0, 99, 0)])),
        orders=shop.orders.union(frame(spark, "shop_orders", [(5, 2, "LOST", None, "x")])),
    )
    tables = {"products": broken.products, "categories": broken.categories,
              "product_categories": broken.product_categories, "shop_orders": broken.orders,
              "order_lines": broken.order_lines, "shop_users": broken.users}
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert_same(store_validate(load_store(spark, scratch)), scratch, STORE_VALIDATE_SQL)
