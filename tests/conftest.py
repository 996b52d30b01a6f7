"""Shared Spark session and a hand-sized shop for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from cartwheel.schema import SCHEMAS, Store


def data_dir(sf: str) -> str:
    """Folder of one scale of the shared test tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("cartwheel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def ts(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0)


@pytest.fixture()
def shop(spark) -> Store:
    """The hand-sized shop: six products, six categories, four users, four orders.

    Every name and email here is made up for the tests.
    """
    products = frame(
        spark,
        "products",
        [
            (1, "Apple", Decimal("1.50")),
            (2, "Bread", Decimal("2.25")),
            (3, "Hammer", Decimal("12")),
            (4, "Pineapple", Decimal("4")),
            (5, "Brush, fine", Decimal("3.10")),
            (6, "Rake", Decimal("20")),
        ],
    )
    categories = frame(
        spark,
        "categories",
        [(1, "Food"), (2, "Fruit"), (3, "Bakery"), (4, "Tools"), (5, "art"), (6, "Garden")],
    )
    links = frame(
        spark,
        "product_categories",
        [(1, 1), (1, 2), (2, 1), (2, 3), (3, 4), (4, 1), (4, 2), (5, 5), (6, 4), (6, 6)],
    )
    users = frame(
        spark,
        "shop_users",
        [
            (1, "Oli", "Owner", "oli@example.com", 0),
            (2, "Ana", "Buyer", "ana@example.com", 2),
            (3, "Bo", "Buyer", "bo@example.com", 2),
            (4, "Cy", "Rider", "cy@example.com", 1),
        ],
    )
    orders = frame(
        spark,
        "shop_orders",
        [
            (1, 2, "COMPLETE", ts(1), "ana@example.com"),
            (2, 2, "PENDING", ts(2), "ana@example.com"),
            (3, 3, "CREATED", ts(3), "bo@example.com"),
            (4, 2, "CREATED", ts(4), "ana@example.com"),
        ],
    )
    lines = frame(
        spark,
        "order_lines",
        [(1, 0, 1, 3), (1, 1, 2, 5), (1, 2, 1, 2), (2, 0, 1, 1), (2, 1, 3, 2), (3, 0, 4, 4)],
    )
    return Store(
        products=products,
        categories=categories,
        product_categories=links,
        orders=orders,
        order_lines=lines,
        users=users,
    )


def rows(df, *cols):
    """Sorted list of tuples of ``cols`` (all columns by default)."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
