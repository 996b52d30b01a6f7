from decimal import Decimal

from cartwheel.operators import statistics as stats
from tests.conftest import rows


def test_product_statistics_zero_fills_each_side(shop):
    got = rows(stats.product_statistics(shop))
    assert got == [("Apple", 5, 1), ("Bread", 5, 0), ("Hammer", 0, 2), ("Pineapple", 0, 4)]


def test_sold_and_waiting_alone(shop):
    assert rows(stats.product_sold(shop)) == [("Apple", 5), ("Bread", 5)]
    assert rows(stats.product_waiting(shop)) == [("Apple", 1), ("Hammer", 2), ("Pineapple", 4)]


def test_category_ranking_ties_zeros_and_byte_order(shop):
    got = stats.category_statistics(shop).orderBy("rank").collect()
    assert [(r["rank"], r["category_name"], r["sold"]) for r in got] == [
        (1, "Food", 10),
        (2, "Bakery", 5),
        (3, "Fruit", 5),
        (4, "Garden", 0),
        (5, "Tools", 0),
        (6, "art", 0),
    ]


def test_category_revenue_counts_each_category(shop):
    got = dict(rows(stats.category_revenue(shop)))
    assert got["Food"] == Decimal("18.7500")
    assert got["Fruit"] == Decimal("7.5000")
    assert got["Bakery"] == Decimal("11.2500")
    assert got["Tools"] == Decimal("0.0000")


def test_duplicate_link_counts_twice(spark, shop):
    links = shop.product_categories.union(
        spark.createDataFrame([(2, 3)], shop.product_categories.schema)
    )
    got = {r["category_name"]: r["sold"] for r in stats.category_statistics(
        shop.replace(product_categories=links)).collect()}
    assert got["Bakery"] == 10
