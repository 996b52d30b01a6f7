"""Rule cases on the hand-sized shop: catalog files, order bodies, commands, signups."""

import csv
import io
from decimal import Decimal
from hypothesis import strategies as st
from cartwheel.operators import  search
from cartwheel.operators import orders as ords
from tests.conftest import frame, rows, ts


def uploads(spark, *contents):
    return frame(spark, "catalog_uploads", [(i + 1, f"f{i}.csv", ts(5), c) for i, c in enumerate(contents)])


alphabet = st.sampled_from(["a", "b", ",", '"', "\n", "\r\n", "|", " ", "é", "x\ty"])


def test_reads(spark, shop):
    assert rows(ords.order_totals(shop)) == [
        (1, Decimal("18.7500")), (2, Decimal("25.5000")), (3, Decimal("16.0000")), (4, Decimal("0.0000"))]
    hist = ords.order_history(shop, 2).orderBy("order_id").collect()
    assert [(r["order_id"], len(r["products"])) for r in hist] == [(1, 3), (2, 2), (4, 0)]
    assert [p["name"] for p in hist[0]["products"]] == ["Apple", "Bread", "Apple"]
    assert hist[0]["products"][0]["categories"] == ["Food", "Fruit"]
    assert rows(ords.orders_to_deliver(shop)) == [(3, "bo@example.com"), (4, "ana@example.com")]


def test_search(spark, shop):
    assert rows(search.search_categories(shop, "apple", "")) == [("Food",), ("Fruit",)]
    assert rows(search.search_products(shop, "apple", ""), "name") == [("Apple",), ("Pineapple",)]
    fruit = search.search_products(shop, "", "fruit").collect()
    assert sorted((r["name"], tuple(r["categories"])) for r in fruit) == [
        ("Apple", ("Food", "Fruit")), ("Pineapple", ("Food", "Fruit"))]
    assert rows(search.search_categories(shop, "a_e", "")) == [("Garden",), ("Tools",)]
    assert rows(search.search_products(shop, "a_e", ""), "name") == [("Rake",)]
    assert search.search_categories(shop, "apple", "tools").count() == 0


def test_search_demand_counts_what_single_searches_find(spark, shop):
    terms = [(1, "apple", None), (2, None, "fruit"), (3, "a_e", ""), (4, "Apple", "tools"), (5, "", ""),
             (6, "%", "o"), (7, "\\", None), (8, "APPLE", ""), (9, "_____%", "_"), (10, " apple", None)]
    found = search.search_demand(frame(spark, "search_requests", terms), shop)
    want = {}
    for _, name, category in terms:
        key = (name or "").lower(), (category or "").lower()
        want[key] = [
            want.get(key, [0])[0] + 1, search.search_products(shop, name, category).count(),
            search.search_categories(shop, name, category).count()]
    assert rows(found) == sorted((*key, *counts) for key, counts in want.items())
    assert want["apple", ""][0] == 2 and want["apple", "tools"][1:] == [0, 0]


def test_search_demand_with_more_categories_than_one_word_of_bits(spark, shop):
    many = [(i, f"c{i}") for i in range(1, 200)]
    links = [(1 + i % 6, i) for i in range(1, 200)] + [(1, 1)]
    wide = shop.replace(categories=frame(spark, "categories", many),
                        product_categories=frame(spark, "product_categories", links))
    found = search.search_demand(frame(spark, "search_requests", [(1, "apple", "1"), (2, "", "c19")]), wide)
    matching = [i for i in range(1, 200) if "1" in str(i)]
    apples = [i for i in matching if i % 6 in (0, 3)]
    assert rows(found) == [("", "c19", 1, 6, 11), ("apple", "1", 1, 2, len(apples) + 1)]  # one more by the extra link
