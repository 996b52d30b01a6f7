"""Change feeds list what differs, and bring an older version up to date."""

from collections import Counter

from cartwheel.operators.changes import apply_changes, summary, table_changes
from cartwheel.plans.changes import  store_changes
from tests.conftest import frame, rows


def test_added_removed_and_changed_rows(spark):
    older = frame(spark, "shop_users", [(1, "A", "B", "a@x", 2), (2, "C", "D", None, 2), (3, "E", "F", "e@x", 1)])
    newer = frame(spark, "shop_users", [(2, "C", "Z", "c@x", 2), (3, "E", "F", "e@x", 1), (4, "G", "H", None, 0)])
    feed = table_changes(older, newer, "shop_users")
    assert rows(summary(feed, "shop_users")) == [
        ("shop_users", "1", "removed", [], 1), ("shop_users", "2", "changed", ["email", "surname"], 1),
        ("shop_users", "4", "added", [], 1)]
    assert Counter(apply_changes(older, feed, "shop_users").collect()) == Counter(newer.collect())
    assert not table_changes(newer, newer, "shop_users").count()


def test_repeated_links_are_counted(spark):
    older = frame(spark, "product_categories", [(1, 1)] * 3 + [(1, 2), (2, 2)])
    newer = frame(spark, "product_categories", [(1, 1)] + [(1, 2)] * 3 + [(3, 2)])
    feed = table_changes(older, newer, "product_categories")
    assert rows(summary(feed, "product_categories"), "row_key", "change", "copies") == [
        ("1,1", "removed", 2), ("1,2", "added", 2), ("2,2", "removed", 1), ("3,2", "added", 1)]
    assert Counter(apply_changes(older, feed, "product_categories").collect()) == Counter(newer.collect())
