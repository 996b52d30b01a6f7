"""Store changes count as a whole or not at all, and rejected inputs stay out."""

import pytest
from cartwheel.plans import  orders, store
from tests.conftest import data_dir
ALL_TABLES = ("products", "categories", "product_categories", "shop_users", "shop_orders", "order_lines")


def outcomes(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_append_adds_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    first = sorted(map(tuple, store.table_append(spark, root, str(tmp_path)).collect()))
    again = sorted(map(tuple, store.table_append(spark, root, str(tmp_path)).collect()))
    assert again == first and len({r[0] for r in first}) == len(first)
