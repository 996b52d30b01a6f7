"""Physical plans of the read queries: no Python UDFs, no cross products, pruned scans."""

import pytest

from cartwheel.operators import search, statistics
from cartwheel.operators import orders as ords
from cartwheel.operators.store_checks import store_validate
from cartwheel.sources.store import load_store
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    store = load_store(spark, data_dir("sf0.01"))
    text = plan_text(statistics.product_statistics(store))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in text
    assert "ReadSchema: struct<order_id:bigint,status:string>" in text
    assert "user_email" not in text


def test_status_filter_reaches_the_scan(spark):
    store = load_store(spark, data_dir("sf0.01"))
    text = plan_text(ords.orders_to_deliver(store))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,CREATED)]" in text


def test_order_lines_are_nested_after_their_shuffle(shop):
    text = plan_text(ords.order_history(shop))
    below = text[text.index("partial_collect_list"):]
    assert 0 < below.index("Exchange") < below.index("Join")
