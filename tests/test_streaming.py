"""Streaming jobs equal their batch counterparts across batches, redeliveries and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from cartwheel.plans import  orders
from cartwheel.sources.store import read_table
from cartwheel.streaming import jobs
from cartwheel.streaming.runner import input_stream
from tests.conftest import data_dir, frame, ts
from tests.oracle import assert_same


def split_input(spark, root, name, key, folder, cuts):
    """Write input ``name`` as consecutive key ranges, one Parquet file each."""
    table = read_table(spark, root, name)
    paths = []
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = table.where((F.col(key) >= lo) & (F.col(key) < hi))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stream_in_two_runs(spark, tmp_path, name, key, cuts, job):
    """Feed the first half of the files, stop, feed the rest and a redelivery, resume."""
    root = data_dir("sf0.01")
    staged = tmp_path / "staged"
    parts = split_input(spark, root, name, key, str(staged), cuts)
    inbox = tmp_path / "inbox" / name
    inbox.mkdir(parents=True)
    out_dir = str(tmp_path / "out")
    result = None
    # The second run ends with the first part delivered again.
    runs = (parts[: len(parts) // 2], parts[len(parts) // 2:] + parts[:1])
    for r, run in enumerate(runs):
        for part in run:
            for f in os.listdir(part):
                if f.endswith(".parquet"):
                    os.link(os.path.join(part, f), inbox / f"{r}-{os.path.basename(part)}-{f}")
        source = input_stream(spark, str(tmp_path / "inbox"), name, max_files_per_trigger=1)
        result = job(spark, root, out_dir=out_dir, source=source)
    return root, result


def test_order_intake_stream_equals_batch(spark, tmp_path):
    root, got = stream_in_two_runs(
        spark, tmp_path, "order_requests", "seq", [0, 1500, 3000, 4500, 10**12],
        jobs.order_intake_stream,
    )
    want = orders.order_intake(spark, root, out_dir=str(tmp_path / "batch"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("name, job, sql", [
    ("order_requests", jobs.order_traffic_stream, jobs.ORDER_TRAFFIC_SQL),
    ("status_commands", jobs.overdue_deliveries_stream, jobs.OVERDUE_DELIVERIES_SQL),
])
def test_streams_in_batches_equal_their_sql(spark, tmp_path, name, job, sql):
    root, got = stream_in_two_runs(spark, tmp_path, name, "seq", [0, 1500, 3000, 4500, 10**12], job)
    assert_same(got, root, sql)


def test_an_order_is_overdue_until_a_confirmation_sent_in_time_arrives(spark, shop, tmp_path):
    """Commands made up for the test, one file each."""
    for name, table in (("shop_orders", shop.orders), ("order_lines", shop.order_lines)):
        table.write.parquet(str(tmp_path / "in" / name))
    for name in ("products", "categories", "product_categories", "users"):
        held = "shop_users" if name == "users" else name
        getattr(shop, name).write.parquet(str(tmp_path / "in" / held))
    inbox = tmp_path / "inbox" / "status_commands"
    log = [
        (1, "pick_up", ts(5), '{"id": 3}'),
        (2, "deliver", ts(6, 11), '{"id": 99}'),  # fails, but tells the time
        (3, "deliver", ts(6, 9), '{"id": 3}'),
    ]
    seen = []
    for row in log:
        frame(spark, "status_commands", [row]).coalesce(1).write.mode("append").parquet(str(inbox))
        found = jobs.overdue_deliveries_stream(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), input_stream(spark, str(tmp_path / "inbox"), "status_commands"))
        seen.append([tuple(r) for r in found.collect()])
    assert seen == [[], [(3, "bo@example.com", ts(5), None)], []]
