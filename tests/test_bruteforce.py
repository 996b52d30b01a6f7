"""Operators against one-at-a-time Python models on the shared tables."""

import pytest
from tests import models
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def test_order_history_matches_model(spark):
    import json
    from collections import defaultdict

    from cartwheel.operators import orders as ords
    from cartwheel.sources.store import load_store

    root = data_dir("odd")
    store = load_store(spark, root)
    names = {r[0]: (r[1], r[2]) for r in store.products.collect()}
    cat_names = {r[0]: r[1] for r in store.categories.collect()}
    cats = defaultdict(set)
    for p, c in store.product_categories.collect():
        cats[p].add(cat_names[c])
    lines = defaultdict(list)
    for o, n, p, q in store.order_lines.collect():
        lines[o].append((n, p, q))
    want = {}
    for o, u, status, created, _ in store.orders.collect():
        items = [(tuple(sorted(cats[p], key=lambda s: s.encode())), names[p][0], names[p][1], q)
                 for _, p, q in sorted(lines[o])]
        want[o] = (u, items, sum((i[2] * i[3] for i in items), 0), status, created)
    history = ords.order_history(store)
    got = {
        r["order_id"]: (
            r["user_id"],
            [(tuple(x["categories"]), x["name"], x["price"], x["quantity"]) for x in r["products"]],
            r["price"], r["status"], r["timestamp"],
        )
        for r in history.collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_total_quantiles_rank_error(spark, folder):
    import bisect

    from cartwheel.operators import analytics
    from cartwheel.operators import orders as ords
    from cartwheel.sources.store import load_store

    store = load_store(spark, data_dir(folder))
    totals = sorted(r[0] for r in ords.order_totals(store).select("price").collect())
    n = len(totals)
    got = analytics.order_total_quantiles(store).first()
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        value = got[name]
        assert value in set(totals)
        lo, hi = bisect.bisect_left(totals, value), bisect.bisect_right(totals, value)
        # Some rank the value holds lies within 1% of n of q * n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
