"""Groups of many equal or nearly equal vectors are linked whole and in little memory."""

import tracemalloc

import numpy as np
import pandas as pd

from cartwheel.llm.close_vectors import _joined, _tile_joiner, link_vectors

SCHEMA = "vec_id long, embedding array<double>"


def test_many_equal_vectors(spark):
    one, near, far = [1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 4.1], [-4.0, 3.0, -2.0, 1.0]
    rows = [(i, one) for i in range(10, 10_010)] + [(3, near), (4, near), (5, far), (5, far), (None, one), (6, None)]
    found = {(r.vec_id, r.n_links, r.component_id, r.kept)
             for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(i, 10_001, 3, False) for i in [4, *range(10, 10_010)]} | {
        (3, 10_001, 3, True), (5, 0, 5, True), (6, 0, 6, True), (None, 0, None, True)}


def test_random_vectors_with_copies_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 12))
    rows = np.concatenate([base, base[:20], base[draw.integers(0, 40, 90)] + draw.normal(size=(90, 12)) * 0.2])
    ids = draw.permutation(len(rows))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    least = ids.copy()
    for _ in rows:
        least = np.where(near, least, len(rows)).min(axis=1)
    found = link_vectors(spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, rows)], SCHEMA)).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == set(zip(
        ids.tolist(), (near.sum(axis=1) - 1).tolist(), least.tolist()))


def test_memory_of_a_tile_of_linked_vectors():
    n = 4000
    vectors = np.ones((n, 8)) + np.random.default_rng(1).normal(size=(n, 8)) * 1e-3
    tile = pd.DataFrame({"vec_id": range(n), "vector": [v.tobytes() for v in vectors], "copies": 1,
                         "side": "L", "tile": "8 0 0 = 0 0"})
    tracemalloc.start()
    _tile_joiner(0.95)(tile)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6  # the eight million links alone take 128 MB


def test_groups_join_over_chains():
    a, b = np.array([5, 4, 3, 7]), np.array([4, 3, 1, 6])
    root = _joined(np.arange(8), a, b)
    assert root.tolist() == [0, 1, 2, 1, 1, 1, 6, 6]
    assert _joined(root, np.array([7]), np.array([5])).tolist() == [0, 1, 2, 1, 1, 1, 1, 1]
