"""Removal of repeated strings against a brute-force search.

All texts are made up for the tests.
"""

import collections
import random

import pytest

from cartwheel.llm import repeats
from cartwheel.llm.repeats import REACH, remove_repeats
from cartwheel.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, row int, core string, mixed boolean"


@pytest.mark.parametrize("kinds", [1, 2, 3, 20])
def test_suffixes_are_in_order(kinds):
    pick = random.Random(kinds)
    for n in [*range(12), 300]:
        for _ in range(40):
            symbols = [pick.randint(1, kinds) for _ in range(n)] + [0]
            assert suffix_order(symbols) == sorted(range(n + 1), key=lambda i: symbols[i:])


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return found


def corpus():
    pick = random.Random(3)

    def words(n):
        return "".join(pick.choices("abcdé  fgh", k=n))

    passages = [words(n) for n in (150, 200, 260, 400, 900)]
    texts = [None, "", "short", "x" * 500, "ab" * 400, "long " * 3000, words(200), words(5000)]
    for _ in range(60):
        parts = [words(pick.randint(0, 120))]
        for _ in range(pick.randint(1, 3)):
            passage = pick.choice(passages)
            start = pick.randint(0, 40)
            parts += [passage[start: pick.randint(start, len(passage))], words(pick.randint(0, 90))]
        texts.append("".join(parts))
    texts += [texts[7], texts[7][:2500] + "é" + texts[7][2500:], texts[-1]]
    return texts


@pytest.mark.parametrize("length, array_runs", [(2 * REACH, 1000), (2 * REACH, 3), (200, 1000)])
def test_repeats_equal_a_brute_force_search(spark, monkeypatch, length, array_runs):
    monkeypatch.setattr(repeats, "ARRAY_RUNS", array_runs)
    texts = corpus()
    rows = [(i, t, 1, "x", True) for i, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length=length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
    assert len(found) == len(texts)
    for i, want in enumerate(expected(texts, length)):
        assert got[i] == want, i


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=600))
    docs = spark.createDataFrame(
        [(None, text, 1, "x", True)] * 2 + [(3, text[:399] + "!", 1, "x", True), (4, None, 1, "x", True)], SCHEMA)
    found = remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 600), (0, 600), (3, 0), (4, 0)]
    assert remove_repeats(docs.where("false")).collect() == []
