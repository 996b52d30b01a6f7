"""The stages one after another, from start to end, on a small table with odd rows."""

import os

import pytest

import corpus_pipeline
from cartwheel.llm.tables import Scratch, stored

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long"


def sentence(n: int) -> str:
    return " ".join(f"word{n * 40 + i}" for i in range(40))


def test_run_from_start_to_end(spark, tmp_path):
    footer = "\nAll rights reserved by this made-up site"
    texts = [sentence(i) + footer for i in range(12)]
    rows = [(i, t, "ab"[i % 2], "en", len(t)) for i, t in enumerate(texts)]
    rows += [(20, texts[3], "a", "en", len(texts[3])), (None, sentence(30), None, None, None), (5, *rows[5][1:]),
             (21, None, "a", "en", None), (22, "", "b", "en", 0), (23, "too short", "b", "en", 9)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = [r.doc_id for r in found]
    assert not {21, 22, 23} & set(held)
    assert len({3, 20} & set(held)) <= 1
    assert set(held) <= {*range(12), 20, None} and len(set(held)) > 3
    assert all(len(r.token_ids) for r in found)


def test_scratch_deletes_only_its_own_tables(spark):
    before = stored(spark.range(3))
    with Scratch() as scratch:
        inner = stored(spark.range(4))
    scratch.delete(spark)
    assert before.count() == 3 and not scratch.paths
    with pytest.raises(Exception):
        spark.read.parquet(os.path.dirname(inner.inputFiles()[0])).count()
