"""Prepare the documents of a folder for training a language model.

``STAGES`` runs in order: each stage gets the documents that the one before
kept, as it wrote them. All but the last return the columns of ``documents``.
Write a stage's result before calling the next stage, which deletes the tables
that it was made from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.line_dedup import drop_common_lines
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.near_duplicates import drop_near_duplicates
from cartwheel.llm.quality_rules import keep_good
from cartwheel.llm.queries import tokenizer_file
from cartwheel.llm.sentence_pieces import encode_texts
from cartwheel.llm.tables import Scratch, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: What the stage that ran last reads its result from.
_scratch = Scratch()


def _after_the_last(stage: Stage) -> Stage:
    """Delete the intermediate tables of the stage before, whose result has been written by now."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _scratch.delete(spark)
        with _scratch:
            return stage(spark, docs, sf_dir)

    return run_stage


@_after_the_last
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a host that mostly does."""
    return keep_good(docs)


@_after_the_last
def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars`` follows the text."""
    return drop_common_lines(docs).drop("line_dedup").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


@_after_the_last
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


@_after_the_last
def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    # Ids may be missing or repeated, so rows get a key, which is stored to stay the same.
    keyed = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    passes = stored(mix_sources(keyed, keep=("__row",)).where("passes > 0").select(
        "__row", F.sequence(F.lit(1), F.col("passes")).alias("__passes")))
    # The plan is the same at every size: rows are dealt by key, not the passes sent to all.
    return keyed.join(passes.hint("merge"), "__row").withColumn(
        "__pass", F.explode("__passes")).select(docs.columns)


@_after_the_last
def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_copies),
    ("source mix", mixture),
    ("sentence pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``sf_dir``."""
    docs, kept = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch()
    for _, stage in STAGES:
        result, before = stage(spark, docs, sf_dir), kept
        with (kept := Scratch()):
            docs = stored(result)
        before.delete(spark)
    _scratch.delete(spark)
    return docs
