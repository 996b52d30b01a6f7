"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``,
``pages`` and ``embeddings`` as Parquet, and covers the whole table.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.alignment import align_tokens
from cartwheel.llm.close_vectors import link_vectors
from cartwheel.llm.line_dedup import drop_common_lines
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.near_duplicates import near_duplicate_groups
from cartwheel.llm.piece_counts import count_pieces
from cartwheel.llm.quality_rules import judge_documents
from cartwheel.llm.repeats import remove_repeats
from cartwheel.llm.sentence_pieces import encode_texts
from cartwheel.llm.sharding import shard_documents
from cartwheel.llm.token_files import read_token_files, write_token_files
from cartwheel.llm.web_text import extract_text
from cartwheel.session import run_dir

SHARDS = 40
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document adds to a mix in which sources weigh 5, 2, 1 in turn."""
    return mix_sources(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the verdict of the document and host rules for every document."""
    return judge_documents(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    return shard_documents(_documents(spark, root), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one that stays."""
    return near_duplicate_groups(_documents(spark, root))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return count_pieces(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links with a cosine of at least 0.95 and group of every embedding."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the text they came from."""
    return encode_texts(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"), proof=True).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded_sha256")


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's byte-level BPE ids to token files and describe what they hold."""
    path = f"{run_dir(spark, 'token_files')}/documents"
    write_token_files(_documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines each document loses because ten documents share them, and a digest of the rest."""
    return drop_common_lines(_documents(spark, root)).select(
        "doc_id", "line_dedup.n_lines", "line_dedup.n_dropped",
        F.sha2("text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer stand for each other in every document."""
    return align_tokens(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes each document loses because 400 of them in a row occur elsewhere, and a digest of the rest."""
    return remove_repeats(_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
