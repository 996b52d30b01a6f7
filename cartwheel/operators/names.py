"""Names one typo apart, found through their deletion neighbourhoods.

Two names differ in one character at a place exactly if they are equal without
it, and one has a character more exactly if it equals the other without that
character. Every name is therefore looked up with each of its characters left
out: all rows that meet are a result, so the work is the length of the names
plus the pairs that exist, and names are never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import materialize


def known_names(products: DataFrame, records: DataFrame) -> DataFrame:
    """(name, stored): each lower-cased name of products and catalog records once."""
    stored = products.select(F.lower("name").alias("name"), F.lit(True).alias("stored"))
    uploaded = records.select(F.lower("name").alias("name"), F.lit(False).alias("stored"))
    return stored.unionByName(uploaded).where("name IS NOT NULL").groupBy("name").agg(
        F.max("stored").alias("stored"))


def similar_names(names: DataFrame) -> DataFrame:
    """(name, similar_name, name_stored, similar_name_stored) per pair of names one character apart.

    ``names`` has one row (name, stored) per name. Characters are code points;
    ``name`` is the lesser of the two in binary order.
    """
    # A name stands for itself by a number: with a text per left-out character, rows would grow
    # with the square of a name's length.
    names = materialize(names.withColumn("id", F.monotonically_increasing_id()))
    at = F.col("at")
    head, tail = F.col("name").substr(F.lit(1), at - 1), F.col("name").substr(at + 1, F.length("name"))
    shorter = (
        names.where(F.length("name") > 0)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name"))))
        .select("id", "at", F.xxhash64(F.concat(head, tail)).alias("rest"),
                # In a run of equal characters, leaving out any of them gives the same text.
                (F.col("name").substr(at, F.lit(1)) != F.col("name").substr(at - 1, F.lit(1))).alias("new"))
        .withColumn("new", F.col("new") | (at == 1))
    )
    # Spark estimates these rows by the names they come from and would broadcast them; merge joins never do.
    other = shorter.withColumnRenamed("id", "other").hint("merge")
    replaced = shorter.drop("new").join(other.drop("new"), ["rest", "at"]).where("id < other")
    whole = names.select("id", F.xxhash64("name").alias("rest"))
    inserted = whole.join(other.where("new").drop("new", "at"), "rest")
    pairs = replaced.select("id", "other").unionByName(inserted.select("id", "other"))
    others = names.select(F.col("name").alias("other_name"), F.col("stored").alias("other_stored"), F.col("id").alias("other"))
    met = pairs.join(names.hint("merge"), "id").join(others.hint("merge"), "other")
    first = F.col("name") < F.col("other_name")
    # Texts were met by a hash of 64 bits; the distance itself decides.
    return met.where(F.levenshtein("name", "other_name", 1) == 1).select(
        F.least("name", "other_name").alias("name"),
        F.greatest("name", "other_name").alias("similar_name"),
        F.when(first, F.col("stored")).otherwise(F.col("other_stored")).alias("name_stored"),
        F.when(first, F.col("other_stored")).otherwise(F.col("stored")).alias("similar_name_stored"),
    )
