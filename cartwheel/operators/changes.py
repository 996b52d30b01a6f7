"""Differences between two versions of a store table, and bringing a copy up to date with them.

A table's feed has its key columns, ``change`` ('added', 'removed' or
'changed'), ``changed_columns`` (names of the other columns that differ, in
binary order), ``copies`` and ``now``, the new values of an added or changed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schema import STORE_SCHEMAS

#: Columns that identify a row. Links have no others and may repeat.
ROW_KEYS = {
    "products": ("product_id",),
    "categories": ("category_id",),
    "product_categories": ("product_id", "category_id"),
    "shop_users": ("user_id",),
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "line_no"),
}


def _values(name: str) -> list[str]:
    """Columns of table ``name`` outside its key, in binary order."""
    return sorted(set(STORE_SCHEMAS[name].names) - set(ROW_KEYS[name]))


def _count_changes(older: DataFrame, newer: DataFrame, name: str) -> DataFrame:
    """Feed of a table whose rows may repeat: copies are counted, not matched."""
    both = older.withColumn("n", F.lit(-1)).unionByName(newer.withColumn("n", F.lit(1)))
    return both.groupBy(*ROW_KEYS[name]).agg(F.sum("n").alias("n")).where("n <> 0").select(
        *ROW_KEYS[name],
        F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"),
        F.array().cast("array<string>").alias("changed_columns"),
        F.abs("n").alias("copies"),
    )


def table_changes(older: DataFrame, newer: DataFrame, name: str) -> DataFrame:
    """Feed that turns ``older`` into ``newer``, two versions of store table ``name``.

    Rows are matched by key. Equal versions give an empty feed.
    """
    keys, values = ROW_KEYS[name], _values(name)
    if not values:
        return _count_changes(older, newer, name)

    def side(df: DataFrame, label: str) -> DataFrame:
        return df.select(*keys, F.struct(*values).alias(label))

    def differs(column: str) -> Column:
        return ~F.col(f"was.{column}").eqNullSafe(F.col(f"now.{column}"))

    added, removed = F.col("was").isNull(), F.col("now").isNull()
    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in values]))
    return (
        side(older, "was").join(side(newer, "now"), list(keys), "full_outer")
        .withColumn("change", F.when(added, "added").when(removed, "removed").otherwise("changed"))
        .withColumn("changed_columns",
                    F.when(added | removed, F.array().cast("array<string>")).otherwise(differing))
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .select(*keys, "change", "changed_columns", F.lit(1).cast("long").alias("copies"), "now")
    )


def apply_changes(older: DataFrame, feed: DataFrame, name: str) -> DataFrame:
    """The newer version of store table ``name``, from the older one and the feed between them."""
    keys, values = list(ROW_KEYS[name]), _values(name)
    columns = STORE_SCHEMAS[name].names
    if not values:
        signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
        counts = older.select(*keys, F.lit(1).cast("long").alias("n")).unionByName(
            feed.select(*keys, signed.alias("n"))).groupBy(*keys).agg(F.sum("n").alias("n"))
        return counts.where("n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).select(*columns)
    current = feed.where("change <> 'removed'").select(*keys, *[F.col(f"now.{c}").alias(c) for c in values])
    return older.join(feed.select(*keys), keys, "left_anti").select(*columns).unionByName(current.select(*columns))


def summary(feed: DataFrame, name: str) -> DataFrame:
    """(tbl, row_key, change, changed_columns, copies) of one table's feed."""
    return feed.select(
        F.lit(name).alias("tbl"),
        F.concat_ws(",", *[F.col(k).cast("string") for k in ROW_KEYS[name]]).alias("row_key"),
        "change", "changed_columns", "copies",
    )
