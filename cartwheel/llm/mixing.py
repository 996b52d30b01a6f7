"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled and queued. A document's virtual
finish time is the number of its source's words up to and including it,
divided by the source's target; a source that must repeat goes on with
another pass over the same queue. All queues are merged in the order of
finish times and cut where the budget of words is used up, which leaves every
source near its target. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.numbering import number_rows
from cartwheel.llm.tables import stored

#: Most passes over one source.
MAX_PASSES = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_by_name(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the rows of ``sources(source)`` the ``weights`` in turn, by code point, null last."""
    ranked = number_rows(
        sources.withColumn("__last", F.col("source").isNull()), ["__last", "source"], "__rank"
    )
    values = F.array(*[F.lit(w) for w in weights])
    turn = ((F.col("__rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", values[turn]).drop("__last", "__rank")


def fair_targets(sources: DataFrame, budget: int, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    The budget is shared by weight. Where a share is above ``max_passes``
    times the source's size it stops there, and the excess is shared again
    among the others by weight until no share is above. Each turn only brings
    two sums to the driver.
    """
    cap = max_passes * F.col("source_size")
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        used, weight = sources.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            break
        higher = (budget - (used or 0)) / weight
        if higher <= level:
            break
        level = higher
    return sources.withColumn(
        "target", F.least(F.col("weight") * F.lit(level), cap.cast("double"))
    )


def _running(df: DataFrame, group: list[str], part: str, order: list[str], value: str) -> DataFrame:
    """Add ``upto``: the sum of ``value`` in ``group`` up to each row, by ``part`` and then ``order``.

    A group is summed part by part, and the parts' sums are then added up, so
    that no task ever needs a whole group.
    """
    inside = Window.partitionBy(*group, part).orderBy(*order)
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        df.groupBy(*group, part).agg(F.sum(value).alias("__sum"))
        .select(*group, part, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    )
    summed = df.withColumn(
        "__upto", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    )
    return summed.join(parts, [*group, part]).withColumn(
        "upto", F.col("__upto") + F.col("__before")
    ).drop("__upto", "__before")


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How often each row of ``docs`` goes into a mix of ``share`` times all words.

    Returns one row per row of ``docs``: ``doc_id, size, source_size, target,
    passes, taken``, where ``taken`` is ``passes * size`` words, and the columns
    of ``docs`` named in ``keep``, such as a key of its rows. A source
    misses its target by about one document at most. The same rows give the
    same mix again. A null text has no words and is never taken; a null
    source is a source of its own; rows that share an id, or have none, are
    taken each for itself; an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                    word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("digest"),
                    *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
        .withColumn("turn", F.xxhash64("doc_id", "size"))
    )
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    budget = int(share * (totals.agg(F.sum("source_size")).first()[0] or 0))
    weighted = stored(weights_by_name(totals, weights))
    # Sources go by a number from here on, as a null would match nothing in a join.
    queue = F.xxhash64("source", F.col("source").isNull())
    targets = stored(fair_targets(weighted, budget, max_passes).withColumn("queue", queue))
    queued = (
        sized.withColumn("queue", queue)
        .join(targets.select("queue", "source_size", "target"), "queue")
        .withColumn("part", F.pmod(F.shiftright("turn", 20), F.lit(parts)))
    )
    queued = stored(_running(queued, ["queue"], "part", ["turn", "doc_id", "digest"], "size"))

    def finish(passes_before: int) -> Column:
        words = F.col("upto") + F.lit(passes_before) * F.col("source_size")
        return F.when((F.col("size") > 0) & (F.col("target") > 0), words / F.col("target"))

    # Equal stretches of virtual time hold about equal numbers of words, so
    # they serve as the ranges of the global sort.
    def stretch(time: Column) -> Column:
        return F.floor(time * parts)

    copies = queued.select(
        "size", F.explode(F.array(*[finish(p) for p in range(max_passes)])).alias("finish")
    ).where("finish IS NOT NULL").withColumn("stretch", stretch(F.col("finish")))
    last_stretch, last_finish = _cut(copies, budget)

    def taken(time: Column) -> Column:
        at = stretch(time)
        fits = (at < last_stretch) | ((at == last_stretch) & (time <= last_finish))
        return F.coalesce(fits, F.lit(False)).cast("long")

    passes = sum((taken(finish(p)) for p in range(max_passes)), F.lit(0))
    return queued.withColumn("passes", passes).select(
        "doc_id", "size", "source_size", "target", "passes",
        (F.col("passes") * F.col("size")).alias("taken"),
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)],
    )


def _cut(copies: DataFrame, budget: int) -> tuple[int, float]:
    """The stretch in which the merged queues use up ``budget``, and the last finish time that fits."""
    stretches = stored(copies.groupBy("stretch").agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.orderBy("stretch"))
    over = (
        stretches.select("stretch", "words", upto.alias("upto"))
        .where(F.col("upto") > budget).orderBy("stretch").first()
    )
    if over is None:
        return 2**62, 0.0
    left = budget - (over["upto"] - over["words"])
    # Only this stretch has to be sorted row by row.
    inside = copies.where(F.col("stretch") == over["stretch"]).groupBy("finish").agg(
        F.sum("size").alias("words")
    )
    last = inside.select(
        "finish", F.sum("words").over(Window.orderBy("finish")).alias("upto")
    ).where(F.col("upto") <= left).agg(F.max("finish")).first()[0]
    return over["stretch"], -1.0 if last is None else last
