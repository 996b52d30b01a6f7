"""Customer search: categories and products matching a name and a category term.

Both halves of an answer are projections of one relation: the product-category
links whose product name is LIKE '%name%' and whose category name is LIKE
'%category%' (case ignored, ``%`` and ``_`` kept as wildcards, no escape).

What customers search for is measured over a whole table of searches. A gram
index finds the names that match a term instead of testing every term against
every name: each term is reduced to the rarest 1-3 character gram of its
longest literal piece, candidates are found by an equi-join on that gram, and
the exact LIKE test runs only on them. Grams shared by most names (and the
empty gram of a term without literal text) are salted so no single task
receives all of their rows.

A product carries its categories as bits, and so does a category term those it
matches. Products that match a name term are at once counted per set of
categories, so a pair of terms is answered from a few counts and bit masks,
never from a list of matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numbering import number_rows
from cartwheel.functions.text import matches_term, search_pattern
from cartwheel.operators.orders import product_category_lists
from cartwheel.schema import Store
from cartwheel.session import materialize

GRAM = 3
SALTS = 16


def _linked(store: Store, name: str | None, category: str | None) -> DataFrame:
    """(product_id, category_id) links whose two ends match the terms."""
    products = store.products.select("product_id", "name")
    categories = store.categories.select("category_id", "category_name")
    if name:
        products = products.where(matches_term("name", name))
    if category:
        categories = categories.where(matches_term("category_name", category))
    links = store.product_categories.select("product_id", "category_id")
    return links.join(products.select("product_id"), "product_id", "left_semi").join(
        categories.select("category_id"), "category_id", "left_semi"
    )


def search_categories(store: Store, name: str | None = "", category: str | None = "") -> DataFrame:
    """(category_name) of categories matching ``category`` that hold a product matching ``name``."""
    hits = _linked(store, name, category).select("category_id").distinct()
    return store.categories.join(hits, "category_id", "left_semi").select("category_name")


def search_products(store: Store, name: str | None = "", category: str | None = "") -> DataFrame:
    """(product_id, name, price, categories) of matching products, with all their categories."""
    hits = _linked(store, name, category).select("product_id").distinct()
    return (
        store.products.join(hits, "product_id", "left_semi")
        .join(product_category_lists(store), "product_id", "inner")
        .select("product_id", "name", "price", "categories")
    )


def _term_grams(term: Column) -> Column:
    """Grams of the longest literal piece of a lower-cased term ('' if none)."""
    pieces = F.split(F.lower(F.coalesce(term, F.lit(""))), "[%_]")
    longest = F.aggregate(
        pieces, F.lit(""), lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc)
    )
    n = F.length(longest)
    return (
        F.when(n == 0, F.array(F.lit("")))
        .when(n < GRAM, F.array(longest))
        .otherwise(
            F.transform(F.sequence(F.lit(1), n - GRAM + 1), lambda i: F.substring(longest, i, GRAM))
        )
    )


def _text_grams(text: Column) -> Column:
    """Every distinct substring of length 0..3 of a lower-cased text."""
    t = F.lower(text)
    n = F.length(t)
    grams = F.array(F.lit(""))
    for size in range(1, GRAM + 1):
        grams = F.concat(
            grams,
            F.when(
                n >= size,
                F.transform(F.sequence(F.lit(1), n - size + 1), lambda i: F.substring(t, i, size)),
            ).otherwise(F.array().cast("array<string>")),
        )
    return F.array_distinct(grams)


def _passes(text: Column, term: Column) -> Column:
    """lower(text) LIKE '%term%', with a plain substring or length test where that will do."""
    lowered = F.lower(text)
    return (
        F.when(F.col("mode") == 0, F.contains(lowered, term))
        .when(F.col("mode") == 1, F.length(text) >= F.length(term) - F.length(F.replace(term, F.lit("_"))))
        .otherwise(F.like(lowered, F.col("pattern"), F.lit("\\")))
    )


def match_terms(terms: DataFrame, items: DataFrame) -> DataFrame:
    """(term, *carried) for every term and item with lower(text) LIKE '%term%'.

    ``terms`` has distinct lower-cased ``term``s. ``items`` has ``text`` and the
    columns to carry, which the index holds too, so candidates are tested
    without a join back to the items.
    """
    carried = [c for c in items.columns if c != "text"]
    term_grams = terms.select("term", F.explode(_term_grams(F.col("term"))).alias("gram"))
    index = items.select("text", *carried, F.explode(_text_grams(F.col("text"))).alias("gram")).join(
        term_grams.select("gram").distinct(), "gram", "left_semi")
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    wildcards = F.length(F.regexp_replace("term", "[^%_]", ""))
    choice = (
        term_grams.join(freq, "gram", "left")
        .groupBy("term")
        .agg(F.min_by("gram", F.coalesce(F.col("freq"), F.lit(0))).alias("gram"))
        .select("term", "gram", search_pattern(F.col("term")).alias("pattern"),
                F.when(wildcards == 0, 0).when(wildcards == F.length("term"), 1).otherwise(2).alias("mode"),
                F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted_index = index.withColumn("salt", F.pmod(F.xxhash64("text", *carried), F.lit(SALTS)))
    candidates = choice.join(salted_index, ["gram", "salt"], "inner")
    return candidates.where(_passes(F.col("text"), F.col("term"))).select("term", *carried)


def _bits(rows: DataFrame, key: str, words: int) -> DataFrame:
    """(key, bits): the set of each key's ``bit`` numbers, 64 to a word."""
    word, value = F.floor(F.col("bit") / 64), F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")
    return rows.groupBy(key).agg(F.array(*[
        F.coalesce(F.bit_or(F.when(word == w, value)), F.lit(0).cast("long")) for w in range(words)
    ]).alias("bits"))


def search_demand(requests: DataFrame, store: Store) -> DataFrame:
    """(name_term, category_term, searches, products, categories) per distinct pair of terms.

    Terms are lower-cased and a null one is ''. ``products`` and ``categories``
    are the numbers of distinct ones that the search finds, 0 for unmet
    searches. Categories are a small dimension: their number fixes the width
    of the bit sets.
    """
    pairs = materialize(
        requests.select(*[
            F.lower(F.coalesce(F.col(c), F.lit(""))).alias(f"{c}_term") for c in ("name", "category")])
        .groupBy("name_term", "category_term").agg(F.count(F.lit(1)).alias("searches")))
    numbered = number_rows(store.categories.select("category_id", "category_name"), ["category_id"], "bit", -1)
    words = store.categories.count() // 64 + 1

    offered = _bits(
        match_terms(pairs.select(F.col("category_term").alias("term")).distinct(),
                    numbered.select(F.col("category_name").alias("text"), "bit")), "term", words)
    held = _bits(store.product_categories.join(numbered.select("category_id", "bit"), "category_id"),
                 "product_id", words)
    stocked = (
        match_terms(pairs.select(F.col("name_term").alias("term")).distinct(),
                    store.products.join(held, "product_id").select(F.col("name").alias("text"), "product_id", "bits"))
        .groupBy("term", "bits").agg(F.count(F.lit(1)).alias("n"))
        # A term that many searches share meets its pairs in as many tasks.
        .withColumn("salt", F.pmod(F.xxhash64("bits"), F.lit(SALTS)))
    )
    asked = (
        pairs.join(offered.withColumnsRenamed({"term": "category_term", "bits": "wanted"}), "category_term")
        .select("name_term", "category_term", "wanted", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    both = [F.col("bits")[w].bitwiseAND(F.col("wanted")[w]) for w in range(words)]
    found = (
        asked.join(stocked.withColumnRenamed("term", "name_term"), ["name_term", "salt"])
        .where(reduce(Column.__or__, [b != 0 for b in both]))
        .groupBy("name_term", "category_term")
        .agg(F.sum("n").alias("products"),
             reduce(Column.__add__, [F.bit_count(F.bit_or(b)) for b in both]).cast("long").alias("categories"))
    )
    return pairs.join(found, ["name_term", "category_term"], "left").select(
        "name_term", "category_term", "searches",
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        F.coalesce("categories", F.lit(0)).cast("long").alias("categories"))


SEARCH_DEMAND_SQL = """
WITH r AS (
    SELECT lower(COALESCE(name, '')) AS name_term, lower(COALESCE(category, '')) AS category_term,
           COUNT(*) AS searches
    FROM search_requests GROUP BY 1, 2
), hits AS (
    SELECT r.name_term, r.category_term, pc.product_id, pc.category_id
    FROM r, product_categories pc
    JOIN products p ON p.product_id = pc.product_id
    JOIN categories c ON c.category_id = pc.category_id
    WHERE lower(p.name) LIKE '%' || r.name_term || '%'
      AND lower(c.category_name) LIKE '%' || r.category_term || '%'
)
SELECT r.name_term, r.category_term, ANY_VALUE(r.searches) AS searches,
       COUNT(DISTINCT h.product_id) AS products, COUNT(DISTINCT h.category_id) AS categories
FROM r LEFT JOIN hits h ON h.name_term = r.name_term AND h.category_term = r.category_term
GROUP BY 1, 2
"""

# Expected-result SQL for the category half with both terms empty (every linked
# category whose linked product exists).
SEARCH_CATEGORIES_ALL_SQL = """
SELECT DISTINCT c.category_name
FROM product_categories pc
JOIN products p ON p.product_id = pc.product_id
JOIN categories c ON c.category_id = pc.category_id
"""
