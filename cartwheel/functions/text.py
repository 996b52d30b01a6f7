"""Text comparison: collation keys and customer-search term matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.schema import NAME_COLLATION


def name_key(col: str | Column) -> Column:
    """The value under the Unicode root collation that ignores case and accents.

    Equality, grouping and joins on this key treat ``Apple``, ``APPLE`` and
    ``Äpple`` as one name while Spark still hash-partitions on it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, NAME_COLLATION)


def search_pattern(term: str | Column | None) -> Column:
    """LIKE pattern ``%term%`` for a search term, lower-cased.

    ``%`` and ``_`` in the term stay wildcards; there is no escape character, so
    a backslash in the term is matched literally. A null term means ''.
    """
    if term is None or isinstance(term, str):
        t = F.lit(term if term is not None else "")
    else:
        t = F.coalesce(term, F.lit(""))
    literal_backslash = F.replace(F.lower(t), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), literal_backslash, F.lit("%"))


def matches_term(text: str | Column, term: str | Column | None) -> Column:
    """True when lower(text) is LIKE '%term%' (term lower-cased, wildcards kept).

    Terms without wildcards are plain substring tests and terms made only of
    wildcards are length tests, so the pattern matcher (compiled per row when
    the term is a column) runs only for terms that mix both.
    """
    c = F.col(text) if isinstance(text, str) else text
    if term is None or isinstance(term, str):
        t = F.lit(term if term is not None else "")
    else:
        t = F.coalesce(term, F.lit(""))
    wildcards = F.length(F.regexp_replace(t, "[^%_]", ""))
    underscores = F.length(F.regexp_replace(t, "[^_]", ""))
    return (
        F.when(wildcards == 0, F.contains(F.lower(c), F.lower(t)))
        .when(wildcards == F.length(t), F.length(c) >= underscores)
        .otherwise(F.like(F.lower(c), search_pattern(t), F.lit("\\")))
    )
