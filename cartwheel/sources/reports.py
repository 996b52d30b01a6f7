"""Report sinks: delimited text reports and JSON documents."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.numbering import number_rows

# CSV options that keep any text intact: RFC 4180 quoting with doubled quotes,
# no trimming on either side, and records that may span lines. An empty
# string is written quoted and must read back as itself, so null is spelled
# as a lone NUL character instead of as the empty field.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def write_delimited_report(
    df: DataFrame, path: str, columns: Sequence[str], sep: str = "|"
) -> None:
    """Write ``columns`` of ``df`` as ``sep``-separated text, one row per line.

    Text fields are CSV-quoted when they hold the separator, quotes, line
    breaks or edge spaces, so reading back with ``read_delimited_report``
    returns them unchanged. Each task writes its own part file.
    """
    (
        df.select(*columns)
        .write.mode("overwrite")
        .options(sep=sep, header="false", quoteAll="false", **_CSV_OPTIONS)
        .csv(path)
    )


def read_delimited_report(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "|"
) -> DataFrame:
    """Read a report written by ``write_delimited_report`` with a fixed schema."""
    return (
        spark.read.schema(schema)
        .options(sep=sep, header="false", multiLine="true", mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )


def write_json_document(df: DataFrame, root: str, path: str) -> None:
    """Write the rows of ``df`` as one document ``{root: [row, ...]}`` spread over part files.

    The part files joined in the order of their names are the document: a
    line that opens it, a line per row in the order of the rows' JSON text,
    and a line that closes it. No task holds more than its share of the rows.
    """
    rendered = df.select(F.to_json(F.struct(*df.columns)).alias("element"))
    elements = number_rows(rendered, ["element"], "place").select(
        "place", F.concat(F.when(F.col("place") == 1, "").otherwise(","), "element").alias("line")
    )
    ends = df.sparkSession.createDataFrame(
        [(0, "{" + json.dumps(root) + ":["), ((1 << 63) - 1, "]}")], "place BIGINT, line STRING"
    )
    ordered = elements.union(ends).repartitionByRange("place").sortWithinPartitions("place")
    write_text_lines(ordered, "line", path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as plain text, one value per line."""
    df.select(F.col(column).cast("string")).write.mode("overwrite").text(path)
