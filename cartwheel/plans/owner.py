"""Owner jobs: sales statistics and their report documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import statistics as stats
from cartwheel.sources import reports
from cartwheel.session import materialize, run_dir
from cartwheel.sources.store import load_store


def product_statistics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Units sold and waiting per ordered product, one job per owner request.

    The owner's downloads are written under ``out_dir`` (a new run folder by
    default): the JSON document ``{"statistics": [...]}`` and the
    ``name|sold`` and ``name|waiting`` reports. The statistics are computed
    once and shared by the reports and the returned DataFrame.
    """
    result = materialize(stats.product_statistics(load_store(spark, root)))
    write_product_reports(result, out_dir or run_dir(spark, "product_statistics"))
    return result


def write_product_reports(statistics: DataFrame, out_dir: str) -> None:
    """Write the three product-statistics downloads under ``out_dir``."""
    reports.write_delimited_report(statistics, os.path.join(out_dir, "sold"), ["name", "sold"])
    reports.write_delimited_report(statistics, os.path.join(out_dir, "waiting"), ["name", "waiting"])
    reports.write_json_document(statistics, "statistics", os.path.join(out_dir, "statistics_json"))


def product_sold(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product over COMPLETE orders."""
    return stats.product_sold(load_store(spark, root))


def product_waiting(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered but not delivered per product."""
    return stats.product_waiting(load_store(spark, root))


def category_statistics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every category ranked by units sold, then by name in byte order.

    The ranked names are written under ``out_dir`` (a new run folder by
    default) as a text report, one per line in rank order, and as the
    document ``{"statistics": [names]}``.
    """
    result = stats.category_statistics(load_store(spark, root))
    out_dir = out_dir or run_dir(spark, "category_statistics")
    # The category list is a dimension (one row per category), so the ranked
    # report may be written by one task in rank order.
    reports.write_text_lines(
        result.orderBy("rank").coalesce(1), "category_name", os.path.join(out_dir, "categories")
    )
    doc = result.agg(
        F.to_json(
            F.struct(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("rank", "category_name"))),
                    lambda e: e["category_name"],
                ).alias("statistics")
            )
        ).alias("document")
    )
    reports.write_text_lines(doc, "document", os.path.join(out_dir, "categories_json"))
    return result


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Money taken per category from COMPLETE orders at current prices."""
    return stats.category_revenue(load_store(spark, root))


def delimited_report_roundtrip(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``name|sold`` to ``out_dir`` (a new run folder by default) and read it back."""
    out_dir = out_dir or run_dir(spark, "delimited_report")
    sold = stats.product_sold(load_store(spark, root))
    path = os.path.join(out_dir, "product_sold")
    reports.write_delimited_report(sold, path, ["name", "sold"])
    return reports.read_delimited_report(spark, path, "name STRING, sold BIGINT")
