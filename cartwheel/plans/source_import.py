"""Loading the shop's source database, which has table and column names of its own."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cartwheel.sources.store import from_source, to_source
from cartwheel.sources.tables import TableStore


@dataclass(frozen=True)
class SourceTable:
    """Where a store table comes from: the source's table, its column names, and its key of lines."""

    table: str
    columns: dict[str, str] = field(default_factory=dict)
    line_key: str | None = None


#: The source's names, by store table.
SOURCE_TABLES = {
    "products": SourceTable("products", {"product_id": "idP"}),
    "categories": SourceTable("categories", {"category_id": "idC", "category_name": "categoryName"}),
    "product_categories": SourceTable(
        "productcategory", {"product_id": "productId", "category_id": "categoryId"}),
    "shop_orders": SourceTable("orders", {
        "order_id": "idO", "user_id": "userId", "created_at": "timestamp", "user_email": "userEmail"}),
    "order_lines": SourceTable(
        "orderproduct", {"order_id": "orderId", "product_id": "productId"}, line_key="idOP"),
}


def import_source(store: TableStore, tables: Mapping[str, DataFrame], run_id: str | None = None) -> DataFrame:
    """Replace the store's tables by those of the source, as one change, and return the order lines.

    ``tables`` holds the source's tables under the source's names. An import
    started again under its ``run_id`` changes nothing.
    """
    version = store.version_of(run_id)
    if version is None:
        with store.change(run_id=run_id) as change:
            for name, source in SOURCE_TABLES.items():
                change.replace(name, from_source(tables[source.table], name, source.columns, source.line_key))
        version = change.version
    return store.read("order_lines", upto=version + 1)


def rows_for_source(df: DataFrame, name: str) -> DataFrame:
    """New rows of store table ``name`` as the source's table takes them.

    The source numbers links and order lines itself, in the order in which
    they arrive, so lines are sorted by order and line number.
    """
    source = SOURCE_TABLES[name]
    if source.line_key is None:
        return to_source(df, name, source.columns)
    return to_source(df.sort("order_id", "line_no"), name, {**source.columns, "line_no": ""})
