"""Schemas of the store tables and raw inputs, plus the shop's constants."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Order statuses, in lifecycle order.
CREATED = "CREATED"
PENDING = "PENDING"
COMPLETE = "COMPLETE"
STATUSES = (CREATED, PENDING, COMPLETE)

# User roles.
ROLE_OWNER = 0
ROLE_COURIER = 1
ROLE_CUSTOMER = 2
ROLES = (ROLE_OWNER, ROLE_COURIER, ROLE_CUSTOMER)

# Status command actions.
PICK_UP = "pick_up"
DELIVER = "deliver"

# Longest name, email or category the store accepts.
MAX_TEXT_LENGTH = 256

# Collation under which names, categories and emails are compared.
NAME_COLLATION = "UNICODE_CI_AI"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORE_SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(
        ("product_id", T.LongType()), ("name", T.StringType()), ("price", T.DecimalType(18, 4))
    ),
    "categories": _struct(("category_id", T.LongType()), ("category_name", T.StringType())),
    "product_categories": _struct(("product_id", T.LongType()), ("category_id", T.LongType())),
    "shop_orders": _struct(
        ("order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("status", T.StringType()),
        ("created_at", T.TimestampNTZType()),
        ("user_email", T.StringType()),
    ),
    "order_lines": _struct(
        ("order_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
    ),
    "shop_users": _struct(
        ("user_id", T.LongType()),
        ("forename", T.StringType()),
        ("surname", T.StringType()),
        ("email", T.StringType()),
        ("role", T.IntegerType()),
    ),
}

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "catalog_uploads": _struct(
        ("upload_id", T.LongType()),
        ("file_name", T.StringType()),
        ("uploaded_at", T.TimestampNTZType()),
        ("content", T.StringType()),
    ),
    "order_requests": _struct(
        ("seq", T.LongType()),
        ("user_id", T.LongType()),
        ("user_email", T.StringType()),
        ("received_at", T.TimestampNTZType()),
        ("body", T.StringType()),
    ),
    "status_commands": _struct(
        ("seq", T.LongType()),
        ("action", T.StringType()),
        ("sent_at", T.TimestampNTZType()),
        ("body", T.StringType()),
    ),
    "signups": _struct(
        ("seq", T.LongType()),
        ("forename", T.StringType()),
        ("surname", T.StringType()),
        ("email", T.StringType()),
        ("password", T.StringType()),
        ("role", T.IntegerType()),
    ),
    "deletions": _struct(("seq", T.LongType()), ("email", T.StringType())),
    "search_requests": _struct(
        ("seq", T.LongType()), ("name", T.StringType()), ("category", T.StringType())
    ),
}

SCHEMAS: dict[str, T.StructType] = {**STORE_SCHEMAS, **INPUT_SCHEMAS}


@dataclass(frozen=True)
class Store:
    """One snapshot of the six store tables."""

    products: DataFrame
    categories: DataFrame
    product_categories: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    users: DataFrame

    def replace(self, **tables: DataFrame) -> "Store":
        values = {
            "products": self.products,
            "categories": self.categories,
            "product_categories": self.product_categories,
            "orders": self.orders,
            "order_lines": self.order_lines,
            "users": self.users,
        }
        values.update(tables)
        return Store(**values)
