"""Messages of validation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def numbered(template: str, n: Column) -> Column:
    """A message with ``{}`` replaced by the zero-based number ``n``."""
    head, tail = template.split("{}")
    return F.concat(F.lit(head), n.cast("string"), F.lit(tail))
