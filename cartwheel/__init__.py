"""cartwheel: Spark jobs for an online shop's data.

The package turns the shop's store tables (catalog, orders, users) and its raw
inputs (catalog uploads, order requests, status commands, signups, deletions,
searches) into validated new rows, updated snapshots and owner reports, all as
DataFrame plans built from Spark's own expressions.
"""

__all__ = ["schema"]
