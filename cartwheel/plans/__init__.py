"""Jobs: each reads a store and its inputs from a folder and returns (or writes) results.

Every public job takes ``(spark, root)`` where ``root`` is a folder holding one
Parquet table per store table and raw input (``products.parquet``,
``order_requests.parquet``, ...).
"""
