"""Structured Streaming jobs that keep the store current as inputs arrive.

Each job reads its input as a stream and handles every micro-batch with
``foreachBatch``. The store lives in a ``TableStore`` whose version numbers
are the batch ids, so a batch that Spark replays after a failure rewrites
exactly the versions it wrote before and reads the state as of the previous
batch: nothing is applied twice and nothing is skipped. Requests that arrive
again in a later batch (same ``seq`` or ``upload_id``) are recognised by the
outcomes already written and ignored.
"""
