"""Structured Streaming jobs.

Sources are file streams over Parquet tables. Every sink is either
Spark's exactly-once file sink or a ``foreachBatch`` upsert whose effect is
idempotent per micro-batch, so a query stopped at any point and restarted
from its checkpoint replays at most the unfinished batch and ends with the
same tables: nothing lost, nothing doubled. No watermark is used where a
late row must still be applied.
"""
