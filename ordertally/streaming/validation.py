"""Validating the order topic as a stream into an orders table and a quarantine table.

Each micro-batch is decoded once and split: usable orders go to the orders
table, rejected messages with their reason to the quarantine table. Both are
written per micro-batch id with overwrite, so a replayed batch replaces its
own earlier output and every message lands in exactly one table, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions.decode import decode_messages
from ordertally.schema import ORDER_COLUMNS
from ordertally.streaming.sinks import write_batch
from ordertally.streaming.speed import AVAILABLE_NOW, Trigger

KEY = ("partition", "offset")


def start_validation(
    records: DataFrame,
    orders_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    decoded = decode_messages(records, keep=KEY)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(F.col("reason").isNull()).select(*KEY, *ORDER_COLUMNS), orders_path, batch_id)
            write_batch(
                batch.where(F.col("reason").isNotNull()).select(*KEY, F.col("value_text").alias("value"), "reason"),
                quarantine_path,
                batch_id,
            )
        finally:
            batch.unpersist()

    writer = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    return trigger.apply(writer).start()
