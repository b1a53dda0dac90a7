"""The live (speed) layer as Structured Streaming queries.

Order messages are decoded and fanned out to counter increments, then
summed per key with no watermark, so every late event still counts in its
own event day. Each micro-batch writes the absolute totals of the keys it
changed, tagged with its batch id; readers take the newest batch per key,
so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions.decode import decode_messages
from ordertally.functions.sums import long_sum
from ordertally.operators.counters import counter_deltas
from ordertally.schema import ORDER_COLUMNS, SPEED_COUNTERS
from ordertally.streaming.sinks import latest_per_key, merge_batches, read_batches, write_batch


@dataclass(frozen=True)
class Trigger:
    """How often a streaming query runs: every ``interval`` or once over what is available."""

    interval: str | None = None
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


AVAILABLE_NOW = Trigger(available_now=True)


def valid_orders(records: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Usable orders of a topic stream; rejected messages are skipped and the stream goes on."""
    return decode_messages(records, keep=keep).where(F.col("reason").isNull()).select(*keep, *ORDER_COLUMNS)


def running_totals_query(
    totals: DataFrame,
    keys: list[str],
    table_path: str,
    checkpoint: str,
    trigger: Trigger,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing absolute totals per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def speed_counters(records: DataFrame) -> DataFrame:
    """Running totals of all three counter families: (metric, day, key, value)."""
    deltas = counter_deltas(valid_orders(records), keep=())
    return deltas.groupBy("metric", "day", "key").agg(long_sum("delta").alias("value"))


def start_speed_counters(records, table_path, checkpoint, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """The non-expiring speed layer, writing counter rows (no expiry) with the micro-batch id."""
    totals = speed_counters(records).select(
        "metric", "day", "key", "value", F.lit(None).cast("timestamp").alias("expires_at")
    )
    return running_totals_query(totals, ["metric", "day", "key"], table_path, checkpoint, trigger)


def read_counter_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The counter table written by the speed layer, in the stored counter schema."""
    return read_batches(spark, table_path, SPEED_COUNTERS).select(*SPEED_COUNTERS.fieldNames())


def compact_counter_table(spark: SparkSession, table_path: str) -> None:
    """Drop counter rows that a later micro-batch has superseded, also while the stream runs."""
    merge_batches(
        spark, table_path, SPEED_COUNTERS, lambda rows: latest_per_key(rows, ["metric", "day", "key"], ["value", "expires_at"])
    )


def current_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest total of every counter in the table."""
    return latest_per_key(read_counter_table(spark, table_path), ["metric", "day", "key"], ["value"])


RUNNING = {
    # name: (key column of the order, column summed; None counts orders)
    "revenue": ("category", "amount"),
    "item_quantity": ("item_id", "quantity"),
    "hourly_orders": ("hour", None),
}


def running_aggregate(records: DataFrame, kind: str) -> DataFrame:
    """Running value per (day, key) of one metric: revenue, item quantity or hourly orders."""
    key, summed = RUNNING[kind]
    value = F.count(F.lit(1)) if summed is None else long_sum(summed)
    return valid_orders(records).groupBy("day", key).agg(value.cast("long").alias("value"))


def start_running(records, kind: str, table_path, checkpoint, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    key = RUNNING[kind][0]
    return running_totals_query(running_aggregate(records, kind), ["day", key], table_path, checkpoint, trigger)


def read_running(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    from pyspark.sql import types as T

    key = RUNNING[kind][0]
    key_type = T.IntegerType() if key == "hour" else T.StringType()
    schema = T.StructType(
        [T.StructField("day", T.DateType()), T.StructField(key, key_type), T.StructField("value", T.LongType())]
    )
    return latest_per_key(read_batches(spark, table_path, schema), ["day", key], ["value"])
