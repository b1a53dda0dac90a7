"""Streaming jobs run over a data folder until the topic or archive is drained.

Each function starts its Structured Streaming query with an ``availableNow``
trigger over the stored topic (or archive), writes into a fresh folder under
the session's shared working folder, waits for the query to finish and
returns what it wrote, read back. The same ``start_*`` functions run
continuously in production with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.plans.topic import topic_source
from ordertally.schema import COUNTER_TTL_SECONDS, DECODED_ORDER, ORDER_COLUMNS
from ordertally.session import new_work_dir
from ordertally.sources.tables import table_path
from ordertally.sources.topic import read_topic_stream
from ordertally.streaming import archiver, expiring, speed, validation
from ordertally.streaming.sinks import latest_per_key, read_batches
from ordertally.streaming.speed import AVAILABLE_NOW


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _topic_stream(spark: SparkSession, root: str, work: str, **options) -> DataFrame:
    return read_topic_stream(spark, topic_source(root), checkpoint=f"{work}/checkpoint", **options)


def archive_order_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    """Archive the whole topic as gzip JSON lines; return the archive read back as (dt, hour, line)."""
    work = new_work_dir(spark, "archive")
    _run(archiver.start_archiver(_topic_stream(spark, root, work, **options), f"{work}/orders", f"{work}/checkpoint", AVAILABLE_NOW))
    return archiver.read_committed(spark, f"{work}/orders").select("dt", "hour", "line")


def _counters(spark: SparkSession, root: str, **options) -> tuple[str, DataFrame]:
    work = new_work_dir(spark, "speed")
    table = f"{work}/speed_counters"
    _run(speed.start_speed_counters(_topic_stream(spark, root, work, **options), table, f"{work}/checkpoint"))
    return table, speed.current_totals(spark, table)


def speed_layer_counters(spark: SparkSession, root: str, **options) -> DataFrame:
    """Running totals of every (metric, day, key) after the whole topic is read."""
    return _counters(spark, root, **options)[1].select("metric", "day", "key", "value")


def write_speed_counters(spark: SparkSession, root: str, **options) -> DataFrame:
    """The counter table written per micro-batch, read back as current values."""
    table, _ = _counters(spark, root, **options)
    rows = speed.read_counter_table(spark, table)
    return latest_per_key(rows, ["metric", "day", "key"], ["value"])


def _running(spark: SparkSession, root: str, kind: str, value_key: str, **options) -> DataFrame:
    work = new_work_dir(spark, f"running-{kind}")
    table = f"{work}/totals"
    _run(speed.start_running(_topic_stream(spark, root, work, **options), kind, table, f"{work}/checkpoint"))
    return speed.read_running(spark, table, kind).select("day", value_key, "value")


def running_revenue(spark: SparkSession, root: str, **options) -> DataFrame:
    return _running(spark, root, "revenue", "category", **options)


def running_item_quantity(spark: SparkSession, root: str, **options) -> DataFrame:
    return _running(spark, root, "item_quantity", "item_id", **options)


def running_hourly_orders(spark: SparkSession, root: str, **options) -> DataFrame:
    return _running(spark, root, "hourly_orders", "hour", **options)


def order_stream_validation(spark: SparkSession, root: str, **options) -> DataFrame:
    """Validate the topic as a stream; return the orders table (the quarantine table sits beside it)."""
    work = new_work_dir(spark, "validation")
    _run(
        validation.start_validation(
            _topic_stream(spark, root, work, **options), f"{work}/orders", f"{work}/quarantine", f"{work}/checkpoint"
        )
    )
    decoded_schema = T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *DECODED_ORDER.fields]
    )
    return read_batches(spark, f"{work}/orders", decoded_schema).select("partition", "offset", *ORDER_COLUMNS)


def speed_layer_expiring_counters(
    spark: SparkSession, root: str, ttl_seconds: int = COUNTER_TTL_SECONDS, **options
) -> DataFrame:
    """Expiring counters after the whole topic: each counter's last life, ended or not."""
    work = new_work_dir(spark, "expiring")
    table = f"{work}/speed_arrivals"
    _run(expiring.start_expiring_counters(_topic_stream(spark, root, work, **options), table, f"{work}/checkpoint"))
    return expiring.read_expiring_counters(spark, table, ttl_seconds)


def incremental_revenue_from_archive(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily revenue view kept current from archive files as they land."""
    work = new_work_dir(spark, "incremental-revenue")
    table = f"{work}/revenue"
    lines = archiver.archive_table_stream(spark, table_path(root, "archive_lines"), max_files_per_trigger)
    _run(archiver.start_incremental_revenue(lines, table, f"{work}/checkpoint"))
    schema = spark.createDataFrame([], "day date, category string, revenue_sum long, orders long").schema
    current = latest_per_key(read_batches(spark, table, schema), ["day", "category"], ["revenue_sum", "orders"])
    return current.select("day", "category", F.col("revenue_sum").cast("double").alias("revenue"), "orders")
