"""Jobs over the order topic read in batch: decoding, quarantine, folders, lags, replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.clock import utc_date_text, utc_hour_text, utc_timestamp, whole_seconds
from ordertally.functions.decode import decode_messages, decoded_orders_sql
from ordertally.operators.archive_reports import topic_archive_reconciliation
from ordertally.operators.counters import counter_deltas as fan_out
from ordertally.operators.counters import expiring_lives
from ordertally.operators.lag import arrival_lag_quantiles as lag_quantiles
from ordertally.schema import COUNTER_TTL_SECONDS, ORDER_COLUMNS
from ordertally.session import materialize
from ordertally.sources.tables import read_table, table_path
from ordertally.sources.topic import EARLIEST, TopicSource, read_topic


# Reference SQL (DuckDB) over the stored tables, used by the tests.
DECODED_MESSAGES_SQL = decoded_orders_sql(
    "SELECT \"partition\", \"offset\", \"timestamp\", try(decode(value)) AS text FROM order_messages", "text"
)

DECODE_ORDER_MESSAGES_SQL = f"""
SELECT "partition", "offset", order_id, user_id, item_id, category, quantity, unit_price, event_time,
       day, hour, amount
FROM ({DECODED_MESSAGES_SQL}) WHERE text IS NOT NULL AND reason IS NULL
"""

# The text of messages that are valid UTF-8; of others, Spark's replacement characters have no equal there.
QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT "partition", "offset", text AS value, CASE WHEN text IS NULL THEN 'encoding' ELSE reason END AS reason
FROM ({DECODED_MESSAGES_SQL}) WHERE text IS NULL OR reason IS NOT NULL
"""

COUNTER_DELTAS_SQL = f"""
SELECT "partition", "offset", 'revenue' AS metric, day, category AS key, amount AS delta
FROM ({DECODE_ORDER_MESSAGES_SQL})
UNION ALL SELECT "partition", "offset", 'quantity', day, item_id, quantity FROM ({DECODE_ORDER_MESSAGES_SQL})
UNION ALL SELECT "partition", "offset", 'orders', day, lpad(CAST(hour AS VARCHAR), 2, '0'), 1
FROM ({DECODE_ORDER_MESSAGES_SQL})
"""

INGEST_PARTITION_SQL = """
SELECT "partition", "offset", strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt,
       strftime(timezone('UTC', "timestamp"), '%H') AS hour
FROM order_messages
"""


def topic_source(root: str) -> TopicSource:
    """The order topic kept as Parquet records under ``root``."""
    return TopicSource(path=table_path(root, "order_messages"))


def decoded_messages(spark: SparkSession, root: str, keep=("partition", "offset")) -> DataFrame:
    return decode_messages(read_topic(spark, topic_source(root)), keep=keep)


def valid_messages(spark: SparkSession, root: str, keep=("partition", "offset")) -> DataFrame:
    return decoded_messages(spark, root, keep).where(F.col("reason").isNull()).select(*keep, *ORDER_COLUMNS)


def decode_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders of every usable topic message; repeated messages stay separate rows."""
    return valid_messages(spark, root)


def quarantine_bad_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write every unusable topic message, with its text and the first failing check, to a quarantine table."""
    rejected = (
        decoded_messages(spark, root)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("value_text").alias("value"), "reason")
    )
    return materialize(rejected, "quarantine")


def read_order_stream(spark: SparkSession, root: str, start=EARLIEST) -> DataFrame:
    """Raw topic records at or after ``start`` (``earliest``, ``latest`` or partition offsets)."""
    return read_topic(spark, topic_source(root), start).select("partition", "offset", "timestamp", "value")


def counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Three counter increments per usable message, tagged with its partition and offset."""
    return fan_out(valid_messages(spark, root))


def ingest_partition(spark: SparkSession, root: str) -> DataFrame:
    """Archive folder (UTC date and two-digit hour of the broker clock) of every message."""
    return read_topic(spark, topic_source(root)).select(
        "partition",
        "offset",
        utc_date_text(F.col("timestamp")).alias("dt"),
        utc_hour_text(F.col("timestamp")).alias("hour"),
    )


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return lag_quantiles(valid_messages(spark, root, keep=("timestamp",)))


def expiring_counter_replay(
    spark: SparkSession,
    root: str,
    as_of: str = "2024-03-25T12:00:00Z",
    ttl_seconds: int = COUNTER_TTL_SECONDS,
) -> DataFrame:
    """Expiring counters live at ``as_of``, replayed in batch from the topic."""
    cut = utc_timestamp(as_of)
    orders = valid_messages(spark, root, keep=("timestamp",)).where(
        F.col("timestamp") < F.timestamp_seconds(whole_seconds(cut) + 1)
    )
    deltas = fan_out(orders.withColumn("arrival_s", whole_seconds(F.col("timestamp"))), keep=("arrival_s",))
    lives = expiring_lives(deltas, "arrival_s", ttl_seconds)
    return lives.where(F.col("expires_at") > cut).select("metric", "day", "key", "value", "expires_at")


def archive_topic_reconciliation(
    spark: SparkSession,
    root: str,
    start: dt.datetime = dt.datetime(2024, 3, 19, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 3, 24, 23, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Texts copied a different number of times in the topic and the archive over [start, end)."""
    return topic_archive_reconciliation(
        read_topic(spark, topic_source(root)),
        read_table(spark, root, "archive_lines", missing_ok=True),
        start,
        end,
    )
