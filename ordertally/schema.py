"""Schemas and fixed values of the order-analytics data model.

One order is one JSON message with one item. It is archived as a text line,
aggregated into three versioned daily views and counted live into three
counter families. Every schema used to read a stored table is declared here,
so no job relies on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The topic all order messages are published to.
ORDER_TOPIC = "order_events"
TOPIC_PARTITIONS = 3

# Categories whose live counters the revenue metric reads; other categories
# only show their batch value.
KNOWN_CATEGORIES = ("meal", "snack", "drink")

# Metric names the metric service accepts, and the default top-items limit.
METRIC_REVENUE = "revenue-by-category"
METRIC_TOP_ITEMS = "top-items"
METRIC_ORDERS_PER_HOUR = "orders-per-hour"
SERVED_METRICS = (METRIC_REVENUE, METRIC_TOP_ITEMS, METRIC_ORDERS_PER_HOUR)
DEFAULT_ITEM_LIMIT = 5

# Counter families of the speed layer: revenue keyed by category, quantity
# keyed by item id, orders keyed by two-digit hour.
COUNTER_REVENUE = "revenue"
COUNTER_QUANTITY = "quantity"
COUNTER_ORDERS = "orders"

# Life of an expiring counter, in seconds from its first write.
COUNTER_TTL_SECONDS = 7200

# Fields of one order message, in publishing order.
ORDER_FIELDS = (
    "order_id",
    "user_id",
    "item_id",
    "category",
    "quantity",
    "unit_price",
    "event_time",
)

# Decoded order columns shared by the topic and archive readers.
ORDER_COLUMNS = ORDER_FIELDS + ("day", "hour", "amount")

# Reject reasons in the order they are checked.
REJECT_REASONS = (
    "encoding",
    "json",
    "quantity",
    "unit_price",
    "item_id",
    "category",
    "event_time",
)

TOPIC_RECORD = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ARCHIVE_LINE = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# One row for each topic partition in a file that the archiver committed.
ARCHIVE_COMMIT = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("last_offset", T.LongType()),
    ]
)

REVENUE_VIEW = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("orders", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
    ]
)

ITEM_VIEW = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
    ]
)

HOUR_VIEW = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("orders", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
    ]
)

SPEED_COUNTERS = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

METRIC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("item_limit", T.IntegerType()),
    ]
)

# Decoded order columns with their types.
DECODED_ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("amount", T.LongType()),
    ]
)

# Stored tables by name, with the key that identifies one version of a row.
TABLE_SCHEMAS = {
    "order_messages": TOPIC_RECORD,
    "archive_lines": ARCHIVE_LINE,
    "archive_commits": ARCHIVE_COMMIT,
    "revenue_view": REVENUE_VIEW,
    "item_view": ITEM_VIEW,
    "hour_view": HOUR_VIEW,
    "speed_counters": SPEED_COUNTERS,
    "metric_requests": METRIC_REQUESTS,
}


class ViewSpec:
    """A batch view: its table name, key columns and measure columns."""

    def __init__(self, table: str, keys: tuple[str, ...], measures: tuple[str, ...], schema):
        self.table = table
        self.keys = keys
        self.measures = measures
        self.schema = schema

    @property
    def dim(self) -> str:
        """The key column besides ``day``."""
        return self.keys[1]


REVENUE = ViewSpec("revenue_view", ("day", "category"), ("revenue", "orders"), REVENUE_VIEW)
ITEMS = ViewSpec("item_view", ("day", "item_id"), ("quantity",), ITEM_VIEW)
HOURS = ViewSpec("hour_view", ("day", "hour"), ("orders",), HOUR_VIEW)
VIEWS = (REVENUE, ITEMS, HOURS)
