"""The three daily batch views, computed from decoded orders.

All three are grouped sums or counts, planned as partial (map-side) plus
final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.sums import exact_sum, long_sum


def daily_revenue_by_category(orders: DataFrame) -> DataFrame:
    """Revenue (exact integer sum, returned as DOUBLE) and non-null order ids per day and category."""
    return orders.groupBy("day", "category").agg(
        exact_sum("amount").cast("double").alias("revenue"),
        F.count("order_id").alias("orders"),
    )


def daily_item_quantity(orders: DataFrame) -> DataFrame:
    """Units sold per day and item; every item appears, not only the top ones."""
    return orders.groupBy("day", "item_id").agg(long_sum("quantity").alias("quantity"))


def hourly_order_count(orders: DataFrame) -> DataFrame:
    """Orders with a non-null id per day and hour; hours without valid orders have no row."""
    return orders.groupBy("day", "hour").agg(F.count("order_id").alias("orders"))


# grouping_id of the empty grouping set, which counts every row.
ALL_ROWS_SET = 0b1111


def split_batch_views(combined: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split one grouping-sets result over day, category, item_id and hour into the three views."""
    # grouping_id bits are (day, category, item_id, hour), the first one
    # highest; a set bit means the column is not grouped in that set.
    revenue = combined.where(F.col("gid") == 0b011).select(
        "day", "category", F.col("revenue_sum").cast("double").alias("revenue"), "orders"
    )
    items = combined.where(F.col("gid") == 0b101).select("day", "item_id", "quantity")
    hours = combined.where(F.col("gid") == 0b110).select("day", "hour", "orders")
    return revenue, items, hours
