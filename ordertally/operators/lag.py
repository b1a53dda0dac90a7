"""Arrival lag of orders: how long after their event time they reach the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.clock import event_instant

# Rank accuracy of the approximate percentiles: a relative rank error of at most 1/accuracy.
LAG_PERCENTILE_ACCURACY = 10_000


def arrival_lag_quantiles(orders: DataFrame, accuracy: int = LAG_PERCENTILE_ACCURACY) -> DataFrame:
    """Per event day: messages, approximate p50/p90/p99 and exact maximum of the lag in seconds.

    Only orders whose event time is a full ISO-8601 timestamp with ``Z`` or a
    numeric offset take part. The lag is broker time minus event instant and
    is negative when the event claims a later time. Percentiles use Spark's
    mergeable quantile sketch, so no day's lags are gathered in one place.
    """
    instant = event_instant(F.col("event_time"))
    lags = orders.select(
        "day",
        ((F.unix_micros("timestamp") - F.unix_micros(instant)) / F.lit(1_000_000.0)).alias("lag"),
    ).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("day")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("lag").alias("max_s"))
        .select(
            "day",
            "messages",
            F.col("_q")[0].alias("p50_s"),
            F.col("_q")[1].alias("p90_s"),
            F.col("_q")[2].alias("p99_s"),
            "max_s",
        )
    )
