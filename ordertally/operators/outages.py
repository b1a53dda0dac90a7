"""Outages of the order topic: silences in which orders were to be expected.

Nights are quiet anyway, so the length of a silence says little. What counts is how
many orders usually come in that time of day. If orders come independently of each
other, a silence in which x are expected happens by chance once in e^x times.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.session import materialize

_DAY = 86_400


def usual_flow(lines: DataFrame) -> list[float]:
    """Orders to expect in each of the 24 hours of a UTC day, from archive lines (dt, hour) of ordinary days."""
    # One row for every day and hour, then one for every hour.
    counts = lines.groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("orders"))
    counts = materialize(counts, "hourly-flow")
    days = counts.select("dt").distinct().count()
    by_hour = {int(r.hour): r.orders / days for r in counts.groupBy("hour").agg(F.sum("orders").alias("orders")).collect()}
    return [by_hour.get(h, 0.0) for h in range(24)]


def expected_until(moment: Column, flow: list[float]) -> Column:
    """Orders to expect from a fixed start until ``moment``, a timestamp; the difference of two counts for the time between."""
    seconds = F.unix_micros(moment) / 1e6
    day = F.floor(seconds / _DAY)
    hour = F.floor((seconds - day * _DAY) / 3600).cast("int")
    before = F.array(*[F.lit(float(x)) for x in accumulate(flow[:-1], initial=0.0)])
    within = F.array(*[F.lit(float(x)) for x in flow])
    return day * sum(flow) + before[hour] + within[hour] * (seconds - day * _DAY - hour * 3600) / 3600


def find_outages(arrivals: DataFrame, flow: list[float], false_alarms: float = 0.01) -> DataFrame:
    """Outages among ``arrivals`` (timestamp): started_at, ended_at, and missing_orders as an estimate.

    An outage reaches from the last order before it to the first one after it. One that
    still lasts has no end yet and is not reported; add the present moment as an arrival
    to find it. ``false_alarms`` is how many outages chance may feign in the whole
    period. Silences within one minute are none. No arrivals or no usual flow give no rows.
    """
    minutes = arrivals.where("timestamp is not null").groupBy(F.floor(F.unix_seconds("timestamp") / 60).alias("minute"))
    minutes = minutes.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("orders"))
    minutes = materialize(minutes.withColumn("day", F.floor(F.col("minute") / 1440)), "arrivals-by-minute")
    orders = minutes.agg(F.sum("orders").alias("orders")).first().orders or 1
    days = minutes.groupBy("day").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def silences(rows: DataFrame, window) -> DataFrame:
        return rows.select(F.lag("last").over(window.orderBy("first")).alias("started_at"), F.col("first").alias("ended_at"))

    # Within each day, and between days, of which there is one row each.
    found = silences(minutes, Window.partitionBy("day")).unionByName(silences(days, Window.partitionBy(F.lit(0))))
    expected = expected_until(F.col("ended_at"), flow) - expected_until(F.col("started_at"), flow)
    return (
        found.where("started_at is not null")
        .withColumn("expected", expected)
        .where(F.col("expected") > math.log(orders / false_alarms))
        # Even without an outage, one order's waiting time passes before its start and one after its end.
        .select("started_at", "ended_at", F.greatest(F.col("expected") - 2, F.lit(0.0)).alias("missing_orders"))
    )
