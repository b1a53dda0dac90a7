"""Speed-layer counters: increments, current values, lives and replays.

The live layer keeps one counter per (metric, day, key): revenue by
category, quantity by item and orders by two-digit hour. The counter table
holds one row per counter touched in a micro-batch, with its absolute total
and the micro-batch id, so the newest batch row is the current value and a
replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.sums import long_add, long_sum
from ordertally.schema import COUNTER_ORDERS, COUNTER_QUANTITY, COUNTER_REVENUE, COUNTER_TTL_SECONDS

COUNTER_KEY = ("metric", "day", "key")


def counter_deltas(orders: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Fan each order out to its three increments.

    revenue: key = category, delta = amount; quantity: key = item_id,
    delta = quantity; orders: key = two-digit hour, delta = 1, also for a
    null order id. Keys stay verbatim.
    """
    hour_key = F.lpad(F.col("hour").cast("string"), 2, "0")
    return orders.select(
        *keep,
        "day",
        F.stack(
            F.lit(3),
            F.lit(COUNTER_REVENUE), F.col("category"), F.col("amount").cast("long"),
            F.lit(COUNTER_QUANTITY), F.col("item_id"), F.col("quantity").cast("long"),
            F.lit(COUNTER_ORDERS), hour_key, F.lit(1).cast("long"),
        ).alias("metric", "key", "delta"),
    ).select(*keep, "metric", "day", "key", "delta")


def running_totals(deltas: DataFrame) -> DataFrame:
    """Sum of all deltas per counter; the non-expiring speed layer."""
    return deltas.groupBy(*COUNTER_KEY).agg(long_sum("delta").alias("value"))


def current_counters(counters: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """The row with the greatest batch id per counter.

    With ``as_of``, counters whose chosen row has ``expires_at`` at or before
    it are left out; an older batch row never stands in for an ended one.
    """
    # One max_by per fixed-width column keeps this a hash aggregate.
    latest = counters.groupBy(*COUNTER_KEY).agg(
        F.max_by("value", "batch_id").alias("value"),
        F.max_by("expires_at", "batch_id").alias("expires_at"),
        F.max("batch_id").alias("batch_id"),
    )
    if as_of is not None:
        cut = as_of if isinstance(as_of, Column) else F.lit(as_of)
        latest = latest.where(F.col("expires_at") > cut)
    return latest


def live_values(counters: DataFrame, as_of=None) -> DataFrame:
    """Current value of every counter; those that ended by ``as_of`` give no row."""
    return current_counters(counters, as_of).select(*COUNTER_KEY, "value")


def speed_for_day(
    counters: DataFrame,
    metric: str,
    day: dt.date,
    keys: list[str] | None = None,
    as_of=None,
) -> DataFrame:
    """One day's counters of one metric, for a fixed key list or every key of that day."""
    rows = live_values(
        counters.where((F.col("metric") == metric) & (F.col("day") == F.lit(day))), as_of
    )
    if keys is not None:
        rows = rows.where(F.col("key").isin(list(keys)))
    return rows.select("key", "value")


def counter_resets(counters: DataFrame) -> DataFrame:
    """How often each counter ended and restarted, and the value it lost each time.

    A life is identified by its ``expires_at``. The value a life ended with
    is its row with the greatest batch id; the last life is still running,
    so it is not counted as lost.
    """
    lives = (
        counters.dropDuplicates()
        .groupBy(*COUNTER_KEY, "expires_at")
        .agg(F.max_by("value", "batch_id").alias("end_value"), F.max("batch_id").alias("end_batch"))
    )
    per_counter = lives.groupBy(*COUNTER_KEY).agg(
        F.count(F.lit(1)).alias("lives"),
        F.sum("end_value").alias("_all"),
        F.max_by("end_value", "end_batch").alias("_last"),
    )
    return per_counter.where(F.col("lives") >= 2).select(
        *COUNTER_KEY,
        "lives",
        (F.col("lives") - 1).alias("resets"),
        (F.col("_all") - F.col("_last")).cast("long").alias("last_value_before_reset_sum"),
    )


def replayed_batches(counters: DataFrame) -> DataFrame:
    """Micro-batches with at least one row stored more than once."""
    copies = counters.groupBy(*counters.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy("batch_id")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("n").alias("_most"),
        )
        .where(F.col("_most") > 1)
        .select("batch_id", "rows", "distinct_rows")
    )


def _steps(deltas: DataFrame, arrival_seconds: str) -> DataFrame:
    """Every counter's increments in order of arrival, as an array of one entry per second.

    Increments are first summed per counter and second, so the array of a hot
    counter is bounded by the seconds, however many orders share it. A row with
    ``life_end`` is a life that was folded before: its start, end and value.
    """
    if "life_end" not in deltas.columns:
        deltas = deltas.withColumn("life_end", F.lit(None).cast("long"))
    per_second = deltas.groupBy(*COUNTER_KEY, F.col(arrival_seconds).alias("s"), "life_end").agg(long_sum("delta").alias("d"))
    return per_second.groupBy(*COUNTER_KEY).agg(F.array_sort(F.collect_list(F.struct("s", "d", "life_end"))).alias("steps"))


def _end(step: Column, ttl_seconds: int) -> Column:
    """When a life that begins with ``step`` ends."""
    return F.coalesce(step["life_end"], step["s"] + F.lit(ttl_seconds).cast("long"))


def expiring_lives(
    deltas: DataFrame,
    arrival_seconds: str = "arrival_s",
    ttl_seconds: int = COUNTER_TTL_SECONDS,
) -> DataFrame:
    """Replay expiring counters in batch: the last life of every counter.

    A life starts at the arrival second of a delta when there is no life yet
    or the arrival is at or after the current life's end, and ends ``ttl``
    seconds later; other deltas join the current life without extending it.
    The ordered fold per counter runs as a built-in ``aggregate``, inside the JVM.

    Returns (metric, day, key, value, life_start, expires_at).
    """
    start = F.struct(
        F.lit(None).cast("long").alias("start"),
        F.lit(None).cast("long").alias("end"),
        F.lit(0).cast("long").alias("value"),
    )

    def step(acc: Column, x: Column) -> Column:
        new_life = acc["end"].isNull() | (x["s"] >= acc["end"])
        return F.when(
            new_life,
            F.struct(x["s"].alias("start"), _end(x, ttl_seconds).alias("end"), x["d"].alias("value")),
        ).otherwise(
            F.struct(acc["start"].alias("start"), acc["end"].alias("end"), long_add(acc["value"], x["d"]).alias("value"))
        )

    last = _steps(deltas, arrival_seconds).select(*COUNTER_KEY, F.aggregate("steps", start, step).alias("life"))
    return last.select(
        *COUNTER_KEY,
        F.col("life.value").alias("value"),
        F.col("life.start").alias("life_start"),
        F.timestamp_seconds(F.col("life.end")).alias("expires_at"),
    )


def _with_lives(deltas: DataFrame, asked: DataFrame, ttl_seconds: int) -> DataFrame:
    """The ``steps`` and all ``lives`` (start, end) of every counter of the asked metrics and days."""
    no_lives = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(acc: Column, x: Column) -> Column:
        new_life = (F.size(acc) == 0) | (x["s"] >= F.element_at(acc, -1)["end"])
        life = F.struct(x["s"].alias("start"), _end(x, ttl_seconds).alias("end"))
        return F.when(new_life, F.concat(acc, F.array(life))).otherwise(acc)

    # Increments of metrics and days that nobody asks about go first.
    wanted = deltas.join(asked.select("metric", "day").distinct(), ["metric", "day"], "left_semi")
    return _steps(wanted, "arrival_s").withColumn("lives", F.aggregate("steps", no_lives, step))


def _steps_of_lives(counters: DataFrame) -> DataFrame:
    """Every increment (s, d) with the ``life`` that it belongs to."""
    begun = F.element_at(F.filter("lives", lambda life: life["start"] <= F.col("step.s")), -1)
    steps = counters.select(*COUNTER_KEY, "lives", F.explode("steps").alias("step"))
    return steps.select(*COUNTER_KEY, begun.alias("life"), F.col("step.s").alias("s"), F.col("step.d").alias("d"))


def live_changes(deltas: DataFrame, asked: DataFrame, ttl_seconds: int = COUNTER_TTL_SECONDS) -> DataFrame:
    """Every value that the expiring counters of the asked (metric, day) took: (metric, day, key, s, value, ends).

    A counter has the value from second ``s`` until its next change, but no longer than its life, which ``ends``.
    """
    so_far = Window.partitionBy(*COUNTER_KEY, "life").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    value = F.sum(F.col("d").cast("decimal(19,0)")).over(so_far).cast("double")
    return _steps_of_lives(_with_lives(deltas, asked, ttl_seconds)).select(*COUNTER_KEY, "s", value.alias("value"), F.col("life.end").alias("ends"))


def live_at(deltas: DataFrame, asked: DataFrame, ttl_seconds: int = COUNTER_TTL_SECONDS) -> DataFrame:
    """Values of the expiring counters at many moments: (metric, day, at_s, key, value).

    ``asked`` lists distinct (metric, day, at_s). Each moment is answered with
    the counters of that metric and day whose life has begun and not ended, from
    the increments that had arrived by then.

    Moments meet lives in buckets of one lifetime, then join the increments of
    the lives that they fall in, where a running sum gives the values. So the work
    grows with the increments and the answers, not with their product.
    """
    ttl = F.lit(ttl_seconds).cast("long")
    counters = _with_lives(deltas, asked, ttl_seconds)
    buckets = F.sequence(F.floor(F.col("life.start") / ttl), F.floor((F.col("life.end") - 1) / ttl))
    lives = counters.select(*COUNTER_KEY, F.explode("lives").alias("life")).withColumn("_bucket", F.explode(buckets))
    moments = (
        asked.withColumn("_bucket", F.floor(F.col("at_s") / ttl))
        .join(lives, ["metric", "day", "_bucket"])
        .where((F.col("at_s") >= F.col("life.start")) & (F.col("at_s") < F.col("life.end")))
        .select(*COUNTER_KEY, F.col("life.start").alias("_start"), F.col("at_s").alias("s"), F.lit(0).cast("long").alias("d"), "at_s")
    )
    arrived = _steps_of_lives(counters).select(*COUNTER_KEY, F.col("life.start").alias("_start"), "s", "d", F.lit(None).cast("long").alias("at_s"))
    # Nulls come first, so a moment follows the increments of its own second.
    so_far = Window.partitionBy(*COUNTER_KEY, "_start").orderBy("s", "at_s").rowsBetween(Window.unboundedPreceding, 0)
    return (
        arrived.unionByName(moments)
        .withColumn("value", F.sum(F.col("d").cast("decimal(19,0)")).over(so_far).cast("double"))
        .where("at_s is not null")
        .select("metric", "day", "at_s", "key", "value")
    )
