"""Logged metric requests: validation and answering them all in one batch.

Answers are computed once per metric for all requested days, then joined to
the requests by day. The result side holds at most one day's metric rows
per requested day; Spark's adaptive planner broadcasts it when its measured
size is small and falls back to a shuffle join otherwise.

Requests can also be answered each as of its own arrival, from the stored view
versions and the increments of the live counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.clock import whole_seconds
from ordertally.operators.counters import live_at
from ordertally.operators.leaders import leading_items_at
from ordertally.operators.serving import (
    orders_per_hour_all_days,
    ranked_items_every_day,
    revenue_by_category_all_days,
)
from ordertally.operators.versions import versions_at
from ordertally.schema import (
    COUNTER_ORDERS,
    COUNTER_QUANTITY,
    COUNTER_REVENUE,
    COUNTER_TTL_SECONDS,
    DEFAULT_ITEM_LIMIT,
    HOURS,
    KNOWN_CATEGORIES,
    METRIC_ORDERS_PER_HOUR,
    METRIC_REVENUE,
    METRIC_TOP_ITEMS,
    REVENUE,
    SERVED_METRICS,
)

#: The counter family that each metric adds to its batch view.
COUNTERS = {METRIC_REVENUE: COUNTER_REVENUE, METRIC_TOP_ITEMS: COUNTER_QUANTITY, METRIC_ORDERS_PER_HOUR: COUNTER_ORDERS}


def validate_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``ok`` or the first failing check (metric, day, limit) per request, with parsed parameters and the columns ``keep``."""
    day_text = F.col("day")
    day_value = F.when(
        day_text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day_text, "yyyy-MM-dd")
    )
    status = (
        F.when(~F.col("metric").isin(list(SERVED_METRICS)), "metric")
        .when(day_value.isNull(), "day")
        .when((F.col("metric") == METRIC_TOP_ITEMS) & (F.col("item_limit") < 0), "limit")
        .otherwise("ok")
    )
    checked = requests.select("request_id", "metric", day_value.alias("_day"), "item_limit", status.alias("status"), *keep)
    ok = F.col("status") == "ok"
    return checked.select(
        "request_id",
        "status",
        F.when(ok, F.col("_day")).alias("day_value"),
        F.when(ok & (F.col("metric") == METRIC_TOP_ITEMS), F.coalesce("item_limit", F.lit(DEFAULT_ITEM_LIMIT)))
        .cast("int")
        .alias("item_limit_value"),
        "metric",
        *keep,
    )


def answer_requests(
    requests: DataFrame,
    revenue_view: DataFrame,
    item_view: DataFrame,
    hour_view: DataFrame,
    counters: DataFrame,
    known=KNOWN_CATEGORIES,
) -> DataFrame:
    """One row per answer row of every valid request; one status row for the others."""
    checked = validate_requests(requests)
    ok = checked.where(F.col("status") == "ok").select(
        "request_id", "metric", F.col("day_value").alias("day"), "item_limit_value"
    )
    days = ok.select("day").distinct()

    revenue = revenue_by_category_all_days(revenue_view, counters, known, also_days=days).join(days, "day", "left_semi")
    revenue_rows = revenue.select(
        "day",
        F.lit(METRIC_REVENUE).alias("metric"),
        F.row_number().over(Window.partitionBy("day").orderBy("category")).cast("int").alias("position"),
        F.col("category").alias("label"),
        F.col("revenue").cast("double").alias("value"),
    )
    hours = orders_per_hour_all_days(hour_view, counters, also_days=days).join(days, "day", "left_semi")
    hour_rows = hours.select(
        "day",
        F.lit(METRIC_ORDERS_PER_HOUR).alias("metric"),
        (F.col("hour") + 1).cast("int").alias("position"),
        F.col("label"),
        F.col("orders").cast("double").alias("value"),
    )
    fixed = revenue_rows.unionByName(hour_rows)
    fixed_answers = ok.where(F.col("metric") != METRIC_TOP_ITEMS).join(fixed, ["day", "metric"]).select(
        "request_id", "position", "label", "value"
    )

    item_requests = ok.where(F.col("metric") == METRIC_TOP_ITEMS)
    # No request of a day reaches below the largest limit asked for that day.
    deepest = item_requests.groupBy("day").agg(F.max("item_limit_value").alias("_deepest"))
    items = ranked_items_every_day(item_view, counters).join(deepest, "day").where(F.col("rank") <= F.col("_deepest"))
    item_answers = item_requests.join(
        items.select("day", F.col("rank").alias("position"), F.col("item_id").alias("label"), F.col("quantity").cast("double").alias("value")),
        "day",
    ).where(F.col("position") <= F.col("item_limit_value")).select("request_id", "position", "label", "value")

    answered = fixed_answers.unionByName(item_answers).select(
        "request_id", F.lit("ok").alias("status"), "position", "label", "value"
    )
    # Result sizes per (day, metric) are tiny, so empty answers are found by
    # joining requests to those counts rather than to the answers themselves.
    sizes = (
        fixed.groupBy("day", "metric")
        .agg(F.count(F.lit(1)).alias("n"))
        .unionByName(
            items.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select(
                "day", F.lit(METRIC_TOP_ITEMS).alias("metric"), "n"
            )
        )
    )
    sized = ok.join(sizes, ["day", "metric"], "left").select(
        "request_id",
        F.when(
            F.col("metric") == METRIC_TOP_ITEMS,
            F.least(F.coalesce("n", F.lit(0)), F.col("item_limit_value").cast("long")),
        )
        .otherwise(F.coalesce("n", F.lit(0)))
        .alias("n"),
    )
    empty = sized.where(F.col("n") == 0).select(
        "request_id",
        F.lit("empty").alias("status"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("value"),
    )
    rejected = checked.where(F.col("status") != "ok").select(
        "request_id",
        "status",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("value"),
    )
    return answered.unionByName(empty).unionByName(rejected)


def answer_requests_at(
    requests: DataFrame,
    revenue_view: DataFrame,
    item_view: DataFrame,
    hour_view: DataFrame,
    arrivals: DataFrame,
    known=KNOWN_CATEGORIES,
    ttl_seconds: int = COUNTER_TTL_SECONDS,
    metrics: tuple[str, ...] = SERVED_METRICS,
) -> DataFrame:
    """Answers as :func:`answer_requests` gives them, each as of its ``requested_at``.

    A request sees the view versions published and the messages that had arrived
    by its second, and live counters that had not ended. ``arrivals`` are the
    increments of the expiring counters. Versions published and messages that
    arrive later change no answer. No request is for a metric outside ``metrics``,
    so the views of others aren't read. Of the items, only those that can be in an
    answer are listed for its moment, however many the catalogue has.
    """
    checked = validate_requests(requests, keep=("requested_at",))
    ok = checked.where("status = 'ok'").select(
        "request_id", "metric", F.col("day_value").alias("day"), whole_seconds(F.col("requested_at")).alias("at_s"), "item_limit_value"
    )
    asked = ok.select("metric", "day", "at_s").distinct()
    moment = ("day", "at_s")
    metric, key = F.col("metric"), F.col("key")

    def named(pairs: dict[str, str]):
        return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])[metric]

    def batch_rows(view: DataFrame, spec, name: str, label) -> DataFrame:
        current = versions_at(view, spec, asked.where(metric == name).select(*moment))
        return current.select(F.lit(name).alias("metric"), *moment, label.alias("label"), F.col(spec.measures[0]).cast("double").alias("value"))

    # These have few keys, so that all of them can be listed for every moment.
    live = live_at(arrivals, asked.where(metric != METRIC_TOP_ITEMS).select(named(COUNTERS).alias("metric"), *moment), ttl_seconds)
    live_label = (
        F.when((metric == COUNTER_REVENUE) & key.isin(list(known)), key)
        .when((metric == COUNTER_ORDERS) & key.rlike("^([01][0-9]|2[0-3])$"), F.concat(key, F.lit(":00")))
    )
    always = (
        F.when(metric == METRIC_REVENUE, F.array(*[F.lit(c) for c in known]))
        .when(metric == METRIC_ORDERS_PER_HOUR, F.array(*[F.lit(f"{h:02d}:00") for h in range(24)]))
    )
    layers = live.select(
        named({v: k for k, v in COUNTERS.items()}).alias("metric"), *moment, live_label.alias("label"), "value"
    ).unionByName(asked.select("metric", *moment, F.explode(always).alias("label"), F.lit(0.0).alias("value")))
    for name, view, spec, label in (
        (METRIC_REVENUE, revenue_view, REVENUE, F.col("category")),
        (METRIC_ORDERS_PER_HOUR, hour_view, HOURS, F.when(F.col("hour").between(0, 23), F.format_string("%02d:00", "hour"))),
    ):
        if name in metrics:
            layers = layers.unionByName(batch_rows(view, spec, name, label))
    if METRIC_TOP_ITEMS in metrics:
        deepest = ok.where(metric == METRIC_TOP_ITEMS).groupBy(*moment).agg(F.max("item_limit_value").alias("deepest"))
        leaders = leading_items_at(item_view, arrivals, deepest, ttl_seconds)
        layers = layers.unionByName(leaders.withColumn("metric", F.lit(METRIC_TOP_ITEMS)))
    answers = layers.where("label is not null").groupBy("metric", *moment, "label").agg(F.sum("value").alias("value"))
    by_value = F.when(F.col("metric") == METRIC_TOP_ITEMS, -F.col("value")).otherwise(0.0)
    order = Window.partitionBy("metric", *moment).orderBy(by_value, "label")
    ranked = answers.withColumn("position", F.row_number().over(order).cast("int"))
    within = F.col("r.position") <= F.coalesce("q.item_limit_value", "r.position")
    same = [F.col(f"q.{c}") == F.col(f"r.{c}") for c in ("metric", *moment)]
    answered = ok.alias("q").join(ranked.alias("r"), [*same, within], "left")
    status = F.when(F.col("position").isNull(), "empty").otherwise("ok").alias("status")
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in (("position", "int"), ("label", "string"), ("value", "double"))]
    rejected = checked.where("status != 'ok'").select("request_id", "status", *missing)
    return answered.select("request_id", status, "position", "label", "value").unionByName(rejected)
