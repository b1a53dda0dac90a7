"""Jobs that read the stored views and the counter table: metrics, counters, requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.clock import utc_timestamp
from ordertally.operators import counters as ctr
from ordertally.operators import requests as req
from ordertally.operators import serving as srv
from ordertally.operators.versions import latest_version
from ordertally.schema import (
    COUNTER_ORDERS,
    COUNTER_QUANTITY,
    COUNTER_REVENUE,
    COUNTER_TTL_SECONDS,
    HOURS,
    ITEMS,
    KNOWN_CATEGORIES,
    METRIC_ORDERS_PER_HOUR,
    METRIC_REVENUE,
    METRIC_TOP_ITEMS,
    REVENUE,
    SPEED_COUNTERS,
)
from ordertally.session import new_work_dir
from ordertally.sources.store import TableStore
from ordertally.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 20)


# Reference SQL (DuckDB) over the stored tables, used by the tests.
CURRENT_SPEED_COUNTERS_SQL = """
SELECT metric, day, key, value, expires_at, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, day, key ORDER BY batch_id DESC) AS rn
  FROM speed_counters) WHERE rn = 1
"""

SPEED_FOR_DAY_SQL = f"""
SELECT key, value FROM ({CURRENT_SPEED_COUNTERS_SQL})
WHERE metric = 'quantity' AND day = DATE '2024-03-20'
"""


def _latest(table: str, dim: str) -> str:
    return f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, {dim} ORDER BY updated_at DESC, run_id DESC) AS rn
FROM {table}) WHERE rn = 1 AND day = DATE '2024-03-20'"""


SERVE_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(revenue) AS DOUBLE) AS revenue FROM (
  SELECT category, revenue FROM ({_latest("revenue_view", "category")})
  UNION ALL SELECT key, CAST(value AS DOUBLE) FROM ({CURRENT_SPEED_COUNTERS_SQL})
    WHERE metric = 'revenue' AND day = DATE '2024-03-20' AND key IN ('meal', 'snack', 'drink')
  UNION ALL SELECT * FROM (VALUES ('meal', 0.0), ('snack', 0.0), ('drink', 0.0)) AS k(category, revenue)
) GROUP BY category ORDER BY category
"""

MERGED_ITEM_QUANTITY_SQL = f"""
SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM (
  SELECT item_id, quantity FROM ({_latest("item_view", "item_id")})
  UNION ALL SELECT key, value FROM ({CURRENT_SPEED_COUNTERS_SQL})
    WHERE metric = 'quantity' AND day = DATE '2024-03-20'
) GROUP BY item_id
"""

SERVE_TOP_ITEMS_SQL = f"""
SELECT item_id, quantity, CAST(row_number() OVER (ORDER BY quantity DESC, item_id) AS INTEGER) AS rank
FROM ({MERGED_ITEM_QUANTITY_SQL}) QUALIFY rank <= 5 ORDER BY rank
"""

SERVE_ORDERS_PER_HOUR_SQL = f"""
SELECT hour, lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS label, CAST(sum(orders) AS BIGINT) AS orders FROM (
  SELECT hour, orders FROM ({_latest("hour_view", "hour")}) WHERE hour BETWEEN 0 AND 23
  UNION ALL SELECT CAST(key AS INTEGER), value FROM ({CURRENT_SPEED_COUNTERS_SQL})
    WHERE metric = 'orders' AND day = DATE '2024-03-20' AND regexp_full_match(key, '([01][0-9]|2[0-3])')
  UNION ALL SELECT CAST(range AS INTEGER), 0 FROM range(24)
) GROUP BY hour ORDER BY hour
"""

VALIDATE_METRIC_REQUESTS_SQL = """
SELECT request_id, status,
  CASE WHEN status = 'ok' THEN d END AS day_value,
  CASE WHEN status = 'ok' AND metric = 'top-items' THEN CAST(coalesce(item_limit, 5) AS INTEGER) END
    AS item_limit_value
FROM (
  SELECT *, CASE WHEN metric NOT IN ('revenue-by-category', 'top-items', 'orders-per-hour') THEN 'metric'
                 WHEN d IS NULL THEN 'day'
                 WHEN metric = 'top-items' AND item_limit < 0 THEN 'limit'
                 ELSE 'ok' END AS status
  FROM (SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS d
        FROM metric_requests))
"""

COUNTER_RESETS_SQL = """
SELECT metric, day, key, count(*) AS lives, count(*) - 1 AS resets,
       CAST(sum(end_value) - arg_max(end_value, end_batch) AS BIGINT) AS last_value_before_reset_sum
FROM (SELECT metric, day, key, expires_at, arg_max(value, batch_id) AS end_value, max(batch_id) AS end_batch
      FROM (SELECT DISTINCT * FROM speed_counters) GROUP BY ALL)
GROUP BY metric, day, key HAVING count(*) >= 2
"""

REPLAYED_COUNTER_BATCHES_SQL = """
SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM speed_counters GROUP BY ALL)
GROUP BY batch_id HAVING max(n) > 1
"""


def _as_of(as_of):
    if as_of is None or isinstance(as_of, dt.datetime):
        return as_of
    return utc_timestamp(as_of)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def serve_revenue_by_category(
    spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY, known=KNOWN_CATEGORIES, as_of=None
) -> DataFrame:
    view, counters = _tables(spark, root, "revenue_view", "speed_counters")
    return srv.serve_revenue_by_category(view, counters, day, known, _as_of(as_of))


def merged_item_quantity(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY, as_of=None) -> DataFrame:
    view, counters = _tables(spark, root, "item_view", "speed_counters")
    return srv.merged_item_quantity(view, counters, day, _as_of(as_of))


def serve_top_items(
    spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY, limit: int = 5, as_of=None
) -> DataFrame:
    view, counters = _tables(spark, root, "item_view", "speed_counters")
    return srv.serve_top_items(view, counters, day, limit, _as_of(as_of))


def serve_orders_per_hour(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY, as_of=None) -> DataFrame:
    view, counters = _tables(spark, root, "hour_view", "speed_counters")
    return srv.serve_orders_per_hour(view, counters, day, _as_of(as_of))


def revenue_by_category_all_days(spark: SparkSession, root: str, known=KNOWN_CATEGORIES, as_of=None) -> DataFrame:
    view, counters = _tables(spark, root, "revenue_view", "speed_counters")
    return srv.revenue_by_category_all_days(view, counters, known, _as_of(as_of))


def orders_per_hour_all_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    view, counters = _tables(spark, root, "hour_view", "speed_counters")
    return srv.orders_per_hour_all_days(view, counters, _as_of(as_of))


def top_items_every_day(spark: SparkSession, root: str, limit: int = 5, as_of=None) -> DataFrame:
    view, counters = _tables(spark, root, "item_view", "speed_counters")
    return srv.top_items_every_day(view, counters, limit, _as_of(as_of))


def dashboard_day_snapshot(
    spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY, limit: int = 5, as_of=None
) -> DataFrame:
    rv, iv, hv, counters = _tables(spark, root, "revenue_view", "item_view", "hour_view", "speed_counters")
    return srv.dashboard_day_snapshot(rv, iv, hv, counters, day, limit, _as_of(as_of))


def validate_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    return req.validate_requests(read_table(spark, root, "metric_requests")).select(
        "request_id", "status", "day_value", "item_limit_value"
    )


def answer_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    r, rv, iv, hv, counters = _tables(
        spark, root, "metric_requests", "revenue_view", "item_view", "hour_view", "speed_counters"
    )
    return req.answer_requests(r, rv, iv, hv, counters)


# --- the counter table -------------------------------------------------------


def current_speed_counters(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ctr.current_counters(read_table(spark, root, "speed_counters"), _as_of(as_of))


def speed_for_day(
    spark: SparkSession,
    root: str,
    metric: str = COUNTER_QUANTITY,
    day: dt.date = DEFAULT_DAY,
    keys: list[str] | None = None,
    as_of=None,
) -> DataFrame:
    return ctr.speed_for_day(read_table(spark, root, "speed_counters"), metric, day, keys, _as_of(as_of))


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    return ctr.counter_resets(read_table(spark, root, "speed_counters"))


def replayed_counter_batches(spark: SparkSession, root: str) -> DataFrame:
    return ctr.replayed_batches(read_table(spark, root, "speed_counters"))


def compact_counters(store: TableStore, as_of) -> DataFrame:
    """Rewrite the counter table to its live rows at ``as_of`` as a new generation."""

    def live(rows: DataFrame) -> DataFrame:
        kept = ctr.current_counters(rows, as_of).select(*SPEED_COUNTERS.fieldNames())
        # Filed by metric and day, so that one day's read skips the files and row groups of others.
        return kept.repartitionByRange("metric", "day").sortWithinPartitions("metric", "day", "key")

    store.rewrite("speed_counters", SPEED_COUNTERS, live)
    return store.read("speed_counters", SPEED_COUNTERS)


def compact_speed_counters(spark: SparkSession, root: str, as_of="2024-03-29T00:00:00Z") -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "counters"))
    store.append("speed_counters", read_table(spark, root, "speed_counters", missing_ok=True))
    return compact_counters(store, _as_of(as_of))


def double_count_exposure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per day and served metric: how much of the served total both layers may count.

    The overlap of a category, item or hour is the smaller of its batch and live
    values, since neither layer holds more than it received. A counter whose life
    began after the batch row was computed overlaps with nothing. Live revenue is
    served for known categories only.
    """
    counters = read_table(spark, root, "speed_counters")
    live = ctr.current_counters(counters, _as_of(as_of)).select(
        "day",
        "metric",
        F.col("key").alias("dim"),
        F.col("value").cast("double").alias("s"),
        (F.unix_seconds("expires_at") - COUNTER_TTL_SECONDS).alias("began"),
    )
    live = live.where((F.col("metric") != COUNTER_REVENUE) | F.col("dim").isin(*KNOWN_CATEGORIES))
    out = []
    for metric, counter, spec in (
        (METRIC_REVENUE, COUNTER_REVENUE, REVENUE),
        (METRIC_TOP_ITEMS, COUNTER_QUANTITY, ITEMS),
        (METRIC_ORDERS_PER_HOUR, COUNTER_ORDERS, HOURS),
    ):
        dim = F.format_string("%02d", spec.dim) if spec is HOURS else F.col(spec.dim)
        batch = latest_version(read_table(spark, root, spec.table), spec.keys).select(
            "day", dim.alias("dim"), F.col(spec.measures[0]).cast("double").alias("b"), F.unix_seconds("updated_at").alias("computed")
        )
        both = batch.join(live.where(F.col("metric") == counter).drop("metric"), ["day", "dim"], "full_outer")
        if spec is HOURS:
            both = both.where(F.col("dim").rlike("^([01][0-9]|2[0-3])$"))
        may_overlap = F.col("b").isNotNull() & F.col("s").isNotNull() & F.coalesce(F.col("began") < F.col("computed"), F.lit(True))
        out.append(
            both.groupBy("day")
            .agg(
                F.coalesce(F.sum("b"), F.lit(0.0)).alias("batch_total"),
                F.coalesce(F.sum("s"), F.lit(0.0)).alias("speed_total"),
                F.coalesce(F.sum(F.when(may_overlap, F.least("b", "s"))), F.lit(0.0)).alias("overlap_bound"),
            )
            .select(F.lit(metric).alias("metric"), "*")
        )
    served = F.col("batch_total") + F.col("speed_total")
    return out[0].unionByName(out[1]).unionByName(out[2]).withColumn(
        "exposed_share", F.when(served > 0, F.col("overlap_bound") / served)
    )
