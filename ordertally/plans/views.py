"""Batch-layer jobs over a data folder: views from the archive, versions, publishing.

Every function takes the session and the folder holding the stored tables
(``archive_lines``, ``revenue_view``, ``item_view``, ``hour_view`` ...) and
returns a DataFrame. Jobs that publish or compact write into a fresh view
store under the session's shared working folder, seeded with the stored
views, and never into the input folder.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_text, decoded_orders_sql
from ordertally.functions.sums import exact_sum, long_sum
from ordertally.operators import aggregates, versions
from ordertally.operators.aggregates import ALL_ROWS_SET
from ordertally.schema import HOURS, ITEMS, REVENUE, VIEWS, ViewSpec
from ordertally.session import materialize, new_work_dir, work_root
from ordertally.sources.archive import scan_archive
from ordertally.sources.store import TableStore
from ordertally.sources.tables import read_table
from ordertally.sources.view_runs import begin_run, finish_run, last_run, unfinished

DEFAULT_DAY = dt.date(2024, 3, 20)

# Reference SQL (DuckDB) over the stored tables, used by the tests.
VALID_ARCHIVE_ORDERS_SQL = (
    "SELECT * FROM ("
    + decoded_orders_sql("SELECT line FROM archive_lines", "line")
    + ") WHERE reason IS NULL"
)

DAILY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT day, category, CAST(sum(amount) AS DOUBLE) AS revenue, count(order_id) AS orders
FROM ({VALID_ARCHIVE_ORDERS_SQL}) GROUP BY day, category
"""

DAILY_ITEM_QUANTITY_SQL = f"""
SELECT day, item_id, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({VALID_ARCHIVE_ORDERS_SQL}) GROUP BY day, item_id
"""

HOURLY_ORDER_COUNT_SQL = f"""
SELECT day, hour, count(order_id) AS orders
FROM ({VALID_ARCHIVE_ORDERS_SQL}) GROUP BY day, hour
"""


def latest_view_sql(table: str, dim: str) -> str:
    """Reference SQL for the current version of every key of a view."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY day, {dim} ORDER BY updated_at DESC, run_id DESC) AS rn
  FROM {table}) WHERE rn = 1
"""


LATEST_REVENUE_VIEW_SQL = latest_view_sql("revenue_view", "category")
LATEST_ITEM_VIEW_SQL = latest_view_sql("item_view", "item_id")
LATEST_HOUR_VIEW_SQL = latest_view_sql("hour_view", "hour")

REVENUE_ROLLUP_FOR_DAY_SQL = f"""
SELECT category, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(orders) AS BIGINT) AS orders
FROM ({LATEST_REVENUE_VIEW_SQL}) WHERE day = DATE '2024-03-20' GROUP BY category
"""

ITEM_ROLLUP_FOR_DAY_SQL = f"""
SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({LATEST_ITEM_VIEW_SQL}) WHERE day = DATE '2024-03-20' GROUP BY item_id
"""

HOUR_ROLLUP_FOR_DAY_SQL = f"""
SELECT hour, CAST(sum(orders) AS BIGINT) AS orders
FROM ({LATEST_HOUR_VIEW_SQL}) WHERE day = DATE '2024-03-20' GROUP BY hour
"""

ROW_COUNT_AUDIT_SQL = """
SELECT 'archive_lines' AS "table", count(*) AS rows FROM archive_lines
UNION ALL SELECT 'order_messages', count(*) FROM order_messages
UNION ALL SELECT 'revenue_view', count(*) FROM revenue_view
UNION ALL SELECT 'item_view', count(*) FROM item_view
UNION ALL SELECT 'hour_view', count(*) FROM hour_view
UNION ALL SELECT 'speed_counters', count(*) FROM speed_counters
"""


def archive_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders of the whole archive table (missing or empty archive: no rows)."""
    return scan_archive(read_table(spark, root, "archive_lines", missing_ok=True))


def daily_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.daily_revenue_by_category(archive_orders(spark, root))


def daily_item_quantity(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.daily_item_quantity(archive_orders(spark, root))


def hourly_order_count(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.hourly_order_count(archive_orders(spark, root))


def _fresh(spec: ViewSpec, orders: DataFrame) -> DataFrame:
    return {
        "revenue_view": aggregates.daily_revenue_by_category,
        "item_view": aggregates.daily_item_quantity,
        "hour_view": aggregates.hourly_order_count,
    }[spec.table](orders)


# --- current versions and rollups --------------------------------------------


def latest_view(spark: SparkSession, root: str, spec: ViewSpec) -> DataFrame:
    return versions.latest_version(read_table(spark, root, spec.table), spec.keys).select(
        *spec.schema.fieldNames()
    )


def latest_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    return latest_view(spark, root, REVENUE)


def latest_item_view(spark: SparkSession, root: str) -> DataFrame:
    return latest_view(spark, root, ITEMS)


def latest_hour_view(spark: SparkSession, root: str) -> DataFrame:
    return latest_view(spark, root, HOURS)


def revenue_rollup_for_day(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return versions.view_rollup(read_table(spark, root, REVENUE.table), REVENUE, day)


def item_rollup_for_day(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return versions.view_rollup(read_table(spark, root, ITEMS.table), ITEMS, day)


def hour_rollup_for_day(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return versions.view_rollup(read_table(spark, root, HOURS.table), HOURS, day)


def stale_view_keys(spark: SparkSession, root: str) -> DataFrame:
    parts = [versions.stale_view_keys(read_table(spark, root, v.table), v) for v in VIEWS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- drift between the stored views and a fresh recompute --------------------


def view_drift(spark: SparkSession, root: str, spec: ViewSpec) -> DataFrame:
    stored = versions.latest_version(read_table(spark, root, spec.table), spec.keys)
    fresh = _fresh(spec, archive_orders(spark, root))
    return versions.view_drift(stored, fresh, spec)


def revenue_view_drift(spark: SparkSession, root: str) -> DataFrame:
    return view_drift(spark, root, REVENUE)


def item_view_drift(spark: SparkSession, root: str) -> DataFrame:
    return view_drift(spark, root, ITEMS)


def hour_view_drift(spark: SparkSession, root: str) -> DataFrame:
    return view_drift(spark, root, HOURS)


# --- publishing and compaction -------------------------------------------------


def seeded_store(spark: SparkSession, root: str, tables=VIEWS, store_dir: str | None = None) -> TableStore:
    """A view store that begins with copies of the stored views; a fresh one unless ``store_dir`` names it."""
    store = TableStore(spark, store_dir or new_work_dir(spark, "views"))
    for spec in tables:
        if store.current_path(spec.table) is not None:
            continue
        stored = read_table(spark, root, spec.table, missing_ok=True)
        store.append(spec.table, stored)
    return store


def next_version(spark: SparkSession, stored: list[DataFrame]) -> tuple[dt.datetime, int]:
    """The (updated_at, run_id) of a new run: now in whole seconds, later than any stored version."""
    union = stored[0].select("updated_at", "run_id")
    for df in stored[1:]:
        union = union.unionByName(df.select("updated_at", "run_id"))
    row = union.agg(F.max("updated_at").alias("u"), F.max("run_id").alias("r")).first()
    now = int(time.time())
    if row["u"] is not None:
        now = max(now, int(row["u"].timestamp()) + 1)
    run_id = (row["r"] or 0) + 1
    return dt.datetime.fromtimestamp(now, tz=dt.timezone.utc), run_id


def stamp(view: DataFrame, spec: ViewSpec, updated_at: dt.datetime, run_id: int) -> DataFrame:
    return view.select(
        *spec.keys,
        *spec.measures,
        F.lit(updated_at).cast("timestamp").alias("updated_at"),
        F.lit(run_id).cast("long").alias("run_id"),
    ).select(*spec.schema.fieldNames())


def publish_view(store: TableStore, spec: ViewSpec, fresh: DataFrame, updated_at, run_id) -> bool:
    """Append ``fresh`` as one new version of ``spec``'s table; skip an empty result."""
    rows = stamp(fresh, spec, updated_at, run_id)
    if rows.isEmpty():
        return False
    store.append(spec.table, rows.sortWithinPartitions(*spec.keys))
    return True


def compact_view(store: TableStore, spec: ViewSpec) -> DataFrame:
    """Rewrite ``spec``'s table to its current rows as a new generation; return it read back."""

    def current(rows: DataFrame) -> DataFrame:
        # Versions of a run that is still publishing replace nothing yet.
        hidden = unfinished(store)
        kept = versions.latest_version(rows.where(~hidden), spec.keys).select(*spec.schema.fieldNames()).unionByName(rows.where(hidden))
        # Views stay small at any scale (days x catalogue), so they are stored as
        # a few files clustered by day; Parquet statistics then skip other days.
        return kept.repartitionByRange("day").sortWithinPartitions(*spec.keys)

    store.rewrite(spec.table, spec.schema, current)
    return store.read(spec.table, spec.schema)


def _publish_one(spark: SparkSession, root: str, spec: ViewSpec) -> DataFrame:
    store = seeded_store(spark, root, [spec])
    stored = store.read(spec.table, spec.schema)
    updated_at, run_id = next_version(spark, [stored])
    fresh = materialize(_fresh(spec, archive_orders(spark, root)), f"fresh-{spec.table}")
    publish_view(store, spec, fresh, updated_at, run_id)
    return versions.latest_version(store.read(spec.table, spec.schema), spec.keys).select(*spec.schema.fieldNames())


def publish_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    return _publish_one(spark, root, REVENUE)


def publish_item_view(spark: SparkSession, root: str) -> DataFrame:
    return _publish_one(spark, root, ITEMS)


def publish_hour_view(spark: SparkSession, root: str) -> DataFrame:
    return _publish_one(spark, root, HOURS)


def _compact_one(spark: SparkSession, root: str, spec: ViewSpec) -> DataFrame:
    store = seeded_store(spark, root, [spec])
    return compact_view(store, spec)


def compact_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    return _compact_one(spark, root, REVENUE)


def compact_item_view(spark: SparkSession, root: str) -> DataFrame:
    return _compact_one(spark, root, ITEMS)


def compact_hour_view(spark: SparkSession, root: str) -> DataFrame:
    return _compact_one(spark, root, HOURS)


def recompute_into(store: TableStore, lines: DataFrame) -> DataFrame:
    """Rebuild the three views from ``lines`` in one scan, publish, compact and audit.

    The archive is decoded once; one grouping-sets aggregation yields the
    three views plus the line count, and that small result is written once
    to the working folder so the three publishes do not read the archive again.
    Readers see all three views of the run or none.
    """
    spark = lines.sparkSession
    work_root(spark)
    decoded = decode_text(lines.select("line"), "line", [])
    valid = F.col("reason").isNull()
    combined = (
        decoded.groupingSets(
            [["day", "category"], ["day", "item_id"], ["day", "hour"], []],
            "day",
            "category",
            "item_id",
            "hour",
        )
        .agg(
            exact_sum(F.when(valid, F.col("amount"))).alias("revenue_sum"),
            long_sum(F.when(valid, F.col("quantity"))).alias("quantity"),
            F.count(F.when(valid, F.col("order_id"))).alias("orders"),
            F.count(F.when(valid, F.lit(1))).alias("valid_rows"),
            F.count(F.lit(1)).alias("all_rows"),
            F.grouping_id().alias("gid"),
        )
        .where((F.col("gid") == ALL_ROWS_SET) | (F.col("valid_rows") > 0))
    )
    combined = materialize(combined, "recomputed-views")
    lines_read = combined.where(F.col("gid") == ALL_ROWS_SET).select("all_rows").first()
    n_lines = lines_read["all_rows"] if lines_read else 0
    revenue, items, hours = aggregates.split_batch_views(combined)
    fresh = {"revenue_view": revenue, "item_view": items, "hour_view": hours}
    stored = [store.read(v.table, v.schema) for v in VIEWS]
    updated_at, run_id = next_version(spark, stored)
    run_id = max(run_id, last_run(store) + 1)
    begin_run(store, run_id)
    for spec in VIEWS:
        publish_view(store, spec, fresh[spec.table], updated_at, run_id)
    finish_run(store, run_id)
    counts = [("archive_lines", int(n_lines))]
    for spec in VIEWS:
        counts.append((spec.table, compact_view(store, spec).count()))
    return spark.createDataFrame(counts, "table string, rows long")


def recompute_batch_views(spark: SparkSession, root: str) -> DataFrame:
    store = seeded_store(spark, root)
    lines = read_table(spark, root, "archive_lines", missing_ok=True)
    return recompute_into(store, lines)


# --- audit ---------------------------------------------------------------------

AUDITED_TABLES = ("archive_lines", "order_messages", "revenue_view", "item_view", "hour_view", "speed_counters")


def row_count_audit(spark: SparkSession, root: str, tables=AUDITED_TABLES) -> DataFrame:
    """Rows of each raw input, view and counter table; a missing table counts 0."""
    parts = [
        read_table(spark, root, t, missing_ok=True).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table"), "rows"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

