"""Jobs over the order archive: scans, copy and late-data reports, top items, rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decode import decoded_orders_sql
from ordertally.operators import archive_reports, topk
from ordertally.schema import KNOWN_CATEGORIES, ORDER_COLUMNS, ORDER_FIELDS
from ordertally.session import new_work_dir
from ordertally.sources.archive import LOCATION, decode_archive, read_archive_folder, write_archive_folder
from ordertally.sources.archive import scan_archive as scan
from ordertally.sources.store import TableStore
from ordertally.sources.tables import read_table
from ordertally.sources.topic import TopicSource, publish_messages


# Reference SQL (DuckDB) over the stored tables, used by the tests.
DECODED_ARCHIVE_SQL = decoded_orders_sql(
    "SELECT dt AS folder_dt, hour AS folder_hour, file, line_no, line FROM archive_lines", "line"
)
VALID_LINES_SQL = f"SELECT * FROM ({DECODED_ARCHIVE_SQL}) WHERE reason IS NULL"

SCAN_ARCHIVE_SQL = f"""
SELECT folder_dt, folder_hour, file, line_no, order_id, user_id, item_id, category, quantity,
       unit_price, event_time, day, hour, amount
FROM ({VALID_LINES_SQL})
"""

ARCHIVE_DUPLICATE_LINES_SQL = f"""
SELECT line, count(*) AS copies, count(DISTINCT (folder_dt, folder_hour, file)) AS files
FROM ({VALID_LINES_SQL}) GROUP BY line HAVING count(*) > 1
"""

LATE_ARRIVAL_BY_DAY_SQL = f"""
SELECT day, folder_dt, count(*) AS lines FROM ({VALID_LINES_SQL})
WHERE folder_dt <> strftime(day, '%Y-%m-%d') GROUP BY day, folder_dt
"""

REPEATED_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS lines, count(DISTINCT line) AS distinct_texts
FROM ({VALID_LINES_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

UNKNOWN_CATEGORY_REPORT_SQL = f"""
SELECT category, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS revenue,
       min(day) AS first_day, max(day) AS last_day
FROM ({VALID_LINES_SQL}) WHERE category NOT IN ('meal', 'snack', 'drink') GROUP BY category
"""

ARCHIVE_PARTITION_INVENTORY_SQL = f"""
SELECT folder_dt AS dt, folder_hour AS hour, count(DISTINCT file) AS files, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(DISTINCT day) FILTER (WHERE reason IS NULL) AS event_days
FROM ({DECODED_ARCHIVE_SQL}) GROUP BY folder_dt, folder_hour
"""

TOP_ITEMS_HISTORY_SQL = f"""
SELECT item_id, quantity, CAST(row_number() OVER (ORDER BY quantity DESC, item_id) AS INTEGER) AS rank
FROM (SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({VALID_LINES_SQL}) GROUP BY item_id)
QUALIFY rank <= 20
"""


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_lines", missing_ok=True)


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    return scan(archive_lines(spark, root), with_line=True)


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders of the whole archive with their folder, file and line number."""
    return scan(archive_lines(spark, root)).select(*LOCATION, *ORDER_COLUMNS)


def archive_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return archive_reports.duplicate_lines(valid_lines(spark, root))


def late_arrival_by_day(spark: SparkSession, root: str) -> DataFrame:
    return archive_reports.late_arrival_by_day(valid_lines(spark, root))


def repeated_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return archive_reports.repeated_order_ids(valid_lines(spark, root))


def unknown_category_report(spark: SparkSession, root: str, known=KNOWN_CATEGORIES) -> DataFrame:
    return archive_reports.unknown_categories(scan(archive_lines(spark, root)), known)


def archive_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    return archive_reports.partition_inventory(decode_archive(archive_lines(spark, root)))


def top_items_history(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return topk.top_items_exact(scan(archive_lines(spark, root)), k)


def approx_top_items_history(spark: SparkSession, root: str, k: int = 20, eps: float = 0.001) -> DataFrame:
    return topk.top_items_approx(scan(archive_lines(spark, root)), k, eps)


def archive_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types of archived messages with the dates they occur on, to notice a changed producer."""
    return archive_reports.schema_history(archive_lines(spark, root))


def compact_archive(store: TableStore, lines: DataFrame, max_lines: int = 1_000_000) -> DataFrame:
    """Rewrite archive lines into few large gzip files per folder; return what readers of the store then see."""
    store.replace_by("orders", lambda path: write_archive_folder(lines, path, max_lines))
    return read_archive_folder(store.spark, store.current_path("orders"))


def archive_file_compaction(spark: SparkSession, root: str, max_lines: int = 1_000_000) -> DataFrame:
    """The archive rewritten to at most ``max_lines`` lines per file, same lines in the same folders."""
    store = TableStore(spark, new_work_dir(spark, "archive-compacted"))
    return compact_archive(store, archive_lines(spark, root), max_lines).select("dt", "hour", "file", "line")


def order_messages_from(orders: DataFrame) -> DataFrame:
    """One unkeyed JSON message per order, holding exactly the seven order fields."""
    body = F.to_json(F.struct(*[F.col(c) for c in ORDER_FIELDS]), {"ignoreNullFields": "false"})
    return orders.select(F.lit(None).cast("binary").alias("key"), body.alias("value"))


def publish_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """Publish the archive's valid orders as messages to a text sink; return them read back."""
    sink = TopicSource(path=new_work_dir(spark, "published"))
    publish_messages(order_messages_from(scan(archive_lines(spark, root))), sink)
    return spark.read.text(sink.path).select(F.lit(None).cast("binary").alias("key"), "value")
