"""Reports over the raw archive: copies, late data, ids, categories, folders.

These read the archive as lines plus their folder (flush date and hour), file
and decoded order. They only report; the metrics keep counting every copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.decode import top_level_fields
from ordertally.functions.sums import exact_sum
from ordertally.session import materialize

from ordertally.schema import KNOWN_CATEGORIES


def duplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Valid line texts stored in more than one row, with their copies and files."""
    return (
        valid_lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("folder_dt", "folder_hour", "file").alias("files"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_by_day(valid_lines: DataFrame) -> DataFrame:
    """Valid lines whose folder date differs from their event day, per (day, folder date)."""
    return (
        valid_lines.where(F.col("folder_dt") != F.date_format("day", "yyyy-MM-dd"))
        .groupBy("day", "folder_dt")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def repeated_order_ids(valid_lines: DataFrame) -> DataFrame:
    """Non-null order ids found in more than one valid line, and how many distinct texts they have."""
    return (
        valid_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_texts"))
        .where(F.col("lines") > 1)
    )


def unknown_categories(orders: DataFrame, known=KNOWN_CATEGORIES) -> DataFrame:
    """Categories outside ``known`` (compared exactly), with lines, revenue and day span."""
    return (
        orders.where(~F.col("category").isin(list(known)))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("amount").cast("double").alias("revenue"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def partition_inventory(decoded_lines: DataFrame) -> DataFrame:
    """Per archive folder: files, lines, valid lines and distinct event days of the valid ones."""
    valid = F.col("reason").isNull()
    return decoded_lines.groupBy(F.col("folder_dt").alias("dt"), F.col("folder_hour").alias("hour")).agg(
        F.count_distinct("file").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, F.lit(1))).alias("valid_lines"),
        F.count_distinct(F.when(valid, F.col("day"))).alias("event_days"),
    )


def schema_history(lines: DataFrame) -> DataFrame:
    """Which fields and JSON types the archived objects carry, and between which folder dates.

    The type ``missing`` counts the objects that lack a field which others have,
    so the lines of a field add up to the number of objects. Numbers of more than
    38 digits count as fractions. An object that names a field twice is no valid
    one and isn't counted.

    The archive is parsed once, to counts per date; the rest works on those.
    """
    counts = top_level_fields(lines, "line", ["dt"]).groupBy("dt", "field", "type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("first").alias("objects")
    )
    counts = materialize(counts, "fields-by-date")
    found = counts.where("field is not null").drop("objects")
    objects = counts.groupBy("dt").agg(F.sum("objects").alias("lines")).collect()  # one row per date
    dates = [F.struct(F.lit(r.dt).alias("dt"), F.lit(r.lines).alias("lines")) for r in objects]
    if not dates:
        return found.select("field", "type", "lines", F.col("dt").alias("first_dt"), F.col("dt").alias("last_dt"))
    everywhere = found.select("field").distinct().select("field", F.explode(F.array(*dates)).alias("all"))
    carried = found.groupBy("field", "dt").agg(F.sum("lines").alias("carried"))
    missing = (
        everywhere.select("field", "all.dt", "all.lines")
        .join(carried, ["field", "dt"], "left")
        .select("dt", "field", F.lit("missing").alias("type"), (F.col("lines") - F.coalesce("carried", F.lit(0))).alias("lines"))
        .where("lines > 0")
    )
    return (
        found.unionByName(missing)
        .groupBy("field", "type")
        .agg(F.sum("lines").alias("lines"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    )


def _hour_key(ts: dt.datetime) -> str:
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H")


def topic_archive_reconciliation(
    topic: DataFrame, archive: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Texts whose number of copies differs between topic and archive over [start, end).

    The topic side is cut on the broker timestamp, the archive side on its
    folder hour. Both cuts are plain column predicates, so the topic filter
    reaches the Parquet scan and the archive cut prunes ``dt`` folders.
    """
    start_key, end_key = _hour_key(start), _hour_key(end)
    topic_side = topic.where(
        (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    ).select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("text"),
        F.lit(1).alias("t"),
        F.lit(0).alias("a"),
    )
    folder = F.concat_ws(" ", F.col("dt"), F.col("hour"))
    archive_side = archive.where(
        (F.col("dt") >= start_key[:10])
        & (F.col("dt") <= end_key[:10])
        & (folder >= start_key)
        & (folder < end_key)
    ).select(F.col("line").alias("text"), F.lit(0).alias("t"), F.lit(1).alias("a"))
    return (
        topic_side.unionByName(archive_side)
        .groupBy("text")
        .agg(F.sum("t").cast("long").alias("topic_copies"), F.sum("a").cast("long").alias("archive_copies"))
        .where(F.col("topic_copies") != F.col("archive_copies"))
    )
