"""Archiving the order topic into gzip JSON-lines files, and reading new files back.

Every message is written as its text, byte for byte (invalid UTF-8
sequences become U+FFFD), under ``dt=YYYY-MM-DD/hour=HH`` of its broker
timestamp: the flush clock, never the event's own time.

Each micro-batch is one flush. Its files are written first, then the last
offset of every topic partition goes to the commit log beside the archive. A stop
between the two leaves files that no commit names; the restarted job writes the
same messages again under a new name, and readers take committed flushes only. A
flush that was committed is not repeated, even if its micro-batch is. An interval
without messages writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions.clock import utc_date_text, utc_hour_text
from ordertally.functions.decode import decode_text
from ordertally.functions.sums import long_sum
from ordertally.schema import ARCHIVE_COMMIT
from ordertally.sources.archive import committed_lines, escape_line, read_archive_folder
from ordertally.streaming.sinks import batch_is_written, read_batches, write_batch
from ordertally.streaming.speed import AVAILABLE_NOW, Trigger, running_totals_query

FLUSH_INTERVAL = "60 seconds"


def commit_log(archive_path: str) -> str:
    """The folder of the log of committed positions, beside the archive."""
    return f"{archive_path.rstrip('/')}-commits"


def flush(records: DataFrame, archive_path: str, max_lines_per_file: int) -> DataFrame:
    """Write topic records as one flush; return the positions to commit for it.

    They are one row (dt, hour, file, partition, last_offset) for every folder
    and topic partition that the flush has messages of.
    """
    name = f"part-{uuid.uuid4().hex[:8]}"
    foldered = records.withColumns({"dt": utc_date_text(F.col("timestamp")), "hour": utc_hour_text(F.col("timestamp"))})
    (
        foldered.select("dt", "hour", escape_line(F.make_valid_utf8(F.col("value").cast("string"))).alias("value"))
        .write.mode("append")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", int(max_lines_per_file))
        .option("mapreduce.output.basename", name)
        .partitionBy("dt", "hour")
        .text(archive_path)
    )
    return (
        foldered.groupBy("dt", "hour", F.lit(name).alias("file"), F.col("partition").cast("long").alias("partition"))
        .agg(F.max("offset").alias("last_offset"))
    )


def start_archiver(
    records: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(interval=FLUSH_INTERVAL),
    max_lines_per_file: int = 1_000_000,
    commit: Callable[[DataFrame, str, int], None] = write_batch,
) -> StreamingQuery:
    """Stream topic records into the archive and log the committed positions.

    ``commit`` stores the positions of a flush, given the log's folder and the
    number of the micro-batch.
    """
    log = commit_log(archive_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_is_written(batch.sparkSession, log, batch_id):
            return
        batch.persist()  # read once for the files, once for the positions
        try:
            if not batch.isEmpty():
                commit(flush(batch, archive_path, max_lines_per_file), log, batch_id)
        finally:
            batch.unpersist()

    return trigger.apply(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)).start()


def read_commits(spark: SparkSession, archive_path: str) -> DataFrame:
    """The positions committed so far: dt, hour, file, partition, last_offset."""
    return read_batches(spark, commit_log(archive_path), ARCHIVE_COMMIT).select(*ARCHIVE_COMMIT.fieldNames())


def read_committed(spark: SparkSession, archive_path: str) -> DataFrame:
    """The lines of all committed flushes: dt, hour, file, line."""
    return committed_lines(read_archive_folder(spark, archive_path), read_commits(spark, archive_path))


def archive_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive lines kept as Parquet tables of (dt, hour, file, line_no, line), read as new files land."""
    from ordertally.schema import ARCHIVE_LINE
    from ordertally.sources.topic import file_glob

    r = spark.readStream.schema(ARCHIVE_LINE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(file_glob(path)).select("dt", "hour", "line")


def incremental_revenue(lines: DataFrame) -> DataFrame:
    """Running daily revenue and order counts from a stream of archive lines.

    Late events update their own older day; malformed lines are skipped.
    The revenue sum stays a whole number in the state and is cast on read.
    """
    orders = decode_text(lines.select("line"), "line", []).where(F.col("reason").isNull())
    return orders.groupBy("day", "category").agg(
        long_sum("amount").alias("revenue_sum"), F.count("order_id").alias("orders")
    )


def start_incremental_revenue(lines, table_path, checkpoint, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    return running_totals_query(incremental_revenue(lines), ["day", "category"], table_path, checkpoint, trigger)
