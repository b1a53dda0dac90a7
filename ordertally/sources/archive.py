"""The order archive: gzip JSON-lines files foldered by flush date and hour.

The archive can be read as a table of lines (dt, hour, file, line_no, line)
or straight from its folder tree ``dt=YYYY-MM-DD/hour=HH/*.gz``. Folder
values describe when a batch was flushed, not when its events happened, so
the decoded orders take their day and hour from ``event_time`` only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_text
from ordertally.schema import ORDER_COLUMNS
from ordertally.session import materialize

ARCHIVE_FOLDER_SCHEMA = "value string, dt string, hour string"

#: The name of one flush, which may take several files: part-1a2b3c4d-00003-<job>.txt.gz
FLUSH_NAME = r"(part-[0-9a-f]{8})-[0-9]{5}-[^/]*$"

LOCATION = ("folder_dt", "folder_hour", "file", "line_no")


def escape_line(message: Column) -> Column:
    """A message as one line of a file."""
    mark = F.lit("\x1f")
    return F.replace(F.replace(message, mark, F.lit("\x1fu")), F.lit("\n"), F.lit("\x1fn"))


def unescape_line(line: Column) -> Column:
    """The message that :func:`escape_line` wrote."""
    return F.replace(F.replace(line, F.lit("\x1fn"), F.lit("\n")), F.lit("\x1fu"), F.lit("\x1f"))


def decode_archive(lines: DataFrame) -> DataFrame:
    """Every archive line with its location, decoded order columns and reject ``reason``."""
    located = lines.select(
        F.col("dt").alias("folder_dt"),
        F.col("hour").alias("folder_hour"),
        "file",
        "line_no",
        "line",
    )
    return decode_text(located, "line", [*LOCATION, "line"])


def scan_archive(lines: DataFrame, with_line: bool = False) -> DataFrame:
    """The valid orders of the archive, one per line, with the line's location.

    Repeated lines are kept: a re-flushed batch or a resent message gives
    two rows. Malformed lines are skipped.
    """
    extra = ["line"] if with_line else []
    return decode_archive(lines).where(F.col("reason").isNull()).select(*LOCATION, *extra, *ORDER_COLUMNS)


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an archive folder tree as (dt, hour, file, line).

    The folder values stay text (``hour`` keeps its leading zero). All files of
    one flush go by its name. A missing or empty archive gives an empty frame.
    """
    try:
        raw = spark.read.schema(ARCHIVE_FOLDER_SCHEMA).text(path, lineSep="\n")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], "dt string, hour string, file string, line string")
        raise
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    flush = F.regexp_extract(name, FLUSH_NAME, 1)
    return raw.select(
        "dt",
        "hour",
        F.when(flush != "", flush).otherwise(name).alias("file"),
        unescape_line(F.col("value")).alias("line"),
    )


def committed_lines(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Lines of files that the archiver committed, each as often as it is there."""
    return lines.join(commits.select("dt", "hour", "file").distinct(), ["dt", "hour", "file"], "left_semi").select(*lines.columns)


def write_archive_folder(lines: DataFrame, path: str, max_lines_per_file: int = 1_000_000) -> None:
    """Write (dt, hour, line) rows as gzip JSON-lines files under dt=/hour= folders.

    Each folder is split into ``ceil(lines / max_lines_per_file)`` buckets by
    a hash of the row, and rows are shuffled by (dt, hour, bucket): a big
    folder is written by several tasks in parallel, a small one by a single
    task into a single file. ``maxRecordsPerFile`` is the hard cap per file,
    which matters because gzip files cannot be split when read back. The folders'
    sizes are written first, so that Spark knows if they are few enough to broadcast.
    """
    row_hash = F.xxhash64(*[c for c in ("file", "line_no", "line") if c in lines.columns])
    sizes = lines.groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("_n"))
    buckets = sizes.select(
        "dt", "hour", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(int(max_lines_per_file)))).alias("_b")
    )
    (
        lines.join(materialize(buckets, "folder-sizes"), ["dt", "hour"])
        .select("dt", "hour", escape_line(F.col("line")).alias("value"), F.pmod(row_hash, F.col("_b")).alias("_bucket"))
        .repartition("dt", "hour", "_bucket")
        .drop("_bucket")
        .write.mode("errorifexists")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", int(max_lines_per_file))
        .partitionBy("dt", "hour")
        .text(path)
    )
