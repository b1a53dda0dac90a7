"""Idempotent micro-batch sinks.

``foreachBatch`` may run a micro-batch again after a failure. Each batch is
therefore written to its own ``batch_id=<n>`` folder with overwrite, so a
replay replaces its earlier output instead of adding to it, and readers of
the table root see every batch exactly once. Many small batches can be merged
into one at any time, also while the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertally.sources.store import TableStore, path_exists

MERGED = "merged"


def _merged(spark: SparkSession, table_path: str) -> TableStore:
    return TableStore(spark, f"{table_path.rstrip('/')}-compacted")


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the folder of ``batch_id``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={int(batch_id)}")


def batch_is_written(spark: SparkSession, table_path: str, batch_id: int) -> bool:
    """Whether the rows of ``batch_id`` are complete."""
    return path_exists(spark, f"{table_path.rstrip('/')}/batch_id={int(batch_id)}/_SUCCESS")


def read_batches(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``; empty if none yet.

    Batches that :func:`merge_batches` has merged are read in that form.
    """
    full = StructType([f for f in schema.fields if f.name != "batch_id"]).add("batch_id", "long")
    store = _merged(spark, table_path)
    if store.current_path(MERGED) is not None:
        merged = store.read(MERGED, full)
        through = merged.agg(F.max("batch_id")).first()[0]
        if through is not None:
            later = spark.read.schema(full).parquet(table_path).where(F.col("batch_id") > through)
            return later.unionByName(merged)
    try:
        return spark.read.schema(full).parquet(table_path)
    except AnalysisException as err:
        # A table with no committed micro-batch yet.
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], full)
        raise


def merge_batches(
    spark: SparkSession, table_path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge all batches but the newest into one, which readers take instead once it is complete.

    ``merge`` turns their rows into fewer ones of the same meaning. The newest
    batch is left alone, as a stopped stream may run it again. The folders of
    merged batches stay, unread, until the table's owner removes them.
    """
    rows = read_batches(spark, table_path, schema)
    newest = rows.agg(F.max("batch_id")).first()[0]
    done = rows.where(F.col("batch_id") < F.lit(newest))
    through = done.agg(F.max("batch_id")).first()[0]
    if through is not None:
        _merged(spark, table_path).replace(MERGED, merge(done).withColumn("batch_id", F.lit(through).cast("long")))


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values of each key from its newest batch."""
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    ).select(*keys, *[F.col("_v")[v].alias(v) for v in values])
