"""Spark session settings and the shared working folder of a job.

Jobs that write intermediate tables, streaming checkpoints or rewritten
tables put them under the folder the cluster names in
``spark.checkpoint.dir``. A session without that setting gets a private
folder only when it runs in local mode; on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Running totals of streams are kept on disk and checkpointed by their changes, so they may outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ordertally", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@functools.cache
def _private_folder() -> str:
    """One folder for all local sessions of this process; Spark doesn't take a checkpoint folder as a setting at run time."""
    return tempfile.mkdtemp(prefix="ordertally-")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate and output tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
        root = _private_folder()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table under the shared working folder and read it back.

    This cuts the lineage of a small intermediate result that several later
    steps use, so its (expensive) inputs are computed exactly once and a lost
    executor never forces a recompute from the raw data.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under :func:`work_root` for one run of ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
