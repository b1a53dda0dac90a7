"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Stored tables
are read with their declared schema, so a missing table can be replaced by
an empty frame of the right shape where a job must tolerate it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordertally.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` under ``root``.

    With ``missing_ok`` a missing path gives an empty frame with the table's
    declared schema instead of an error.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException as err:
        if missing_ok and schema is not None and "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], schema)
        raise
