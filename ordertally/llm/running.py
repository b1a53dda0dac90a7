"""Running totals within groups of any size, without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that meet in one task, about.
CHUNK_ROWS = 20_000
#: Each group is dealt to two to this power chunks at least.
LEAST_BITS = 8


def with_running_total(rows: DataFrame, group: str, order: Column, value: Column, ties: list[str], count: int, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    ``order`` is a 64-bit hash; rows of one group follow each other by it, then
    by ``ties``. Its leading bits deal a group to chunks. Only the chunks' sums
    meet per group; the rows are summed chunk by chunk. ``count``, about the
    number of rows, sets how many chunks there are, not what comes out. Groups
    may be null.
    """
    bits = max(LEAST_BITS, (count // CHUNK_ROWS).bit_length())
    keyed = rows.withColumn("_order", order).withColumn("_value", value.cast("long"))
    # The sign bit comes first, so chunks and rows agree on the order.
    keyed = keyed.withColumn("_chunk", F.shiftright("_order", 64 - bits)).withColumn("_group", F.struct(group))
    before = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("_group", "_chunk")
        .agg(F.sum("_value").alias("_sum"))
        .select("_group", "_chunk", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_group", "_chunk").orderBy("_order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(starts, ["_group", "_chunk"])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_order", "_value", "_chunk", "_group", "_start")
    )
