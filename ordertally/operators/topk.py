"""Best-selling items over the whole history: exact and bounded-error.

The exact form is a grouped sum and a distributed top-k. The approximate
form bounds what is shuffled for very large catalogues: every input
partition keeps only its ``ceil(1/eps)`` largest per-item totals (a
mergeable frequent-items summary), and only those summaries are shuffled
and added. An item left out of a partition's summary has at most
``T_p / (m + 1) < eps * T_p`` units there, so each estimate is below the
true total by less than ``eps * T`` overall, the hot item included.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_top(totals: DataFrame, k: int) -> DataFrame:
    top = totals.orderBy(F.desc("quantity"), F.asc("item_id")).limit(int(k))
    w = Window.orderBy(F.desc("quantity"), F.asc("item_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_items_exact(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the largest total quantity, ties by item id; rank 1 to k."""
    if k < 0:
        raise ValueError("k must be 0 or more")
    totals = orders.groupBy("item_id").agg(F.sum("quantity").cast("long").alias("quantity"))
    return _rank_top(totals, k).orderBy("rank")


def _partition_summary(capacity: int):
    def summarize(batches):
        # Running per-item totals of this partition; memory grows with its
        # distinct items, not with its rows.
        totals = None
        for pdf in batches:
            if not len(pdf):
                continue
            sums = pdf.groupby("item_id", sort=False, dropna=False)["quantity"].sum()
            if totals is None:
                totals = sums
            else:
                totals = pd.concat([totals, sums]).groupby(level=0, sort=False, dropna=False).sum()
        if totals is None:
            return
        kept = totals.nlargest(capacity) if len(totals) > capacity else totals
        yield pd.DataFrame({"item_id": kept.index.astype(object), "quantity": kept.values.astype("int64")})

    return summarize


def top_items_approx(orders: DataFrame, k: int = 20, eps: float = 0.001) -> DataFrame:
    """``min(k, items)`` items with estimated totals within ``eps * T`` of the truth.

    Each input partition is reduced to its ``ceil(1/eps)`` largest item
    totals in one vectorised pass; the summaries are then added across
    partitions with a grouped sum and cut to the top ``k``.
    """
    if not 0 < eps < 1:
        raise ValueError("eps must be between 0 and 1")
    capacity = int(math.ceil(1.0 / eps))
    summaries = orders.select("item_id", F.col("quantity").cast("long").alias("quantity")).mapInPandas(
        _partition_summary(capacity), "item_id string, quantity long"
    )
    totals = summaries.groupBy("item_id").agg(F.sum("quantity").cast("long").alias("quantity"))
    return _rank_top(totals, k).select("item_id", "quantity")
