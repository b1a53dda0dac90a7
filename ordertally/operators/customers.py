"""What users buy and when they come back, and the demand to expect next."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.session import materialize

#: Days whose average is the level of a forecast: two of every weekday.
LEVEL_DAYS = 14
FORECAST_DAYS = 7
#: Units that hold a weekday's factor near 1 while few units are known.
STEADY_UNITS = 1000.0
#: Items of one block, whose pairs with another block fit a matrix of 32 MB; small catalogues still give work to many tasks.
BLOCK_ITEMS = 2048
LEAST_BLOCKS = 8
MOST_TASKS = 2000
ROWS_AT_ONCE = 256


def monday(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def user_retention_by_week(orders: DataFrame) -> DataFrame:
    """Users of each week of first orders who order in that week or a later one.

    Each user's distinct weeks are gathered with map-side combining, so the rows
    that meet per user are as few as the weeks, however many orders there are.
    """
    weeks = (
        orders.where("user_id is not null")
        .groupBy("user_id")
        .agg(F.collect_set(monday(F.col("day"))).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    )
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    return weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))


def items_bought_together(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items found most often in the same baskets as each item.

    A basket is what one user ordered on one event day. Items are dealt to blocks,
    and each task counts the pairs between two blocks in a matrix of fixed size.
    So a basket of any size is sent as its items, once for each pair of its blocks,
    and never as all of its pairs.
    """
    bought = materialize(orders.where("user_id is not null").select("user_id", "day", "item_id").distinct(), "baskets")
    names = bought.select("item_id").distinct()
    blocks = max(LEAST_BLOCKS, math.ceil(names.count() / BLOCK_ITEMS))
    block = Window.partitionBy("block")
    items = materialize(
        names.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")).select(
            "item_id",
            "block",
            (F.row_number().over(block.orderBy("item_id")) - 1).alias("place"),
            F.count(F.lit(1)).over(block).cast("int").alias("size"),
        ),
        "basket-items",
    )
    baskets = (
        bought.join(items, "item_id")
        .repartition("user_id", "day")
        .groupBy("user_id", "day", "block", "size")
        .agg(F.collect_list("place").alias("places"))
        .groupBy("user_id", "day")
        .agg(F.collect_list(F.struct("block", "size", "places")).alias("parts"))
        .where("size(parts) > 1 or size(parts[0].places) > 1")
    )
    meetings = baskets.select("parts", F.explode("parts").alias("a")).select(
        "a", F.explode(F.filter("parts", lambda part: part["block"] >= F.col("a.block"))).alias("b")
    )
    best = (
        meetings.select("a.*", *[F.col(f"b.{c}").alias(f"other_{c}") for c in ("block", "size", "places")])
        .repartition(min(blocks * (blocks + 1) // 2, MOST_TASKS), "block", "other_block")
        .groupBy("block", "other_block")
        .applyInArrow(_best_between_blocks(k), "block int, place int, other_block int, other_place int, baskets long")
    )
    companions = items.select(F.col("block").alias("other_block"), F.col("place").alias("other_place"), F.col("item_id").alias("companion_id"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("baskets"), "companion_id")
    return (
        best.join(items, ["block", "place"])
        .join(companions, ["other_block", "other_place"])
        .select("item_id", "companion_id", "baskets", F.row_number().over(best_first).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
    )


def _best_between_blocks(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts the pairs between two blocks and gives each item's ``k`` most frequent companions in the other."""

    def parts(column: pa.ListArray) -> Iterator[np.ndarray]:
        ends, places = column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten().to_numpy()
        return (places[start:end] for start, end in pairwise(ends))

    def best(counts: np.ndarray, block: int, other: int) -> Iterator[pa.RecordBatch]:
        size = counts.shape[1]
        for first in range(0, len(counts), ROWS_AT_ONCE):
            rows = counts[first : first + ROWS_AT_ONCE]
            # Places follow the order of item ids, which decides between equal counts.
            order = np.arange(size) - rows * size
            found = np.argpartition(order, min(k, size) - 1, axis=1)[:, :k]
            row, place = np.repeat(np.arange(len(rows)), found.shape[1]), found.ravel()
            together = rows[row, place] > 0
            row, place = row[together], place[together]
            columns = np.full(len(row), block), row + first, np.full(len(row), other), place, rows[row, place]
            types = [pa.int32()] * 4 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types, strict=True)],
                names=["block", "place", "other_block", "other_place", "baskets"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in batches:
            if counts is None:
                block, size, other, other_size = (batch[c][0].as_py() for c in ("block", "size", "other_block", "other_size"))
                counts = np.zeros((size, other_size), np.int64)
            for mine, others in zip(parts(batch["places"]), parts(batch["other_places"]), strict=True):
                counts[mine[:, None], others] += 1
        if block == other:
            np.fill_diagonal(counts, 0)
        else:
            yield from best(counts.T, other, block)
        yield from best(counts, block, other)

    return count


def forecast_item_demand(daily: DataFrame, from_day: dt.date) -> DataFrame:
    """Units to expect of every item on each of the seven days from ``from_day`` on.

    ``daily`` holds day, item_id and quantity; only days before ``from_day`` are
    used. An item's average over the last two weeks is its level. A factor for
    each weekday, learned from all items together, moves it up or down. Items
    without recent orders get 0.
    """
    start = F.lit(from_day)
    known = daily.where(F.col("day") < start)
    recent = F.col("day") >= F.date_sub(start, LEVEL_DAYS)
    levels = known.groupBy("item_id").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)) / LEVEL_DAYS).alias("level")
    )
    usual = F.sum("units").over(Window.partitionBy()) / 7  # over seven rows
    factors = (
        known.where(recent)
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.sum("quantity").alias("units"))
        .select("weekday", ((F.col("units") + STEADY_UNITS) / (usual + STEADY_UNITS)).alias("factor"))
    )
    days = levels.select("item_id", "level", F.explode(F.sequence(start, F.date_add(start, FORECAST_DAYS - 1))).alias("day"))
    expected = F.greatest(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return days.withColumn("weekday", F.weekday("day")).join(F.broadcast(factors), "weekday", "left").select(
        "day", "item_id", expected.alias("forecast")
    )
