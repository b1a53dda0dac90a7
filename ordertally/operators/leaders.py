"""The best-selling items at many moments, from stored view versions and live counters.

Listing every item for every moment would grow with both. Here each day's changes
pass by in the order of time, together with the moments that are asked about, and
each moment takes the leaders of that state. A day's items are dealt to a few
blocks, so that several tasks share a day and each keeps only its own items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.operators.counters import live_changes
from ordertally.operators.versions import version_spans
from ordertally.schema import COUNTER_QUANTITY, COUNTER_TTL_SECONDS, ITEMS

BLOCKS = 4


def leading_items_at(view: DataFrame, arrivals: DataFrame, moments: DataFrame, ttl_seconds: int = COUNTER_TTL_SECONDS) -> DataFrame:
    """Items with their stored and live quantity at each of the distinct ``moments`` (day, at_s, deepest).

    Returns (day, at_s, label, value). The ``deepest`` best items of a moment, ties by
    item id, are among its rows, which are at most so many for each block.
    """
    days = moments.select(F.lit(COUNTER_QUANTITY).alias("metric"), "day").distinct()
    stored = version_spans(view, ITEMS, days.select("day")).where("_until is null or _until > _from")
    changes = (
        stored.select("day", F.col("item_id").alias("key"), F.col("_from").alias("s"), F.col("quantity").cast("double").alias("value"))
        .withColumn("ends", F.lit(None).cast("long"))
        .unionByName(live_changes(arrivals, days, ttl_seconds).drop("metric"))
        .where("key is not null and s is not null")
        .withColumn("part", F.unix_date("day") * BLOCKS + F.pmod(F.xxhash64("key"), F.lit(BLOCKS)).cast("int"))
        # Places follow the order of item ids, which decides between equal quantities.
        .withColumn("place", F.dense_rank().over(Window.partitionBy("part").orderBy("key")) - 1)
    )
    every_block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    asked = moments.select("day", F.col("at_s").alias("s"), "deepest", every_block.alias("block"))
    in_time = (
        changes.drop("day")
        .unionByName(asked.select((F.unix_date("day") * BLOCKS + F.col("block")).alias("part"), "s", "deepest"), allowMissingColumns=True)
        .repartition("part")
        .sortWithinPartitions("part", "s", F.asc_nulls_first("deepest"))  # a moment follows the changes of its own second
    )
    found = in_time.mapInArrow(_leaders, "part int, at_s long, label string, value double")
    return found.select(F.date_from_unix_date(F.floor(F.col("part") / BLOCKS).cast("int")).alias("day"), "at_s", "label", "value")


class _State:
    """The items of one block of a day: what the view stores and what the live counters add until they end."""

    def __init__(self) -> None:
        self.labels = np.empty(0, object)
        self.stored, self.live = np.empty(0), np.empty(0)
        self.is_stored, self.ends = np.empty(0, bool), np.empty(0, np.int64)

    def change(self, places: np.ndarray, labels: np.ndarray, values: np.ndarray, ends: np.ndarray, is_live: np.ndarray) -> None:
        """Take changes in the order of time; of several to one item, the last one stays."""
        more = places.max(initial=-1) + 1 - len(self.labels)
        if more > 0:
            for name in ("labels", "stored", "live", "is_stored", "ends"):
                old = getattr(self, name)
                setattr(self, name, np.concatenate([old, np.zeros(max(more, len(old)), old.dtype)]))
        self.labels[places] = labels
        counted = places[is_live]
        self.live[counted], self.ends[counted] = values[is_live], ends[is_live]
        self.stored[places[~is_live]], self.is_stored[places[~is_live]] = values[~is_live], True

    def leaders(self, second: int, deepest: int) -> tuple[np.ndarray, np.ndarray]:
        """Labels and quantities of the ``deepest`` best items; one stored without a quantity has none and comes first."""
        is_live = self.ends > second
        there = np.flatnonzero(self.is_stored | is_live)
        stored, is_live = self.stored[there], is_live[there]
        values = np.where(is_live, np.nan_to_num(stored) + self.live[there], stored)
        order = np.where(np.isnan(values), -np.inf, -values)
        if 0 < deepest < len(there):
            last = np.partition(order, deepest - 1)[deepest - 1]
            better, equal = np.flatnonzero(order < last), np.flatnonzero(order == last)
            best = np.concatenate([better, equal[: deepest - len(better)]])
        else:
            best = np.arange(len(there) if deepest else 0)
        return self.labels[there[best]], values[best]


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, state = None, _State()
    for batch in batches:
        parts, seconds = batch["part"].to_numpy(), batch["s"].to_numpy()
        is_live = batch["ends"].is_valid().to_numpy(zero_copy_only=False)
        ends, places, deepest = (batch[c].fill_null(0).to_numpy() for c in ("ends", "place", "deepest"))
        labels, values = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "value"))
        moments = np.flatnonzero(batch["deepest"].is_valid().to_numpy(zero_copy_only=False))
        new_parts = np.flatnonzero(np.diff(parts, prepend=parts[:1] - 1 if part is None else part))
        done, found = 0, []
        for at in np.union1d(np.union1d(moments, new_parts), [len(parts)]):
            if at > done:
                rows = slice(done, at)
                state.change(places[rows], labels[rows], values[rows], ends[rows], is_live[rows])
                done = at
            if at == len(parts):
                break
            if parts[at] != part:
                part, state = parts[at], _State()
            if batch["deepest"][at].is_valid:
                found.append((part, seconds[at], *state.leaders(seconds[at], deepest[at])))
                done = at + 1
        if found:
            counts = [len(names) for _, _, names, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([f[0] for f in found], counts), pa.int32()),
                    pa.array(np.repeat([f[1] for f in found], counts), pa.int64()),
                    pa.array(np.concatenate([f[2] for f in found]), pa.string()),
                    pa.array(np.concatenate([f[3] for f in found]), pa.float64(), from_pandas=True),
                ],
                names=["part", "at_s", "label", "value"],
            )
