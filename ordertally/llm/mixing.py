"""A training mix of several sources with given weights, by a low-discrepancy schedule.

The mix is a fixed number of slots with the same number of words. Slot i looks
up the point i times the golden ratio (without whole numbers) in the cumulated
targets of the sources, so every stretch of the mix holds each source in
nearly its share. The slots of a source are ranked, and its documents, in a
fixed shuffled order, are cut into blocks of as many words as a slot takes;
the slot with rank r takes block r, and after the last block the first again.
A document is taken, whole, with the block in which it starts.

Defined results: a null text has no words; a null source is a source of its
own; every row counts by itself. A document is never taken more often than
``repeats`` times. Reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.running import with_running_total
from ordertally.session import materialize
from ordertally.sources.tables import table_path

#: Slots of a mix. A source's share is met to within a few slots.
SLOTS = 1 << 20
WEIGHTS = (5, 2, 1)
GOLDEN = 0x9E3779B97F4A7C15  # the golden ratio's fraction, times 2**64


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> dict[str | None, float]:
    """Words to take from each source.

    Sources weigh ``weights``, repeating, in the order of their code points
    with null last. They divide ``share`` times all words by weight; none gets
    more than ``repeats`` times what it has, and the rest is divided again.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, free, targets = share * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= repeats * sizes[s]}
        for s in full or free:
            targets[s] = float(repeats * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def schedule(spark: SparkSession, targets: list[float], slots: int = SLOTS) -> DataFrame:
    """The source number and rank of every slot: columns slot, source_no, rank."""
    bounds = np.cumsum(targets) / max(sum(targets), 1e-300)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("id").to_numpy().astype(np.uint64)
            point = (slot * np.uint64(GOLDEN) >> np.uint64(11)).astype(np.float64) / 2**53
            source = np.minimum(np.searchsorted(bounds, point, "right"), len(bounds) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(source.astype(np.int32))], names=["slot", "source_no"])

    found = spark.range(slots).mapInArrow(look_up, "slot long, source_no int")
    order = F.shiftleft("slot", 63 - slots.bit_length())  # as wide as a hash
    return with_running_total(found, "source_no", order, F.lit(1), ["slot"], slots, "rank")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target (of its source) and times it is taken.

    ``docs`` needs the columns doc_id, text and source; a column ``row`` is passed on.
    """
    spark = docs.sparkSession
    row = ["row"] if "row" in docs.columns else []
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", F.lit(3)).alias("shuffle"), *row)
    sized = materialize(rows.drop("row"), "source-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()  # a row for each source
    sizes = {r.source: r["size"] for r in totals}
    targets = source_targets(sizes, weights, share, repeats)
    names = list(targets)
    words = sum(targets.values()) / SLOTS or 1.0  # of a slot and a block
    blocks = {s: max(1, -int(-sizes[s] // words)) for s in names}
    sources = spark.createDataFrame(
        [(i, s, sizes[s], targets[s], blocks[s]) for i, s in enumerate(names)],
        "source_no int, source string, source_size long, target double, blocks long",
    )
    taken = (
        schedule(spark, [targets[s] for s in names] or [1.0])
        .join(F.broadcast(sources), "source_no")
        .where(F.col("rank") < F.col("blocks") * repeats)
        .groupBy("source_no", (F.col("rank") % F.col("blocks")).alias("block"))
        .agg(F.count("*").alias("times"))
    )
    placed = with_running_total(rows if row else sized, "source", F.col("shuffle"), F.col("size"), ["doc_id", "size"], sum(r["rows"] for r in totals), "start")
    located = placed.join(F.broadcast(sources), placed.source.eqNullSafe(sources.source)).select(
        "doc_id", placed.source, "size", "source_size", "target", "source_no", F.least(F.floor(F.col("start") / words), F.col("blocks") - 1).alias("block"), *row
    )
    return located.join(taken, ["source_no", "block"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("times", F.lit(0)).alias("times"), *row
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as it is taken."""
    packed = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    return mix_sources(packed, weights, share, repeats).withColumn("time", F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, repeats counted."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
