"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits all documents at a weighted median along the dimension in
which they are widest, relative to the whole, then both halves again, until a
leaf holds the bytes of one shard. Medians come from distributed histograms
that are refined where the median lies, so no documents are gathered. The tree
is a few comparisons and is applied where the documents are.

The default dimensions are the text's length, with the checksum ordering texts
of one length, and the checksum itself. Copies of one text agree in both, so they
lie next to each other and mostly share a shard. A hash of doc_id orders them,
so that a split falls where the bytes say, also within a group of copies.

Defined results: a null text has no bytes and the checksum of an empty one;
every row counts by itself, so repeated rows are all placed; an empty table
stays empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.running import with_running_total
from ordertally.session import materialize
from ordertally.sources.tables import table_path

BINS = 4096
#: A median's bin is refined until it holds no more than this share of its node, or one value.
TOLERANCE = 0.0005


@dataclass
class Split:
    """Documents whose ``dimension`` is less than ``at`` go to ``low``, the rest to ``high``; shards are leaves."""

    dimension: str
    at: int
    low: Split | int
    high: Split | int


def text_size(text: str = "text") -> Column:
    """Bytes of the text, plus one for what ends it in a file."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_checksum(text: str = "text") -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _place(tree: Split | int) -> Column:
    """The shard of a row, from its dimensions."""
    if isinstance(tree, int):
        return F.lit(tree)
    return F.when(F.col(tree.dimension) < tree.at, _place(tree.low)).otherwise(_place(tree.high))


@dataclass
class _Node:
    """A part of the tree that is still to be split into ``shards`` leaves, the first of them ``first``."""

    first: int
    shards: int
    dimension: str = ""
    low: int = 0
    high: int = 0
    before: int = 0
    goal: float = 0.0
    at: int | None = None


def grow_tree(rows: DataFrame, dimensions: list[str], shards: int) -> Split | int:
    """A tree with ``shards`` leaves of near-equal ``size`` over the long columns ``dimensions`` of ``rows``.

    Every level of the tree takes one pass for all its nodes to measure them
    and one or a few to find the medians; what reaches the driver are sums per
    bin.
    """
    extent = [f(d).alias(f"{d}_{n}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]
    whole = rows.agg(*extent).first()
    if whole is None or whole[0] is None:
        return 0
    width = {d: max(1, whole[f"{d}_high"] - whole[f"{d}_low"]) for d in dimensions}
    splits: dict[int, tuple[str, int, int]] = {}  # by first shard and number of shards: dimension, value, shards below
    found: dict[tuple[int, int], tuple[str, int]] = {}
    level = [_Node(0, shards)] if shards > 1 else []

    def build(first: int, count: int) -> Split | int:
        if (first, count) not in found:
            return first
        dimension, at = found[first, count]
        half = count // 2
        return Split(dimension, at, build(first, half), build(first + half, count - half))

    while level:
        placed = rows.withColumn("node", _place(build(0, shards)))
        measured = {r.node: r for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *extent).collect()}
        active = []
        for node in level:
            if (m := measured.get(node.first)) is None:
                continue
            node.dimension = max(dimensions, key=lambda d: (m[f"{d}_high"] - m[f"{d}_low"]) / width[d])
            node.low, node.high = m[f"{node.dimension}_low"], m[f"{node.dimension}_high"] + 1
            node.goal = m["size"] * (node.shards // 2) / node.shards
            splits[node.first] = (node.dimension, node.low, m["size"])
            active.append(node)
        while open_nodes := [n for n in active if n.at is None]:
            at, step, inside = F.lit(None).cast("long"), F.lit(1).cast("long"), F.lit(False)
            for n in open_nodes:
                here = (F.col("node") == n.first) & (F.col(n.dimension) >= n.low) & (F.col(n.dimension) < n.high)
                each = max(1, -(-(n.high - n.low) // BINS))
                at = F.when(here, F.call_function("div", F.col(n.dimension) - n.low, F.lit(each))).otherwise(at)
                inside = inside | here
            sums = placed.where(inside).groupBy("node", at.alias("bin")).agg(F.sum("size").alias("size")).collect()
            for n in open_nodes:
                each, total = max(1, -(-(n.high - n.low) // BINS)), n.before
                for bin_, size in sorted((r.bin, r["size"]) for r in sums if r.node == n.first):
                    if total + size >= n.goal:
                        break
                    total += size
                begin = n.low + bin_ * each
                if each == 1 or size <= TOLERANCE * splits[n.first][2]:
                    n.at = begin if n.goal - total < total + size - n.goal else begin + each
                else:
                    n.low, n.high, n.before = begin, min(n.high, begin + each), total
        below = []
        for n in active:
            found[n.first, n.shards] = (n.dimension, n.at)
            half = n.shards // 2
            below += [_Node(n.first, half), _Node(n.first + half, n.shards - half)]
        level = [n for n in below if n.shards > 1]
    return build(0, shards)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add size and digest of the text."""
    return docs.withColumns({"size": text_size(), "digest": text_checksum()})


def with_dimensions(measured: DataFrame) -> DataFrame:
    """Add the two numbers that the tree looks at: length and checksum, each followed by what orders rows that agree in it."""
    copy = F.xxhash64("doc_id", F.lit(11))
    return measured.withColumns(
        {
            "by_length": F.shiftleft("size", 32) + F.shiftleft(F.shiftright("digest", 16), 16) + F.pmod(copy, F.lit(1 << 16)),
            "by_digest": F.shiftleft("digest", 31) + F.pmod(copy, F.lit(1 << 31)),
        }
    )


def plan_shards(measured: DataFrame, shards: int) -> Split | int:
    """The tree for documents with size and digest."""
    return grow_tree(with_dimensions(measured), ["by_length", "by_digest"], shards)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the column shard, from 0; a column of that name is replaced."""
    own = docs.drop("shard").columns
    packed = docs.select("doc_id", "text", F.struct(*own).alias("_row"))
    tree = plan_shards(materialize(with_measures(packed).select("doc_id", "size", "digest"), "measures"), shards)
    return with_dimensions(with_measures(packed)).select("_row.*", _place(tree).alias("shard"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in ``shards`` shards of near-equal bytes: its shard and its slot there."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    measured = materialize(with_measures(docs).select("doc_id", "size", "digest"), "measures")
    tree = plan_shards(measured, shards)
    placed = measured.withColumn("text_crc32", F.col("digest"))
    placed = with_dimensions(placed).withColumn("shard", _place(tree))
    order = F.xxhash64("doc_id", F.lit(5))
    slotted = with_running_total(placed, "shard", order, F.lit(1), ["doc_id", "text_crc32"], measured.count(), "slot")
    return slotted.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
