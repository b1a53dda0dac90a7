"""Connected components of an edge table: union-find in every partition, then star contractions between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.session import materialize

EDGE = "a long, b long"


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by one edge from each node to the least node it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    found = np.array([(x, root(x)) for x in list(parent)], dtype=np.int64).reshape(-1, 2)
    found = found[found[:, 0] != found[:, 1]]
    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least node next to it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node itself, on the least of them."""
    least = _least_neighbour(edges)
    return (
        edges.join(least, "a")
        .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        .select("e.a", "e.b")
        .where("a <> b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns a, b): columns node and component, its least node.

    Edges may repeat, run either way or join a node to itself. An empty edge
    table gives an empty result. Edges are first thinned to a spanning forest
    by union-find in each partition; then large-star and small-star steps run
    until every node hangs directly on the least node of its component. No
    step holds more than one partition's edges in a task.
    """
    oriented = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    now = materialize(oriented.mapInArrow(_forest, EDGE).distinct(), "components")
    while True:
        # Done when no node hangs on two others and no root hangs on another node.
        open_nodes = now.groupBy("a").count().where("count > 1").select("a")
        chained = now.select(F.col("b").alias("a")).join(now.select("a"), "a", "left_semi")
        if open_nodes.union(chained).isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        now = materialize(_small_star(_large_star(now).distinct()).distinct(), "components")
