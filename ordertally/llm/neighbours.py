"""Approximate nearest neighbours by inner product, over a graph built by NN-descent.

Vectors are dealt to cells of a few hundred, roughly by direction, and cells
to blocks. Every vector starts with its best neighbours in its own cell and in
some arbitrary ones. Then rounds of joins improve the graph: a cell meets the cells that hold the
neighbours of its neighbours, and each vector keeps the best of what it sees.
A query walks the graph of each block greedily, always from the best vectors
found so far to their neighbours, until none of the best is left unvisited.
Work and data for the graph grow with the number of vectors; queries, a stated
part of the rows, meet all blocks.

Defined results: null vectors, vectors with null or non-finite components, of
length 0 or all zero take no part, nor do vectors of another length than most;
of rows with the same id the vector that sorts first counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.running import with_running_total
from ordertally.session import materialize
from ordertally.sources.tables import table_path

CELL = 256
#: Cells in a block; a block's graph and vectors meet in one task.
BLOCK_CELLS = 256
NEIGHBOURS = 32
ROUNDS = 2
#: Cells that a cell meets in a round.
MEETS = 24
#: Best vectors that a search keeps, and how many of them it leaves from at once.
BEAM, STRIDE = 512, 32
QUERY_BLOCK = 512

#: A cell's vectors are kept in 16 bits, each divided by its largest component, which ``top`` holds.
_CELL = "cell long, ids binary, light binary, top binary, near binary, home binary, likeness binary"


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns id and v (array of double) of the vectors that take part."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    rows = table.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull())
    rows = rows.where(finite).groupBy("id").agg(F.min("v").alias("v"))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (length.n if length else 0))


def _blobs(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64()}
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, names, strict=True)], names=[n for n, _ in names])


def _array(scalar: pa.Scalar | bytes, dtype) -> np.ndarray:
    return np.frombuffer(scalar if isinstance(scalar, bytes) else scalar.as_py(), dtype=dtype)


def _keep_best(near: np.ndarray, home: np.ndarray, likeness: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most similar NEIGHBOURS different entries of each row; -1 stands for none."""
    order = np.argsort(near, axis=1, kind="stable")
    ordered = np.take_along_axis(near, order, axis=1)
    again = np.zeros_like(ordered, dtype=bool)
    again[:, 1:] = ordered[:, 1:] == ordered[:, :-1]
    repeated = np.zeros_like(again)
    np.put_along_axis(repeated, order, again, axis=1)
    likeness = np.where(repeated | (near < 0) & (home < 0), -np.inf, likeness)
    best = np.argsort(-likeness, axis=1, kind="stable")[:, :NEIGHBOURS]
    likeness = np.take_along_axis(likeness, best, axis=1)
    there = likeness > -np.inf
    return np.where(there, np.take_along_axis(near, best, axis=1), -1), np.where(there, np.take_along_axis(home, best, axis=1), -1), likeness


def _meet(ids: np.ndarray, own: np.ndarray, others: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], before: tuple | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours of one cell's vectors after it has seen other cells."""
    near, home, likeness = ([x] for x in before) if before else ([], [], [])
    for cell, their_ids, theirs, top in others:
        # The own vector's largest component would change all its products alike.
        like = (own @ theirs.T) * top
        like[ids[:, None] == their_ids[None, :]] = -np.inf
        best = np.argsort(-like, axis=1, kind="stable")[:, :NEIGHBOURS]
        found = np.take_along_axis(like, best, axis=1)
        near.append(np.where(found > -np.inf, their_ids[best], -1))
        home.append(np.where(found > -np.inf, cell, -1))
        likeness.append(found)
    return _keep_best(np.concatenate(near, axis=1), np.concatenate(home, axis=1), np.concatenate(likeness, axis=1))


def _first_cell(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    ids = rows.column("id").to_numpy()
    exact = np.stack(rows.column("v").to_numpy())
    top = np.abs(exact).max(axis=1)
    light = (exact / top[:, None]).astype(np.float16)
    cell, own = rows.column("cell")[0].as_py(), light.astype(np.float32)
    near, home, likeness = _meet(ids, own, [(cell, ids, own, top)], None)
    return pa.Table.from_batches([_blobs([(cell, ids.tobytes(), light.tobytes(), top.tobytes(), near.tobytes(), home.tobytes(), likeness.tobytes())], _CELL)])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many neighbours of a cell's vectors live in which cell."""
    for batch in batches:
        rows = []
        for cell, home in zip(batch.column("cell").to_pylist(), batch.column("home"), strict=True):
            there, count = np.unique(_array(home, np.int64), return_counts=True)
            rows += [(cell, int(c), int(n)) for c, n in zip(there, count, strict=True) if c >= 0]
        yield _blobs(rows, "cell long, other long, weight long")


def _improve(cells: pa.Table, met: pa.Table) -> pa.Table:
    if not cells.num_rows:
        return cells.slice(0, 0)
    row = {name: cells.column(name)[0].as_py() for name in cells.column_names}
    ids = _array(row["ids"], np.int64)
    own = _array(row["light"], np.float16).reshape(len(ids), -1).astype(np.float32)
    others = []
    for cell, their_ids, light, top in zip(met.column("other").to_pylist(), met.column("their_ids"), met.column("theirs"), met.column("their_top"), strict=True):
        their_ids = _array(their_ids, np.int64)
        theirs = _array(light, np.float16).reshape(len(their_ids), -1).astype(np.float32)
        others.append((cell, their_ids, theirs, _array(top, np.float64)))
    before = tuple(_array(row[n], t).reshape(len(ids), -1) for n, t in (("near", np.int64), ("home", np.int64), ("likeness", np.float64)))
    near, home, likeness = _meet(ids, own, others, before)
    return pa.Table.from_batches([_blobs([(row["cell"], row["ids"], row["light"], row["top"], near.tobytes(), home.tobytes(), likeness.tobytes())], _CELL)])


def _arbitrary_cells(cells: DataFrame, count: int) -> DataFrame:
    """For every cell, MEETS others of its block, at distances that are the same for all."""
    steps = np.random.default_rng(5).permutation(BLOCK_CELLS - 1)[:MEETS] + 1
    begin = F.floor(F.col("cell") / BLOCK_CELLS) * BLOCK_CELLS
    size = F.least(F.lit(BLOCK_CELLS), F.lit(count) - begin)
    step = F.explode(F.array(*[F.lit(int(s)) for s in steps]))
    return cells.select("cell", step.alias("step")).select("cell", (begin + F.pmod(F.col("cell") - begin + F.col("step"), size)).alias("other")).distinct()


def _cells_of_neighbours(cells: DataFrame) -> DataFrame:
    """For every cell, the MEETS cells of its block that hold most neighbours of its neighbours."""
    links = materialize(cells.select("cell", "home").mapInArrow(_links, "cell long, other long, weight long"), "cell-links")
    onward = links.select(F.col("cell").alias("other"), F.col("other").alias("next"), F.col("weight").alias("more"))
    reached = (
        links.join(onward, "other")
        .groupBy("cell", F.col("next").alias("other"))
        .agg(F.sum(F.col("weight") * F.col("more")).alias("weight"))
        .where(F.floor(F.col("cell") / BLOCK_CELLS) == F.floor(F.col("other") / BLOCK_CELLS))
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("weight"), "other"))
    return reached.withColumn("rank", rank).where(F.col("rank") <= MEETS).select("cell", "other")


def build_graph(placed: DataFrame, count: int) -> DataFrame:
    """Neighbours of all vectors, one row for each of ``count`` cells; ``placed`` has the columns id, v and cell."""
    cells = materialize(placed.select("cell", "id", "v").groupBy("cell").applyInArrow(_first_cell, _CELL), "vector-cells")
    for step in range(ROUNDS + 1):
        chosen = materialize(_cells_of_neighbours(cells) if step else _arbitrary_cells(cells, count), "cells-to-meet")
        met = chosen.join(cells.select(F.col("cell").alias("other"), F.col("ids").alias("their_ids"), F.col("light").alias("theirs"), F.col("top").alias("their_top")), "other")
        cells = materialize(cells.groupBy("cell").cogroup(met.groupBy("cell")).applyInArrow(_improve, _CELL), "vector-cells")
    return cells


def search(vectors: np.ndarray, edges: list[np.ndarray], query: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Positions of the best vectors that a greedy walk from ``start`` finds."""
    seen = np.zeros(len(vectors), dtype=bool)
    left = np.zeros(len(vectors), dtype=bool)
    seen[start] = True
    best, likeness = start, vectors[start] @ query
    while True:
        if len(best) > BEAM:
            top = np.argpartition(-likeness, BEAM)[:BEAM]
            best, likeness = best[top], likeness[top]
        waiting = np.flatnonzero(~left[best])
        if not len(waiting):
            return best
        if len(waiting) > STRIDE:
            waiting = waiting[np.argpartition(-likeness[waiting], STRIDE)[:STRIDE]]
        left[best[waiting]] = True
        reached = np.concatenate([edges[i] for i in best[waiting].tolist()])
        reached = np.unique(reached[~seen[reached]])
        seen[reached] = True
        best, likeness = np.concatenate([best, reached]), np.concatenate([likeness, vectors[reached] @ query])


def _walk(count: int):
    """All queries of one part through one block."""

    def run(graph: pa.Table, queries: pa.Table) -> pa.Table:
        schema = "query_id long, vec_id long, score double"
        if not graph.num_rows or not queries.num_rows:
            return pa.Table.from_batches([_blobs([], schema)])
        ids = np.concatenate([_array(x, np.int64) for x in graph.column("ids")])
        exact = np.concatenate([_array(x, np.float64) for x in graph.column("exact")]).reshape(len(ids), -1)
        near = np.concatenate([_array(x, np.int64).reshape(-1, NEIGHBOURS) for x in graph.column("near")])
        order = np.argsort(ids)
        ids, exact, near = ids[order], exact[order], near[order]
        source, column = np.nonzero(near >= 0)
        target = np.searchsorted(ids, near[source, column])
        both = np.unique(np.r_[source * len(ids) + target, target * len(ids) + source])
        source, target = np.divmod(both, len(ids))
        edges = np.split(target, np.searchsorted(source, np.arange(1, len(ids))))
        light = (exact / np.abs(exact).max()).astype(np.float32)
        spread = np.arange(0, len(ids), max(1, len(ids) // BEAM))
        rows = []
        for query_id, v in zip(queries.column("id").to_pylist(), queries.column("v").to_numpy(), strict=True):
            own = int(np.searchsorted(ids, query_id))
            start = np.union1d(spread, edges[own]) if own < len(ids) and ids[own] == query_id else spread
            found = search(light, edges, (v / np.abs(v).max()).astype(np.float32), start)
            found = found[ids[found] != query_id]
            score = exact[found] @ v
            best = np.lexsort((ids[found], -score))[:count]
            rows += [(query_id, int(i), float(s)) for i, s in zip(ids[found[best]], score[best], strict=True)]
        return pa.Table.from_batches([_blobs(rows, schema)])

    return run


def _exact_cell(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    return pa.Table.from_batches([_blobs([(rows.column("cell")[0].as_py(), np.stack(rows.column("v").to_numpy()).tobytes())], "cell long, exact binary")])


def nearest_neighbours(table: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``count`` best neighbours found for each query.

    ``is_query`` is a condition on the column id. Ties go to the smaller id.
    """
    vectors = materialize(usable_vectors(table, key, vector), "vectors")
    sizes = vectors.agg(F.count("*").alias("rows"), F.max(F.size("v")).alias("length")).first()
    # One bit for the side of each of twelve random planes: like directions come next to each other.
    planes = np.random.default_rng(3).normal(size=(12, sizes.length or 1)).round(3).tolist()
    code = F.lit(0).cast("long")
    for bit, plane in enumerate(planes):
        side = F.aggregate(F.zip_with("v", F.lit(plane), lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        code = code + F.when(side > 0, 1 << (62 - bit)).otherwise(0)
    order = code + F.shiftrightunsigned(F.xxhash64("id"), 14)
    ranked = with_running_total(vectors.withColumn("all", F.lit(0)), "all", order, F.lit(1), ["id"], sizes.rows, "place")
    placed = materialize(ranked.select("id", F.floor(F.col("place") / CELL).alias("cell"), "v").sortWithinPartitions("cell", "id"), "placed-vectors")

    graph = build_graph(placed, -(-sizes.rows // CELL))
    exact = placed.groupBy("cell").applyInArrow(_exact_cell, "cell long, exact binary")
    blocks = sizes.rows // (CELL * BLOCK_CELLS) + 1
    query_parts = sizes.rows // 20 // QUERY_BLOCK + 1
    queries = placed.where(is_query).select("id", "v", F.pmod(F.xxhash64("id"), F.lit(query_parts)).alias("part"))
    parts = table.sparkSession.range(query_parts).withColumnRenamed("id", "part")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    # Each part of the queries meets each block once.
    blocked = graph.join(exact, "cell").select(F.floor(F.col("cell") / BLOCK_CELLS).alias("block"), "ids", "exact", "near")
    sent = parts.withColumn("block", every).join(blocked, "block")
    asked = queries.withColumn("block", every)
    found = sent.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(_walk(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("id") % 20 == 0)
