"""Shards, mixes, neighbours and the pipeline on small rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from ordertally.llm.mixing import mix_sources, mixed_documents, source_targets
from ordertally.llm.neighbours import nearest_neighbours
from ordertally.llm.sharding import document_shards, shard_documents


def test_shards_are_near_equal_and_slots_gapless(spark, sf001):
    rows = document_shards(spark, sf001).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.1 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    empty = spark.createDataFrame([], "doc_id long, text string, shard string")
    assert shard_documents(empty, 4).collect() == []


def test_many_copies_of_a_long_text_leave_shards_near_equal(spark):
    own = F.concat(F.floor(F.col("id") / 2), F.repeat(F.lit(" w"), (F.floor(F.col("id") / 2) * 37 % 3000).cast("int")))
    text = F.when(F.col("id") % 6 < 2, F.repeat(F.lit("copy "), 1100)).otherwise(own)
    rows = shard_documents(spark.range(12000).select(F.col("id").alias("doc_id"), text.alias("text")), 16).toPandas()
    sizes = rows.text.str.len().groupby(rows.shard).sum()
    assert len(sizes) == 16 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    pairs = rows[~rows.text.str.startswith("copy")].groupby("text").shard
    assert (pairs.size() == 2).all() and (pairs.nunique() == 2).sum() <= 15


def test_many_groups_of_copies_leave_shards_near_equal(spark):
    # Each group holds just under a quarter of a shard; null texts and repeated rows are among them.
    text = F.when(F.col("id") % 64 != 0, F.repeat(F.concat(F.col("id") % 64, F.lit(" ")), (100 + F.col("id") % 64).cast("int")))
    docs = spark.range(12800).select((F.floor(F.col("id") / 2) * 2).alias("doc_id"), text.alias("text"), F.lit(1).alias("by_length"))
    rows = shard_documents(docs, 15).toPandas()
    sizes = (rows.text.str.len().fillna(0) + 1).groupby(rows.shard).sum()
    assert len(rows) == 12800 and len(sizes) == 15 and sizes.max() < 1.05 * sizes.mean() and sizes.min() > 0.95 * sizes.mean()


def test_texts_of_one_length_are_divided(spark):
    text = F.when(F.col("id") == 0, "short").otherwise(F.sha2(F.col("id").cast("string"), 256))
    rows = shard_documents(spark.range(8000).select(F.col("id").alias("doc_id"), text.alias("text")), 8).toPandas()
    counts = rows.groupby("shard").size()
    assert len(counts) == 8 and counts.max() < 1.1 * counts.mean()


def test_targets_divide_what_full_sources_leave():
    targets = source_targets({"a": 100, "b": 1000, None: 10})
    assert targets["a"] == 200 and targets[None] == 20
    assert abs(sum(targets.values()) - 1.5 * 1110) < 1e-6


def test_mix_comes_near_its_targets(spark):
    text = F.repeat(F.lit("w "), (F.col("id") % 50).cast("int"))
    source = F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 7 == 1, F.lit(None).cast("string")).otherwise("z")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"), F.lit(1).alias("size"))
    rows = mix_sources(docs).toPandas()
    assert rows.times.max() <= 2
    for _, part in rows.groupby("source", dropna=False):
        assert abs((part.times * part["size"]).sum() - part.target.iloc[0]) < 150
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == rows.times.sum()
    assert mix_sources(docs.limit(0)).collect() == []


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("id") % 20 == 0).toPandas()
    exact = vectors.astype(float)
    recall = []
    for query, part in got.groupby("query_id"):
        scores = exact @ exact[query]
        assert np.allclose(part.score, scores[part.vec_id]) and query not in set(part.vec_id)
        scores[query] = -np.inf
        recall.append(len(set(part.vec_id) & set(np.argsort(-scores)[:20])) / 20)
    assert len(recall) == 150 and np.mean(recall) > 0.95
    assert nearest_neighbours(table.limit(0), F.col("id") % 20 == 0).collect() == []


def test_neighbours_of_vectors_of_any_magnitude(spark):
    vectors = np.random.default_rng(1).normal(size=(800, 8)) * 10.0 ** (np.arange(800) % 3 * 7)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("id") % 20 == 0).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(40), np.arange(0, 800, 20)] = -np.inf
    best = {(20 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:20]}
    assert len(best.intersection(zip(got.query_id, got.vec_id))) > 0.95 * len(best)
