"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find grouping.

Documents are compared by their sets of word shingles; two are linked when
``100 * intersection >= percent * union``. Documents with the same set are
one class and go on as one row, so a mass of exact copies costs nothing.
Classes that share a band of their signatures are candidates. Inside a band's
bucket a spanning forest by estimated similarity is verified first; what that
leaves unconnected is then compared within the bucket, so a dense group of n
copies costs about n verifications and no link is lost. Every link is confirmed on the full
sets. With 30 bands of 5 slots a pair of similarity 0.8 is missed as a
candidate with probability 7e-6.

Defined results: a null text, or one without words, has an empty set and is
linked with nothing; a text shorter than a shingle is one shingle; every row is
compared by its own text, also if it repeats a doc_id or has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.components import connected_components
from ordertally.llm.superminhash import EMPTY, band_keys, signatures
from ordertally.llm.words import by_bytes, mix, ngrams, split_words
from ordertally.session import materialize
from ordertally.sources.tables import table_path

BANDS, ROWS = 30, 5
#: Estimated similarity below the threshold at which a pair is still verified: four standard deviations of the estimate.
MARGIN = 4 * (0.16 / (BANDS * ROWS)) ** 0.5
#: Members of one bucket that are compared in one piece.
BLOCK = 4096


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ordered by text and hash, and the text that each belongs to."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    grams = ngrams(hashes, size)
    owner = words.doc[: len(grams)]
    inside = owner == words.doc[size - 1 :]
    grams, owner = grams[inside], owner[inside]
    counts = np.diff(words.first)
    for k in range(1, size):  # fewer words than a shingle: the whole sequence is one
        short = np.flatnonzero(counts == k)
        if len(short):
            whole = ngrams(hashes, k)[words.first[short]]
            grams, owner = np.r_[grams, whole + np.uint64(k)], np.r_[owner, short]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], owner[fresh]


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            sets = batch.num_rows
            grams, owner = shingle_sets(batch.column("text"), size)
            count = np.bincount(owner, minlength=sets)
            prints = np.zeros((2, sets), dtype=np.uint64)
            for row, salt in enumerate((0x51ED270B, 0xB5297A4D)):
                np.add.at(prints[row], owner, mix(grams ^ np.uint64(salt)))
            signature = signatures(grams, owner, sets, BANDS * ROWS)
            keys = band_keys(signature, BANDS)
            sketch = (mix(signature ^ EMPTY) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(count),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, (sets + 1) * BANDS, BANDS, dtype=np.int32), keys.ravel()),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "print_a", "print_b", "bands", "sketch"],
            )

    return run


def _with_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            grams, owner = shingle_sets(batch.column("text"), size)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            sets = [grams[i:j].tobytes() for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, from rows sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(values[:, i].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(i, j - i))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1, initial=2**63 - 1)), pa.array(pairs.max(axis=1, initial=-(2**63)))], names=["a", "b"])


def _likeness(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Estimated similarity of one set with others; -1 where the sizes alone rule a link out."""
    equal = (others == one).mean(axis=1)
    return np.where(100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size), equal, -1.0)


def _spanning_pairs(percent: int):
    """The pairs of a spanning forest of each block, most similar first (Prim's algorithm)."""
    least = percent / 100 - MARGIN

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for group in _groups(batches, ["key", "block"]):
            ids = group.column("id").to_numpy()
            if len(ids) < 2:
                continue
            sizes = group.column("n_shingles").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            best, via = np.full(len(ids), -2.0), np.zeros(len(ids), dtype=np.int64)
            at, rest = 0, np.ones(len(ids), dtype=bool)
            for _ in range(len(ids) - 1):
                rest[at] = False
                best[at] = -3.0
                near = _likeness(sketch[at], sizes[at], sketch, sizes, percent)
                closer = rest & (near > best)
                best[closer], via[closer] = near[closer], at
                at = int(best.argmax())
                if best[at] >= least:
                    found.append(np.array([[ids[via[at]], ids[at]]]))
            if len(found) > 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return run


def _crossing_links(percent: int):
    """Confirmed links between different components within each pair of blocks, from the full sets."""
    least = percent / 100 - MARGIN

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["key", "low", "high"]):
            ids, component = group.column("id").to_numpy(), group.column("component").to_numpy()
            sizes, block = group.column("n_shingles").to_numpy(), group.column("block").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
            low, high = block == group.column("low")[0].as_py(), block == group.column("high")[0].as_py()
            names, members = np.unique(component, return_counts=True)
            small = component != names[members.argmax()]  # every crossing pair has an end outside the largest component
            found = []
            for i in np.flatnonzero(small).tolist():
                other = (high if low[i] else low) | (high if high[i] else low)
                other &= (component != component[i]) & (~small | (ids > ids[i]))
                at = np.flatnonzero(other)
                at = at[_likeness(sketch[i], sizes[i], sketch[at], sizes[at], percent) >= least]
                if len(at):
                    theirs = np.concatenate([sets[j] for j in at.tolist()])
                    place = np.minimum(np.searchsorted(sets[i], theirs), len(sets[i]) - 1)
                    both = np.add.reduceat((sets[i][place] == theirs).astype(np.int64), np.r_[0, np.cumsum(sizes[at])[:-1]])
                    linked = at[100 * both >= percent * (sizes[i] + sizes[at] - both)]
                    found.append(np.stack([np.full(len(linked), ids[i]), ids[linked]], axis=1))
            if found:
                yield _pairs(found)

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(_linked(percent), "a long, b long")
    )


def _components(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The rows of :func:`near_duplicate_components` with text_hash, which tells texts of one doc_id apart."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    described = materialize(
        texts.mapInArrow(
            _describe(shingle),
            "doc_id long, text_hash long, n_shingles long, print_a long, print_b long, bands array<long>, sketch binary",
        ).withColumn("row", F.monotonically_increasing_id()),
        "signatures",
    )
    filled = described.where("n_shingles > 0")
    classes = materialize(  # a class goes by the number of one of its rows
        filled.groupBy("print_a", "print_b", "n_shingles").agg(F.min("row").alias("id"), F.min("doc_id").alias("least_doc")),
        "shingle-classes",
    )
    members = filled.join(classes.select(F.col("id").alias("row")), "row", "left_semi")
    members = materialize(members.select(F.col("row").alias("id"), "doc_id", "text_hash", "n_shingles", "bands", "sketch"), "class-signatures")

    banded = members.select("id", F.explode("bands").alias("key"))
    buckets = (
        banded.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("id").alias("low"), F.max("id").alias("high"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("all"))
        .where("size > 1")
        .groupBy("size", "low", "high", "all")  # bands that gather the same classes count once
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    )
    candidates = materialize(
        banded.join(buckets, "key")
        .withColumn("block", F.pmod(F.xxhash64("id", "key"), "blocks"))
        .join(members.select("id", "n_shingles", "sketch"), "id"),
        "candidates",
    )
    involved = members.join(candidates.select("id").distinct(), "id", "left_semi")
    involved = involved.select("id", F.col("doc_id").alias("its_doc"), F.col("text_hash").alias("its_hash"))
    same_text = F.col("doc_id").eqNullSafe(F.col("its_doc")) & (F.col("text_hash") == F.col("its_hash"))
    sets = materialize(  # the documents involved have no bound, so they are never broadcast
        texts.join(involved.hint("merge"), same_text).select("id", "text").mapInArrow(_with_sets(shingle), "id long, shingles binary").dropDuplicates(["id"]),
        "shingle-sets",
    )

    likely = candidates.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(_spanning_pairs(percent), "a long, b long").distinct()
    links = materialize(_confirm(likely, sets, percent), "links")
    first = materialize(connected_components(links), "first-components")

    placed = candidates.join(first.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    more = materialize(
        placed.join(mixed, "key")
        .join(sets, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(_crossing_links(percent), "a long, b long")
        .distinct(),
        "more-links",
    )
    grouped = materialize(connected_components(links.union(more)), "components-of-classes")

    placed = classes.join(grouped.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = placed.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    named = materialize(placed.join(names, "component").select("print_a", "print_b", "n_shingles", "component_id"), "component-of-set")
    return described.join(named, ["print_a", "print_b", "n_shingles"], "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_components(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles (size of its set) and component_id.

    ``docs`` needs the columns doc_id and text; others are ignored. A component
    is named by the smallest doc_id reachable over links, or null if none of its
    rows has a doc_id. Where a doc_id repeats with different texts, it can be
    the smallest of several components, which then share the name.
    """
    return _components(docs, shingle, percent).drop("text_hash")


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest doc_id stays.

    Rows that repeat a doc_id within a group stay or go together; rows without
    a doc_id stay.
    """
    spare = _components(docs, shingle, percent).where("doc_id <> component_id")
    spare = spare.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(spare, (docs.doc_id == F.col("_doc")) & (F.xxhash64(docs.text) == F.col("_hash")), "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by 4-word shingles; ``kept`` marks the one document to keep of each, and rows without a doc_id."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_components(docs, shingle=4).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
