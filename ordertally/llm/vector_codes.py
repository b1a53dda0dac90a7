"""Short codes for vectors: product quantisation in whole numbers.

Vectors are scaled and rounded down to integers and cut into equal parts. Every
part position has a codebook of a few entries, found by rounds of k-means; a
vector's code names the nearest entry for each of its parts. All distances and
means are exact integers, so any number of machines gives the same codes.

Most distances are never worked out. The distances of each part to a few fixed
pivots are computed once and stored with the vectors. In every round, the
distances of the codebook entries to the same pivots then bound the distance
between part and entry from below, by the triangle inequality. Entries are tried
in the order of their bounds until the next bound exceeds the best distance.

A round sends one row per entry and component to the driver, whatever the number
of vectors.

Defined results: vectors that are null, empty or hold a null or non-finite
component get no code; every row counts by itself, so repeated rows weigh double
in the means, but a repeated vec_id starts one entry only; fewer vectors than
entries give a smaller codebook; an empty table gives no codes. Errors that
exceed a long are null. All vectors must have one length that the parts divide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.session import materialize
from ordertally.sources.tables import table_path

PIVOTS = 4
#: More than the rounding of distances stored as 32-bit floats.
SLACK = 1e-6
#: Integers up to this size are summed and squared as 64-bit numbers, larger ones as Python's.
SMALL = 1 << 26
#: Scaled components from this size on can't be coded: sums of their squares may not fit a decimal.
LARGEST = 2.0**48


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part position, as integers, and the scale they are in."""

    entries: list[np.ndarray]
    scale: int

    def sha256(self) -> str:
        """Digest of all components by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.ravel()).encode()).hexdigest()


def _exact(whole: np.ndarray) -> np.ndarray:
    """Whole numbers in a type that squares them without loss."""
    if whole.size and np.abs(whole).max() > SMALL:
        return np.array([int(x) for x in whole.ravel()], dtype=object).reshape(whole.shape)
    return whole.astype(np.int64)


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return _exact(np.floor(vectors.astype(np.float64) * scale))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return (gap * gap).sum(axis=-1)


def _lengths(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """A few of the first entries, each as far as possible from those before it."""
    chosen = [0]
    nearest = _squared(entries, entries[0])
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, _squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([_lengths(_squared(parts, pivot)) for pivot in pivots], axis=1)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry; of equally near ones, the first.

    ``to_pivots`` holds the parts' distances to ``pivots``.
    """
    between = pivot_distances(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        here, there = to_pivots[:, p, None].astype(np.float64), between[None, :, p]
        np.maximum(bounds, np.abs(here - there) - SLACK * (here + there), out=bounds)
    order = np.argsort(bounds, axis=1, kind="stable")
    best = order[:, 0].copy()
    least = _squared(parts, entries[best])
    rows = np.arange(len(parts))
    for step in range(1, len(entries)):
        entry = order[rows, step]
        near = bounds[rows, entry] <= _lengths(least[rows]) * (1 + SLACK)
        rows, entry = rows[near], entry[near]
        if not len(rows):
            break
        found = _squared(parts[rows], entries[entry])
        better = (found < least[rows]) | ((found == least[rows]) & (entry < best[rows]))
        best[rows[better]], least[rows[better]] = entry[better], found[better]
    return best, least


def _with_pivots(pivots: list[np.ndarray], scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = np.split(_whole(_matrix(batch.column("embedding")), scale), len(pivots), axis=1)
                found = np.concatenate([pivot_distances(a, b) for a, b in zip(parts, pivots, strict=True)], axis=1)
                column = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel(), pa.float32()), found.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(pa.list_(pa.float32()))], names=[*batch.schema.names, "to_pivots"])

    return run


def _assigned(batch: pa.RecordBatch, books: Codebooks, pivots: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the batch's parts, their nearest entries and the squared distances."""
    parts = np.split(_whole(_matrix(batch.column("embedding")), books.scale), len(pivots), axis=1)
    distances = np.split(_matrix(batch.column("to_pivots")), len(pivots), axis=1)
    for part, to_pivots, entries, own in zip(parts, distances, books.entries, pivots, strict=True):
        yield part, *nearest_entries(part, to_pivots, entries, own)


def _entry_sums(books: Codebooks, pivots: list[np.ndarray]):
    """Sums and counts of the parts that are nearest to each entry, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(e), e.shape[1] + 1), dtype=object) for e in books.entries]
        for batch in batches:
            if batch.num_rows:
                for total, (part, best, _) in zip(sums, _assigned(batch, books, pivots), strict=True):
                    counted = np.concatenate([part, np.ones((len(part), 1), dtype=part.dtype)], axis=1)
                    for entry in np.unique(best):
                        total[entry] += counted[best == entry].sum(axis=0).astype(object)
        cells = [(p, e, i, int(x)) for p, total in enumerate(sums) for (e, i), x in np.ndenumerate(total) if x]
        if cells:
            *where, totals = zip(*cells, strict=True)
            columns = [*(pa.array(c, pa.int32()) for c in where), _decimals(totals)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "position", "total"])

    return run


def _decimals(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def _codes(books: Codebooks, pivots: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [(best, least) for _, best, least in _assigned(batch, books, pivots)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            errors = sum(least.astype(object) for _, least in found)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), _decimals(errors)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be coded, as vec_id, label and embedding (doubles or floats as given)."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select("vec_id", "label", "embedding").where((F.size("embedding") > 0) & finite)


def _first_entries(kept: DataFrame, parts: int, entries: int, scale: int) -> list[np.ndarray]:
    """The codebooks to start from: the parts of the vectors with the smallest ids."""
    ids = [r.vec_id for r in kept.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    rows = kept.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id")
    first = _whole(np.array([r.embedding for r in rows.collect()], dtype=np.float64), scale)
    return np.split(first, parts, axis=1)


def code_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (vec_id, label, embedding) and the codebooks they refer to.

    The codes have vec_id, label, code (two hexadecimal digits for each part)
    and error, the squared distance between the vector and what its code stands
    for, in scaled units. Up to 256 ``entries`` fit a code.
    """
    kept = usable(vectors)
    size, largest = F.size("embedding"), F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    seen = kept.agg(F.min(size).alias("low"), F.max(size).alias("high"), F.max(largest).alias("largest"), F.count("vec_id").alias("ids")).first()
    if not seen.ids:
        return kept.sparkSession.createDataFrame([], "vec_id long, label int, code string, error decimal(38,0)"), Codebooks([], scale)
    if seen.low != seen.high or seen.low % parts:
        raise ValueError(f"vectors of {seen.low} to {seen.high} components can't all be cut into {parts} equal parts")
    if seen.largest * scale >= LARGEST:
        raise ValueError(f"a component of size {seen.largest} is too large to code")
    books = Codebooks(_first_entries(kept, parts, entries, scale), scale)
    pivots = [choose_pivots(part) for part in books.entries]
    fields = ", ".join(f"{name} {kind}" for name, kind in kept.dtypes)
    stored = materialize(kept.mapInArrow(_with_pivots(pivots, scale), f"{fields}, to_pivots array<float>"), "pivot-distances")
    for _ in range(rounds):
        sums = stored.mapInArrow(_entry_sums(books, pivots), "part int, entry int, position int, total decimal(38,0)")
        totals = {r[:3]: int(r.total) for r in sums.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect()}
        books = Codebooks([_means(part, p, totals) for p, part in enumerate(books.entries)], scale)
    return stored.mapInArrow(_codes(books, pivots), "vec_id long, label int, code string, error decimal(38,0)"), books


def _means(entries: np.ndarray, part: int, totals: dict[tuple[int, int, int], int]) -> np.ndarray:
    """The entries after a round: the means of their parts, rounded down. Entries that no part is nearest to stay."""
    width = entries.shape[1]
    new = entries.astype(object)
    for e in range(len(entries)):
        if count := totals.get((part, e, width)):
            new[e] = [totals.get((part, e, i), 0) // count for i in range(width)]
    return _exact(new)


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add label_error, the errors of all rows with the same label together; nulls are one label."""
    label = F.struct("label").alias("_label")
    sums = materialize(codes.groupBy(label).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.withColumn("_label", F.struct("label")).join(sums, "_label").drop("_label")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings in 8 parts of 16 entries, with their errors and a digest of the codebooks."""
    codes, books = code_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return with_label_error(materialize(codes, "vector-codes")).select(
        "vec_id",
        "code",
        F.expr("try_cast(error as bigint)").alias("error"),
        F.expr("try_cast(label_error as bigint)").alias("label_error"),
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )
