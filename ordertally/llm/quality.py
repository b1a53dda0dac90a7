"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

A score is the logistic of a bias, linear weights and low-rank weights of all
pairs of features. The pairs are never formed: their sum is half the square of
the summed factors less the summed squares, so scoring takes time linear in
the features present.

Defined results: a null or empty text has no words and is scored by its
structure and metadata alone; labels other than 0 and 1, and labels of missing
documents, are ignored; with labels of one class only, or none, every score is
the share of good labels (0.5 if there is none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.words import by_bytes, split_words
from ordertally.sources.tables import table_path

WORD_FEATURES = 4096
FACTORS = 8
#: The classifier learns from this many labelled rows at most, those with the least hash of their doc_id.
TRAINING_ROWS = 6000
#: Documents that score less are rejected.
THRESHOLD = 0.3

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LINE = np.zeros(256, dtype=bool)
_LINE[10] = True
_SYMBOL = ~(_LETTER | _DIGIT)
_SYMBOL[[9, 10, 11, 12, 13, 32, 44, 46]] = False


@dataclass
class Features:
    """Sparse word features (``row``, ``column``, ``value``, ordered by row) and dense statistics of some texts."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    dense: np.ndarray


def text_features(texts: pa.Array, n_chars: pa.Array) -> Features:
    words = split_words(texts)
    hashes = words.hashes()
    rows = len(texts)
    keys, counts = np.unique(words.doc * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    row, column = np.divmod(keys, WORD_FEATURES)
    value = np.log1p(counts)
    length = np.sqrt(np.bincount(row, weights=value**2, minlength=rows))
    value = (value / length[row]).astype(np.float32)

    n_words = np.diff(words.first)
    edges = np.searchsorted(words.doc, np.arange(rows + 1))
    letters = np.bincount(words.doc, weights=words.ends - words.starts, minlength=rows)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    repeated = np.diff(np.r_[0, np.cumsum(again)][edges])
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    bounds = np.r_[0, np.cumsum(sizes)]

    def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(table[words.data])][bounds]) / np.maximum(of, 1)

    distinct = np.bincount(row, minlength=rows)
    dense = np.stack(
        [
            np.log1p(n_words) / 5,
            letters / np.maximum(n_words, 1) / 10,
            distinct / np.maximum(np.minimum(n_words, WORD_FEATURES), 1),
            repeated / np.maximum(n_words, 1),
            share(_CAPITAL, sizes) * 3,
            share(_DIGIT, sizes) * 3,
            share(_LINE, n_words) * 3,
            np.minimum(share(_SYMBOL, n_words), 3),
            np.log1p(np.maximum(pc.fill_null(n_chars.cast(pa.float64()), 0).to_numpy(zero_copy_only=False), 0)) / 10,
        ],
        axis=1,
    ).astype(np.float32)
    return Features(row, column, value, dense)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: Features) -> np.ndarray:
        """Scores from 0 to 1, in time linear in the features present."""
        rows, words = len(x.dense), slice(None, WORD_FEATURES)
        table = np.concatenate([self.weights[words, None], self.factors[words], self.factors[words] ** 2], axis=1)
        sums = np.zeros((rows, table.shape[1]), dtype=np.float32)
        if len(x.row):
            starts = np.flatnonzero(np.r_[True, x.row[1:] != x.row[:-1]])
            k = FACTORS + 1
            terms = table[x.column]
            terms[:, :k] *= x.value[:, None]
            terms[:, k:] *= x.value[:, None] ** 2
            sums[x.row[starts]] = np.add.reduceat(terms, starts)
        rest = self.factors[WORD_FEATURES:]
        linear = self.bias + sums[:, 0] + x.dense @ self.weights[WORD_FEATURES:]
        total = sums[:, 1 : FACTORS + 1] + x.dense @ rest
        squares = sums[:, FACTORS + 1 :] + x.dense**2 @ rest**2
        return 1 / (1 + np.exp(-np.clip(linear + 0.5 * (total**2 - squares).sum(axis=1), -30, 30).astype(np.float64)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.01, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by logistic loss with Adam steps on small batches; both classes weigh the same."""
    good = float(y.mean()) if len(y) else 0.5
    if good in (0.0, 1.0) or not len(y):
        flat = np.zeros(WORD_FEATURES + 9, dtype=np.float32)
        return FactorisationMachine(float(np.log((good + 1e-6) / (1 - good + 1e-6))), flat, np.zeros((len(flat), FACTORS), dtype=np.float32))
    rng = np.random.default_rng(7)
    weigh = np.where(y == 1, 0.5 / good, 0.5 / (1 - good)).astype(np.float32)
    theta = np.zeros((x.shape[1] + 1, FACTORS + 1), dtype=np.float32)  # column 0: linear weights, last row: the bias
    theta[:-1, 1:] = rng.normal(0, 0.02, (x.shape[1], FACTORS))
    first, second, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 128):
            part = order[i : i + 128]
            a, v = x[part], theta[:-1, 1:]
            total, squared = a @ v, a**2
            out = theta[-1, 0] + a @ theta[:-1, 0] + 0.5 * (total**2 - squared @ v**2).sum(axis=1)
            slope = weigh[part] * (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[part]) / len(part)
            gradient = np.zeros_like(theta)
            gradient[-1, 0] = slope.sum()
            gradient[:-1, 0] = a.T @ slope
            gradient[:-1, 1:] = a.T @ (slope[:, None] * total) - (squared.T @ slope)[:, None] * v
            gradient[:-1] += decay * theta[:-1]
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(theta[-1, 0]), theta[:-1, 0].copy(), theta[:-1, 1:].copy())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches):
        x = text_features(batch.column("text"), batch.column("n_chars"))
        cuts = np.searchsorted(x.row, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("quality"),
                pa.ListArray.from_arrays(cuts, pa.array(x.column.astype(np.int32))),
                pa.ListArray.from_arrays(cuts, pa.array(x.value)),
                pa.array(x.dense.tolist(), pa.list_(pa.float32())),
            ],
            names=["quality", "column", "value", "dense"],
        )


def _inputs(docs: DataFrame) -> DataFrame:
    """The columns that a score depends on; without n_chars the text's length stands in."""
    n_chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.length("text")
    return docs.select("doc_id", "text", n_chars.alias("n_chars"))


def train_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn quality (1 good, 0 bad) from ``labels`` (doc_id, quality), at most ``rows`` of them, where ``learn_from`` holds."""
    usable = labels.where("doc_id is not null and quality in (0, 1)")
    if learn_from is not None:
        usable = usable.where(learn_from)
    chosen = usable.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = (
        _inputs(docs)
        .join(F.broadcast(chosen), "doc_id")  # no more than ``rows`` pairs of numbers
        .mapInArrow(_describe, "quality int, column array<int>, value array<float>, dense array<float>")
        .toArrow()
    )
    x = np.zeros((found.num_rows, WORD_FEATURES + 9), dtype=np.float32)
    for i, (column, value, dense) in enumerate(zip(found["column"], found["value"], found["dense"], strict=True)):
        x[i, column.values.to_numpy()] = value.values.to_numpy()
        x[i, WORD_FEATURES:] = dense.values.to_numpy()
    y = found["quality"].to_numpy().astype(np.float32)
    order = np.lexsort((*x[:, -9:].T, y))  # the same fit however Spark orders the rows
    return fit(x[order], y[order])


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            scores = model.score(text_features(batch.column("text"), batch.column("n_chars")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return _inputs(docs).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    n_chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.length("text")
    packed = docs.select(F.col("text"), n_chars.alias("n_chars"), F.struct(*docs.columns).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            scores = model.score(text_features(batch.column("text"), batch.column("n_chars")))
            yield batch.select(["row"]).filter(pa.array(scores >= threshold))

    return packed.mapInArrow(run, packed.select("row").schema).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of the training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality(docs, labels, learn_from=~held_out)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
