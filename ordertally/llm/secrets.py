"""Secrets in whole texts: known forms, and strings that look random in some encoding.

Three known forms are always reported: values assigned to names such as
password or token, cloud access keys, and long lower-case hexadecimal strings.
Other strings of the characters of hexadecimal, base32 or base64 go through a
battery of tests in each encoding that fits them:

* a chi-squared test that all characters of the alphabet are equally likely,
* a runs test that high and low characters don't cluster or alternate,
* a serial-correlation test that a character doesn't depend on the one before.

A string that no test rejects may still be ordinary text by luck, above all a
short one. So each gets the probability that ordinary text, whose characters
mostly stay within capitals, small letters or digits, looks as random in one of the
encodings tried; longer strings can reach smaller ones. Over all texts together, the
Benjamini-Hochberg rule then admits as many strings as keeps the expected share of
false ones under a given rate. Strings that a test rejected count there too.

Defined results: a null text is an empty one and has no spans; rows are never
merged. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.words import by_bytes
from ordertally.session import materialize
from ordertally.sources.tables import table_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds of spans in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")

SHORTEST_RANDOM = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: A test rejects randomness below this probability.
REJECT = 1e-4
#: How often ordinary text goes on with the same class of characters.
SAME_CLASS = 0.9
FALSE_DISCOVERY_RATE = 0.01
#: Probabilities are counted in steps of a hundredth of a natural logarithm, up to this many.
STEPS = 20_000
#: Characters of candidates that are tested together.
TOGETHER = 500_000

_CODES = {name: np.array([letters.find(chr(c)) for c in range(256)]) for name, letters in ALPHABETS.items()}
#: Small letters, capitals, digits and the rest, and how many characters each class has.
_CLASS = np.array([0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit() else 3 for c in range(256)])
_CLASS_SIZE = np.array([26, 26, 10, 4])


@dataclass
class Strings:
    """Strings laid end to end: a value for each character, and the length of each string."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def sums(self, x: np.ndarray) -> np.ndarray:
        """The sum of ``x`` over the characters of each string."""
        return np.add.reduceat(x, self.starts)

    def pair_sums(self, x: np.ndarray) -> np.ndarray:
        """The sum over each string of ``x``, which has a value for every two neighbouring characters."""
        x = np.concatenate([[0], x])
        x[self.starts] = 0
        return self.sums(x)


def uniformity(s: Strings, size: int) -> np.ndarray:
    """How far the characters are from equally likely, in standard deviations (chi-squared, by the cube-root approximation)."""
    n = len(s.lengths)
    counts = np.bincount(np.repeat(np.arange(n) * size, s.lengths) + s.values, minlength=n * size).reshape(n, size)
    expected = s.lengths / size
    chi = ((counts - expected[:, None]) ** 2).sum(axis=1) / expected
    spread = 2 / (9 * (size - 1))
    return ((chi / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread)


def runs(s: Strings, size: int) -> np.ndarray:
    """How far changes between the alphabet's halves are from as many as chance makes, in standard deviations."""
    high = s.values >= size // 2
    a = s.sums(high.astype(np.int64))
    mean = 1 + 2 * a * (s.lengths - a) / s.lengths
    spread = (mean - 1) * (mean - 2) / (s.lengths - 1)
    changes = 1 + s.pair_sums((high[1:] != high[:-1]).astype(np.int64))
    # Characters of one half only are no chance.
    return np.divide(np.abs(changes - mean), np.sqrt(np.maximum(spread, 0)), out=np.full(len(a), np.inf), where=spread > 0)


def serial_correlation(s: Strings) -> np.ndarray:
    """How far characters are from independent of the one before, in standard deviations."""
    x = s.values - np.repeat(s.sums(s.values) / s.lengths, s.lengths)
    total = s.sums(x * x)
    return np.divide(np.abs(s.pair_sums(x[1:] * x[:-1])) * np.sqrt(s.lengths), total, out=np.full(len(total), np.inf), where=total > 0)


def passes(s: Strings, size: int) -> np.ndarray:
    """Whether no test rejects that a string's characters are random ones of an alphabet of ``size``."""
    one_side, both_sides = (NormalDist().inv_cdf(1 - p) for p in (REJECT, REJECT / 2))
    return (uniformity(s, size) <= one_side) & (runs(s, size) <= both_sides) & (serial_correlation(s) <= both_sides)


def random_log_chances(words: list[str]) -> np.ndarray:
    """Log chance of an ordinary origin under the best encoding in which a word passes as random; NaN if it passes in none."""
    text = np.frombuffer("".join(words).encode("ascii"), np.uint8)
    lengths = np.array([len(w) for w in words])
    kinds = Strings(_CLASS[text], lengths)
    before, now = kinds.values[:-1], kinds.values[1:]
    ordinary = np.where(before == now, SAME_CLASS / _CLASS_SIZE[now], (1 - SAME_CLASS) / (66 - _CLASS_SIZE[before]))
    ordinary = kinds.pair_sums(np.log(ordinary))
    best, tried = np.full(len(words), np.nan), np.zeros(len(words))
    for name, letters in ALPHABETS.items():
        values = _CODES[name][text]
        fits = np.logical_and.reduceat(values >= 0, kinds.starts)
        tried += fits
        if fits.any():
            passed = fits.copy()
            passed[fits] = passes(Strings(values[np.repeat(fits, lengths)], lengths[fits]), len(letters))
            # A bound on the chance that ordinary text favours this alphabet as much as the word does.
            chance = np.where(passed, ordinary + (lengths - 1) * math.log(len(letters)), np.nan)
            best = np.fmin(best, chance)
    return np.minimum(best + np.log(np.maximum(tried, 1)), 0)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all spans of known form, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, known: list[tuple[int, int, int]]) -> tuple[int, list[tuple[int, int, int, float]]]:
    """How many strings that touch no known span were tested, and start, kind, end and log chance of those that pass as random."""
    spans = np.array([m.span() for m in CANDIDATE.finditer(text)], dtype=np.int64).reshape(-1, 2)
    if known:
        starts, ends = np.array([k[0] for k in known]), np.maximum.accumulate([k[2] for k in known])
        earlier = np.searchsorted(starts, spans[:, 1])  # known spans that start before the end of each string
        spans = spans[(earlier == 0) | (ends[earlier - 1] <= spans[:, 0])]
    found, part = [], np.cumsum(spans[:, 1] - spans[:, 0]) // TOGETHER
    for some in np.split(spans, np.flatnonzero(np.diff(part)) + 1):
        if len(some):
            chances = random_log_chances([text[a:b] for a, b in some.tolist()])
            found += [(a, 3, b, c) for (a, b), c in zip(some.tolist(), chances.tolist(), strict=True) if c == c]
    return len(spans), found


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("chance", pa.float64())])
_SCANNED = "doc_id long, spans array<struct<start: long, kind: int, end: long, chance: double>>, tested long"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each text. A quick automaton first finds the texts that can have any."""
    for batch in by_bytes(batches):
        texts = pc.fill_null(batch.column("text"), "")
        named = pc.match_substring_regex(texts, "(password|passwd|secret|token|api_?key)[\"']? *[:=]", ignore_case=True)
        long = pc.match_substring_regex(texts, "[A-Za-z0-9+/_-]{%d}" % SHORTEST_RANDOM)
        spans: list[list[dict]] = [[]] * batch.num_rows
        tested = np.zeros(batch.num_rows, dtype=np.int64)
        for i in np.flatnonzero(pc.or_(named, long).to_numpy(zero_copy_only=False)).tolist():
            text = texts[i].as_py()
            known = known_spans(text)
            tested[i], random = random_spans(text, known)
            found = sorted([(*x, None) for x in known] + random, key=lambda x: x[:2])
            spans[i] = [dict(zip(("start", "kind", "end", "chance"), x, strict=True)) for x in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), pa.array(tested)], names=["doc_id", "spans", "tested"])


def discovery_limit(chances: DataFrame, tested: int, rate: float = FALSE_DISCOVERY_RATE) -> float:
    """The largest log chance to admit by the Benjamini-Hochberg rule among ``tested`` strings.

    ``chances`` has a column ``chance`` for those that passed. Chances are counted in
    steps, so no more than a fixed number of counts leaves the executors.
    """
    step = F.least(F.floor(-100 * F.col("chance")), F.lit(STEPS)).alias("step")
    counts = {row.step: row["count"] for row in chances.groupBy(step).count().collect()}
    admitted, limit = 0, -math.inf
    for s in sorted(counts, reverse=True):
        admitted += counts[s]
        if -s / 100 <= math.log(admitted * rate / tested):
            limit = -s / 100
    return limit


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """doc_id and spans (start, kind as a number in KINDS, end, chance) of every row of ``docs``."""
    scanned = materialize(docs.select("doc_id", "text").mapInArrow(_scan, _SCANNED), "secret-spans")
    tested = scanned.agg(F.sum("tested").alias("tested")).first().tested
    limit = discovery_limit(scanned.select(F.explode("spans").alias("s")).select("s.chance").where("chance is not null"), tested, rate)
    return scanned.select("doc_id", F.filter("spans", lambda s: s.chance.isNull() | (s.chance <= limit)).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans as text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(docs)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s.kind < 3)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
