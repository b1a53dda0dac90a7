"""Language of whole texts in two steps: its family first, then the language within the family.

Families are told apart by one linear classifier each. Within a family, every
two languages have a linear support vector machine of their own, and the
language that wins most of these duels is the answer. All classifiers see the
mean of learned weights over the text's byte trigrams (A-Z as a-z), so a text
of any length is scored in one pass.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
languages without a listed family form a family together; if nothing can be
learned, every text is ``und``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.words import by_bytes
from ordertally.sources.tables import table_path

TRIGRAMS = 4096
#: About so many texts of each language are learned from, those with the least hash of their doc_id.
TRAINING_TEXTS = 500
UNKNOWN = "und"

#: Closely related languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "da", "sv", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bg", "mk"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "uralic": ("fi", "et", "hu"),
}

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), "other")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram number at every byte of some texts, each text's bounds, and which texts have a letter.

    Texts are set apart by spaces, so that a text's first and last letters count as word edges.
    """
    plain = pc.fill_null(texts, "").to_pylist()
    coded = [b" " + text.encode() + b"  " for text in plain]
    bounds = np.r_[0, np.cumsum([len(x) for x in coded])]
    data = np.frombuffer(b"".join(coded), dtype=np.uint8)
    low = _FOLD[data]
    code = np.zeros(len(low), dtype=np.uint32)
    code[:-2] = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA6B) + low[2:] * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    lettered = np.diff(np.r_[0, np.cumsum(_LETTER[data])][bounds]) > 0
    for i in np.flatnonzero(~lettered).tolist():
        lettered[i] = any(map(str.isalpha, plain[i]))
    return (code % np.uint32(TRIGRAMS)).astype(np.int32), bounds, lettered


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language and trigram shares of each text."""
    for batch in by_bytes(batches):
        code, bounds, lettered = _trigrams(batch.column("text"))
        rows = [
            (np.bincount(code[i : j - 2], minlength=TRIGRAMS) / max(1, j - i - 2)).astype(np.float16).tobytes()
            for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "shares"]).filter(pa.array(lettered))


def fit_linear(x: np.ndarray, positive: np.ndarray, steps: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps; both sides weigh the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weigh = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    a = np.concatenate([x, np.ones((len(x), 1), dtype=np.float32)], axis=1)
    rate = 0.5 / float((weigh * (a**2).sum(axis=1)).sum() + decay)
    w = ahead = np.zeros(a.shape[1], dtype=np.float32)
    for k in range(steps):
        short = np.maximum(0, 1 - y * (a @ ahead))
        after = ahead - rate * (decay * ahead - 2 * a.T @ (weigh * y * short))
        ahead = after + k / (k + 3) * (after - w)
        w = after
    return w[:-1], float(w[-1])


@dataclass
class LanguageModel:
    """One column of ``weights`` for each family, then one for each pair of languages of one family."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        code, bounds, lettered = _trigrams(texts)
        if not self.families:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        lengths = np.diff(bounds) - 2
        margins = np.stack([np.add.reduceat(column[code], bounds[:-1]) for column in self.weights.T], axis=1)
        tail = code[np.stack([bounds[1:] - 2, bounds[1:] - 1])]  # these two reach into the next text
        margins = (margins - self.weights[tail].sum(axis=0)) / lengths[:, None] + self.bias
        names = list(self.families)
        family = margins[:, : len(names)].argmax(axis=1)
        certain = 1 / (1 + np.exp(-4 * np.clip(margins[np.arange(len(family)), family], -8, 8)))
        found, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for f, name in enumerate(names):
            languages, at = self.families[name], np.flatnonzero((family == f) & lettered)
            votes, worst = np.zeros((len(at), len(languages))), np.full((len(at), len(languages)), 8.0)
            for k, (one, two) in enumerate(self.pairs, len(names)):
                if one in languages:
                    i, j, margin = languages.index(one), languages.index(two), margins[at, k]
                    votes[:, i] += margin >= 0
                    votes[:, j] += margin < 0
                    worst[:, i], worst[:, j] = np.minimum(worst[:, i], margin), np.minimum(worst[:, j], -margin)
            best = (votes + 1e-3 * worst).argmax(axis=1)
            found[at] = np.array(languages, dtype=object)[best]
            score[at] = certain[at] / (1 + np.exp(-4 * np.clip(worst[np.arange(len(at)), best], -8, 8)))
        return found.tolist(), score


def train_languages(docs: DataFrame, learn_from: Column | None = None, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from text and lang of the rows of ``docs`` where ``learn_from`` holds, about ``texts`` of each language."""
    usable = docs.where("lang is not null and text is not null and doc_id is not null")
    if learn_from is not None:
        usable = usable.where(learn_from)
    sizes = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}  # a row for each language
    if not sizes:
        return LanguageModel({}, [], np.zeros((TRIGRAMS, 0)), np.zeros(0))
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, texts / size)).otherwise(share)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * texts * len(sizes))
    found = chosen.select("lang", "text").mapInArrow(_shares, "lang string, shares binary").toArrow()
    rows = sorted(zip(found["lang"].to_pylist(), found["shares"].to_pylist(), strict=True))  # the same fit however Spark orders the rows
    languages = np.array([lang for lang, _ in rows], dtype=object)
    x = np.frombuffer(b"".join(shares for _, shares in rows), dtype=np.float16).reshape(len(rows), TRIGRAMS).astype(np.float32)
    scale = 1 / (np.sqrt(x.mean(axis=0)) + 1e-3)  # lifts rare trigrams
    x *= scale
    families: dict[str, list[str]] = {}
    for language in sorted(Counter(languages.tolist())):
        families.setdefault(family_of(language), []).append(language)
    member = np.array([family_of(language) for language in languages], dtype=object)
    pairs = [pair for members in families.values() for pair in combinations(members, 2)]
    fits = [fit_linear(x, member == family) for family in families]
    for one, two in pairs:
        of = (languages == one) | (languages == two)
        fits.append(fit_linear(x[of], languages[of] == one))
    return LanguageModel(families, pairs, np.stack([w * scale for w, _ in fits], axis=1).astype(np.float32), np.array([b for _, b in fits]))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_languages(docs, learn_from=~held_out)
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
