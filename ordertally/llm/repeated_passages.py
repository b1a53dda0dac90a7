"""Passages that documents repeat from earlier ones, found by Aho-Corasick automata over words.

A window is a fixed number of consecutive words of one document. A word is
removed if a window that covers it also stands in a document with a smaller
doc_id. The work takes four steps over documents dealt to shards by doc_id:

1. Every shard sends hashes of its windows to where equal hashes meet.
2. There, windows found in several shards are reported to the shard of the
   smallest document that has them.
3. That shard sends the passages these windows form, as text, to the other
   shards that need them.
4. Every shard compiles the passages it got into an automaton and streams all
   its documents through it. Each match is a window with the smallest document
   that has it.

A window travels once for each shard it is in, however many documents repeat
it, so a passage that a third of all documents share is no burden on one task.

Defined results: a null text has no words; rows without doc_id are left out;
documents with equal doc_ids take nothing from each other.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.words import Words, ngrams, split_words
from ordertally.sources.tables import table_path

WINDOW = 13
#: Text in one shard, about. There are two to the power of LEAST_BITS shards at least.
SHARD_BYTES = 8_000_000
LEAST_BITS = 8


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows, and the position of each one's first word."""
    grams = ngrams(words.hashes(), size)
    at = np.flatnonzero(words.doc[: len(grams)] == words.doc[size - 1 :]) if len(grams) else np.empty(0, dtype=np.int64)
    return grams[at], at


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _first_of_each(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every distinct hash, ordered: where its smallest id stands."""
    order = np.lexsort((ids, hashes))
    ordered = hashes[order]
    return order[np.r_[True, ordered[1:] != ordered[:-1]]] if len(order) else order


def _announce(size: int, bits: int):
    """Step 1: the distinct windows of a shard with the smallest document of each, as one row for each meeting place."""

    def run(docs: pa.Table) -> pa.Table:
        words = split_words(_column(docs, "text"))
        hashes, at = _windows(words, size)
        ids = docs.column("doc_id").to_numpy()[words.doc[at]]
        first = _first_of_each(hashes, ids)
        hashes, ids = hashes[first], ids[first]
        place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        order = np.lexsort((ids, place))
        hashes, ids, place = hashes[order], ids[order], place[order]
        # The place holds a hash's first byte, so seven are left to send.
        rest = hashes.view(np.uint8).reshape(-1, 8)[:, :7]
        cuts = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True]) if len(place) else np.zeros(1, dtype=np.int64)
        rows = []
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            runs = np.flatnonzero(np.r_[True, ids[i + 1 : j] != ids[i : j - 1], True])
            rows.append((int(place[i]), rest[i:j].tobytes(), ids[i + runs[:-1]].tobytes(), np.diff(runs).astype(np.int32).tobytes()))
        places, sent, documents, counts = zip(*rows, strict=True) if rows else ((), (), (), ())
        shard = pa.array([docs.column("shard")[0].as_py()] * len(rows), pa.int64())
        return pa.table(
            {
                "place": pa.array(places, pa.int64()),
                "shard": shard,
                "hashes": pa.array(sent, pa.binary()),
                "documents": pa.array(documents, pa.binary()),
                "counts": pa.array(counts, pa.binary()),
            }
        )

    return run


def _match(bits: int):
    """Step 2: for windows in several shards, tell the smallest document's shard who else has them."""

    def run(sent: pa.Table) -> pa.Table:
        hashes, ids, shards = [], [], []
        place = np.uint64(sent.column("place")[0].as_py())
        for shard, rest, documents, counts in zip(*(sent.column(c).to_pylist() for c in ("shard", "hashes", "documents", "counts")), strict=True):
            full = np.zeros((len(rest) // 7, 8), dtype=np.uint8)
            full[:, :7] = np.frombuffer(rest, dtype=np.uint8).reshape(-1, 7)
            hashes.append(full.view(np.uint64).ravel() | (place << np.uint64(64 - bits)))
            ids.append(np.repeat(np.frombuffer(documents, dtype=np.int64), np.frombuffer(counts, dtype=np.int32)))
            shards.append(np.full(len(full), shard, dtype=np.int32))
        hashes, ids, shards = np.concatenate(hashes), np.concatenate(ids), np.concatenate(shards)
        order = np.lexsort((ids, hashes))
        hashes, shards = hashes[order], shards[order]
        fresh = np.ones(len(hashes), dtype=bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        owner = shards[np.maximum.accumulate(np.where(fresh, np.arange(len(hashes)), 0))]
        hashes, target, owner = hashes[~fresh], shards[~fresh], owner[~fresh]
        order = np.argsort(owner, kind="stable")
        hashes, target, owner = hashes[order], target[order], owner[order]
        cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True]) if len(owner) else np.zeros(1, dtype=np.int64)
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        return pa.table(
            {
                "shard": pa.array([int(owner[i]) for i, _ in spans], pa.int64()),
                "hashes": pa.array([hashes[i:j].tobytes() for i, j in spans], pa.binary()),
                "targets": pa.array([target[i:j].tobytes() for i, j in spans], pa.binary()),
            }
        )

    return run


def _send_passages(size: int):
    """Step 3: the text of passages for every shard that repeats them, this one included."""

    def run(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _PASSAGES.empty_table()
        shard = docs.column("shard")[0].as_py()
        words = split_words(_column(docs, "text"))
        hashes, at = _windows(words, size)
        ids = docs.column("doc_id").to_numpy()
        own = ids[words.doc[at]]
        first = _first_of_each(hashes, own)
        distinct, start = hashes[first], at[first]
        asked = np.frombuffer(b"".join(wanted.column("hashes").to_pylist()), dtype=np.uint64)
        targets = np.frombuffer(b"".join(wanted.column("targets").to_pylist()), dtype=np.int32)
        # Windows that a larger document of this shard repeats.
        again = np.unique(np.searchsorted(distinct, hashes[own > own[first][np.searchsorted(distinct, hashes)]])) if len(first) else first
        begin = np.r_[start[np.searchsorted(distinct, asked)], start[again]]
        targets = np.r_[targets, np.full(len(again), shard, dtype=np.int32)]
        order = np.lexsort((begin, targets))
        begin, targets = begin[order], targets[order]
        new = np.ones(len(begin) + 1, dtype=bool)
        new[1:-1] = (begin[1:] != begin[:-1] + 1) | (targets[1:] != targets[:-1]) | (words.doc[begin[1:]] != words.doc[begin[:-1]])
        cuts = np.flatnonzero(new) if len(begin) else np.zeros(1, dtype=np.int64)
        low, high = begin[cuts[:-1]], begin[cuts[1:] - 1] + size - 1
        data = words.data.tobytes()
        passages = [data[a:b] for a, b in zip(words.starts[low].tolist(), words.ends[high].tolist(), strict=True)]
        return pa.table([pa.array(targets[cuts[:-1]].astype(np.int64)), pa.array(ids[words.doc[low]]), pa.array(passages, pa.binary())], schema=_PASSAGES)

    return run


_PASSAGES = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("passage", pa.binary())])


class PassageAutomaton:
    """All windows of some passages (at least one), each with the smallest document that has it.

    The automaton reads a word as two characters, so that no node has more than
    about the square root of the vocabulary as children, which it searches one
    by one. First and second characters differ, so matches begin with a word.
    """

    def __init__(self, passages: pa.Array, ids: np.ndarray, size: int):
        words = split_words(passages)
        hashes = words.hashes()
        windows, at = _windows(words, size)
        self.owners = ids[words.doc[at]]
        first = _first_of_each(windows, self.owners)
        self.known = np.unique(hashes)
        self.base = int(len(self.known) ** 0.5) + 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        spelled = self.spell(hashes)
        for begin, place in zip((2 * at[first]).tolist(), first.tolist(), strict=True):
            self.automaton.add_word(spelled[begin : begin + 2 * size], place)
        self.automaton.make_automaton()

    def spell(self, hashes: np.ndarray) -> str:
        """Two characters for each word; two null characters for words that no passage has."""
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        pair = np.stack([place // self.base + self.base + 1, place % self.base + 1], axis=1)
        pair[self.known[place] != hashes] = 0
        return pair.astype("<u4").tobytes().decode("utf-32-le")

    def matches(self, spelled: str) -> tuple[np.ndarray, np.ndarray]:
        """For every known window in a document: the place of its last word, and its smallest document."""
        found = np.array(list(self.automaton.iter(spelled)), dtype=np.int64).reshape(-1, 2)
        return found[:, 0] // 2, self.owners[found[:, 1]]


def _remove(size: int):
    """Step 4: stream all documents of a shard through its automaton."""

    def run(docs: pa.Table, passages: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _KEPT.empty_table()
        words = split_words(_column(docs, "text"))
        ids = docs.column("doc_id").to_numpy()
        removed = np.zeros(len(words.starts) + 1, dtype=np.int32)
        if passages.num_rows:
            automaton = PassageAutomaton(_column(passages, "passage"), passages.column("doc_id").to_numpy(), size)
            spelled = automaton.spell(words.hashes())
            for row, (i, j) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                if j - i >= size:
                    last, owner = automaton.matches(spelled[2 * i : 2 * j])
                    ends = i + last[owner < ids[row]]
                    removed[ends - size + 1] += 1
                    removed[ends + 1] -= 1
        gone = np.cumsum(removed[:-1]) > 0
        total = np.r_[0, np.cumsum(gone)][words.first]
        kept = []
        for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if i == j:
                kept.append(b"")
            elif not gone[i:j].any():
                kept.append(b" ".join(words.data[words.starts[i] : words.ends[j - 1]].tobytes().split()))
            else:
                kept.append(b" ".join(w for w, out in zip(words.text(i, j), gone[i:j].tolist(), strict=True) if not out))
        return pa.table(
            [pa.array(ids), pa.array(np.diff(words.first)), pa.array(np.diff(total)), pa.array(kept, pa.binary()).cast(pa.string())], schema=_KEPT
        )

    return run


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (kept words, joined by one space) of every document.

    ``docs`` needs the columns doc_id and text; others are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_BITS, (total // SHARD_BYTES).bit_length())
    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits)))
    sent = dealt.groupBy("shard").applyInArrow(_announce(size, bits), "place long, shard long, hashes binary, documents binary, counts binary")
    wanted = sent.groupBy("place").applyInArrow(_match(bits), "shard long, hashes binary, targets binary")
    passages = dealt.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(_send_passages(size), "shard long, doc_id long, passage binary")
    return (
        dealt.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(_remove(size), "doc_id long, n_words long, n_removed long, kept_text string")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words left after removing passages of 13 words or more that an earlier document has."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
