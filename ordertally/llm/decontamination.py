"""Benchmark items inside documents, found despite a few changed words.

An item of n words may differ in k words, a tenth of them. If it is cut into
k + 1 pieces, at least one piece must stand in the document unchanged
(pigeonhole principle). So the pieces' beginnings are looked up at every word
of every document, and around each hit Myers' bit-parallel algorithm finds the
least number of inserted, deleted and replaced words. Words are compared
without case and punctuation.

Items go to the tasks in blocks of bounded size, each block in a pass of its
own over the documents' words; benchmarks usually fit one.

Defined results: null texts and texts without words hold no item, and items
without words are held by no document; repeated items and rows are all
reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.words import PLAIN, by_bytes, ngrams, split_words
from ordertally.sources.tables import table_path

#: One changed word is allowed for so many words of an item.
WORDS_PER_EDIT = 10
#: Words at the beginning of a piece that are looked up.
SEED = 5
#: Bytes of benchmark text that go to the tasks at once.
BLOCK_BYTES = 4_000_000
_BITS = 20


def _plain_words(texts: pa.Array):
    return split_words(pc.utf8_lower(texts), made_of=PLAIN)


@dataclass
class Items:
    """A block of benchmark items, ready to be looked up."""

    ids: list[int]
    words: list[list[int]]
    seeds: dict[int, dict[int, list[tuple[int, int]]]] = field(default_factory=dict)
    filters: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, ids: list[int], texts: pa.Array) -> Items:
        split = _plain_words(texts)
        hashes, first = split.hashes(), split.first
        items = cls(ids, [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)])
        for item, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            n = b - a
            pieces = n // WORDS_PER_EDIT + 1
            for p in range(pieces if n else 0):
                begin, end = n * p // pieces, n * (p + 1) // pieces
                size = min(SEED, end - begin)
                seed = int(ngrams(hashes[a + begin : a + begin + size], size)[0])
                items.seeds.setdefault(size, {}).setdefault(seed, []).append((item, begin))
        for size, seeds in items.seeds.items():
            there = np.zeros(1 << _BITS, dtype=bool)
            there[np.fromiter(seeds, dtype=np.uint64, count=len(seeds)) >> np.uint64(64 - _BITS)] = True
            items.filters[size] = there
        return items

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Row, item, edits, first word and word after the last one: the best place of each item in each text that holds it."""
        split = _plain_words(texts)
        hashes, first = split.hashes(), split.first
        near: dict[tuple[int, int], set[int]] = {}
        for size, seeds in self.seeds.items():
            grams = ngrams(hashes, size)
            for at in np.flatnonzero(self.filters[size][grams >> np.uint64(64 - _BITS)]).tolist():
                row = int(split.doc[at])
                if at + size <= first[row + 1]:
                    for item, offset in seeds.get(int(grams[at]), ()):
                        near.setdefault((row, item), set()).add(at - offset)
        found = []
        for (row, item), starts in near.items():
            pattern = self.words[item]
            edits = len(pattern) // WORDS_PER_EDIT
            best, done = None, -1
            for start in sorted(starts):
                if start <= done:  # this place was searched from the hit before
                    continue
                low = max(int(first[row]), start - edits)
                high = min(int(first[row + 1]), start + len(pattern) + 2 * edits)
                done = start + edits
                distance, end = best_match(pattern, hashes[low:high].tolist())
                if distance <= edits and (best is None or distance < best[0]):
                    back, length = best_match(pattern[::-1], hashes[low : low + end][::-1].tolist(), distance)
                    best = (back, low + end - length - int(first[row]), low + end - int(first[row]))
            if best:
                found.append((row, item, *best))
        return found


def best_match(pattern: list[int], text: list[int], stop_at: int = -1) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where that part ends.

    Myers' algorithm keeps a whole column of the distance table as two bit
    vectors, one bit for each word of the pattern. The first end with a
    distance of ``stop_at`` or less is taken.
    """
    m = len(pattern)
    where: dict[int, int] = {}
    for i, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m  # bits: the next cell below is one more, one less
    best, end = m, 0
    for j, word in enumerate(text, 1):
        equal = where.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        straight = equal | down
        up = right_down | ~(straight | right_up) & full
        down = right_up & straight
        if score < best:
            best, end = score, j
            if best <= stop_at:
                break
    return best, end


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items (columns item_id and text), in blocks of about BLOCK_BYTES."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks().sort_by([("item_id", "ascending"), ("text", "ascending")])
        if part.num_rows:
            yield Items.of(part["item_id"].to_pylist(), pa.concat_arrays(part["text"].chunks))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id, edits, item_words, start_word, end_word (exclusive) of the best place."""

    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches):
                found = items.find(batch.column("text"))
                columns = list(zip(*found, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                        pa.array([items.ids[i] for i in columns[1]], pa.int64()),
                        pa.array(columns[2], pa.int64()),
                        pa.array([len(items.words[i]) for i in columns[1]], pa.int64()),
                        pa.array(columns[3], pa.int64()),
                        pa.array(columns[4], pa.int64()),
                    ],
                    names=schema.replace(" long", "").split(", "),
                )

        return run

    schema = "doc_id long, item_id long, edits long, item_words long, start_word long, end_word long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = [texts.mapInArrow(search(items), schema) for items in benchmark_blocks(benchmark)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""

    def clean(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, *_ in items.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return run

    for items in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, whole or with a few words changed."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
