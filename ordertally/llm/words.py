"""Words of whole Arrow batches as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Splitting and hashing look at all texts of a
batch at once, so no Python object is made for a word. A null text has no
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are looked at together; a longer text is taken alone.
BATCH_BYTES = 2_000_000
HASH_BLOCK_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(base), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLES = {"size": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _TABLES["size"] < n:
        size = max(n, HASH_BLOCK_BYTES + 4096)
        _TABLES.update(size=size, up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    return _TABLES["up"], _TABLES["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit numbers over all output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """All words of some texts, in order.

    ``doc`` is the position of each word's text, ``first`` the position of each
    text's first word (one more entry than texts).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        i, n = 0, len(out)
        while i < n:
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + HASH_BLOCK_BYTES, "right")))
            low, high = int(self.starts[i]), int(self.ends[j - 1])
            up, down = _power_tables(high - low + 1)
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum((self.data[low:high] + np.uint64(1)) * up[: high - low], out=sums[1:])
            at, end = self.starts[i:j] - low, self.ends[i:j] - low
            out[i:j] = (sums[end] - sums[at]) * down[at]
            i = j
        return mix(out)

    def text(self, i: int, j: int) -> list[bytes]:
        """The words from i up to j."""
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[i:j].tolist(), self.ends[i:j].tolist(), strict=True)]


#: For words without punctuation: letters and digits, and all bytes of characters beyond ASCII.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[48:58] = PLAIN[65:91] = PLAIN[97:123] = PLAIN[128:] = True


def split_words(texts: pa.Array, lower: bool = False, made_of: np.ndarray = _IS_WORD) -> Words:
    """The words of a string column; ``lower`` turns A-Z into a-z first, ``made_of`` marks the bytes of words."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[low:high] if high > low else np.empty(0, dtype=np.uint8)
    bounds = bounds - low
    if lower:
        raw = _LOWER[raw]
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = made_of[raw]
    before = np.zeros(len(raw) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[bounds] = False  # no word crosses from one text into the next
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[bounds] = False
    ends = np.flatnonzero(~after[1:] & inside[:-1]) + 1
    first = np.searchsorted(starts, bounds)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(raw, starts, ends, doc, first)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive word hashes; those that cross texts are for the caller to leave out."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    factor = 0xD6E8FEB86659FD93
    for k in range(n):
        total += hashes[k : k + count] * np.uint64(pow(factor, k + 1, 1 << 64))
    return mix(total)


def by_bytes(batches, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column`` at most, or one row."""
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            done = int(ends[i - 1]) if i else 0
            j = max(i + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(i, j - i)
            i = j
