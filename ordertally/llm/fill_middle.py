"""Fill-in-the-middle training texts over seekable compressed text.

A text is stored as independent zstandard frames with the number of characters
up to the end of each. A cut at any character then opens one frame only: the
rearranged text takes all other frames over as they are, still compressed, and
is itself a row of frames. Digests stream through the frames in order. So a text
of any length takes the memory of one frame beyond its compressed form, and
further passes over a corpus with other cuts never read the raw texts again.

A text is cut in three at two characters drawn from its doc_id and a seed. With
the markers <P>, <S> and <M> for prefix, suffix and middle, the form ``psm`` is
<P>prefix<S>suffix<M>middle, ``spm`` is <S>suffix<P>prefix<M>middle, and
``plain`` the text as it was.

Defined results: a null text counts as an empty one; empty texts and texts that
hold a marker stay plain; every row counts by itself, so repeated rows give equal
rows; a null doc_id is drawn for as an empty one; an empty table stays empty.
Only doc_id and text are read, so other columns may have any name.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.batches import in_batches
from ordertally.session import materialize
from ordertally.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Bytes of text in one frame, about.
FRAME_BYTES = 1 << 16

#: Order of the marked parts in a rearranged text.
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_STORED = "doc_id long, ends array<long>, frames array<binary>, has_marker boolean"
_STORED_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("ends", pa.list_(pa.int64())), ("frames", pa.list_(pa.binary())), ("has_marker", pa.bool_())]
)


def _starts(data: bytes) -> np.ndarray:
    """Marks the first byte of every character of UTF-8 text."""
    return (np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80


def cut_frames(data: bytes, frame_bytes: int = FRAME_BYTES) -> Iterator[bytes]:
    """The text in pieces of about ``frame_bytes``, cut between characters."""
    at = 0
    while at < len(data):
        end = at + frame_bytes
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[at:end]
        at = end


def section(ends: list[int], frames: list[bytes], low: int, high: int) -> Iterator[tuple[bool, bytes]]:
    """Characters ``low`` up to ``high`` of a stored text, as (compressed?, bytes).

    Frames that lie inside are taken over compressed; those at a cut are opened.
    """
    i = bisect_right(ends, low)
    while low < high:
        first, end = (ends[i - 1] if i else 0), ends[i]
        if low == first and end <= high:
            yield True, frames[i]
        else:
            data = zstandard.decompress(frames[i])
            at = np.append(np.flatnonzero(_starts(data)), len(data))
            yield False, data[at[low - first] : at[min(high, end) - first]]
        low, i = end, i + 1


def joined(pieces: Iterator[tuple[bool, bytes]], compress) -> list[bytes]:
    """Frames for ``pieces``: open neighbours are compressed together, the others stay as they are."""
    out: list[bytes] = []
    for compressed, group in groupby(pieces, key=lambda p: p[0]):
        found = [data for _, data in group]
        if compressed:
            out += found
        elif data := b"".join(found):
            out.append(compress(data))
    return out


def rearrange(form: str, ends: list[int], frames: list[bytes], first_cut: int, second_cut: int, compress) -> list[bytes]:
    """The frames of a stored text in the given form."""
    if form == "plain":
        return frames
    bounds = {PREFIX: (0, first_cut), MIDDLE: (first_cut, second_cut), SUFFIX: (second_cut, ends[-1])}

    def pieces() -> Iterator[tuple[bool, bytes]]:
        for marker in LAYOUTS[form]:
            yield False, marker
            yield from section(ends, frames, *bounds[marker])

    return joined(pieces(), compress)


def original(form: str, frames: list[bytes], compress) -> list[bytes]:
    """The frames of the text that a rearranged one was made from.

    A marker lies whole in one frame, and the parts hold none, so the first
    of each kind in the layout's order is where its part starts.
    """
    if form == "plain":
        return frames
    parts: dict[bytes, list[tuple[bool, bytes]]] = {}
    ahead, part = list(LAYOUTS[form]), b""
    for frame in frames:
        data, at, whole = zstandard.decompress(frame), 0, True
        while ahead and (found := data.find(ahead[0], at)) >= 0:
            if part:
                parts[part].append((False, data[at:found]))
            part, whole = ahead.pop(0), False
            at = found + len(part)
            parts[part] = []
        parts[part].append((True, frame) if whole else (False, data[at:]))
    return joined((p for name in (PREFIX, MIDDLE, SUFFIX) for p in parts[name]), compress)


def digest(frames: list[bytes]) -> str:
    """Hex SHA-256 of the text in ``frames``, opened one after the other."""
    total = hashlib.sha256()
    for frame in frames:
        total.update(zstandard.decompress(frame))
    return total.hexdigest()


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress

    def rows():
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                data = text.as_py() or b""
                ends, frames, n = [], [], 0
                for piece in cut_frames(data):
                    n += int(np.count_nonzero(_starts(piece)))
                    ends.append(n)
                    frames.append(compress(piece))
                marked = any(marker in data for marker in (PREFIX, SUFFIX, MIDDLE))
                yield sum(map(len, frames)), (doc_id, ends, frames, marked)

    return in_batches(rows(), _STORED_ARROW)


def compress_texts(docs: DataFrame) -> DataFrame:
    """Every text of ``docs`` as frames, with the characters up to the end of each and whether it holds a marker."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_store, _STORED)


def _draw(seed: int, i: int) -> Column:
    """The i-th number below 2**32 drawn for a doc_id."""
    spelled = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(spelled, 256), 8 * i + 1, 8), 16, 10).cast("long")


def _rearrange_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        names = ("form", "ends", "frames", "first_cut", "second_cut")
        output = [rearrange(*[v.as_py() for v in row], compress) for row in zip(*map(batch.column, names), strict=True)]
        kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(output, pa.list_(pa.binary()))], names=[*kept, "output"])


def fill_in_middle(stored: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange stored texts: doc_id, n (characters), form, prefix_chars, middle_chars and the frames ``output``.

    ``plain_percent`` of the texts stay as they are; of the others,
    ``spm_percent`` have the suffix first. The two lengths are null in plain texts.
    """
    n = F.when(F.size("ends") > 0, F.element_at("ends", -1)).otherwise(F.lit(0)).cast("long")
    cuts = [F.pmod(_draw(seed, i), F.col("n") + 1) for i in (0, 1)]
    plain = (F.col("n") == 0) | F.col("has_marker") | (_draw(seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < spm_percent, "spm").otherwise("psm")
    drawn = (
        stored.withColumn("n", n)
        .withColumns({"first_cut": F.least(*cuts), "second_cut": F.greatest(*cuts), "form": form})
        .withColumn("prefix_chars", F.when(F.col("form") != "plain", F.col("first_cut")))
        .withColumn("middle_chars", F.when(F.col("form") != "plain", F.col("second_cut") - F.col("first_cut")))
        .drop("has_marker")
    )
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    return drawn.mapInArrow(_rearrange_batches, schema)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])

    def rows():
        for batch in batches:
            for row in zip(*map(batch.column, ("doc_id", "form", "output")), strict=True):
                doc_id, form, frames = (v.as_py() for v in row)
                text = b"".join(map(zstandard.decompress, frames))
                yield len(text), (doc_id, form, text.decode())

    return in_batches(rows(), schema)


def example_texts(examples: DataFrame) -> DataFrame:
    """The rearranged texts as strings: doc_id, form and text, ready for a tokenizer."""
    return examples.select("doc_id", "form", "output").mapInArrow(_text_batches, "doc_id long, form string, text string")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        kept = [name for name in batch.schema.names if name != "output"]
        written, restored = [], []
        for form, frames in zip(batch.column("form").to_pylist(), batch.column("output"), strict=True):
            frames = frames.as_py()
            written.append(digest(frames))
            restored.append(written[-1] if form == "plain" else digest(original(form, frames, compress)))
        columns = [*map(batch.column, kept), pa.array(written), pa.array(restored)]
        yield pa.RecordBatch.from_arrays(columns, names=[*kept, "output_sha256", "restored_sha256"])


def example_digests(examples: DataFrame) -> DataFrame:
    """Replace ``output`` by its SHA-256 and that of the text restored from it."""
    fields = ", ".join(f"{name} {kind}" for name, kind in examples.drop("output").dtypes)
    return examples.mapInArrow(_digest_batches, f"{fields}, output_sha256 string, restored_sha256 string")


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return example_digests(fill_in_middle(materialize(compress_texts(docs), "text-frames")))
