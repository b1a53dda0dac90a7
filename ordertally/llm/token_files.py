"""Token ids of a corpus in raw binary files, with constant-time access by document.

The ids of all documents, each followed by an end id, lie one after the other in
ascending order of doc_id, in shard files of raw little-endian numbers: 16 bits
each if the vocabulary allows, else 32. A training job maps such a file into
memory as it is.

An index finds a document's ids without a search. Keys are dealt by hash to index
files of bounded size; each holds a minimal perfect hash function (levels of
bits, in which every key has one bit to itself) that maps its n keys to the
numbers 0 to n - 1. Under that number stand the shard, offset and length of the
document, and a fingerprint of its key, by which an unknown key is noticed.

A folder of token files holds, beside the files, three Parquet tables:
``documents`` (the keys), ``shards`` and ``index`` (the files of each kind). Tasks
write files under new names and report them, and a table's commit decides which
of them count. So an attempt that is lost or repeated leaves no trace but a file
that nothing refers to.

Defined results: a null text counts as an empty one and gives the end id alone;
rows that share a doc_id are told apart by ``copy``, counted from 0; a null doc_id
comes first; an empty table gives empty tables. Only doc_id and text are read.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.batches import in_batches
from ordertally.llm.words import Words, by_bytes, mix
from ordertally.session import materialize, new_work_dir
from ordertally.sources.tables import table_path

#: Bytes of text whose ids share a file, about. The driver keeps one number for each such file.
SHARD_BYTES = 256_000_000
#: Keys that share an index file, about.
INDEX_KEYS = 1_000_000
#: Parts of texts up to this many bytes are remembered with their ids, up to this many parts.
SHORT_PART, REMEMBERED = 48, 1_000_000
#: Bits for each key that a level of the hash function starts with.
BITS_PER_KEY = 2


# Encoding


def text_parts(texts: pa.Array, at_lines: bool = False) -> Words:
    """The texts cut before every single space between two characters that are surely not white space.

    Tokenizers never join characters across such a place. With ``at_lines``,
    texts are also cut after every such line feed. Beside a character that begins
    like one of the white space characters beyond ASCII, nothing is cut.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    solid = raw > 32
    doubtful = (raw == 0xC2) | ((raw >= 0xE1) & (raw <= 0xE3))  # first bytes of U+0085, U+00A0, U+1680, U+2000 to U+3000
    alone = np.zeros(len(raw) + 1, dtype=bool)
    if len(raw) > 2:
        alone[1:-2] = ~solid[1:-1] & solid[:-2] & solid[2:] & ~doubtful[2:]
        alone[2:-1] &= ~doubtful[:-2]
        alone[3:-1] &= ~doubtful[:-3]
    alone[bounds] = False
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[:-1] = alone[:-1] & (raw == 32)
    if at_lines:
        cut[1:] |= alone[:-1] & (raw == 10)
    cut[bounds] = True
    starts = np.flatnonzero(cut[:-1])
    first = np.searchsorted(starts, bounds)
    ends = np.append(starts[1:], len(raw))[: len(starts)]
    return Words(raw, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


class IdEncoder:
    """Token ids of whole columns of texts; a part that was seen before is not encoded again."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        one, two, both = (x.ids for x in self.tokenizer.encode_batch(["a\n", "b", "a\nb"], add_special_tokens=False))
        self.at_lines = one + two == both  # not so where a text's start counts as a space
        self.known: dict[int, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        parts = text_parts(texts, self.at_lines)
        keys = parts.hashes()
        long = np.flatnonzero(parts.ends - parts.starts > SHORT_PART)
        keys[long] = long  # every long part is one of its own
        unique, at, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        found = list(map(self.known.get, unique.tolist()))
        new = [i for i, ids in enumerate(found) if ids is None]
        texts_of_new = [parts.data[parts.starts[i] : parts.ends[i]].tobytes().decode() for i in at[new]]
        for i, encoded in zip(new, self.tokenizer.encode_batch_fast(texts_of_new, add_special_tokens=False), strict=True):
            found[i] = np.array(encoded.ids, dtype=self.dtype).tobytes()
            if unique[i] >= len(keys):
                self.known[int(unique[i])] = found[i]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        table = np.frombuffer(b"".join(found), dtype=self.dtype)
        counts = lengths[which]
        ends = np.cumsum(counts)
        origin = (np.cumsum(lengths) - lengths)[which] - (ends - counts)
        ids = table[np.repeat(origin, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.append(0, ends)[parts.first])


@cache
def _encoder(content: bytes) -> IdEncoder:
    """One encoder for all tasks of a worker process."""
    return IdEncoder(content)


def _encode(content: bytes, end_id: int, bounds: np.ndarray):
    """Rows of shard, doc_id and ids, for documents whose shards start at the doc_ids ``bounds``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task is one core
        encode = _encoder(content)
        for batch in by_bytes(batches):
            ids, counts = encode(batch.column("text"))
            ends = np.cumsum(counts)
            raw = np.insert(ids, ends, end_id).tobytes()
            offsets = np.append(0, ends + np.arange(1, len(ends) + 1)) * ids.itemsize
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)])
            doc_ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            shards = np.maximum(np.searchsorted(bounds, doc_ids, side="right") - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards, pa.int32()), batch.column("doc_id"), column.cast(pa.binary())], names=["shard", "doc_id", "ids"]
            )

    return run


def shard_starts(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest doc_id of each shard, such that shards hold about ``shard_bytes`` of text.

    Running totals are taken within ranges of doc_id, after the totals of the
    ranges before; only doc_id and the texts' sizes are shuffled.
    """
    sizes = materialize(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")), "text-sizes")
    ranged = materialize(sizes.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "text-size-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").agg(F.sum("size").alias("_sum")).select("range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy("doc_id")
    shard = F.floor((F.col("before") + F.sum("size").over(within) - F.col("size")) / shard_bytes)
    starts = ranged.join(before, "range").select("doc_id", shard.alias("shard")).groupBy("shard").agg(F.min("doc_id").alias("doc_id"))
    return np.array(sorted(r.doc_id for r in starts.where("doc_id is not null").collect()), dtype=np.int64)


# Files


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """Where a folder named as Spark names it lies for Arrow."""
    return pa.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


_PLACED = pa.schema(
    [("doc_id", pa.int64()), ("copy", pa.int64()), ("part", pa.int32()), ("shard", pa.int32()), ("file", pa.string()), ("first", pa.int64()), ("n_tokens", pa.int64())]
)


def _write_shards(folder: str, itemsize: int, index_files: int):
    """Write the ids of each shard, which come in order, to a file; report where every document lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        shard = out = last = None
        name, first, copy = "", 0, 0
        for batch in batches:
            rows = []
            for row_shard, doc_id, ids in zip(batch.column("shard").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                if row_shard != shard:
                    if out is not None:
                        out.close()
                    shard, first, last = row_shard, 0, ()
                    name = f"ids-{shard:07d}-{uuid.uuid4().hex[:12]}.u{8 * itemsize}"
                    out = system.open_output_stream(f"{root}/{name}")
                data = ids.as_buffer()
                out.write(data)
                copy = copy + 1 if doc_id == last else 0
                n = data.size // itemsize
                rows.append((doc_id, copy, shard, name, first, n))
                first, last = first + n, doc_id
            if rows:
                doc_ids, copies, *places = (pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [f.type for f in _PLACED if f.name != "part"], strict=True))
                part = key_hash(*key_numbers(doc_ids, copies), PART_ROUND) % np.uint64(index_files)
                yield pa.RecordBatch.from_arrays([doc_ids, copies, pa.array(part.astype(np.int32)), *places], schema=_PLACED)
        if out is not None:
            out.close()

    return run


# The minimal perfect hash function

PART_ROUND, PRINT_ROUND = 1001, 1002


def key_numbers(doc_ids: pa.Array, copies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys as pairs of 64-bit numbers; a null doc_id differs from all others by the second."""
    missing = doc_ids.is_null().to_numpy(zero_copy_only=False)
    copy = copies.to_numpy(zero_copy_only=False).astype(np.uint64) + (missing.astype(np.uint64) << np.uint64(62))
    return doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64), copy


def key_hash(doc_id: np.ndarray, copy: np.ndarray, level: int) -> np.ndarray:
    step = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return mix(mix(doc_id + step) + copy)


@dataclass
class KeyIndex:
    """Numbers distinct keys from 0 without gaps, and keeps a place for each."""

    sizes: np.ndarray
    bits: np.ndarray
    prints: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, doc_id: np.ndarray, copy: np.ndarray, places: np.ndarray) -> KeyIndex:
        """On each level, keys that hash to a bit alone keep it; the others go on to the next."""
        sizes, levels = [], []
        left = np.arange(len(doc_id))
        while len(left):
            size = BITS_PER_KEY * len(left) + 1
            at = (key_hash(doc_id[left], copy[left], len(sizes)) % np.uint64(size)).astype(np.int64)
            hits = np.bincount(at, minlength=size)
            sizes.append(size)
            levels.append(hits == 1)
            left = left[hits[at] > 1]
        index = cls(np.array(sizes, dtype=np.int64), np.concatenate([*levels, np.zeros(0, bool)]), np.zeros(len(doc_id), np.uint32), np.zeros_like(places))
        number = index.number(doc_id, copy)
        index.prints[number] = key_hash(doc_id, copy, PRINT_ROUND) >> np.uint64(32)
        index.places[number] = places
        return index

    def __post_init__(self):
        self.rank = np.cumsum(self.bits, dtype=np.int32) - 1

    def number(self, doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
        """The number of each key; keys that were not built in get any number, or -1."""
        found = np.full(len(doc_id), -1, dtype=np.int64)
        left, base = np.arange(len(doc_id)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + (key_hash(doc_id[left], copy[left], level) % np.uint64(size)).astype(np.int64)
            here = self.bits[at]
            found[left[here]] = self.rank[at[here]]
            left, base = left[~here], base + size
        return found

    def find(self, doc_id: np.ndarray, copy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the places of those. One of four billion unknown keys passes for a known one."""
        number = self.number(doc_id, copy)
        known = number >= 0
        known[known] = self.prints[number[known]] == (key_hash(doc_id, copy, PRINT_ROUND) >> np.uint64(32))[known]
        return known, self.places[number[known]]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, bits=np.packbits(self.bits), prints=self.prints, places=self.places)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        with np.load(io.BytesIO(data)) as file:
            bits = np.unpackbits(file["bits"], count=int(file["sizes"].sum())).astype(bool)
            return cls(file["sizes"], bits, file["prints"], file["places"])


def _write_index(folder: str):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        keys = key_numbers(rows["doc_id"].combine_chunks(), rows["copy"].combine_chunks())
        places = np.stack([rows[c].to_numpy() for c in ("shard", "first", "n_tokens")], axis=1).astype(np.int64)
        part, name = rows["part"][0].as_py(), f"index-{uuid.uuid4().hex}.npz"
        system, root = _file_system(folder)
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(KeyIndex.build(*keys, places).to_bytes())
        return pa.table({"part": pa.array([part], pa.int32()), "file": [name], "keys": pa.array([len(rows)], pa.int64())})

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode all texts of ``docs`` into the new folder ``folder``, which executors must share.

    ``tokenizer_file`` is a file of the tokenizers library; its content goes to
    the tasks. Ids are shuffled once, as written; texts never are.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    itemsize = IdEncoder(content).dtype.itemsize
    spark = docs.sparkSession
    system, root = _file_system(folder)
    system.create_dir(root)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    starts = shard_starts(docs, shard_bytes)
    index_files = docs.count() // INDEX_KEYS + 1
    encoded = docs.mapInArrow(_encode(content, end_id, starts), "shard int, doc_id long, ids binary")
    placed = encoded.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions("shard", "doc_id", "ids")
    fields = "doc_id long, copy long, part int, shard int, file string, first long, n_tokens long"
    placed.mapInArrow(_write_shards(folder, itemsize, index_files), fields).write.parquet(f"{folder}/documents")
    documents = spark.read.schema(fields).parquet(f"{folder}/documents")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = documents.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).write.parquet(f"{folder}/shards")
    documents.groupBy("part").applyInArrow(_write_index(folder), "part int, file string, keys long").write.parquet(f"{folder}/index")


# Reading


def _find(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        loaded, index = None, None
        for batch in batches:
            names = np.array(batch.column("file").to_pylist(), dtype=object)
            cuts = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else []
            for i, j in zip(cuts, [*cuts[1:], len(names)], strict=True):
                if names[i] != loaded:
                    with system.open_input_file(f"{root}/{names[i]}") as file:
                        loaded, index = names[i], KeyIndex.from_bytes(file.read())
                doc_ids, copies = (batch.column(c).slice(i, j - i) for c in ("doc_id", "copy"))
                known, places = index.find(*key_numbers(doc_ids, copies))
                mask = pa.array(known)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.filter(mask), copies.filter(mask), *map(pa.array, places.T)], names=["doc_id", "copy", "shard", "first", "n_tokens"]
                )

    return run


def _parts_of_keys(index_files: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_id"), batch.column("copy")
            part = key_hash(*key_numbers(*keys), PART_ROUND) % np.uint64(index_files)
            yield pa.RecordBatch.from_arrays([*keys, pa.array(part.astype(np.int32))], names=["doc_id", "copy", "part"])

    return run


def locate(keys: DataFrame, folder: str) -> DataFrame:
    """Where the documents with ``keys`` (doc_id, copy) lie, by the index: adds file, first (in the file), start (of all ids) and n_tokens.

    Unknown keys give no row.
    """
    spark = keys.sparkSession
    index = spark.read.parquet(f"{folder}/index")
    index_files = (index.agg(F.sum("keys")).first()[0] or 0) // INDEX_KEYS + 1
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "file", "start")
    dealt = keys.select("doc_id", "copy").mapInArrow(_parts_of_keys(index_files), "doc_id long, copy long, part int")
    met = dealt.join(index.select("part", "file"), "part").repartition("part").sortWithinPartitions("part")
    found = met.mapInArrow(_find(folder), "doc_id long, copy long, shard long, first long, n_tokens long")
    return found.join(shards, "shard").withColumn("start", F.col("start") + F.col("first"))


def _read(folder: str):
    schema = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def rows(batches: Iterator[pa.RecordBatch]):
        system, root = _file_system(folder)
        name, file = None, None
        for batch in batches:
            for doc_id, copy, found, first, start, n in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "copy", "file", "first", "start", "n_tokens")), strict=True):
                if found != name:
                    name, file = found, io.BufferedReader(system.open_input_file(f"{root}/{found}"), 1 << 20)
                    dtype = np.dtype("<u2" if found.endswith(".u16") else "<u4")
                file.seek(first * dtype.itemsize)
                ids = np.frombuffer(file.read(n * dtype.itemsize), dtype=dtype)
                yield 4 * n, (doc_id, copy, start, ids.astype(np.int32))

    return lambda batches: in_batches(rows(batches), schema)


def read_ids(places: DataFrame, folder: str) -> DataFrame:
    """The ids of located documents: doc_id, copy, start and the array ``ids``. Each file is read front to back."""
    ordered = places.repartition("shard").sortWithinPartitions("shard", "first")
    return ordered.mapInArrow(_read(folder), "doc_id long, copy long, start long, ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column("ids")]
        lengths = batch.column("ids").value_lengths().cast(pa.int64())
        columns = [batch.column("doc_id"), batch.column("start"), lengths, pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def id_checksums(ids: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as 32-bit numbers, to compare a copy of the files with."""
    return ids.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files, then look up every document there: its place, length and checksum.

    ``tokenizer_dir`` defaults to the folder in the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file, folder)
    keys = spark.read.parquet(f"{folder}/documents").select("doc_id", "copy")
    return id_checksums(read_ids(locate(keys, folder), folder))
