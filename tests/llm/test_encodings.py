"""Rearranged texts, token files and vector codes against brute-force versions, on rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ordertally.llm import fill_middle
from ordertally.llm.fill_middle import compress_texts, cut_frames, example_digests, example_texts, fill_in_middle, original, rearrange
from ordertally.llm.token_files import IdEncoder, KeyIndex, id_checksums, locate, read_ids, write_token_files
from ordertally.llm.vector_codes import code_vectors, with_label_error
from ordertally.session import new_work_dir

DOCS = "doc_id long, text string, output string, shard string, _label string"


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Null, empty, long, marked and repeated texts, in columns beside others with clashing names."""
    rng = random.Random(7)
    alphabet = ["a", "é", "漢", "🙂", " ", "\n", "word", " ", "  ", "<", "P>"]
    texts = [None, "", " ", "x", "has <S> inside", "<P", "漢" * 70000, "ab " * 60000, "<|endoftext|> b", "a\nb\n\nc \n d\te"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 400))) for _ in range(150)]
    rows = [(i, t, "o", "s", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[0], (3, "another text of one doc_id", "o", "s", "l"), (None, "no id", "o", "s", "l")], DOCS)


def fill_middle_by_hand(doc_id, text):
    text, drawn = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(drawn[8 * i : 8 * i + 8], 16) for i in range(4))
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_plain_strings(odd_texts):
    examples = fill_in_middle(compress_texts(odd_texts))
    digests = example_digests(examples).collect()
    sha = {hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_texts.collect()}
    expected = sorted((str(r.doc_id), len(r.text or ""), *map(str, fill_middle_by_hand(r.doc_id, r.text))) for r in odd_texts.collect())
    texts = {(r.doc_id, hashlib.sha256(r.text.encode()).hexdigest()): r.text for r in example_texts(examples).collect()}
    got = sorted((str(r.doc_id), r.n, r.form, str(r.prefix_chars), str(r.middle_chars), texts[r.doc_id, r.output_sha256]) for r in digests)
    assert got == expected
    assert {r.restored_sha256 for r in digests} == sha
    assert example_digests(fill_in_middle(compress_texts(odd_texts.limit(0)))).collect() == []


def test_frames_away_from_the_cuts_are_taken_over():
    rng, compress = random.Random(1), zstandard.ZstdCompressor().compress
    text = "".join(rng.choices("aé漢🙂", k=3000))
    pieces = list(cut_frames(text.encode(), 500))
    assert b"".join(pieces) == text.encode() and all(p.decode() for p in pieces)
    frames, ends = [compress(p) for p in pieces], np.cumsum([len(p.decode()) for p in pieces]).tolist()
    for form in fill_middle.LAYOUTS:
        for low, high in [(0, 0), (0, 3000), (3000, 3000), (ends[0], ends[2]), (700, 2100), (701, 702)]:
            output = rearrange(form, ends, frames, low, high, compress)
            assert len(set(frames) & set(output)) >= len(frames) - 2
            assert b"".join(map(zstandard.decompress, original(form, output, compress))).decode() == text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_library_encodes(spark, odd_texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        library = IdEncoder(file.read()).tokenizer
    rows = odd_texts.where("doc_id is null or doc_id != 6").select("doc_id", F.substring("text", 1, 5000).alias("text"))
    folder = new_work_dir(spark, "token-files-test")
    write_token_files(rows, path, folder, end_id=1, shard_bytes=20_000)
    documents = spark.read.parquet(f"{folder}/documents")
    assert documents.select("file").distinct().count() > 3
    got = id_checksums(read_ids(locate(documents, folder), folder)).orderBy("start").collect()
    expected = {}
    for r in rows.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.setdefault(r.doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    found, start = {}, 0
    for r in got:
        assert r.start == start
        start += r.n_tokens
        found.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_crc32))
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    unknown = spark.createDataFrame([(10**9, 0), (5, 0), (5, 1)], "doc_id long, copy long")
    assert [r.doc_id for r in locate(unknown, folder).collect()] == [5]


def test_token_files_of_an_empty_table(spark, odd_texts):
    folder = new_work_dir(spark, "token-files-empty")
    write_token_files(odd_texts.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    assert read_ids(locate(spark.read.parquet(f"{folder}/documents"), folder), folder).collect() == []


def test_key_index_is_minimal_and_knows_its_keys():
    rng = np.random.default_rng(2)
    doc_id = np.unique(rng.integers(0, 1 << 62, 50_000).astype(np.uint64))
    copy, places = np.arange(len(doc_id), dtype=np.uint64) % np.uint64(3), np.arange(len(doc_id))[:, None]
    index = KeyIndex.from_bytes(KeyIndex.build(doc_id, copy, places).to_bytes())
    assert np.array_equal(np.sort(index.number(doc_id, copy)), np.arange(len(doc_id)))
    known, found = index.find(doc_id, copy)
    assert known.all() and np.array_equal(found, places)
    assert not index.find(doc_id + np.uint64(1 << 63), copy)[0].any()


def codes_by_hand(vectors, parts, entries, rounds, scale):
    """Every distance worked out, in Python's whole numbers."""
    whole = np.array([[int(np.floor(float(x) * scale)) for x in v] for v in vectors], dtype=object)
    codes, books, errors = [], [], 0
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = np.array([min(range(len(book)), key=lambda k: (row[k], k)) for row in distances])
            if not last:
                for k in set(nearest):
                    book[k] = [sum(c) // int((nearest == k).sum()) for c in part[nearest == k].T]
        codes.append(nearest)
        books.append(book)
        errors = errors + distances[np.arange(len(part)), nearest]
    return ["".join(f"{x:02x}" for x in row) for row in np.stack(codes, axis=1)], list(errors), books


@pytest.mark.parametrize("size", [1, 100_000])
def test_vector_codes_equal_brute_force(spark, size):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(700, 8)) * size).round(1)
    vectors[100:300] = vectors[5]
    rows = [(i, v.tolist(), None if i % 3 == 0 else i % 2) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [None] * 8, 1), (-4, [float("inf")] * 8, 1), (-5, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("error", F.lit("x")).repartition(5)
    codes, books = code_vectors(table, parts=4, entries=6, rounds=3)
    got = with_label_error(codes).orderBy("vec_id").collect()
    expected, errors, entries = codes_by_hand(vectors, 4, 6, 3, 4096)
    assert [r.code for r in got] == expected and [int(r.error) for r in got] == errors
    assert all(np.array_equal(a.astype(object), b) for a, b in zip(books.entries, entries, strict=True))
    nulls = sum(e for e, row in zip(errors, rows, strict=True) if row[2] is None)
    assert {int(r.label_error) for r in got if r.label is None} == {nulls}


def test_vector_codes_of_few_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], 1), (1, [0.5, 1.0], 1), (2, [-1.0, 0.0], None)], "vec_id long, embedding array<float>, label int")
    codes, books = code_vectors(table, parts=2)
    assert [len(part) for part in books.entries] == [2, 2]
    assert sorted((r.vec_id, r.code, int(r.error)) for r in codes.collect()) == [(1, "0000", 0), (1, "0000", 0), (2, "0101", 0)]
    codes, books = code_vectors(table.limit(0))
    assert codes.collect() == [] and books.entries == []
