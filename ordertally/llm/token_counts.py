"""Token counts of whole texts, encoded in batches inside Arrow functions that return lengths only.

Texts are split at safe boundaries: single spaces between two other
characters. No supported tokenizer joins tokens across such a place, so the
parts' counts add up to the count of the whole. Batches are cut by bytes, so
long texts cost no more memory than short ones, and a part that a task has met
before isn't encoded again. Text without a safe boundary stays whole.

Defined results: a null text counts as an empty one (0 bytes, 0 tokens); rows
are never merged, so repeated doc_ids give repeated rows.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ordertally.llm.words import by_bytes
from ordertally.sources.tables import table_path

#: Bytes of text whose new parts are encoded in one call.
ENCODE_BYTES = 1_000_000

#: Parts whose counts a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000

#: In front of a space that a text may be cut at.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


#: White space of another kind next to a space.
MIXED_SPACE = re.compile(r"[^\S ] | [^\S ]")


def split_safely(text: str) -> list[str]:
    """The parts of a text between its safe boundaries; the space at a boundary starts the next part."""
    if "  " in text or text[:1].isspace() or text[-1:].isspace() or MIXED_SPACE.search(text):
        return SAFE_BOUNDARY.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


def load_encoder(content: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts: ``json`` files for tokenizers, ``model`` files for sentencepiece.

    No begin, end or padding tokens are added and nothing is cut off. Special
    strings inside a text are treated as the library does by default.
    """
    if kind == "json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        # A part that starts with the space of its cut gets its word mark from the dummy prefix instead.
        return lambda texts: [len(x) for x in pieces.encode([t[1:] if t[:1] == " " and t[1:2].strip() else t for t in texts], num_threads=1)]
    raise ValueError(f"tokenizer files end in .json or .model, not .{kind}")


class PartCounter:
    """Token counts of texts by way of their parts."""

    def __init__(self, encode: Callable[[list[str]], list[int]]):
        self.encode = encode
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        parts = [split_safely(text) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*parts))
        self.known.update(zip(new, self.encode(new), strict=True))
        return [sum(map(self.known.__getitem__, x)) for x in parts]


@functools.cache
def _part_counter(content: bytes, kind: str) -> PartCounter:
    """One counter for all tasks of a worker process."""
    return PartCounter(load_encoder(content, kind))


def _counter(content: bytes, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task is one core
        count = _part_counter(content, kind)
        for batch in by_bytes(batches, limit=ENCODE_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(count(texts.to_pylist()), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs`` (columns doc_id and text; others are ignored).

    ``tokenizer_file`` is read once where the job starts and its content goes
    to the tasks, so executors need no copy of it.
    """
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    kind = tokenizer_file.rpartition(".")[2]
    return docs.select("doc_id", "text").mapInArrow(_counter(content, kind), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document by the lower-case word tokenizer; ``over_limit`` marks texts that don't fit a context of ``limit`` tokens.

    ``tokenizer_dir`` defaults to the folder in the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    counts = count_tokens(docs, os.path.join(folder, "word_bpe_49k.json"))
    return counts.withColumn("over_limit", counts.n_tokens > limit)
