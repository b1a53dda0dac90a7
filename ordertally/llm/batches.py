"""Arrow batches of bounded size from rows that a task makes one by one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_ROWS = 10_000
BATCH_BYTES = 4_000_000


def in_batches(rows: Iterable[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows``, each given with its size in bytes; a batch ends once it is full."""
    waiting: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        columns = zip(*waiting, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row_size, row in rows:
        waiting.append(row)
        size += row_size
        if size >= BATCH_BYTES or len(waiting) >= BATCH_ROWS:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()
