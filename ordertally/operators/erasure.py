"""Erasing users from stored order lines, without touching anything else in them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers only have to be valid here, so any length will do.
_JSON = json.JSONDecoder(parse_int=float, parse_constant=_no_constant)


def _after_space(line: str, at: int) -> int:
    return _SPACE.match(line, at).end()


def _is_object(line: str) -> bool:
    start = _after_space(line, 0)
    if not line.startswith("{", start):
        return False
    try:
        _, end = _JSON.raw_decode(line, start)
    except (ValueError, RecursionError):
        return False
    return _after_space(line, end) == len(line)


def erase_from_line(line: str, users: frozenset[str]) -> str | None:
    """The line with null for a user_id in ``users``, or None if the line must go.

    Only the object's own user_id counts, not one within another field. A line
    that isn't one JSON object goes if it holds one of the ids in double quotes.
    """
    if not _is_object(line):
        return None if any(f'"{user}"' in line for user in users) else line
    kept, done = [], 0
    at = _after_space(line, _after_space(line, 0) + 1)
    while line[at] != "}":
        name, at = _JSON.raw_decode(line, at)
        at = _after_space(line, _after_space(line, at) + 1)  # past the colon
        value, end = _JSON.raw_decode(line, at)
        if name == "user_id" and isinstance(value, str) and value in users:
            kept += [line[done:at], "null"]
            done = end
        at = _after_space(line, end)
        if line[at] == ",":
            at = _after_space(line, at + 1)
    return "".join([*kept, line[done:]])


def erase_users(lines: DataFrame, users: list[str]) -> DataFrame:
    """Archive lines without the given users; see :func:`erase_from_line`.

    Only lines that hold an id's text, or a backslash that could spell one, are
    looked at in Python; the others pass through as Arrow columns.
    """
    listed = frozenset(users)
    if not listed:
        return lines
    suspect = "|".join([r"\\", *(re.escape(user) for user in sorted(listed))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line = batch.column("line")
            look = pc.fill_null(pc.match_substring_regex(line, suspect), False)
            erased = [erase_from_line(text, listed) for text in line.filter(look).to_pylist()]
            line = pc.replace_with_mask(line, look, pa.array(erased, line.type))
            changed = batch.set_column(batch.schema.get_field_index("line"), "line", line)
            yield changed.filter(pc.or_(pc.invert(look), line.is_valid()))

    return lines.mapInArrow(run, lines.schema)
