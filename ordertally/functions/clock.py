"""Time-zone-independent clock columns.

Folder names and counter lives are defined on the UTC clock. These helpers
compute them from epoch arithmetic, so the result does not depend on the
session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_date_text(ts: Column) -> Column:
    """The UTC date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_hour(ts: Column) -> Column:
    """The UTC hour 0-23 of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_hour_text(ts: Column) -> Column:
    """The UTC hour of a timestamp as two digits ``00``-``23``."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, truncated to the whole second at or before it."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("long")


def event_instant(event_time: Column) -> Column:
    """The instant of a full ISO-8601 event time with ``Z`` or a numeric offset; null otherwise."""
    return F.try_to_timestamp(event_time, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal from ISO text that carries its own offset, such as ``...Z``."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
