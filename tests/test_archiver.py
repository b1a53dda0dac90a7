"""The archive that the archiver writes: messages as sent, commits, and what a crash leaves."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordertally.plans.exact import merge_archive_and_topic
from ordertally.schema import TOPIC_RECORD
from ordertally.sources.archive import read_archive_folder
from ordertally.sources.topic import TopicSource, read_topic_stream
from ordertally.streaming import archiver
from ordertally.streaming.speed import AVAILABLE_NOW

ORDER = (
    '{"order_id":"o-1","user_id":"u-1","item_id":"i-1","category":"meal","quantity":1,\n"unit_price":7500,'
    '\r\n"event_time":"2024-03-20T10:00:00Z"}'
)


def _send(spark, path, rows):
    """Made-up messages: (partition, offset, minute, text)."""
    start = dt.datetime(2024, 3, 20, 23, 30, tzinfo=dt.timezone.utc)
    records = [(p, o, start + dt.timedelta(minutes=m), "t", None, bytearray(text)) for p, o, m, text in rows]
    spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(path)


def _archive(spark, work, **options):
    records = read_topic_stream(spark, TopicSource(path=f"{work}/topic"))
    archiver.start_archiver(records, f"{work}/orders", f"{work}/checkpoint", AVAILABLE_NOW, **options).awaitTermination()


def test_messages_survive_line_breaks_crashes_and_restarts(spark, tmp_path):
    work = str(tmp_path)
    odd = [b"a\rb\r\nc\n", b"\n", b"", b"\x1fn \x1f\n\x1fu", b"bad \xff end"]
    _send(spark, f"{work}/topic", [(0, i, i, text) for i, text in enumerate(odd)])
    _archive(spark, work)
    _send(spark, f"{work}/topic", [(0, 5, 45, ORDER.encode()), (1, 70, 1, ORDER.encode())])

    def fail(*_):
        raise RuntimeError("made-up failure before the commit")

    with pytest.raises(StreamingQueryException):
        _archive(spark, work, commit=fail)
    assert read_archive_folder(spark, f"{work}/orders").count() == 7
    assert archiver.read_committed(spark, f"{work}/orders").count() == 5
    merged = merge_archive_and_topic(spark, f"{work}/orders", TopicSource(path=f"{work}/topic")).where("metric = 'revenue'")
    assert [(r.archived, r.waiting) for r in merged.collect()] == [(0.0, 15000.0)]

    _archive(spark, work)
    assert read_archive_folder(spark, f"{work}/orders").count() == 9
    lines = sorted(tuple(r) for r in archiver.read_committed(spark, f"{work}/orders").select("dt", "hour", "line").collect())
    texts = [*(("2024-03-20", "23", t.decode("utf-8", "replace")) for t in odd), ("2024-03-21", "00", ORDER), ("2024-03-20", "23", ORDER)]
    assert lines == sorted(texts)
    positions = archiver.read_commits(spark, f"{work}/orders").groupBy("partition").agg(F.max("last_offset")).collect()
    assert {tuple(r) for r in positions} == {(0, 5), (1, 70)}
    merged = merge_archive_and_topic(spark, f"{work}/orders", TopicSource(path=f"{work}/topic")).where("metric = 'revenue'")
    assert [(r.archived, r.waiting) for r in merged.collect()] == [(15000.0, 0.0)]
