"""Metric requests, reconciliation and empty inputs on hand-built tables."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from ordertally.operators.archive_reports import topic_archive_reconciliation
from ordertally.operators.requests import answer_requests, validate_requests
from ordertally.plans import archive, views
from ordertally.schema import HOUR_VIEW, ITEM_VIEW, REVENUE_VIEW, SPEED_COUNTERS

D = dt.date(2024, 3, 20)
T = dt.datetime(2024, 3, 21, 2, 0, 0)


def _requests(spark):
    rows = [
        (1, T, "revenue-by-category", "2024-03-20", None),
        (2, T, "top-items", "2024-03-20", None),
        (3, T, "top-items", "2024-03-20", 0),
        (4, T, "top-items", "2024-03-20", -1),
        (5, T, "Top-Items", "2024-03-20", 5),
        (6, T, "orders-per-hour", " 2024-03-20", None),
        (7, T, "orders-per-hour", "2024-02-30", None),
        (8, T, "orders-per-hour", "2024-03-20", None),
        (9, T, "top-items", "2024-03-01", 3),
        (10, T, "revenue-by-category", None, None),
    ]
    return spark.createDataFrame(rows, "request_id long, requested_at timestamp, metric string, day string, item_limit int")


def test_validate(spark):
    got = {r["request_id"]: (r["status"], r["item_limit_value"]) for r in validate_requests(_requests(spark)).collect()}
    assert got == {
        1: ("ok", None), 2: ("ok", 5), 3: ("ok", 0), 4: ("limit", None), 5: ("metric", None),
        6: ("day", None), 7: ("day", None), 8: ("ok", None), 9: ("ok", 3), 10: ("day", None),
    }


def test_answer(spark):
    rv = spark.createDataFrame([(D, "meal", 10.0, 1, T, 1)], REVENUE_VIEW)
    iv = spark.createDataFrame([(D, f"i-{i}", 10 - i, T, 1) for i in range(1, 8)], ITEM_VIEW)
    hv = spark.createDataFrame([(D, 8, 4, T, 1)], HOUR_VIEW)
    sc = spark.createDataFrame([("revenue", D, "drink", 5, T, 1)], SPEED_COUNTERS)
    rows = answer_requests(_requests(spark), rv, iv, hv, sc).collect()
    by = {}
    for r in rows:
        by.setdefault(r["request_id"], []).append((r["status"], r["position"], r["label"], r["value"]))
    assert sorted(by[1]) == [("ok", 1, "drink", 5.0), ("ok", 2, "meal", 10.0), ("ok", 3, "snack", 0.0)]
    assert sorted(by[2])[0] == ("ok", 1, "i-1", 9.0) and len(by[2]) == 5
    assert by[3] == [("empty", None, None, None)]
    assert by[4] == [("limit", None, None, None)]
    assert by[9] == [("empty", None, None, None)]
    assert len(by[8]) == 24 and ("ok", 9, "08:00", 4.0) in by[8]


def test_reconciliation_counts_copies(spark):
    start = dt.datetime(2024, 3, 19, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 3, 19, 3, tzinfo=dt.timezone.utc)
    topic = spark.createDataFrame(
        [(0, 1, dt.datetime(2024, 3, 19, 1, 5), "order_events", None, b"a"),
         (0, 2, dt.datetime(2024, 3, 19, 2, 5), "order_events", None, b"b"),
         (0, 3, dt.datetime(2024, 3, 19, 3, 5), "order_events", None, b"c")],
        "partition int, offset long, timestamp timestamp, topic string, key binary, value binary",
    )
    lines = spark.createDataFrame(
        [("2024-03-19", "01", "f1", 1, "a"), ("2024-03-19", "02", "f2", 1, "b"), ("2024-03-19", "02", "f3", 1, "b"),
         ("2024-03-19", "03", "f4", 1, "c")],
        "dt string, hour string, file string, line_no int, line string",
    )
    got = sorted(tuple(r) for r in topic_archive_reconciliation(topic, lines, start, end).collect())
    assert got == [("b", 1, 2)]


def test_missing_and_empty_archive(spark):
    root = tempfile.mkdtemp(prefix="no-archive-")
    assert archive.scan_archive(spark, root).count() == 0
    empty_root = tempfile.mkdtemp(prefix="empty-archive-")
    pq.write_table(
        pa.table({"dt": pa.array([], pa.string()), "hour": pa.array([], pa.string()), "file": pa.array([], pa.string()),
                  "line_no": pa.array([], pa.int32()), "line": pa.array([], pa.string())}),
        os.path.join(empty_root, "archive_lines.parquet"),
    )
    audit = {r["table"]: r["rows"] for r in views.recompute_batch_views(spark, empty_root).collect()}
    assert audit == {"archive_lines": 0, "revenue_view": 0, "item_view": 0, "hour_view": 0}


def test_published_messages_decode_back(spark, sf001, tmp_path):
    from ordertally.functions.decode import decode_text
    from ordertally.plans.archive import publish_order_stream, scan_archive
    from ordertally.sources.topic import TopicSource, publish_messages

    out = str(tmp_path / "topic")
    publish_messages(publish_order_stream(spark, sf001), TopicSource(path=out))
    back = decode_text(spark.read.text(out), "value", []).where("reason is null")
    cols = ["order_id", "user_id", "item_id", "category", "quantity", "unit_price", "event_time"]
    original = scan_archive(spark, sf001).select(*cols)
    assert back.select(*cols).exceptAll(original).count() == 0
    assert original.exceptAll(back.select(*cols)).count() == 0
