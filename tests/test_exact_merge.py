"""Exact totals across archive and topic: each message counted once, none lost at the cut."""

import datetime as dt

from ordertally.plans.exact import exact_orders


def _order(oid):
    return (
        '{"order_id": "%s", "item_id": "i-1", "category": "meal", "quantity": 1, "unit_price": 100, '
        '"event_time": "2024-03-19T08:00:00Z"}' % oid
    )


def test_committed_offsets_divide_the_messages(spark):
    lines = [
        ("f1", 1, "o-1"),
        ("f1", 2, "o-2"),
        ("f2", 1, "o-3"),  # never committed; read again into f3
        ("f3", 1, "o-3"),
        ("f3", 2, "o-2"),  # sent twice, so it counts twice
    ]
    archive = spark.createDataFrame(
        [("2024-03-19", "08", f, n, _order(o)) for f, n, o in lines], "dt string, hour string, file string, line_no int, line string"
    )
    commits = spark.createDataFrame(
        [("2024-03-19", "08", "f1", 0, 11), ("2024-03-19", "08", "f3", 0, 13)],
        "dt string, hour string, file string, partition long, last_offset long",
    )
    at = dt.datetime(2024, 3, 19, 9)
    topic = spark.createDataFrame(
        [(p, o, at, "order_events", None, _order(i).encode()) for p, o, i in [(0, 12, "o-3"), (0, 13, "o-2"), (0, 14, "o-4"), (1, 1, "o-5")]],
        "partition int, offset long, timestamp timestamp, topic string, key binary, value binary",
    )
    ids = sorted(r["order_id"] for r in exact_orders(archive, commits, topic).collect())
    assert ids == ["o-1", "o-2", "o-2", "o-3", "o-4", "o-5"]
