"""The typed orders table: what updates add, and what they leave as it is. All orders are made up for the test."""

import datetime as dt
import json

from ordertally.plans.orders_table import compact_orders_table, read_orders_table, unread_folders, update_orders_table
from ordertally.schema import ARCHIVE_COMMIT, ARCHIVE_LINE, TOPIC_RECORD
from ordertally.session import new_work_dir
from ordertally.sources.store import TableStore


def _order(name, day="2024-03-20", **others):
    fields = {"order_id": name, "user_id": "u", "item_id": "i", "category": "meal", "quantity": 2, "unit_price": 50}
    return json.dumps(fields | {"event_time": f"{day}T10:00:00Z"} | others)


def _inputs(spark, lines, commits, messages):
    at = dt.datetime(2024, 3, 20, 10, tzinfo=dt.timezone.utc)
    return (
        spark.createDataFrame([("2024-03-20", hour, file, 1, line) for hour, file, line in lines], ARCHIVE_LINE),
        spark.createDataFrame([("2024-03-20", *c) for c in commits], ARCHIVE_COMMIT),
        spark.createDataFrame([(p, o, at, "t", None, bytearray(text.encode())) for p, o, text in messages], TOPIC_RECORD),
    )


def _rows(store):
    return sorted((r.order_id, str(r.day), r.amount, r.other) for r in read_orders_table(store).collect())


def test_updates_take_each_order_once(spark):
    store = TableStore(spark, new_work_dir(spark, "orders-table-test"))
    assert _rows(store) == []
    update_orders_table(store, *_inputs(spark, [], [], []))
    assert _rows(store) == []

    a, b, late = _order("a", note=None, tags=["x", 1.5]), _order("b"), _order("late", "2024-02-28")
    first = [("10", "f1", a), ("10", "f1", a), ("10", "f1", "no order"), ("10", "never committed", b)]
    topic = [(0, 1, a), (0, 2, a), (0, 3, "no order"), (0, 4, b), (1, 1, late)]
    update_orders_table(store, *_inputs(spark, first, [("10", "f1", 0, 3)], topic))
    other = '{"note":null,"tags":["x",1.5]}'
    expected = [("a", "2024-03-20", 100, other)] * 2 + [("b", "2024-03-20", 100, None), ("late", "2024-02-28", 100, None)]
    assert _rows(store) == expected

    # The waiting orders are archived now. Lines of the file taken before are not read again, so their change has no effect.
    second = [("10", "f1", _order("changed")), ("11", "f2", b), ("11", "f2", late)]
    commits = [("10", "f1", 0, 3), ("11", "f2", 0, 4), ("11", "f2", 1, 1)]
    for _ in range(2):
        update_orders_table(store, *_inputs(spark, second, commits, topic))
        assert _rows(store) == expected
    compact_orders_table(store)
    update_orders_table(store, *_inputs(spark, second, commits, topic))
    assert _rows(store) == expected
    assert unread_folders(store)


def test_a_failed_update_leaves_the_table_as_it_was(spark, monkeypatch):
    store = TableStore(spark, new_work_dir(spark, "orders-table-test"))
    inputs = _inputs(spark, [("10", "f1", _order("a"))], [("10", "f1", 0, 1)], [(0, 2, _order("b"))])

    def fail(*_):
        raise RuntimeError("made-up failure before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(store, "replace", fail)
        try:
            update_orders_table(store, *inputs)
        except RuntimeError:
            pass
    assert _rows(store) == []
    update_orders_table(store, *inputs)
    assert [r[0] for r in _rows(store)] == ["a", "b"]
