"""Metrics served from one store while batch runs publish and the speed layer runs. All rows are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ordertally.functions.sums import exact_sum, long_sum
from ordertally.operators.aggregates import daily_revenue_by_category
from ordertally.plans import metrics_store
from ordertally.plans.metrics_store import serve_request, start_live_counters
from ordertally.schema import TOPIC_RECORD, VIEWS
from ordertally.session import new_work_dir
from ordertally.sources.store import TableStore
from ordertally.sources.topic import TopicSource
from ordertally.streaming import expiring

DAY = dt.date(2024, 3, 20)
T0 = dt.datetime(2024, 3, 20, 8, tzinfo=dt.timezone.utc)


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _send(spark, path, orders):
    """Messages of (partition, minute, item, quantity), all of one day and category."""
    rows = []
    for partition, minute, item, quantity in orders:
        body = {"order_id": "o", "user_id": "u", "item_id": item, "category": "meal", "quantity": quantity, "unit_price": 10}
        text = json.dumps(body | {"event_time": "2024-03-20T08:00:00Z"})
        rows.append((partition, int(minute * 60), _at(minute), "t", None, bytearray(text.encode())))
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(path)


def _publish(store, minute, revenue, items):
    rows = {
        "revenue_view": [(DAY, "meal", revenue, 1, _at(minute), int(minute))],
        "item_view": [(DAY, item, n, _at(minute), int(minute)) for item, n in items.items()],
        "hour_view": [(DAY, 8, 1, _at(minute), int(minute))],
    }
    for view in VIEWS:
        store.append(view.table, store.spark.createDataFrame(rows[view.table], view.schema))


def _answer(spark, folder, metric, minute, limit=None, day="2024-03-20"):
    rows = serve_request(spark, folder, metric, day, limit, _at(minute)).collect()
    return [(r.label, r.value) for r in rows] if rows[0].status == "ok" else rows[0].status


def test_one_request_is_answered_from_the_store_as_both_layers_move(spark):
    work = new_work_dir(spark, "served")
    store, topic = TableStore(spark, f"{work}/store"), TopicSource(path=f"{work}/topic")
    assert _answer(spark, store.root, "revenue-by-category", 0) == [("drink", 0.0), ("meal", 0.0), ("snack", 0.0)]
    assert _answer(spark, store.root, "top-items", 0) == "empty"
    assert _answer(spark, store.root, "top-items", 0, day="soon") == "day"
    assert _answer(spark, store.root, "bottom-items", 0) == "metric"

    _publish(store, 0, 100.0, {"i-1": 5, "i-2": 5})
    _send(spark, topic.path, [(0, 1, "i-2", 2), (1, 2, "i-3", 1), (2, 3, "i-3", 9)])
    start_live_counters(store, topic).awaitTermination()
    assert _answer(spark, store.root, "top-items", 2) == [("i-2", 7.0), ("i-1", 5.0), ("i-3", 1.0)]
    assert _answer(spark, store.root, "top-items", 3, limit=1) == [("i-3", 10.0)]
    assert _answer(spark, store.root, "revenue-by-category", 3)[1] == ("meal", 220.0)

    _publish(store, 60, 300.0, {"i-1": 6})
    _send(spark, topic.path, [(0, 119, "i-2", 1), (1, 121, "i-2", 4), (2, 130, "i-9", 1)])
    start_live_counters(store, topic, compact_every=1).awaitTermination()
    expiring.compact_expiring_counters(spark, store.table_dir(metrics_store.ARRIVALS))
    # The life of i-2 that began after 1 minute ended after 121; that of i-3 after 122.
    assert _answer(spark, store.root, "top-items", 121) == [("i-3", 10.0), ("i-2", 9.0), ("i-1", 6.0)]
    assert _answer(spark, store.root, "top-items", 130) == [("i-2", 9.0), ("i-1", 6.0), ("i-9", 1.0)]
    assert ("08:00", 3.0) in _answer(spark, store.root, "orders-per-hour", 130)


def test_stored_rows_are_bounded_once_all_partitions_have_passed(spark):
    work = new_work_dir(spark, "bounded")
    topic, store = TopicSource(path=f"{work}/topic", partitions=2), TableStore(spark, f"{work}/store")
    table = store.table_dir(metrics_store.ARRIVALS)
    for step in range(4):
        late = [(1, m, "i-1", 1) for m in range(40 * step, 40 * step + 40, 4)] if step else []
        _send(spark, topic.path, [(0, m, "i-1", 1) for m in range(40 * step, 40 * step + 40)] + late)
        start_live_counters(store, topic).awaitTermination()
        before = expiring.read_expiring_counters(spark, table).collect()
        expiring.compact_expiring_counters(spark, table, partitions=2)
        assert sorted(expiring.read_expiring_counters(spark, table).collect()) == sorted(before)
    # For each of three counters: the newest micro-batch, which is never merged; of those before it, the last
    # five increments, which partition 1 has yet to pass, and one life.
    assert expiring.read_arrivals(spark, table).count() == 3 * (50 + 5 + 1)


def test_sums_beyond_a_long(spark):
    big = 1 << 62
    orders = spark.createDataFrame([(DAY, "meal", big, "a"), (DAY, "meal", big, "b"), (DAY, "meal", -3, "c")], "day date, category string, amount long, order_id string")
    assert daily_revenue_by_category(orders).first().revenue == float(2 * big - 3)
    row = orders.agg(exact_sum("amount").alias("exact"), long_sum("amount").alias("most"), long_sum(-F.col("amount")).alias("least")).first()
    assert row.exact == Decimal(2 * big - 3) and row.most == 2 * big - 3 and row.least == 3 - 2 * big
    two = orders.where("amount > 0").agg(long_sum("amount").alias("most")).first()
    assert two.most == (1 << 63) - 1


def test_live_counters_go_on_beyond_a_long(spark):
    work = new_work_dir(spark, "wide")
    store, topic = TableStore(spark, f"{work}/store"), TopicSource(path=f"{work}/topic")
    _send(spark, topic.path, [(0, 1, "i-1", (1 << 62) // 10), (1, 2, "i-1", (1 << 62) // 10), (2, 3, "i-1", (1 << 62) // 10)])
    start_live_counters(store, topic).awaitTermination()
    values = {r.metric: r.value for r in metrics_store.live_counters(store).collect()}
    assert values["revenue"] == (1 << 63) - 1 and values["orders"] == 3
