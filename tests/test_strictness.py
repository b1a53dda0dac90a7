"""Decoding, versions and answers at their edges. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from ordertally.functions.clock import whole_seconds
from ordertally.functions.decode import decode_text
from ordertally.operators.counters import counter_deltas, expiring_lives
from ordertally.operators.requests import answer_requests
from ordertally.operators.versions import latest_version
from ordertally.schema import TABLE_SCHEMAS
from ordertally.streaming import expiring
from ordertally.streaming.speed import valid_orders

ORDER = '{"order_id":"o","user_id":"u","item_id":"i-1","category":"meal","quantity":%s,"unit_price":7500,"event_time":"2024-03-20T10:00:00Z"}'


def test_only_one_object_and_fitting_amounts(spark):
    good = ORDER % 2
    texts = [good, f" {good}\n", good + "]", good + "] junk", good + "," + good, good + "x", "[" + good, ORDER % 9_000_000_000_000_000_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, line string")
    found = {r.n: (r.reason, r.amount) for r in decode_text(rows, "line", ["n"]).collect()}
    assert found[0] == found[1] == (None, 15000)
    assert [found[n][0] for n in range(2, 8)] == ["json"] * 5 + ["quantity"]


def test_newest_version_with_large_run_ids_and_fractions_of_a_second(spark):
    t = dt.datetime(2024, 3, 20, 10, 0, 0)
    day = t.date()
    rows = [
        (day, "a", 1, t, 1_710_000_000),
        (day, "a", 2, t + dt.timedelta(seconds=1), 5),
        (day, "b", 3, t + dt.timedelta(microseconds=2), 1),
        (day, "b", 4, t + dt.timedelta(microseconds=1), 2),
    ]
    view = spark.createDataFrame(rows, "day date, item_id string, quantity long, updated_at timestamp, run_id long")
    assert {r.item_id: r.quantity for r in latest_version(view, ["day", "item_id"]).collect()} == {"a": 2, "b": 3}


def test_requests_for_a_day_without_data(spark):
    schema = "request_id long, requested_at timestamp, metric string, day string, item_limit int"
    now = dt.datetime(2024, 3, 20)
    asked = [(i, now, m, "2024-02-29", None) for i, m in enumerate(("revenue-by-category", "orders-per-hour", "top-items"))]
    empty = [spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("revenue_view", "item_view", "hour_view", "speed_counters")]
    rows = answer_requests(spark.createDataFrame(asked, schema), *empty).collect()
    assert {r.value for r in rows if r.request_id == 0} == {0.0} and {r.status for r in rows if r.request_id == 0} == {"ok"}
    assert sorted(r.position for r in rows if r.request_id == 1) == list(range(1, 25))
    assert [r.status for r in rows if r.request_id == 2] == ["empty"]


def test_expiring_counters_with_a_lagging_partition_and_a_restart(spark, sf001, tmp_path):
    """One topic partition is read only after a restart, days behind the others."""
    topic = spark.read.schema(TABLE_SCHEMAS["order_messages"]).parquet(f"{sf001}/order_messages.parquet")
    folder, table, checkpoint = (f"{tmp_path}/{n}" for n in ("topic", "counters", "checkpoint"))
    for part in (F.col("partition") != 0, F.col("partition") == 0):
        topic.where(part).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(topic.schema).parquet(folder)
        expiring.start_expiring_counters(stream, table, checkpoint).awaitTermination()
    orders = valid_orders(topic).withColumn("arrival_s", whole_seconds(F.col("timestamp")))
    replay = expiring_lives(counter_deltas(orders, keep=("arrival_s",))).select("metric", "day", "key", "value", "expires_at")
    streamed = expiring.read_expiring_counters(spark, table)
    assert streamed.count() == replay.count() > 0
    assert streamed.exceptAll(replay).isEmpty()
