"""Metrics served from one store over several runs, and a stream that stops and goes on."""

import datetime as dt

from ordertally.plans import live, metrics_store, serving, views
from ordertally.session import new_work_dir
from ordertally.sources.topic import LATEST, TopicSource, read_topic_stream
from ordertally.streaming import expiring, speed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_second_run_changes_no_metric(spark, sf001):
    store = new_work_dir(spark, "lasting")
    first = _rows(metrics_store.refresh_and_serve_metrics(spark, sf001, store))
    assert _rows(metrics_store.refresh_and_serve_metrics(spark, sf001, store)) == first
    revenue = {(d, c): v for m, d, c, v in first if m == "revenue-by-category"}
    batch = {(r["day"], r["category"]): r["revenue"] for r in views.publish_revenue_view(spark, sf001).collect()}
    live_rows = live.speed_layer_expiring_counters(spark, sf001).where("metric = 'revenue' and key in ('meal', 'snack', 'drink')")
    for r in live_rows.collect():
        batch[r["day"], r["key"]] = batch.get((r["day"], r["key"]), 0) + r["value"]
    assert {k: v for k, v in revenue.items() if v} == {k: v for k, v in batch.items() if v}


def _messages(spark, offsets):
    order = '{"item_id": "i-1", "category": "meal", "quantity": 1, "unit_price": 7, "event_time": "2024-03-19T08:00:00Z"}'
    rows = [(0, o, dt.datetime(2024, 3, 19, 9, 0, o), "order_events", None, order.encode()) for o in offsets]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, topic string, key binary, value binary")


def test_stream_from_latest_survives_a_stop_and_compaction(spark):
    work = new_work_dir(spark, "resume-test")
    source = TopicSource(path=f"{work}/topic")
    for step, offsets in enumerate([range(3), range(3, 5), range(5, 9), range(9, 10)]):
        _messages(spark, offsets).write.mode("append").parquet(source.path)
        for start, compact, table in (
            (expiring.start_expiring_counters, expiring.compact_expiring_counters, "arrivals"),
            (speed.start_speed_counters, speed.compact_counter_table, "totals"),
        ):
            checkpoint = f"{work}/{table}-checkpoint"
            start(read_topic_stream(spark, source, LATEST, checkpoint), f"{work}/{table}", checkpoint).awaitTermination()
            if step >= 1:
                compact(spark, f"{work}/{table}")
    ended = {r["metric"]: r["value"] for r in expiring.read_expiring_counters(spark, f"{work}/arrivals").collect()}
    totals = {r["metric"]: r["value"] for r in speed.current_totals(spark, f"{work}/totals").collect()}
    assert ended == totals == {"revenue": 49, "quantity": 7, "orders": 7}


def test_no_overlap_for_counters_that_began_after_the_view(spark):
    root = new_work_dir(spark, "overlap")
    day, noon = dt.date(2024, 3, 19), dt.datetime(2024, 3, 19, 12)
    hours = [dt.timedelta(hours=n) for n in (1, 3)]
    views_rows = {
        "revenue_view": ([(day, "meal", 10.0, 1, noon, 1)], "day date, category string, revenue double, orders long"),
        "item_view": ([(day, "i-1", 5, noon, 1), (day, "i-2", 5, noon, 1)], "day date, item_id string, quantity long"),
        "hour_view": ([(day, 8, 4, noon, 1)], "day date, hour int, orders long"),
    }
    for table, (rows, schema) in views_rows.items():
        spark.createDataFrame(rows, schema + ", updated_at timestamp, run_id long").write.parquet(f"{root}/{table}.parquet")
    counters = [("quantity", day, "i-1", 3, noon + hours[0], 1), ("quantity", day, "i-2", 4, noon + hours[1], 1), ("orders", day, "08", 9, noon, 1)]
    spark.createDataFrame(
        counters, "metric string, day date, key string, value long, expires_at timestamp, batch_id long"
    ).write.parquet(f"{root}/speed_counters.parquet")
    got = {r["metric"]: (r["batch_total"], r["speed_total"], r["overlap_bound"]) for r in serving.double_count_exposure(spark, root).collect()}
    assert got == {"revenue-by-category": (10.0, 0.0, 0.0), "top-items": (10.0, 7.0, 3.0), "orders-per-hour": (4.0, 9.0, 4.0)}
