"""Bounded-error operators against exact answers, and whole-archive rewrites."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ordertally.operators.counters import expiring_lives
from ordertally.operators.topk import top_items_approx, top_items_exact
from ordertally.plans import archive, topic, views
from ordertally.functions.clock import event_instant


def test_approx_top_items_within_bound(spark, sf001):
    orders = archive.scan(archive.archive_lines(spark, sf001)).repartition(16)
    k, eps = 20, 0.001
    exact = {r["item_id"]: r["quantity"] for r in orders.groupBy("item_id").agg(F.sum("quantity").alias("quantity")).collect()}
    total = sum(exact.values())
    qk = sorted(exact.values(), reverse=True)[k - 1]
    got = {r["item_id"]: r["quantity"] for r in top_items_approx(orders, k, eps).collect()}
    assert len(got) == min(k, len(exact))
    for item, est in got.items():
        assert abs(est - exact[item]) <= eps * total
        assert exact[item] >= qk - eps * total
    for item, q in exact.items():
        if q >= qk + eps * total:
            assert item in got


def test_approx_top_items_skewed_many_partitions(spark):
    # One hot item holds a third of all units, spread over many partitions.
    rows = [("hot", 1)] * 3000 + [(f"i-{i % 997}", 1 + i % 3) for i in range(6000)]
    df = spark.createDataFrame(rows, "item_id string, quantity long").repartition(32)
    exact = {r["item_id"]: r["quantity"] for r in top_items_exact(df, 5).collect()}
    approx = {r["item_id"]: r["quantity"] for r in top_items_approx(df, 5, eps=0.01).collect()}
    assert approx["hot"] == exact["hot"] == 3000


def test_lag_quantiles_rank_error(spark, sf001):
    result = topic.arrival_lag_quantiles(spark, sf001).collect()
    orders = topic.valid_messages(spark, sf001, keep=("timestamp",))
    lags = orders.select(
        "day", ((F.unix_micros("timestamp") - F.unix_micros(event_instant(F.col("event_time")))) / 1e6).alias("lag")
    ).where("lag is not null")
    by_day = {}
    for r in lags.collect():
        by_day.setdefault(r["day"], []).append(r["lag"])
    for r in result:
        values = np.sort(np.array(by_day[r["day"]]))
        n = len(values)
        assert r["messages"] == n and r["max_s"] == values[-1]
        for q, v in ((0.5, r["p50_s"]), (0.9, r["p90_s"]), (0.99, r["p99_s"])):
            rank = np.searchsorted(values, v, side="right")
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_ttl_boundary_starts_new_life(spark):
    deltas = spark.createDataFrame(
        [("orders", dt.date(2024, 1, 1), "08", 1, 0), ("orders", dt.date(2024, 1, 1), "08", 1, 7199),
         ("orders", dt.date(2024, 1, 1), "08", 1, 7200), ("orders", dt.date(2024, 1, 1), "08", 2, 7300)],
        "metric string, day date, key string, delta long, arrival_s long",
    )
    life = expiring_lives(deltas).collect()[0]
    assert life["value"] == 3 and life["life_start"] == 7200
    assert life["expires_at"] == dt.datetime(1970, 1, 1, 4, 0, 0)


def test_archive_compaction_keeps_lines_per_folder(spark, sf001):
    before = archive.archive_lines(spark, sf001).groupBy("dt", "hour", "line").count()
    after_df = archive.archive_file_compaction(spark, sf001, max_lines=50)
    after = after_df.groupBy("dt", "hour", "line").count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert after_df.groupBy("dt", "hour", "file").count().agg(F.max("count")).first()[0] <= 50


def test_recompute_twice_changes_no_current_value(spark, sf001):
    store = views.seeded_store(spark, sf001)
    lines = archive.archive_lines(spark, sf001)
    first = views.recompute_into(store, lines).collect()
    snapshot = {
        v.table: sorted((tuple(r[c] for c in v.keys + v.measures) for r in store.read(v.table, v.schema).collect()))
        for v in views.VIEWS
    }
    second = views.recompute_into(store, lines).collect()
    assert sorted(first) == sorted(second)
    for v in views.VIEWS:
        again = sorted(tuple(r[c] for c in v.keys + v.measures) for r in store.read(v.table, v.schema).collect())
        assert again == snapshot[v.table]
    fresh = {(r["day"], r["category"]): r["revenue"] for r in views.daily_revenue_by_category(spark, sf001).collect()}
    stored = {(r["day"], r["category"]): r["revenue"] for r in store.read("revenue_view", views.REVENUE.schema).collect()}
    assert all(stored[k] == v for k, v in fresh.items())
