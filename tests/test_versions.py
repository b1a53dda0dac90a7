"""Versioned views: newest version wins, compaction and publishing keep every answer."""

import datetime as dt

from ordertally.operators.versions import latest_version, stale_view_keys, view_rollup
from ordertally.plans.views import compact_view, publish_view
from ordertally.schema import REVENUE
from ordertally.session import new_work_dir
from ordertally.sources.store import TableStore

D = dt.date(2024, 1, 1)
T = dt.datetime(2024, 1, 2, 3, 4, 5)


def _view(spark, rows):
    return spark.createDataFrame(rows, REVENUE.schema)


def test_same_second_later_run_wins_and_keys_are_kept(spark):
    view = _view(spark, [(D, "meal", 10.0, 1, T, 1), (D, "snack", 5.0, 1, T, 1), (D, "meal", 12.0, 2, T, 2)])
    got = {(r["category"], r["revenue"]) for r in latest_version(view, REVENUE.keys).collect()}
    assert got == {("meal", 12.0), ("snack", 5.0)}
    rollup = {r["category"]: r["revenue"] for r in view_rollup(view, REVENUE, D).collect()}
    assert rollup == {"meal": 12.0, "snack": 5.0}
    stale = [(r["key"], r["current_run_id"], r["newest_run_id"]) for r in stale_view_keys(view, REVENUE).collect()]
    assert stale == [("snack", 1, 2)]


def test_compaction_and_republish_change_no_answer(spark):
    rows = [(D, "meal", 10.0, 1, T, 1), (D, "meal", 10.0, 1, T, 1), (D, "snack", 5.0, 1, T, 1)]
    store = TableStore(spark, new_work_dir(spark, "test-views"))
    store.append("revenue_view", _view(spark, rows), partition_by=("day",))
    before = sorted(latest_version(store.read("revenue_view", REVENUE.schema), REVENUE.keys).collect())
    compacted = compact_view(store, REVENUE)
    assert compacted.count() == 2
    assert sorted(compact_view(store, REVENUE).collect()) == sorted(compacted.collect())
    assert sorted(latest_version(store.read("revenue_view", REVENUE.schema), REVENUE.keys).collect()) == before
    fresh = spark.createDataFrame([(D, "meal", 11.0, 2)], "day date, category string, revenue double, orders long")
    later = dt.datetime(2024, 1, 3)
    assert publish_view(store, REVENUE, fresh, later, 2)
    assert publish_view(store, REVENUE, fresh, later + dt.timedelta(seconds=1), 3)
    current = {r["category"]: r["revenue"] for r in latest_version(store.read("revenue_view", REVENUE.schema), REVENUE.keys).collect()}
    assert current == {"meal": 11.0, "snack": 5.0}
    assert not publish_view(store, REVENUE, fresh.limit(0), later, 4)
