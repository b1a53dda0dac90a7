"""A batch run's three views appear together. Orders are made up for the test."""

import datetime as dt
import json

import pytest

from ordertally.plans import views
from ordertally.schema import REVENUE, VIEWS
from ordertally.session import new_work_dir
from ordertally.sources.store import TableStore
from ordertally.sources.view_runs import begin_run, read_views


def _lines(spark, *quantities):
    order = {"order_id": "o", "user_id": "u", "item_id": "i", "category": "meal", "unit_price": 10, "event_time": "2024-03-20T08:00:00Z"}
    return spark.createDataFrame([(json.dumps(order | {"quantity": q}),) for q in quantities], "line string")


def _seen(store):
    """Revenue, quantity and orders of the current versions."""
    current = [views.versions.latest_version(rows, spec.keys).collect() for rows, spec in zip(read_views(store), VIEWS, strict=True)]
    return [rows[0][spec.measures[0]] if rows else None for rows, spec in zip(current, VIEWS, strict=True)]


def test_a_run_that_stops_between_views_stays_unseen(spark, monkeypatch):
    store = TableStore(spark, new_work_dir(spark, "view-runs"))
    assert _seen(store) == [None] * 3
    views.recompute_into(store, _lines(spark, 1))
    assert _seen(store) == [10.0, 1, 1]

    publish = views.publish_view

    def fail_at_items(store, spec, *rest):
        if spec is not REVENUE:
            raise RuntimeError("made-up failure between two views")
        return publish(store, spec, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(views, "publish_view", fail_at_items)
        with pytest.raises(RuntimeError):
            views.recompute_into(store, _lines(spark, 1, 2))
    assert store.read(REVENUE.table, REVENUE.schema).count() == 2
    assert _seen(store) == [10.0, 1, 1]
    views.compact_view(store, REVENUE)
    assert _seen(store) == [10.0, 1, 1]

    views.recompute_into(store, _lines(spark, 1, 2, 3))
    assert _seen(store) == [60.0, 6, 3]


def test_two_runs_do_not_share_a_number(spark):
    store = TableStore(spark, new_work_dir(spark, "view-runs"))
    begin_run(store, 7)
    with pytest.raises(Exception, match="(?i)exists"):
        begin_run(store, 7)
    views.recompute_into(store, _lines(spark, 1))
    assert {r.run_id for rows in read_views(store) for r in rows.collect()} == {8}


def test_a_new_version_is_later_than_every_stored_one(spark):
    future = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    stored = [spark.createDataFrame([(at, run)], "updated_at timestamp, run_id long") for at, run in ((future, 3), (dt.datetime(2024, 1, 1), 9))]
    assert views.next_version(spark, stored) == (future + dt.timedelta(seconds=1), 10)
    updated_at, run_id = views.next_version(spark, [stored[0].limit(0)])
    assert run_id == 1 and abs(updated_at.timestamp() - dt.datetime.now().timestamp()) < 5
