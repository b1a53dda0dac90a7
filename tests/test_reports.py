"""Reports, running totals and rewrites against values worked out another way."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ordertally.operators import archive_reports
from ordertally.operators.versions import view_drift
from ordertally.plans import archive, live, serving, topic, views
from ordertally.schema import REVENUE
from ordertally.sources.topic import EARLIEST, LATEST, TopicSource, starting_offsets


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


class Fraction(str):
    """A number with a fraction or an exponent, as it is written."""


def _kind(value):
    kinds = {str: "string", int: "integer", Fraction: "fraction", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return kinds[type(value)]


def _history(lines):
    """The schema history of (dt, line) rows, by Python's own parser."""
    found, dates = collections.defaultdict(list), []
    for day, line in lines:
        try:
            value = json.loads(line, parse_float=Fraction)
        except ValueError:
            continue
        if isinstance(value, dict):
            dates.append((day, value))
    names = {name for _, value in dates for name in value}
    for day, value in dates:
        for name in names:
            found[name, _kind(value[name]) if name in value else "missing"].append(day)
    return sorted((name, kind, len(days), min(days), max(days)) for (name, kind), days in found.items())


def test_schema_history(spark, sf001):
    odd = ["{}", " {\"a\": 1}\n", '{"a": 1.0, "A": -3}', '{"a": 1e2, "b": {"c": 1}}', '{"a": 123456789012345678901234567890}', '{"b": []}']
    odd += ['{"a": null, "b": true}', '{"\\u0061": "x"}', '{"a": 1} x', "[1]", "7", "", '{"a": tru}']
    rows = [(f"2024-03-{i + 1:02d}", text) for i, text in enumerate(odd)]
    assert _rows(archive_reports.schema_history(spark.createDataFrame(rows, "dt string, line string"))) == _history(rows)
    assert archive_reports.schema_history(spark.createDataFrame([], "dt string, line string")).collect() == []
    stored = [tuple(r) for r in archive.archive_lines(spark, sf001).select("dt", "line").collect()]
    assert _rows(archive.archive_schema_history(spark, sf001)) == _history(stored)


def test_quarantined_messages(spark, duck, sf001):
    got = _rows(topic.quarantine_bad_orders(spark, sf001).withColumn("value", F.when(F.col("reason") != "encoding", F.col("value"))))
    assert got == sorted(duck.execute(topic.QUARANTINE_BAD_ORDERS_SQL).fetchall(), key=repr) and got


@pytest.mark.parametrize(("job", "key", "value"), [("running_revenue", "category", "amount"), ("running_item_quantity", "item_id", "quantity"), ("running_hourly_orders", "hour", None)])
def test_running_totals(spark, duck, sf001, job, key, value):
    total = f"sum({value})" if value else "count(*)"
    want = duck.execute(f"SELECT day, {key}, CAST({total} AS BIGINT) FROM ({topic.DECODE_ORDER_MESSAGES_SQL}) GROUP BY ALL").fetchall()
    assert _rows(getattr(live, job)(spark, sf001)) == sorted(want, key=repr)


def test_incremental_revenue_equals_the_daily_view(spark, sf001):
    assert _rows(live.incremental_revenue_from_archive(spark, sf001)) == _rows(views.daily_revenue_by_category(spark, sf001).select("day", "category", "revenue", "orders"))


def test_compacted_counters_are_the_live_ones(spark, duck, sf001):
    want = duck.execute(
        "SELECT * FROM (SELECT DISTINCT * FROM speed_counters) QUALIFY row_number() OVER (PARTITION BY metric, day, key ORDER BY batch_id DESC) = 1"
        " AND expires_at > TIMESTAMPTZ '2024-03-24 12:00:00+00'"
    ).fetchall()
    got = serving.compact_speed_counters(spark, sf001, as_of="2024-03-24T12:00:00Z")
    plain = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in want]
    assert _rows(got) == sorted(plain, key=repr) and plain


def test_counters_in_the_middle_of_the_stream(spark, sf001):
    """A plain loop over the messages in order of arrival."""
    as_of, lives = dt.datetime(2024, 3, 22, 13, 30, 5), {}
    orders = topic.valid_messages(spark, sf001, keep=("timestamp",)).select("timestamp", "day", "category", "amount").collect()
    for r in sorted(orders, key=lambda r: r.timestamp):
        second = r.timestamp.replace(microsecond=0)
        if second <= as_of:
            end, total = lives.get((r.day, r.category), (second, 0))
            lives[r.day, r.category] = (end, total + r.amount) if second < end else (second + dt.timedelta(hours=2), r.amount)
    want = sorted((day, key, total, end) for (day, key), (end, total) in lives.items() if end > as_of)
    got = topic.expiring_counter_replay(spark, sf001, as_of="2024-03-22T13:30:05Z").where("metric = 'revenue'")
    assert sorted(map(tuple, got.drop("metric").collect())) == want and want


def test_drift_between_views(spark):
    day, at = dt.date(2024, 3, 20), dt.datetime(2024, 3, 21)
    schema = "day date, category string, revenue double, orders long"
    stored = [(day, "same", 1.0, 1, at, 1), (day, "changed", 2.0, 1, at, 1), (day, "stale", 3.0, 1, at, 1)]
    fresh = spark.createDataFrame([(day, "same", 1.0, 1), (day, "changed", 2.5, 1), (day, "new", 4.0, 1)], schema)
    drift = view_drift(spark.createDataFrame(stored, f"{schema}, updated_at timestamp, run_id long"), fresh, REVENUE)
    found = {r.category: (r.stored_revenue, r.fresh_revenue, r.stored_orders, r.fresh_orders, r.status) for r in drift.collect()}
    assert found == {"changed": (2.0, 2.5, 1, 1, "changed"), "stale": (3.0, None, 1, None, "stale"), "new": (None, 4.0, None, 1, "added")}


def test_start_offsets(spark, sf001):
    source = TopicSource(bootstrap_servers="host:9092", topic="t")
    assert json.loads(starting_offsets(source, {1: 7})) == {"t": {"0": -2, "1": 7, "2": -2}}
    assert starting_offsets(source, None) == EARLIEST and starting_offsets(source, LATEST) == LATEST
    with pytest.raises(ValueError):
        starting_offsets(source, "yesterday")
    everything = topic.read_order_stream(spark, sf001)
    middle = everything.where("partition = 1").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)")).first()[0]
    later = topic.read_order_stream(spark, sf001, start={1: middle})
    assert _rows(later.select("partition", "offset")) == _rows(everything.where((F.col("partition") != 1) | (F.col("offset") >= middle)).select("partition", "offset"))
