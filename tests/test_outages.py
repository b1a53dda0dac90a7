"""Outages found in made-up arrivals of one order every two minutes by day and none at night."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertally.operators.outages import expected_until, find_outages, usual_flow

START = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
FLOW = [30.0 if 8 <= h < 20 else 0.0 for h in range(24)]


def _arrivals(spark, without):
    times = [START + dt.timedelta(minutes=m) for m in range(0, 3 * 1440, 2) if FLOW[m // 60 % 24]]
    kept = [(t,) for t in times if not any(a <= t < b for a, b in without)]
    return spark.createDataFrame([*kept, (None,)], "timestamp timestamp"), len(times) - len(kept)


def test_usual_flow(spark):
    rows = [("2024-03-01", "08")] * 3 + [("2024-03-02", "08"), ("2024-03-02", "23")]
    flow = usual_flow(spark.createDataFrame(rows, "dt string, hour string"))
    assert (flow[8], flow[23], sum(flow)) == (2.0, 0.5, 2.5)
    assert usual_flow(spark.createDataFrame([], "dt string, hour string")) == [0.0] * 24


def test_expected_orders_between_two_moments(spark):
    moments = [(START + dt.timedelta(hours=a), START + dt.timedelta(hours=b)) for a, b in ((8.5, 10), (19, 32.5), (-30, -6), (21, 23))]
    between = expected_until(F.col("b"), FLOW) - expected_until(F.col("a"), FLOW)
    got = spark.createDataFrame(moments, "a timestamp, b timestamp").select(between.alias("n")).collect()
    assert [r.n for r in got] == pytest.approx([45, 45, 360, 0])


def test_outages_by_day_and_over_night(spark):
    noon = START + dt.timedelta(hours=12)
    evening = START + dt.timedelta(hours=43)  # 19:00 of the second day until 9:00 of the third
    outages = [(noon, noon + dt.timedelta(hours=1)), (evening, evening + dt.timedelta(hours=14))]
    arrivals, missing = _arrivals(spark, outages)
    found = find_outages(arrivals, FLOW).orderBy("started_at").select(F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "missing_orders").collect()
    assert [(a, b) for a, b, _ in found] == [(s.timestamp() - 120, e.timestamp()) for s, e in outages]
    assert sum(r.missing_orders for r in found) == pytest.approx(missing, abs=4)


def test_no_outage(spark):
    arrivals, _ = _arrivals(spark, [])
    assert find_outages(arrivals, FLOW).count() == 0
    assert find_outages(arrivals.limit(0), FLOW).count() == 0
    assert find_outages(arrivals, [0.0] * 24).count() == 0
