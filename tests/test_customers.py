"""Retention, companions and demand against reference SQL and small cases."""

import datetime as dt
from collections import Counter
from itertools import permutations

from ordertally.operators import customers as ops
from ordertally.plans import customers


def test_against_reference_sql(spark, sf001, duck):
    for job, sql in (
        (customers.user_retention_by_week, customers.USER_RETENTION_BY_WEEK_SQL),
        (customers.items_bought_together, customers.ITEMS_BOUGHT_TOGETHER_SQL),
    ):
        rel = duck.sql(sql)
        got = job(spark, sf001).select(*[f"`{c}`" for c in rel.columns])
        assert sorted(map(tuple, got.collect())) == sorted(rel.fetchall())


def test_forecast_learns_only_from_earlier_days(spark):
    start = dt.date(2024, 3, 18)
    rows = [(start - dt.timedelta(days=n), "i-1", 10) for n in range(1, 15)]
    rows += [(start - dt.timedelta(days=40), "i-old", 5), (start, "i-1", 9999), (start, "i-new", 3)]
    daily = spark.createDataFrame(rows, "day date, item_id string, quantity long")
    got = {(r["item_id"], r["day"]): r["forecast"] for r in ops.forecast_item_demand(daily, start).collect()}
    assert len(got) == 14 and {i for i, _ in got} == {"i-1", "i-old"}
    assert all(abs(v - (10 if i == "i-1" else 0)) < 1e-9 for (i, _), v in got.items())
    assert ops.forecast_item_demand(daily.limit(0), start).count() == 0


def test_forecast_is_as_good_as_the_plain_average(spark, sf001):
    start = dt.date(2024, 3, 18)
    daily = customers.item_days(spark, sf001).collect()
    sold = {(r["day"], r["item_id"]): r["quantity"] for r in daily}
    ours = plain = 0.0
    for r in customers.forecast_item_demand(spark, sf001, start).collect():
        average = sum(sold.get((start - dt.timedelta(days=n), r["item_id"]), 0) for n in range(1, 15)) / 14
        actual = sold.get((r["day"], r["item_id"]), 0)
        ours += abs(r["forecast"] - actual)
        plain += abs(average - actual)
    assert 0 < ours <= 1.1 * plain


def test_large_baskets_are_not_joined_with_themselves(spark, monkeypatch):
    monkeypatch.setattr(ops, "BLOCK_ITEMS", 5)  # so that a few items make many blocks
    day = dt.date(2024, 3, 18)
    baskets = {f"u-{u}": {f"i-{i}" for i in range(90) if (i * i + u) % (u + 1) < 2} for u in range(12)}
    rows = [(user, day, item) for user, items in baskets.items() for item in items] + [(None, day, "i-1"), (None, day, "i-2")]
    together = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    expected = set()
    for item in {i for i, _ in together}:
        best = sorted((-n, other) for (i, other), n in together.items() if i == item)[:4]
        expected |= {(item, other, -n, rank) for rank, (n, other) in enumerate(best, 1)}
    found = ops.items_bought_together(spark.createDataFrame(rows * 2, "user_id string, day date, item_id string"), 4)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("user_id" in line for line in joins)
    assert {tuple(r) for r in found.collect()} == expected
