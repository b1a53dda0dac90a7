"""The leading items of many moments against every item counted for every moment."""

import datetime as dt
import random

from ordertally.operators.leaders import BLOCKS, leading_items_at

DAY, TTL = dt.date(2024, 3, 20), 50
START = int(dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc).timestamp())


def test_few_rows_for_each_moment_however_many_items(spark):
    draw = random.Random(5)
    items = [f"i-{i}" for i in range(300)]
    stored = [(DAY, item, draw.randint(1, 9), START + s, run) for run, s in enumerate((40, 40, 170), 1) for item in items if draw.random() < 0.5]
    sold = {(draw.choice(items), START + draw.randint(0, 300)): draw.randint(1, 5) for _ in range(900)}
    moments = [(DAY, START + s, draw.choice((0, 1, 5, 20))) for s in range(0, 400, 7)]

    def values(at: int) -> dict[str, int]:
        found = {item: quantity for _, item, quantity, since, _ in stored if since <= at}
        lives: dict[str, tuple[int, int]] = {}
        for (item, s), quantity in sorted(sold.items(), key=lambda sale: sale[0][1]):
            if s <= at:
                end, so_far = lives.get(item, (0, 0))
                lives[item] = (s + TTL, quantity) if s >= end else (end, so_far + quantity)
        return found | {item: found.get(item, 0) + n for item, (end, n) in lives.items() if end > at}

    view = spark.createDataFrame(stored, "day date, item_id string, quantity long, s long, run_id long")
    arrivals = spark.createDataFrame(
        [("quantity", DAY, item, s, n) for (item, s), n in sold.items()], "metric string, day date, key string, arrival_s long, delta long"
    )
    found = leading_items_at(
        view.selectExpr("day", "item_id", "quantity", "timestamp_seconds(s) as updated_at", "run_id"),
        arrivals,
        spark.createDataFrame(moments, "day date, at_s long, deepest int"),
        TTL,
    ).collect()
    for _, at, deepest in moments:
        rows = sorted((-r.value, r.label) for r in found if r.at_s == at)
        assert len(rows) <= BLOCKS * deepest
        assert rows[:deepest] == sorted((-n, item) for item, n in values(at).items())[:deepest]
