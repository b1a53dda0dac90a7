"""Decoding rules on hand-written messages, including malformed ones."""

import datetime as dt

from ordertally.functions.decode import decode_messages, decode_text
from ordertally.operators.counters import counter_deltas

BASE = '"order_id": "o-1", "user_id": "u-1", "item_id": "i-1", "category": "meal", '


def _msg(body: str) -> bytes:
    return body.encode("utf-8")


CASES = [
    # (value bytes, expected reason or None)
    (_msg("{" + BASE + '"quantity": 2, "unit_price": 7500, "event_time": "2024-03-05T23:30:00-05:00"}'), None),
    (_msg("  {" + BASE + '"quantity": 1, "unit_price": 7500, "event_time": "2024-03-05T10:00:00Z", "x": [1]}\n'), None),
    (_msg('{"order_id": null, "item_id": "i-7:combo", "category": "snack ", "quantity": 0, "unit_price": 9000, "event_time": "2024-03-01T00:00:00Z"}'), None),
    (_msg('{"item_id": "i-2", "category": "caf\\u00e9", "quantity": 12, "unit_price": 9000, "event_time": "2024-03-01T01:00:00.5+00:00"}'), None),
    (b'{"order_id": "o-2", "item_id": "i-1", "category": "meal", "quantity": 1, "unit_price": 7500, "event_time": "2024-03-01T01:00:00Z", "note": "\xff\xfe"}', "encoding"),
    (_msg(""), "json"),
    (_msg("null"), "json"),
    (_msg("[]"), "json"),
    (_msg("{bad"), "json"),
    (_msg('{"order_id": "o-3", "item_id": "i-1", "cat'), "json"),
    (_msg("{" + BASE + '"quantity": 1, "unit_price": 7500, "event_time": "2024-03-05T10:00:00Z"} trailing'), "json"),
    (_msg("{" + BASE + '"quantity": "2", "unit_price": 7500, "event_time": "2024-03-05T10:00:00Z"}'), "quantity"),
    (_msg("{" + BASE + '"quantity": 2.0, "unit_price": 7500, "event_time": "2024-03-05T10:00:00Z"}'), "quantity"),
    (_msg("{" + BASE + '"quantity": null, "unit_price": "x", "event_time": "garbage"}'), "quantity"),
    (_msg("{" + BASE + '"quantity": 1, "unit_price": 15000.5, "event_time": "2024-03-05T10:00:00Z"}'), "unit_price"),
    (_msg('{"category": "meal", "quantity": 1, "unit_price": 7500, "event_time": "2024-03-05T10:00:00Z"}'), "item_id"),
    (_msg('{"item_id": 5, "category": "meal", "quantity": 1, "unit_price": 7500, "event_time": "2024-03-05T10:00:00Z"}'), "item_id"),
    (_msg('{"item_id": "i-1", "quantity": 1, "unit_price": 7500, "event_time": "2024-03-05T10:00:00Z"}'), "category"),
    (_msg("{" + BASE + '"quantity": 1, "unit_price": 7500, "event_time": "garbage"}'), "event_time"),
    (_msg("{" + BASE + '"quantity": 1, "unit_price": 7500, "event_time": ""}'), "event_time"),
    (_msg("{" + BASE + '"quantity": 1, "unit_price": 7500, "event_time": "2024-02-30T10:00:00Z"}'), "event_time"),
    (_msg("{" + BASE + '"quantity": 1, "unit_price": 7500, "event_time": "2024-03-05T24:00:00Z"}'), "event_time"),
    (_msg("{" + BASE + '"quantity": 1, "unit_price": 7500}'), "event_time"),
]


def _records(spark):
    rows = [(0, i, dt.datetime(2024, 3, 5, 10, 0, 0), "order_events", None, v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, topic string, key binary, value binary"
    )


def test_reasons(spark):
    got = {r["offset"]: r["reason"] for r in decode_messages(_records(spark)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_decoded_values(spark):
    rows = {r["offset"]: r for r in decode_messages(_records(spark)).where("reason is null").collect()}
    first = rows[0]
    assert (first["day"], first["hour"], first["amount"]) == (dt.date(2024, 3, 5), 23, 15000)
    assert first["event_time"] == "2024-03-05T23:30:00-05:00"
    assert rows[2]["order_id"] is None and rows[2]["item_id"] == "i-7:combo" and rows[2]["category"] == "snack "
    assert rows[2]["amount"] == 0
    assert rows[3]["category"] == "café" and rows[3]["user_id"] is None


def test_counter_deltas_count_null_ids(spark):
    orders = decode_messages(_records(spark)).where("reason is null")
    deltas = {(r["offset"], r["metric"]): (r["key"], r["delta"]) for r in counter_deltas(orders).collect()}
    assert deltas[(2, "orders")] == ("00", 1)
    assert deltas[(2, "quantity")] == ("i-7:combo", 0)
    assert deltas[(0, "revenue")] == ("meal", 15000)
    assert len(deltas) == 3 * 4


def test_filters_on_the_reason_look_up_no_field_again(spark):
    texts = spark.range(2).selectExpr("concat('{\"quantity\": ', id, '}') as line")
    usable = decode_text(texts, "line", [], others=True).where("reason is null")
    filters = [line for line in usable._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("variant" in line for line in filters)
