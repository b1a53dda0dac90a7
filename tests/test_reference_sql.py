"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

import math

import pytest

from ordertally.plans import archive, serving, topic, views

CASES = {
    "daily_revenue_by_category": (views.daily_revenue_by_category, views.DAILY_REVENUE_BY_CATEGORY_SQL),
    "daily_item_quantity": (views.daily_item_quantity, views.DAILY_ITEM_QUANTITY_SQL),
    "hourly_order_count": (views.hourly_order_count, views.HOURLY_ORDER_COUNT_SQL),
    "latest_revenue_view": (views.latest_revenue_view, views.LATEST_REVENUE_VIEW_SQL),
    "latest_item_view": (views.latest_item_view, views.LATEST_ITEM_VIEW_SQL),
    "latest_hour_view": (views.latest_hour_view, views.LATEST_HOUR_VIEW_SQL),
    "revenue_rollup_for_day": (views.revenue_rollup_for_day, views.REVENUE_ROLLUP_FOR_DAY_SQL),
    "item_rollup_for_day": (views.item_rollup_for_day, views.ITEM_ROLLUP_FOR_DAY_SQL),
    "hour_rollup_for_day": (views.hour_rollup_for_day, views.HOUR_ROLLUP_FOR_DAY_SQL),
    "row_count_audit": (views.row_count_audit, views.ROW_COUNT_AUDIT_SQL),
    "scan_archive": (archive.scan_archive, archive.SCAN_ARCHIVE_SQL),
    "archive_duplicate_lines": (archive.archive_duplicate_lines, archive.ARCHIVE_DUPLICATE_LINES_SQL),
    "late_arrival_by_day": (archive.late_arrival_by_day, archive.LATE_ARRIVAL_BY_DAY_SQL),
    "repeated_order_ids": (archive.repeated_order_ids, archive.REPEATED_ORDER_IDS_SQL),
    "unknown_category_report": (archive.unknown_category_report, archive.UNKNOWN_CATEGORY_REPORT_SQL),
    "archive_partition_inventory": (archive.archive_partition_inventory, archive.ARCHIVE_PARTITION_INVENTORY_SQL),
    "top_items_history": (archive.top_items_history, archive.TOP_ITEMS_HISTORY_SQL),
    "decode_order_messages": (topic.decode_order_messages, topic.DECODE_ORDER_MESSAGES_SQL),
    "counter_deltas": (topic.counter_deltas, topic.COUNTER_DELTAS_SQL),
    "ingest_partition": (topic.ingest_partition, topic.INGEST_PARTITION_SQL),
    "current_speed_counters": (serving.current_speed_counters, serving.CURRENT_SPEED_COUNTERS_SQL),
    "speed_for_day": (serving.speed_for_day, serving.SPEED_FOR_DAY_SQL),
    "serve_revenue_by_category": (serving.serve_revenue_by_category, serving.SERVE_REVENUE_BY_CATEGORY_SQL),
    "merged_item_quantity": (serving.merged_item_quantity, serving.MERGED_ITEM_QUANTITY_SQL),
    "serve_top_items": (serving.serve_top_items, serving.SERVE_TOP_ITEMS_SQL),
    "serve_orders_per_hour": (serving.serve_orders_per_hour, serving.SERVE_ORDERS_PER_HOUR_SQL),
    "validate_metric_requests": (serving.validate_metric_requests, serving.VALIDATE_METRIC_REQUESTS_SQL),
    "counter_resets": (serving.counter_resets, serving.COUNTER_RESETS_SQL),
    "replayed_counter_batches": (serving.replayed_counter_batches, serving.REPLAYED_COUNTER_BATCHES_SQL),
}


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    got = _rows(df.collect())
    expected_rel = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_rel.columns]
    expected = _rows(expected_rel.fetchall())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
            else:
                assert a == b, (g, e)
