"""Rewriting the archive: erased users, files never committed. All lines are made up for the test."""

import json

import pytest

from ordertally.operators.erasure import erase_from_line, erase_users
from ordertally.plans import rewrites, views
from ordertally.session import new_work_dir
from ordertally.sources.store import TableStore

USERS = frozenset(["u-1", "17"])


@pytest.mark.parametrize(
    ("line", "erased"),
    [
        ('{"user_id": "u-1", "q": 1.50}', '{"user_id": null, "q": 1.50}'),
        (' { "a":{"user_id":"u-1"} ,"user_id" :\t"u\\u002d1" } ', ' { "a":{"user_id":"u-1"} ,"user_id" :\tnull } '),
        ('{"user_id":"u-10"}', '{"user_id":"u-10"}'),
        ('{"user_id":17}', '{"user_id":17}'),
        ('{"note":"\\"u-1\\""}', '{"note":"\\"u-1\\""}'),
        ("{}", "{}"),
        ('{"user_id":"u-1"', None),
        ('{"user_id":"u-1"} {"b":1}', None),
        ('["u-1"]', None),
        ('{"q":NaN,"user_id":"u-1"}', None),
        ("u-1 without quotes", "u-1 without quotes"),
        ("", ""),
    ],
)
def test_erase_from_line(line, erased):
    assert erase_from_line(line, USERS) == erased


def test_erase_users_leaves_other_columns_and_lines(spark):
    rows = [("a", '{"user_id":"u-1"}', 1), ("b", 'broken "17"', 2), ("c", None, 3), ("d", "x", 4)]
    lines = spark.createDataFrame(rows, "file string, line string, line_no int")
    got = sorted(tuple(r) for r in erase_users(lines, list(USERS)).collect())
    assert got == [("a", '{"user_id":null}', 1), ("c", None, 3), ("d", "x", 4)]
    assert erase_users(lines.limit(0), list(USERS)).count() == 0


def test_erasing_keeps_metrics_and_removes_the_old_files(spark, sf001):
    store = TableStore(spark, new_work_dir(spark, "erase-test"))
    once = rewrites.erase_users_from_archive(spark, sf001, store=store)
    rows = sorted(map(tuple, once.collect()))
    first = store.current_path("archive_lines")
    ids = {json.loads(r[4]).get("user_id") for r in rows if r[4].startswith("{") and r[4].endswith("}") and '"u-1' in r[4]}
    assert "u-1" not in ids and "u-17" not in ids
    again = rewrites.erase_users_from_archive(spark, sf001, store=store)
    assert sorted(map(tuple, again.collect())) == rows
    assert store.current_path("archive_lines") != first and len(store.generations("archive_lines")) == 1
    before = sorted(map(tuple, views.daily_revenue_by_category(spark, sf001).collect()))
    after = views.aggregates.daily_revenue_by_category(views.scan_archive(again))
    assert sorted(map(tuple, after.collect())) == before


def test_repair_keeps_committed_files_only(spark, sf001, duck):
    got = rewrites.repair_reflushed_archive(spark, sf001)
    want = duck.execute(
        f"SELECT * FROM archive_lines SEMI JOIN read_parquet('{sf001}/archive_commits.parquet') USING (dt, hour, file)"
    ).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert 0 < len(want)
