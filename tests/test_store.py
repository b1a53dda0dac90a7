"""A table store under jobs that write at the same time. Rows are made up for the tests."""

from ordertally.session import new_work_dir
from ordertally.sources.store import TableStore


def _rows(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "n long")


def _numbers(store, schema):
    return sorted(r.n for r in store.read("t", schema).collect())


def test_rows_appended_during_a_rewrite_stay(spark):
    store, schema = TableStore(spark, new_work_dir(spark, "store-test")), _rows(spark, 1).schema
    store.append("t", _rows(spark, 1, 1, 2))

    def distinct(rows, late):
        TableStore(spark, store.root).append("t", _rows(spark, late))  # another job, while this one runs
        return rows.distinct()

    store.rewrite("t", schema, lambda rows: distinct(rows, 2))
    assert _numbers(store, schema) == [1, 2, 2] and store.superseded("t") == []
    store.append("t", _rows(spark, 3))
    store.rewrite("t", schema, lambda rows: distinct(rows, 1))
    assert _numbers(store, schema) == [1, 1, 2, 3]
    assert len(store.superseded("t")) == 1
    store.rewrite("t", schema, lambda rows: rows.distinct())
    assert _numbers(store, schema) == [1, 2, 3]
    store.remove_superseded("t")
    assert len(store.generations("t")) == 1 and _numbers(TableStore(spark, store.root), schema) == [1, 2, 3]


def test_a_replacement_stands_for_the_whole_table(spark):
    store, schema = TableStore(spark, new_work_dir(spark, "store-test")), _rows(spark, 1).schema
    assert _numbers(store, schema) == []
    store.rewrite("t", schema, lambda rows: rows)
    store.append("t", _rows(spark, 1))
    store.replace("t", _rows(spark, 7))
    assert _numbers(store, schema) == [7]
    other = TableStore(spark, store.root)
    other.remove_superseded("t")
    assert len(other.superseded("t")) == 1  # another object's folder is left to the owner
