"""Batch runs whose three views are seen together or not at all.

A run publishes its views one after the other. An empty file says that it has begun
and another one that it has finished. Readers leave out the rows of runs between the
two, also of those that failed there for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.schema import VIEWS
from ordertally.sources.store import TableStore, hadoop_path

MARKS = "view_runs"
BEGUN, FINISHED = "begun", "finished"


def _marks(store: TableStore) -> set[tuple[int, str]]:
    fs, path = hadoop_path(store.spark, store.table_dir(MARKS))
    if not fs.exists(path):
        return set()
    names = [s.getPath().getName().split(".") for s in fs.listStatus(path)]
    return {(int(name[0]), name[1]) for name in names if len(name) == 2 and name[0].isdigit()}


def _mark(store: TableStore, run_id: int, state: str) -> None:
    fs, path = hadoop_path(store.spark, f"{store.table_dir(MARKS)}/{run_id}.{state}")
    fs.create(path, False).close()  # fails if the file is there


def last_run(store: TableStore) -> int:
    """The highest number of a run that has begun; 0 if none has."""
    return max((run_id for run_id, _ in _marks(store)), default=0)


def begin_run(store: TableStore, run_id: int) -> None:
    """Hide the rows of ``run_id`` from readers until it has finished. Of two runs with one number the second fails."""
    _mark(store, run_id, BEGUN)


def finish_run(store: TableStore, run_id: int) -> None:
    _mark(store, run_id, FINISHED)


def _unfinished(marks: set[tuple[int, str]]) -> Column:
    return F.col("run_id").isin([run_id for run_id, state in sorted(marks) if state == BEGUN and (run_id, FINISHED) not in marks])


def unfinished(store: TableStore) -> Column:
    """Whether a view's row is of a run that has not published all its views."""
    return _unfinished(_marks(store))


def read_views(store: TableStore) -> list[DataFrame]:
    """The stored versions of the three views, all as of the same finished runs."""
    while True:
        marks = _marks(store)
        views = [store.read(view.table, view.schema) for view in VIEWS]
        if _marks(store) == marks:  # else a run began or finished while the tables' files were listed
            return [view.where(~_unfinished(marks)) for view in views]
