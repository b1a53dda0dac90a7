"""Jobs that rewrite the archive: erasing users, dropping files that were never committed.

A rewrite goes to a new generation of a table store, and readers switch when it
is complete. Jobs start from the store's archive if it has one, else from the
data folder, which is never written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators.erasure import erase_users
from ordertally.schema import ARCHIVE_LINE
from ordertally.session import new_work_dir
from ordertally.sources.archive import committed_lines
from ordertally.sources.store import TableStore
from ordertally.sources.tables import read_table

TABLE = "archive_lines"


def rewrite_archive(
    spark: SparkSession, root: str, store: TableStore | None, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the changed archive, switch readers, remove what the same store wrote before; return it read back.

    Folders that an earlier job wrote stay on disk, unread: ``store.superseded``
    names them. After an erasure, the store's owner has to remove them.
    """
    store = store or TableStore(spark, new_work_dir(spark, "archive"))
    if store.current_path(TABLE) is None:
        store.replace(TABLE, change(read_table(spark, root, TABLE, missing_ok=True)))
    else:
        store.rewrite(TABLE, ARCHIVE_LINE, change)
    store.remove_superseded(TABLE)
    return store.read(TABLE, ARCHIVE_LINE)


def erase_users_from_archive(
    spark: SparkSession, root: str, users: Sequence[str] = ("u-1", "u-17"), store: TableStore | None = None
) -> DataFrame:
    """The archive without the given users; every metric computed from it stays the same."""
    return rewrite_archive(spark, root, store, lambda lines: erase_users(lines, list(users)))


def repair_reflushed_archive(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The archive without files that were written but never committed, whose messages were read again."""
    commits = read_table(spark, root, "archive_commits")
    return rewrite_archive(spark, root, store, lambda lines: committed_lines(lines, commits))
