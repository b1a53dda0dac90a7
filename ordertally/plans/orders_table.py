"""One typed table of all orders, filed by event day and kept current from archive and topic.

Later jobs and ad-hoc queries read it without parsing JSON. Each update adds the
orders of archive files committed since the last one, and puts the orders that
still wait in the topic in place of those that waited before. So a message that was
first taken from the topic and is archived later is there once.

The table's rows lie in folders that never change. A small list names the folders
that belong to it, and each update ends with a new list: readers see the table
before an update or after it. The list also names the archive files already taken,
so an update that fails, runs twice or runs beside another one loses and repeats nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ordertally.plans.exact import archived_orders, waiting_orders
from ordertally.sources.store import TableStore, hadoop_path


def _schema(**columns) -> StructType:
    return StructType([StructField(name, kind()) for name, kind in columns.items()])


ORDERS = _schema(
    order_id=StringType, user_id=StringType, item_id=StringType, category=StringType, quantity=LongType, unit_price=LongType,
    event_time=StringType, day=DateType, hour=IntegerType, amount=LongType, other=StringType,
)
FILES = _schema(dt=StringType, hour=StringType, file=StringType)
#: Folders of the table by what they hold: ``archived`` and ``waiting`` orders, and the ``files`` taken so far.
FOLDERS = _schema(holds=StringType, folder=StringType)
TABLE, LIST = "orders", "orders_folders"


def _folders(store: TableStore, *holds: str) -> list[tuple[str, str]]:
    return [tuple(r) for r in store.read(LIST, FOLDERS).collect() if not holds or r.holds in holds]


def _read(store: TableStore, schema: StructType, *holds: str) -> DataFrame:
    paths = [f"{store.table_dir(TABLE)}/{folder}" for _, folder in _folders(store, *holds)]
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).option("basePath", store.table_dir(TABLE)).parquet(*paths).select(*schema.fieldNames())


def _add(store: TableStore, holds: str, rows: DataFrame) -> tuple[str, str]:
    """Write rows to a new folder, which belongs to the table once the list names it."""
    folder = f"part={holds}-{uuid.uuid4().hex[:12]}"
    write = rows.write
    if "day" in rows.columns:
        # Few files for each day, and several tasks for a day with many orders.
        write = rows.hint("rebalance", "day").write.partitionBy("day")
    write.parquet(f"{store.table_dir(TABLE)}/{folder}")
    return holds, folder


def _switch(store: TableStore, folders: list[tuple[str, str]]) -> None:
    store.replace(LIST, store.spark.createDataFrame(folders, FOLDERS).coalesce(1))


def _since(first: Row) -> Column:
    """Folders of the archive from the first one on, as a condition that reaches the scan."""
    return (F.col("dt") > first.dt) | (F.col("dt") == first.dt) & (F.col("hour") >= first.hour)


def update_orders_table(store: TableStore, archive: DataFrame, commits: DataFrame, topic: DataFrame) -> None:
    """Bring the table up to date with the archive's lines, its log of commits and the topic's records."""
    folders = _folders(store, "archived", "files")
    committed = commits.select(*FILES.fieldNames()).distinct()
    new = _add(store, "files", committed.join(_read(store, FILES, "files"), FILES.fieldNames(), "left_anti"))
    files = store.spark.read.schema(FILES).parquet(f"{store.table_dir(TABLE)}/{new[1]}")
    first = files.agg(F.min(F.struct("dt", "hour")).alias("first")).first().first
    if first is not None:
        lines = archive.where(_since(first))
        if folders:
            # New files lie side by side in the archive, where few tasks would read and decode them all.
            lines = lines.repartition("dt", "hour", "file")
        folders += [new, _add(store, "archived", archived_orders(lines, files, others=True))]
    _switch(store, [*folders, _add(store, "waiting", waiting_orders(topic, commits, others=True))])


def read_orders_table(store: TableStore) -> DataFrame:
    """All orders after the last update, one row each; ``other`` holds a message's remaining fields as JSON."""
    return _read(store, ORDERS, "archived", "waiting")


def compact_orders_table(store: TableStore) -> None:
    """Merge the folders of many updates, without changing a row."""
    merged = [_add(store, holds, _read(store, schema, holds)) for holds, schema in (("archived", ORDERS), ("files", FILES))]
    _switch(store, [*merged, *_folders(store, "waiting")])


def unread_folders(store: TableStore) -> list[str]:
    """Folders that the table no longer needs, for its owner to remove when no update and no older reader runs."""
    fs, path = hadoop_path(store.spark, store.table_dir(TABLE))
    used = {folder for _, folder in _folders(store)}
    return sorted(str(s.getPath()) for s in fs.listStatus(path) if s.getPath().getName() not in used)
