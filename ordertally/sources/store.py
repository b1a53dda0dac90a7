"""A folder of Parquet tables whose rewrites switch readers atomically.

Each table ``<root>/<name>`` holds numbered generations ``g-000001``,
``g-000002`` ... A generation becomes visible once Spark's job commit has
written its ``_SUCCESS`` marker, and readers always take the newest visible
one. Appends (new view versions) go into the current generation; a
compaction writes the next generation from the current one, so readers see
the old table or the new one, never a mix, and nothing is overwritten while
it is read.

Jobs may append while a table is rewritten. A rewrite therefore lists the files
that it was made from (``files-before-g-000002``), and files that came to the older
generations beside those are read along with the new one. So appended rows are
never lost, and no job waits for another; the next rewrite takes them in.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

_GEN = "g-"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system; Hadoop's interface works for local folders, HDFS and object stores alike."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def generations(self, name: str) -> list[str]:
        """Committed generations of ``name``, oldest first."""
        fs, p = hadoop_path(self.spark, self.table_dir(name))
        if not fs.exists(p):
            return []
        folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(_GEN)]
        return sorted(f.getName() for f in folders if path_exists(self.spark, f"{f}/_SUCCESS"))

    def current_path(self, name: str) -> str | None:
        gens = self.generations(name)
        return f"{self.table_dir(name)}/{gens[-1]}" if gens else None

    def _files(self, name: str, gen: str) -> set[str]:
        """The data files of a generation, relative to the table's folder."""
        fs, p = hadoop_path(self.spark, f"{self.table_dir(name)}/{gen}")
        found, files = set(), fs.listFiles(p, True)
        while files.hasNext():
            path = files.next().getPath().toString()
            inside = path[path.rindex(f"/{gen}/") + 1 :]
            if not any(part.startswith(("_", ".")) for part in inside.split("/")):
                found.add(inside)
        return found

    def _list_path(self, name: str, gen: str) -> str:
        return f"{self.table_dir(name)}/files-before-{gen}"

    def _replaced(self, name: str, gen: str) -> set[str] | None:
        """The files that a generation was made from; None if it stands for the whole table."""
        listed = self._list_path(name, gen)
        if not path_exists(self.spark, listed):
            return None
        return {r.value for r in self.spark.read.text(listed).collect()}

    def _left_over(self, name: str) -> dict[str, set[str]]:
        """Files of older generations that no rewrite has taken in, by generation."""
        gens, left, replaced = self.generations(name), {}, set()
        for newer, gen in zip(gens[::-1], gens[-2::-1], strict=False):
            taken_in = self._replaced(name, newer)
            if taken_in is None:
                break
            replaced |= taken_in
            if files := self._files(name, gen) - replaced:
                left[gen] = files
        return left

    def _read_files(self, name: str, schema, files: dict[str, set[str]]) -> DataFrame:
        folder, reader = self.table_dir(name), self.spark.read.schema(schema)
        parts = [
            reader.option("basePath", f"{folder}/{gen}").parquet(*[f"{folder}/{f}" for f in sorted(found)]).select(*schema.fieldNames())
            for gen, found in files.items()
            if found
        ]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def read(self, name: str, schema) -> DataFrame:
        """The current rows of ``name``, or an empty frame when there is no such table."""
        path = self.current_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        # Partition columns come back last; restore the declared column order.
        current = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        left = self._left_over(name)
        return current.unionByName(self._read_files(name, schema, left)) if left else current

    def _next_path(self, name: str) -> str:
        gens = self.generations(name)
        n = int(gens[-1][len(_GEN):]) + 1 if gens else 1
        return f"{self.table_dir(name)}/{_GEN}{n:06d}"

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Append rows to the current generation, creating the table if absent."""
        path = self.current_path(name)
        mode = "append"
        if path is None:
            path, mode = self._next_path(name), "errorifexists"
            self._made.append(path)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def rewrite(self, name: str, schema, change: Callable[[DataFrame], DataFrame]) -> str:
        """Write ``change`` of the current rows as the next generation; rows appended meanwhile stay as they are."""
        files = self._left_over(name)
        if gens := self.generations(name):
            files[gens[-1]] = self._files(name, gens[-1])
        path = self._next_path(name)
        listed = sorted(f for found in files.values() for f in found)
        self.spark.createDataFrame([(f,) for f in listed], "value string").coalesce(1).write.mode("overwrite").text(self._list_path(name, path.rpartition("/")[2]))
        change(self._read_files(name, schema, files)).write.mode("errorifexists").parquet(path)
        self._made.append(path)
        return path

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the whole table; readers switch when its commit completes."""
        return self.replace_by(name, df.write.mode("errorifexists").parquet)

    def replace_by(self, name: str, write: Callable[[str], None]) -> str:
        """Let ``write`` fill the folder of the next generation, in any format."""
        path = self._next_path(name)
        write(path)
        self._made.append(path)
        return path

    def superseded(self, name: str) -> list[str]:
        """Folders of ``name`` that no reader takes rows from any more, for the store's owner to remove."""
        left = self._left_over(name)
        return [f"{self.table_dir(name)}/{gen}" for gen in self.generations(name)[:-1] if gen not in left]

    def remove_superseded(self, name: str) -> None:
        """Remove those of :meth:`superseded` that this object wrote; those of others stay."""
        for path in set(self.superseded(name)).intersection(self._made):
            fs, p = hadoop_path(self.spark, path)
            fs.delete(p, True)
            self._made.remove(path)
