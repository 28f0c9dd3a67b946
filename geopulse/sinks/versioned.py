"""Reports and Parquet tables that change by adding versions, for merges without a table format.

Each commit writes to a new ``<path>/version=<n>``, which gets ``_SUCCESS`` only once
every file is in place. Readers take versions that have ``_SUCCESS``, so a stopped
commit is never seen and a rerun simply writes the next version, which replaces the
ones before it. Old versions are left for the owner to remove.

A version of a :class:`VersionedTable` is the whole table. One of a
:class:`PartitionedTable` holds only the partitions that it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version="


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def committed_versions(self) -> list[int]:
        """The numbers of all committed versions, oldest first."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(_PREFIX)):
                continue
            try:
                n = int(name[len(_PREFIX):])
            except ValueError:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(n)
        return sorted(found)

    def current_version(self) -> int | None:
        """Highest committed version number, or None for an empty table."""
        return max(self.committed_versions(), default=None)

    def version_path(self, n: int) -> str:
        return f"{self.path}/{_PREFIX}{n}"

    def read(self) -> DataFrame:
        n = self.current_version()
        if n is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self.version_path(n))

    def next_version(self) -> int:
        """The number of a version that nothing was written to yet, not even by a stopped run."""
        cur = self.current_version()
        n = 0 if cur is None else cur + 1
        while self._exists(self.version_path(n)):
            n += 1
        return n

    def commit(self, df: DataFrame, *partition_by: str) -> int:
        """Writes ``df`` as the next version and returns its number."""
        n = self.next_version()
        df.write.partitionBy(*partition_by).parquet(self.version_path(n))
        return n

    def commit_files(self, write: Callable[[str], None]) -> str:
        """Lets ``write`` fill the next version's folder, in any format and in several parts; returns the folder."""
        n = self.next_version()
        write(self.version_path(n))
        jvm, fs, _ = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(self.version_path(n), "_SUCCESS"), True).close()
        return self.version_path(n)

    def _exists(self, path: str) -> bool:
        jvm, fs, _ = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


class PartitionedTable(VersionedTable):
    """Rows partitioned by the text column ``by``, each partition read from the last version that has it.

    So a change costs as much as the partitions that it touches. A replaced
    partition always gets a marker row, which readers leave out: without one, a
    partition that lost all its rows would show those of an earlier version. One
    more, in a partition of its own, keeps the columns of a table without rows.
    """

    MARKER = "_partition_marker"

    def __init__(self, spark: SparkSession, path: str, by: str):
        super().__init__(spark, path)
        self.by = by

    def replace(self, rows: DataFrame, partitions: Sequence[str], gather: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Makes ``rows`` the new content of ``partitions``; the others stay. Returns the version's number.

        ``gather`` brings the rows of a partition together for writing, and may settle which of them stay
        while they are there. It must keep the marker rows, which have only ``by`` and the marker.
        """
        markers = self.spark.createDataFrame([(p, True) for p in (*partitions, self.MARKER)], f"`{self.by}` string, {self.MARKER} boolean")
        both = rows.unionByName(markers, allowMissingColumns=True)
        # A partition's rows meet in files of the usual size, however many tasks made them.
        return self.commit(gather(both) if gather else both.hint("rebalance", self.by), self.by)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """The table, or only the given partitions of it."""
        jvm, fs, _ = self._fs()
        latest: dict[str, str] = {}
        for n in self.committed_versions():
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.version_path(n))):
                if status.isDirectory():
                    latest[status.getPath().getName()] = status.getPath().toString()
        if not latest:
            raise FileNotFoundError(f"no committed version under {self.path}")
        folders = list(latest.values())
        schema = self.spark.read.parquet(folders[0]).schema.add(self.by, "string")
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        if partitions is not None:
            rows = rows.where(F.col(self.by).isin(list(partitions)))
        return rows.where(F.col(self.MARKER).isNull()).drop(self.MARKER)
