"""The product table as a folder of committed Parquet snapshots.

A plain Parquet overwrite deletes the old files before the new ones are complete, so
a failed run leaves an empty or partial table. Here every write goes to a new numbered
folder under the table's root; Spark marks a folder with ``_SUCCESS`` only after its
job has committed, and readers ignore folders without it. So a reader sees either the
previous table or the new one, whole, and a failed or interrupted run needs no
clean-up before it is run again.

* ``NNNNNNNNNN-full``   a complete table (replace, clear, create);
* ``NNNNNNNNNN-append`` rows added to the table before it (append).

A writer that numbers its own writes (a stream's batch id) may write a number again
after a failure: a committed folder of that number is kept as it is, and an
uncommitted one is left in place and the write goes to ``NNNNNNNNNN-full-aK``.
Nothing here removes a folder that an earlier run wrote.

The table is the newest committed ``full`` folder plus the committed ``append`` folders
after it. Earlier folders are kept as history, unless a long-running writer asks to keep
only the last few of those that it wrote itself. One writer
at a time is assumed, as with any table whose uniqueness is checked before writing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscan import schemas
from shelfscan.settings import delete_folder

_ENTRY = re.compile(r"^(\d{10})-(full|append)(?:-a\d+)?$")
_COMMIT_MARKER = "_SUCCESS"


class SnapshotTable:
    """A table of committed snapshot folders under ``root`` with a declared schema."""

    schema: T.StructType
    # Columns that name the subfolders of a snapshot instead of being stored in its files.
    folders: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 keep: int | None = None):
        """``keep``: how many of the whole tables that this object writes stay; None for all."""
        self.spark = spark
        self._keep = keep
        self._replaced: list[str] = []
        self.root = root.rstrip("/")
        if schema is not None:
            self.schema = schema

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hadoop_path

    def _entries(self) -> list[tuple[int, str, str, bool]]:
        """(number, kind, path, committed) of every snapshot folder, in order."""
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        entries = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            match = _ENTRY.match(name)
            if status.isDirectory() and match:
                path = f"{self.root}/{name}"
                committed = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{_COMMIT_MARKER}"))
                entries.append((int(match.group(1)), match.group(2), path, committed))
        return sorted(entries)

    def _current_paths(self) -> list[str] | None:
        committed = [e for e in self._entries() if e[3]]
        fulls = [i for i, e in enumerate(committed) if e[1] == "full"]
        if not fulls:
            return None
        return [e[2] for e in committed[fulls[-1]:]]

    def _write(self, rows: DataFrame, kind: str, number: int | None = None) -> str:
        entries = self._entries()
        if number is None:
            number = (entries[-1][0] + 1) if entries else 1
        same = [e for e in entries if e[0] == number]
        committed = [e for e in same if e[3]]
        if committed:
            return committed[0][2]  # this numbered write already happened
        path = f"{self.root}/{number:010d}-{kind}" + (f"-a{len(same)}" if same else "")
        fs, hadoop_path = self._fs_path(path)
        if fs.exists(hadoop_path):
            # Something not written by a snapshot write holds the name: leave it alone.
            raise FileExistsError(f"{path} exists and is not a snapshot of this table")
        try:
            rows.select(*self.schema.fieldNames(), *self.folders).write.partitionBy(*self.folders).parquet(path)
        except BaseException:
            if fs.exists(hadoop_path):
                fs.delete(hadoop_path, True)  # the folder this call made, just above
            raise
        if not fs.exists(self._fs_path(f"{path}/{_COMMIT_MARKER}")[1]):
            raise RuntimeError(f"{path} was written without {_COMMIT_MARKER}, so readers would not see it; "
                               "leave mapreduce.fileoutputcommitter.marksuccessfuljobs on")
        return path

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    # -- table operations --------------------------------------------------
    def exists(self) -> bool:
        return self._current_paths() is not None

    def create_if_absent(self) -> None:
        """Create an empty table when none is committed; leave an existing one alone."""
        if not self.exists():
            self._write(self._empty(), "full")

    def clear(self) -> None:
        """Remove every row, keeping the table and its columns."""
        self._write(self._empty(), "full")

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Make ``rows`` the whole table, atomically for readers.

        A caller that numbers its writes itself (a stream's batch id) passes
        ``number``; writing the same number again redoes that write in place.
        """
        path = self._write(rows, "full", number)
        if self._keep is None or path in self._replaced:
            return
        self._replaced.append(path)
        while len(self._replaced) > self._keep:
            delete_folder(self.spark, self._replaced.pop(0))

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` without rewriting the existing ones."""
        self.create_if_absent()
        self._write(rows, "append")

    def read(self) -> DataFrame:
        """The committed table; an error when the table was never created."""
        paths = self._current_paths()
        if paths is None:
            raise FileNotFoundError(f"no table at {self.root}")
        return self.spark.read.schema(self.schema).parquet(*paths)


class ProductTable(SnapshotTable):
    """The product table (id, name, price_min, price_max) stored under ``root``."""

    schema = schemas.PRODUCTS
