"""Session-level helpers: the shared scratch folder, staging, and size-checked broadcasts.

Intermediate results that several later steps read (parsed pages, for example) are
written once as Parquet under the folder the cluster names in ``spark.checkpoint.dir``,
so that a lost executor never forces the expensive step to run again and later jobs
read compact columnar data instead of recomputing the lineage.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest row count a dimension table may have before it is joined by shuffle
# instead of broadcast.
BROADCAST_ROW_LIMIT = 100_000


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for staged tables: the session's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, and the setting is then filled in so
    that ``DataFrame.checkpoint`` uses the same place.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "a machine-local folder cannot hold staged tables on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="shelfscan-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the scratch folder, for one job's outputs."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_temporary_paths: ContextVar[list[str] | None] = ContextVar("temporary_paths", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove every table that is staged inside the block when the block ends.

    For jobs whose results are committed elsewhere by then. A DataFrame that is used after
    the block must not read a table staged in it.
    """
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            delete_folder(spark, path)


def _staging_folder(spark: SparkSession, label: str) -> str:
    path = fresh_folder(spark, label)
    if (temporary := _temporary_paths.get()) is not None:
        temporary.append(path)
    return path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the scratch folder and read it back.

    This cuts the lineage: later jobs read the staged columns, with pruning and
    pushdown, and a lost executor re-reads files instead of recomputing.
    """
    spark = df.sparkSession
    path = _staging_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class StagedTables:
    """Tables that one job stages and removes again when nothing reads them any more.

    Only folders that this object wrote are ever removed. A table that a returned
    DataFrame still reads must be left in place.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[tuple[DataFrame, str]] = []

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """As ``stage``, and remember the folder for ``free``."""
        path = _staging_folder(self._spark, label)
        df.write.parquet(path)
        staged = self._spark.read.schema(df.schema).parquet(path)
        return self.keep(staged, path)

    def keep(self, table: DataFrame, path: str) -> DataFrame:
        """Take over ``table``, which the same job wrote to ``path``, for ``free``."""
        self._paths.append((table, path))
        return table

    def free(self, *tables: DataFrame) -> None:
        """Remove the folders of ``tables``, each returned by this object's ``stage``."""
        for path in [p for df, p in self._paths if any(df is t for t in tables)]:
            delete_folder(self._spark, path)
        self._paths = [(df, p) for df, p in self._paths if not any(df is t for t in tables)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made, on whatever file system it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so Spark joins it by shuffle (and AQE may still broadcast it at
    run time if its measured size allows).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run its UDFs.

    An installed package is already on every worker. A source checkout is zipped
    once per Spark context and added with ``addPyFile``, as ``--py-files`` would.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED_TO:
        return
    _SHIPPED_TO.add(context.applicationId)
    package_dir = Path(__file__).resolve().parent
    if "site-packages" in package_dir.parts or "dist-packages" in package_dir.parts:
        return
    archive = Path(tempfile.mkdtemp(prefix="shelfscan-pyfiles-")) / f"{package_dir.name}.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for source in sorted(package_dir.rglob("*.py")):
            zf.write(source, source.relative_to(package_dir.parent).as_posix())
    context.addPyFile(str(archive))
