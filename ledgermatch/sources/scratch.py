"""Working space in the shared folder named by ``spark.checkpoint.dir``.

What is written here outlives any executor. Only folders that this module made are ever removed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources.folders import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgermatch-"))
    return Location(spark, configured_dir or sc.getCheckpointDir())


def create_scoped_dir(spark: SparkSession, prefix: str) -> Location:
    """Create an empty directory that is deleted with the enclosing ``scope``, or otherwise on application exit."""
    scope_dir = _scope.get()
    return (
        scope_dir.new_subfolder(prefix) if scope_dir else create_app_dir(spark, prefix)
    )


def create_app_dir(spark: SparkSession, prefix: str) -> Location:
    """Create an empty directory that is deleted on application exit."""
    app_dir = get_scratch_root(spark).new_subfolder(f"ledgermatch-{prefix}")
    app_dir.file_system.deleteOnExit(app_dir.hadoop_path)
    return app_dir


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so it does not accumulate across micro-batches."""
    with get_scratch_root(spark).temporary_subfolder("ledgermatch-scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to Zstandard because Snappy compresses random ids poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet once and read it back using ``spark``, which defaults to the DataFrame's session.

    Downstream plans get column pruning and accurate size statistics, so Spark broadcasts the table exactly
    when it is small. This is the preferred way to truncate lineage in loops.
    """
    spark = spark or df.sparkSession
    return spark.read.schema(df.schema).parquet(_write_table(spark, df, compression))


class AppendOnlyTable:
    """An append-only scratch table for loops in which each iteration changes a few rows of a large state."""

    def __init__(self, initial_df: DataFrame):
        self._spark = initial_df.sparkSession
        self._schema = initial_df.schema
        self._paths = []
        self.append(initial_df)

    def append(self, df: DataFrame) -> None:
        """Materialize and append ``df``, keeping only the columns of the initial schema."""
        self._paths.append(_write_table(self._spark, df.select(self._schema.names)))

    def latest(self) -> DataFrame:
        """Return the rows from the most recent append."""
        return self._spark.read.schema(self._schema).parquet(self._paths[-1])

    def so_far(self) -> DataFrame:
        """Return a snapshot of all rows, unaffected by later appends."""
        return self._spark.read.schema(self._schema).parquet(*self._paths)


def _write_table(
    spark: SparkSession, df: DataFrame, compression: str | None = None
) -> str:
    path = create_scoped_dir(spark, "table").path
    writer = df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, compression=compression)
    return path
