"""A directory of versioned Parquet tables with atomic multi-table commits.

The directory initially contains one ``<table>.parquet`` per table. Writes are copy-on-write: a run never modifies a
file. It stages new rows, and rewritten copies of only the affected files, in its own directory under ``_runs``. It
commits by publishing the next numbered manifest of every table's paths under ``_commits``. Readers scan the paths in
the latest manifest, so they never see data from an incomplete run. Only one job may write to a directory at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgermatch import schemas
from ledgermatch.operators.joins import (
    KeyBloomFilter,
    null_safe_semi_join,
    null_safe_anti_join,
)
from ledgermatch.schemas import Table
from ledgermatch.session import run_concurrently
from ledgermatch.sources import scratch
from ledgermatch.sources.folders import Location


@dataclass(frozen=True)
class Change:
    """A pending write to one table, created by ``append``, ``upsert``, ``remove`` or ``replace``."""

    mode: str
    table: Table
    rows: DataFrame


def append(table: Table, rows: DataFrame) -> Change:
    """Append rows. Their keys must not already exist in the table."""
    return Change("append", table, rows)


def upsert(table: Table, rows: DataFrame) -> Change:
    """Insert rows, replacing existing rows with matching keys. ``rows`` must have at most one row per key."""
    return Change("upsert", table, rows)


def remove(table: Table, rows: DataFrame) -> Change:
    """Delete the existing rows whose keys appear in ``rows``."""
    return Change("remove", table, rows)


def replace(table: Table, rows: DataFrame) -> Change:
    """Overwrite the table with ``rows``."""
    return Change("replace", table, rows)


def _table_property(table: Table) -> property:
    return property(
        lambda books: books.read(table), doc=f"The current rows of ``{table.name}``."
    )


class Books:
    """A snapshot of the tables in a directory as of the last committed run."""

    banks = _table_property(schemas.BANKS)
    branches = _table_property(schemas.BRANCHES)
    gateways = _table_property(schemas.GATEWAYS)
    accounts = _table_property(schemas.ACCOUNTS)
    headers = _table_property(schemas.HEADERS)
    legs = _table_property(schemas.LEGS)
    callbacks = _table_property(schemas.CALLBACKS)
    verdicts = _table_property(schemas.VERDICTS)
    jobs = _table_property(schemas.JOBS)
    requests = _table_property(schemas.REQUESTS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder)).absolute()
        if not self.folder.exists():
            raise FileNotFoundError(f"no such folder: {folder}")
        self.version = 0
        self._highest_ids: dict[str, int | None] = {}
        self._runs: dict[str, int] = {}
        names = [name for name in self.folder.names() if name.endswith(".parquet")]
        self._paths = {name.removesuffix(".parquet"): [name] for name in names}
        self.refresh()

    def refresh(self) -> None:
        """Advance this snapshot to the latest committed version."""
        # Commit versions are contiguous, so an exponential search finds the latest without listing the directory.
        previous_version, stride = self.version, 1
        while stride:
            found = self._commit_file(self.version + stride).exists()
            self.version, stride = (
                (self.version + stride, stride * 2)
                if found
                else (self.version, stride // 2)
            )
        if self.version > previous_version:
            manifest = json.loads(self._commit_file(self.version).read_text())
            self._runs, self._paths = manifest["runs"], self._paths | manifest["paths"]

    def read(self, table: Table) -> DataFrame:
        if table.required and table.name not in self._paths:
            raise FileNotFoundError(f"{self.folder.path} has no table {table.name}")
        return self._scan(table, self._paths.get(table.name, []))

    def last_id(self, table: Table) -> int:
        """Return the table's maximum numeric key, or 0 if it is empty. Each path is scanned only once."""
        paths = self._paths.get(table.name, [])
        if uncached_paths := [path for path in paths if path not in self._highest_ids]:
            max_id = self._scan(table, uncached_paths).agg(F.max(*table.key)).first()[0]
            self._highest_ids |= dict.fromkeys(uncached_paths, max_id)
        return max(
            (
                self._highest_ids[path]
                for path in paths
                if self._highest_ids[path] is not None
            ),
            default=0,
        )

    def has_run(self, name: str, batch_id: int = 0) -> bool:
        """Return whether the named run, or the given micro-batch of a streaming run, has been committed."""
        self.refresh()
        return self._runs.get(name, -1) >= batch_id

    def begin(self, name: str, batch_id: int = 0) -> "Run":
        return Run(self, name, batch_id)

    def commit(self, name: str, *changes: Change) -> None:
        """Apply independent changes in a single atomic run."""
        run = self.begin(name)
        run.write(*changes)
        run.commit()

    def copy_to(self, folder: str, leave_out: Sequence[Table] = ()) -> "Books":
        """Create an independent shallow clone in ``folder`` that references the current files without copying data."""
        clone = Books(self.spark, Location(self.spark, str(folder)).make_folder().path)
        shared_paths = {
            name: [self.folder.resolve(path) for path in paths]
            for name, paths in self._paths.items()
            if name not in (table.name for table in leave_out)
        }
        clone._publish(1, self._runs, shared_paths)
        return clone

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table.ddl)
        return self.spark.read.schema(table.ddl).parquet(
            *map(self.folder.resolve, paths)
        )

    def _commit_file(self, version: int) -> Location:
        return self.folder / "_commits" / f"{version:010d}.json"

    def _publish(self, version: int, runs: dict, paths: dict) -> None:
        self._commit_file(version).publish_text(
            json.dumps({"runs": runs, "paths": paths}, indent=1)
        )
        self.version, self._runs, self._paths = version, runs, paths


class Run:
    """A write transaction on ``Books``. Staged changes are invisible to readers until ``commit``."""

    def __init__(self, books: Books, name: str, batch_id: int):
        self.books = books
        self.name = name
        self.batch_id = batch_id
        self._version = books.version + 1
        self._paths = dict(books._paths)
        self._folder = f"_runs/{self._version:010d}-{name}-{uuid.uuid4().hex[:12]}"

    def write(self, *changes: Change) -> list[DataFrame]:
        """Stage changes to different tables concurrently and return each change's rows for downstream steps."""
        return run_concurrently(
            self.books.spark, *(partial(self._apply, change) for change in changes)
        )

    def commit(self) -> None:
        """Publish all staged changes. Fails if another run has committed since this one began."""
        self.books._publish(
            self._version, {**self.books._runs, self.name: self.batch_id}, self._paths
        )

    def _apply(self, change: Change) -> DataFrame:
        table = change.table
        paths = (
            [] if change.mode == "replace" else self._paths.get(change.table.name, [])
        )
        new_paths = [] if change.mode == "remove" else [self._save(table, change.rows)]
        rows = self.books._scan(table, new_paths) if new_paths else change.rows
        if paths and change.mode in ("upsert", "remove"):
            paths = self._rewrite_without(table, paths, rows)
        self._paths[table.name] = paths + new_paths
        return rows

    def _rewrite_without(
        self, table: Table, paths: list[str], rows: DataFrame
    ) -> list[str]:
        """Rewrite the affected files to drop the keys in ``rows``, and return the table's updated paths.

        Only existing rows that pass the Bloom filter are joined. The rest are copied without a shuffle.
        """
        existing = self.books._scan(table, paths)
        folder = self.books.folder
        bloom_filter = KeyBloomFilter(rows, table.key)
        # Force a sort-merge join: ids compress so well that millions of them would look small enough to broadcast.
        keys = rows.select(*table.key).hint("merge")
        candidates = bloom_filter.candidates(
            existing.select(*table.key, "_metadata.file_path")
        )
        matched_files = null_safe_semi_join(candidates, keys, table.key).select(
            "file_path"
        )
        affected_paths = {
            folder.relative(unquote(uri))
            for (uri,) in matched_files.distinct().collect()
        }
        if not affected_paths:
            return paths
        unaffected_paths = {
            folder.relative(unquote(uri)) for uri in existing.inputFiles()
        } - affected_paths
        affected = self.books._scan(table, list(affected_paths))
        retained = bloom_filter.ruled_out(affected).union(
            null_safe_anti_join(bloom_filter.candidates(affected), keys, table.key)
        )
        return [*sorted(unaffected_paths), self._save(table, retained)]

    def _save(self, table: Table, rows: DataFrame) -> str:
        path = f"{self._folder}/{table.name}-{uuid.uuid4().hex[:8]}"
        codec = scratch.get_parquet_codec(self.books.spark)
        table.conform(rows).write.parquet(
            self.books.folder.resolve(path), compression=codec
        )
        return path


def create_working_copy(
    spark: SparkSession, data_dir: str, leave_out: Sequence[Table] = ()
) -> Books:
    """Shallow-clone the tables in ``data_dir`` to scratch space so a job can run without modifying the originals."""
    return Books(spark, data_dir).copy_to(
        scratch.create_scoped_dir(spark, "books").path, leave_out
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{ddl}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
