"""Publish output files for downstream consumers, replacing the previous version.

New files are fully staged before being moved into place, so a failed job leaves the previous version intact.
Nothing is deleted: replaced files are archived under ``_superseded``, which readers skip, for the owner to expire.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from ledgermatch.sources.folders import Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def new_edition(
    folder: Location, withdrawn: Collection[str] = ()
) -> Iterator[Location]:
    """Yield a staging directory whose entries replace those of the same name in ``folder`` on successful exit.

    Entries listed in ``withdrawn`` are archived even if no replacement was staged.
    """
    version_id = uuid.uuid4().hex
    archive_dir = folder / "_superseded" / version_id
    with folder.temporary_subfolder("_draft") as staging_dir:
        yield staging_dir / version_id
        staged_names = {
            name
            for name in (staging_dir / version_id).names()
            if not name.startswith("_")
        }
        for name in sorted(staged_names.union(withdrawn)):
            if (folder / name).exists():
                (folder / name).move_to(archive_dir.make_folder() / name)
            if name in staged_names:
                (staging_dir / version_id / name).move_to(folder / name)


def refresh_partitions(
    df: DataFrame,
    folder: str,
    table_name: str,
    partition_col: str,
    key: str,
    only: Collection[date | None] | None = None,
) -> DataFrame:
    """Overwrite ``table_name`` in ``folder`` with ``df``, either in full or for the date partitions in ``only``.

    Overwritten partitions with no rows in ``df`` become empty. Returns the full table. Range partitioning on
    ``partition_col`` and ``key`` keeps the file count low while spreading very large partitions across many tasks.
    """
    table_dir = (Location(df.sparkSession, str(folder)) / table_name).make_folder()
    if only is None:
        replaced_partitions = [
            entry
            for entry in table_dir.names()
            if entry.startswith(f"{partition_col}=")
        ]
    else:
        replaced_partitions = [
            f"{partition_col}={day or _NULL_PARTITION}" for day in only
        ]
    with new_edition(table_dir, replaced_partitions) as staging_dir:
        df.repartitionByRange(partition_col, key).write.partitionBy(
            partition_col
        ).parquet(staging_dir.path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(table_dir.path)
        .select(df.columns)
    )
