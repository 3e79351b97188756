"""Read streaming sources and commit micro-batches to ``Books`` exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, timestamp_seconds, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from ledgermatch.functions.clock import seconds_since_year_one
from ledgermatch.functions.columns import ColumnOrName
from ledgermatch.schemas import Table
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books, Run, upsert


def read_feed(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("recursiveFileLookup", True)
        .parquet(str(input_dir))
    )


def event_time(timestamp_col: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to an event-time instant for watermarking.

    The value counts from year 1, so it is independent of time zone and no row falls behind the initial watermark.
    """
    return timestamp_seconds(seconds_since_year_one(timestamp_col))


def salt(id_col: str, n_salts: int = 64) -> Column:
    """Return a salt column derived from the hash of ``id_col``.

    Streaming deduplication has no map-side combine, so a first pass on salted keys reduces hot-key skew instead.
    """
    return pmod(xxhash64(id_col), lit(n_salts)).alias("salt")


def create_batch_writer(
    stream_df: DataFrame,
    books: Books,
    stream_name: str,
    process_batch: Callable[[Run, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch and commits its writes as one run.

    The query id and batch id are committed with the changes, so a batch that Spark replays after a failure is a
    no-op. The caller sets the trigger and starts the writer.
    """
    checkpoint_dir = books.folder / "_streams" / stream_name

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint_dir / "metadata").read_text())["id"]
        with scratch.scope(books.spark):
            # Stateful operators require each batch to be evaluated exactly once, even when it is replayed.
            materialized_df = scratch.materialize(batch_df, books.spark)
            if (
                books.has_run(f"{stream_name}-{query_id}", batch_id)
                or materialized_df.isEmpty()
            ):
                return
            run = books.begin(f"{stream_name}-{query_id}", batch_id)
            process_batch(run, materialized_df)
            run.commit()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", checkpoint_dir.path)


def upsert_aggregate(
    aggregated_df: DataFrame, books: Books, table: Table
) -> DataStreamWriter:
    """Create a writer that upserts the rows of a streaming aggregation updated by each micro-batch."""
    return create_batch_writer(
        aggregated_df,
        books,
        table.name,
        lambda run, batch_df: run.write(upsert(table, batch_df)),
        "update",
    )
