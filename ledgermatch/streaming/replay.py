"""Replay historical data through a streaming job to backfill its tables or test it before deployment."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from ledgermatch.functions.clock import seconds_since_year_one
from ledgermatch.functions.columns import is_true
from ledgermatch.schemas import TIME, Table
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books
from ledgermatch.sources.csv_files import (
    WRITE_OPTIONS,
    FileLayout,
    stream_files,
    with_headings,
)
from ledgermatch.streaming.sink import read_feed

N_BATCHES = 3


class ReplayFeed:
    """A DataFrame staged in batches, which ``deliver`` moves one at a time into the input directory of ``stream``."""

    def __init__(
        self,
        df: DataFrame,
        batch_index: Column,
        read_stream: Callable[[str], DataFrame],
        **write_options,
    ):
        feed_dir = scratch.create_scoped_dir(df.sparkSession, "feed")
        self._waiting = feed_dir / "waiting"
        self._inbox = (feed_dir / "inbox").make_folder()
        df.withColumn("delivery", batch_index).write.save(
            self._waiting.path, partitionBy="delivery", **write_options
        )
        self.deliveries = {
            int(name.partition("=")[2]) for name in self._waiting.names() if "=" in name
        }
        self.stream = read_stream(self._inbox.path)

    def deliver(self, batch_index: int) -> None:
        if batch_index in self.deliveries:
            (self._waiting / f"delivery={batch_index}").move_to(
                self._inbox / f"delivery-{batch_index}"
            )


def create_table_feed(
    books: Books, table: Table, order_by: str | None = None, n_batches: int = N_BATCHES
) -> ReplayFeed:
    """Create a feed from a table, batched in order of a time or id column (nulls first), or otherwise by key hash."""
    df = books.read(table)
    if order_by is None:
        batch_index = _hash_bucket(table.key, n_batches)
    else:
        sort_key = (
            seconds_since_year_one(order_by)
            if table.columns[order_by] == TIME
            else col(order_by)
        )
        quantiles = [n / n_batches for n in range(1, n_batches + 1)]
        boundaries = (
            df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
        )
        batch_index = sum(
            (is_true(sort_key > boundary).cast("int") for boundary in boundaries[:-1]),
            lit(0),
        )
    return ReplayFeed(
        df,
        batch_index,
        lambda input_dir: read_feed(
            _configure_state_partitions(books.spark), input_dir, table
        ),
        format="parquet",
    )


def _configure_state_partitions(spark: SparkSession) -> SparkSession:
    """Return a session whose shuffle partitions default to ``defaultParallelism`` in local mode.

    Spark never coalesces a stream's state partitions, and its default of 200 is too many for a single machine.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) or not scratch.is_local(
        spark
    ):
        return spark
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session


def create_csv_feed(
    raw_df: DataFrame, layout: FileLayout, n_batches: int = N_BATCHES
) -> ReplayFeed:
    """Create an unordered feed of CSV files from a DataFrame of raw strings."""
    csv_df = with_headings(raw_df, layout)
    batch_index = _hash_bucket(csv_df.columns, n_batches)
    return ReplayFeed(
        csv_df,
        batch_index,
        lambda input_dir: stream_files(raw_df.sparkSession, input_dir),
        format="csv",
        **WRITE_OPTIONS,
    )


def _hash_bucket(columns: Sequence[str], n_buckets: int) -> Column:
    return pmod(xxhash64(*columns), lit(n_buckets))


def replay(writer: DataStreamWriter, *feeds: ReplayFeed) -> None:
    """Run a streaming query over its feeds, stopping after each batch and resuming from the checkpoint."""
    for batch_index in sorted(set().union(*(feed.deliveries for feed in feeds))):
        for feed in feeds:
            feed.deliver(batch_index)
        run_available_now(writer)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data."""
    writer.trigger(availableNow=True).start().awaitTermination()
