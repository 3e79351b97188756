"""Single-job backfill of the reconciliation backlog, with arrival order evaluated per day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermatch.functions.clock import truncate_to_day
from ledgermatch.plans.judging import (
    classify_batch,
    classification_sql,
    build_unprocessed_batch,
)
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books
from ledgermatch.sources.publishing import refresh_partitions


def classify_daily_batches(
    batch: DataFrame, legs: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Classify all arrival dates at once, each as a separate batch. Null timestamps form their own batch."""
    batch_with_day = batch.withColumn("batch_day", truncate_to_day("log_timestamp"))
    return classify_batch(batch_with_day, legs, verdicts, within=["batch_day"])


def backfill(
    books: Books, output_dir: str, days: Collection[date | None] | None = None
) -> DataFrame:
    """Write the backlog's verdicts to ``daily_verdicts`` in ``output_dir`` and return that table.

    If ``days`` is given, only those partitions are overwritten. The full backlog is still classified, because a
    transaction is assigned to the day of its first callback.
    """
    classified = classify_daily_batches(
        build_unprocessed_batch(books.callbacks, books.headers, books.accounts),
        books.legs,
        books.verdicts,
    )
    if days is not None:
        day = col("batch_day")
        classified = classified.filter(
            day.isin(*filter(None, days)) | (day.isNull() & (None in days))
        )
    verdicts = classified.select("gtw_txn_id", "log_id", "batch_day", "result")
    return refresh_partitions(
        verdicts, output_dir, "daily_verdicts", "batch_day", key="log_id", only=days
    )


def reconcile_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the backlog in one run, evaluating arrival order within each day to match nightly runs."""
    return backfill(
        Books(spark, data_dir), scratch.create_scoped_dir(spark, "backfill").path
    )


RECONCILE_DAILY_BACKFILL_SQL = f"""
WITH {classification_sql(within="PARTITION BY log_timestamp::DATE")}
SELECT gtw_txn_id, log_id, log_timestamp::DATE AS batch_day, result FROM judged
"""
