"""Merge gateway-reported statuses into transfer headers and build the status history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from ledgermatch.operators.joins import last_per_key, skew_safe_join, union_all
from ledgermatch.operators.ledger import ARRIVAL_ORDER
from ledgermatch.operators.ordering import (
    running_count,
    running_max,
    with_running_aggregates,
)
from ledgermatch.schemas import FINAL_STATUSES, HEADERS, OPEN_STATUSES
from ledgermatch.sources.books import Books, upsert, create_working_copy
from ledgermatch.sources.scratch import materialize


def close_open_transfers(headers: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Return open headers that have a final-status callback, updated from the latest one (``source_log_id``)."""
    final_callbacks = callbacks.filter(col("status").isin(*FINAL_STATUSES))
    reported_statuses = final_callbacks.select(
        "gtw_txn_id", *ARRIVAL_ORDER, col("status").alias("reported")
    )
    latest = last_per_key(reported_statuses, ["gtw_txn_id"], ARRIVAL_ORDER)
    matched = headers.filter(col("status").isin(*OPEN_STATUSES)).join(
        latest, "gtw_txn_id"
    )
    updated = matched.withColumns(
        {
            "status": col("reported"),
            "updated_at": greatest("updated_at", "log_timestamp"),
        }
    )
    return updated.select(*headers.columns, col("log_id").alias("source_log_id"))


def build_status_periods(callbacks: DataFrame) -> DataFrame:
    """Collapse each transaction's consecutive callbacks with the same status into one row per period.

    Nearly all transactions have only one status and need just one aggregation. Only the rest are sorted.
    """
    events = callbacks.dropna(subset=["gtw_txn_id", "log_timestamp"]).select(
        "gtw_txn_id", *ARRIVAL_ORDER, "status"
    )
    summary = materialize(
        events.groupBy("gtw_txn_id").agg(
            (F.min("status") != F.max("status")).alias("changes"),
            F.min("status").alias("status"),
            F.min("log_timestamp").alias("valid_from"),
            count("*").alias("n_callbacks"),
        )
    )
    single_status = (
        summary.filter(~col("changes")).drop("changes").withColumn("version_no", lit(1))
    )
    multi_status = summary.filter("changes").select("gtw_txn_id", "n_callbacks")
    return union_all(
        [
            _split_on_status_change(
                skew_safe_join(events, multi_status, "gtw_txn_id", "left_semi"),
                multi_status,
            ),
            single_status,
        ]
    )


def _split_on_status_change(
    callbacks: DataFrame, callback_counts: DataFrame
) -> DataFrame:
    """Split callbacks into periods, each closed by the next status change or by a trailing sentinel row."""
    previous = running_max(struct(*ARRIVAL_ORDER, "status"), include_current=False)
    numbered = with_running_aggregates(
        callbacks,
        ["gtw_txn_id"],
        ARRIVAL_ORDER,
        position=running_count(),
        previous=previous,
    )
    period_starts = numbered.filter(
        ~col("status").eqNullSafe(col("previous.status"))
    ).drop("previous", "log_id")
    sentinels = callback_counts.select(
        "gtw_txn_id", (col("n_callbacks") + 1).alias("position")
    )
    previous_start = running_max(
        struct("position", "log_timestamp", "status"), include_current=False
    )
    boundaries = with_running_aggregates(
        union_all([period_starts, sentinels]),
        ["gtw_txn_id"],
        ["position"],
        nth=running_count(),
        start=previous_start,
    )
    return boundaries.filter(col("nth") > 1).select(
        "gtw_txn_id",
        (col("nth") - 1).alias("version_no"),
        "start.status",
        col("start.log_timestamp").alias("valid_from"),
        col("log_timestamp").alias("valid_to"),
        (col("position") - col("start.position")).alias("n_callbacks"),
    )


def merge_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close open transfers by merging the gateway's latest final status into the transfer table."""
    books = create_working_copy(spark, data_dir)
    closed = materialize(close_open_transfers(books.headers, books.callbacks))
    books.commit("merge-status", upsert(HEADERS, closed))
    merged = books.headers.join(
        closed.select("gtw_txn_id", "source_log_id"), "gtw_txn_id", "left"
    )
    return merged.select("gtw_txn_id", "status", "updated_at", "source_log_id")


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's gateway status history as SCD Type 2 validity periods."""
    return build_status_periods(Books(spark, data_dir).callbacks)


MERGE_LATEST_STATUS_SQL = f"""
WITH latest AS (
    SELECT * FROM gateway_logs WHERE status IN {FINAL_STATUSES}
    QUALIFY row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp DESC NULLS LAST, log_id DESC) = 1
)
SELECT h.gtw_txn_id, coalesce(l.status, h.status) AS status, greatest(h.updated_at, l.log_timestamp) AS updated_at,
       l.log_id AS source_log_id
FROM gateway_txn h LEFT JOIN latest l ON l.gtw_txn_id = CASE WHEN h.status IN {OPEN_STATUSES} THEN h.gtw_txn_id END
"""

STATUS_HISTORY_SQL = """
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp, log_id) AS opens
    FROM gateway_logs WHERE gtw_txn_id IS NOT NULL AND log_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp, log_id) AS version_no
    FROM marked
)
SELECT gtw_txn_id, version_no, status, min(log_timestamp) AS valid_from,
       lead(min(log_timestamp)) OVER (PARTITION BY gtw_txn_id ORDER BY version_no) AS valid_to, count(*) AS n_callbacks
FROM numbered GROUP BY gtw_txn_id, version_no, status
"""
