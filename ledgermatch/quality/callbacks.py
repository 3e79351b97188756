"""Data quality checks for the gateway feed: status mismatches and duplicate, late or orphan callbacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ledgermatch.functions.clock import HOUR, seconds_since_year_one, seconds_between
from ledgermatch.functions.columns import is_true
from ledgermatch.operators.inversions import count_inversions
from ledgermatch.operators.joins import last_per_key, skew_safe_join
from ledgermatch.operators.ledger import ARRIVAL_ORDER
from ledgermatch.operators.timeline import count_within, join_time_range, latest_within
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize


def find_status_mismatches(callbacks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return callbacks whose status differs from their header's, excluding ROLLEDBACK headers."""
    latest = last_per_key(
        callbacks.select("gtw_txn_id", *ARRIVAL_ORDER), ["gtw_txn_id"], ARRIVAL_ORDER
    )
    not_rolled_back = headers.filter(col("status") != "ROLLEDBACK").select(
        "gtw_txn_id", col("status").alias("txn_status")
    )
    transfers = not_rolled_back.join(
        latest.select("gtw_txn_id", col("log_id").alias("last_log_id")), "gtw_txn_id"
    )
    mismatches = skew_safe_join(callbacks, transfers, "gtw_txn_id", "inner").filter(
        col("status") != col("txn_status")
    )
    is_latest = (col("log_id") == col("last_log_id")).alias("is_latest")
    return mismatches.select(
        "log_id",
        "gtw_txn_id",
        col("status").alias("log_status"),
        "txn_status",
        is_latest,
    )


def find_duplicate_callbacks(callbacks: DataFrame) -> DataFrame:
    """Return transactions with multiple callbacks. Comparing min and max detects conflicts without a distinct count."""
    by_transaction = callbacks.dropna(subset="gtw_txn_id").groupBy("gtw_txn_id")
    return by_transaction.agg(
        count("*").alias("n_callbacks"),
        F.min("log_timestamp").alias("first_seen"),
        F.max("log_timestamp").alias("last_seen"),
        (F.min("status") != F.max("status")).alias("status_conflict"),
        is_true(F.min("amount") != F.max("amount")).alias("amount_conflict"),
    ).filter("n_callbacks > 1")


def find_late_callbacks(callbacks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return callbacks that arrived after a later transfer's, with the inversion count and max creation time gap."""
    timings = callbacks.join(
        headers.select("gtw_txn_id", "created_at"), "gtw_txn_id"
    ).select(
        "log_id",
        "gtw_txn_id",
        seconds_since_year_one("created_at").alias("started"),
        seconds_since_year_one("log_timestamp").alias("arrived"),
    )
    timings = materialize(timings.dropna())
    return skew_safe_join(
        timings, count_inversions(timings), ["started", "arrived"], "inner"
    ).select(
        "log_id",
        "gtw_txn_id",
        col("n_overtakers").alias("n_overtaken_by"),
        (col("latest_start") - col("started")).alias("seconds_behind"),
    )


def find_orphan_callbacks(callbacks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return callbacks whose transaction id is null or has no matching header."""
    return callbacks.join(headers, "gtw_txn_id", "left_anti")


def find_headers_without_callbacks(
    headers: DataFrame, callbacks: DataFrame
) -> DataFrame:
    """Return headers that have no matching callback."""
    return headers.join(
        callbacks.select("gtw_txn_id").distinct(), "gtw_txn_id", "left_anti"
    )


def find_candidate_transfers(
    callbacks: DataFrame, headers: DataFrame, max_delay: int = HOUR
) -> DataFrame:
    """For each orphan callback, count unmatched headers with the same gateway and amount, and suggest the latest."""
    matched = join_time_range(
        materialize(
            find_orphan_callbacks(callbacks, headers).select(
                "log_id", "gateway_id", "amount", "log_timestamp"
            )
        ),
        find_headers_without_callbacks(headers, callbacks),
        on=["gateway_id", "amount"],
        row_time="log_timestamp",
        event_time="created_at",
        n_candidates=count_within(-max_delay, 0),
        best=latest_within(struct("gtw_txn_id", "created_at"), -max_delay, 0),
    )
    gap = seconds_between("best.created_at", "log_timestamp").alias("gap_seconds")
    return matched.select(
        "log_id", "n_candidates", col("best.gtw_txn_id").alias("suggested_txn_id"), gap
    )


def status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report callbacks whose status conflicts with the transfer's, which reconciliation verdicts do not show."""
    books = Books(spark, data_dir)
    return find_status_mismatches(books.callbacks, books.headers)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions with duplicate gateway callbacks, and whether the duplicates conflict."""
    return find_duplicate_callbacks(Books(spark, data_dir).callbacks)


def late_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving callbacks and their lag, excluding those merely shifted in position by a late arrival."""
    books = Books(spark, data_dir)
    return find_late_callbacks(books.callbacks, books.headers)


def match_unidentified_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a transfer for each callback with a missing or unknown transaction id, by gateway, amount and time."""
    books = Books(spark, data_dir)
    return find_candidate_transfers(books.callbacks, books.headers)


STATUS_MISMATCHES_SQL = """
SELECT log_id, gtw_txn_id, l.status AS log_status, h.status AS txn_status,
       row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp DESC NULLS LAST, log_id DESC) = 1 AS is_latest
FROM gateway_logs l JOIN gateway_txn h USING (gtw_txn_id)
WHERE h.status <> 'ROLLEDBACK'
QUALIFY l.status <> h.status
"""

DUPLICATE_EVENTS_SQL = """
SELECT gtw_txn_id, count(*) AS n_callbacks, min(log_timestamp) AS first_seen, max(log_timestamp) AS last_seen,
       count(DISTINCT status) > 1 AS status_conflict, count(DISTINCT amount) > 1 AS amount_conflict
FROM gateway_logs WHERE gtw_txn_id IS NOT NULL GROUP BY gtw_txn_id HAVING count(*) > 1
"""

LATE_CALLBACKS_SQL = """
WITH timed AS (
    SELECT log_id, gtw_txn_id, created_at, log_timestamp FROM gateway_logs JOIN gateway_txn USING (gtw_txn_id)
)
SELECT a.log_id, a.gtw_txn_id, count(*) AS n_overtaken_by,
       date_diff('second', a.created_at, max(b.created_at)) AS seconds_behind
FROM timed a JOIN timed b ON b.created_at > a.created_at AND b.log_timestamp < a.log_timestamp
GROUP BY a.log_id, a.gtw_txn_id, a.created_at
"""

MATCH_UNIDENTIFIED_LOGS_SQL = """
SELECT log_id, count(h.gtw_txn_id) AS n_candidates,
       first(h.gtw_txn_id ORDER BY h.created_at DESC, h.gtw_txn_id) AS suggested_txn_id,
       date_diff('second', max(h.created_at), log_timestamp) AS gap_seconds
FROM (SELECT * FROM gateway_logs ANTI JOIN gateway_txn USING (gtw_txn_id)) l
LEFT JOIN (SELECT * FROM gateway_txn ANTI JOIN gateway_logs USING (gtw_txn_id)) h
  ON h.gateway_id = l.gateway_id AND h.amount = l.amount
 AND h.created_at BETWEEN log_timestamp - INTERVAL 60 MINUTE AND log_timestamp
GROUP BY log_id, log_timestamp
"""
