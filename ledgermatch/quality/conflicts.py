"""Consistency checks for duplicate verdicts, reused idempotency keys and mismatched callback amounts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct

from ledgermatch.functions.columns import first_match, is_true
from ledgermatch.functions.money import total
from ledgermatch.functions.parsing import parse_amount_sql
from ledgermatch.functions.verdicts import is_rollback
from ledgermatch.plans.intake import parse_requests
from ledgermatch.sources.books import Books

_PAYMENT_COLUMNS = ("sender_account_id", "receiver_account_id", "amount")


def find_duplicate_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return transactions with multiple verdicts, their first and last result, and whether all results agree."""
    result = struct("result")
    grouped = verdicts.dropna(subset="gtw_txn_id").groupBy("gtw_txn_id")
    return grouped.agg(
        count("*").alias("n_verdicts"),
        count_if(is_rollback()).alias("n_rollbacks"),
        min_by("result", "recon_id").alias("first_result"),
        max_by("result", "recon_id").alias("last_result"),
        (F.min(result) == F.max(result)).alias("results_agree"),
    ).filter("n_verdicts > 1")


def find_idempotency_key_conflicts(
    requests: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return idempotency keys shared by different payments, whether requested or already posted."""
    payment = struct(*_PAYMENT_COLUMNS)
    by_key = (
        parse_requests(requests)
        .dropna(subset="idempotency_key")
        .groupBy("idempotency_key")
    )
    by_key = by_key.agg(
        count("*").alias("n_requests"),
        F.min("request_id").alias("first_request_id"),
        F.min(payment).alias("lowest"),
        F.max(payment).alias("highest"),
    )
    posted = headers.select(
        "idempotency_key",
        col("gtw_txn_id").alias("posted_txn_id"),
        payment.alias("posted"),
    )
    has_conflict = (col("lowest") != col("highest")) | is_true(
        col("posted") != col("lowest")
    )
    return (
        by_key.join(posted, "idempotency_key", "left")
        .filter(has_conflict)
        .drop("lowest", "highest", "posted")
    )


def classify_amount_mismatches(
    callbacks: DataFrame, headers: DataFrame, max_fee_rate: Decimal = Decimal("0.05")
) -> DataFrame:
    """Aggregate callbacks whose amount differs from the transfer amount by gateway and likely cause."""
    transfers = headers.select(
        "gtw_txn_id", "gateway_id", col("amount").alias("expected")
    )
    reported = col("amount")
    expected = col("expected")
    mismatches = (
        callbacks.drop("gateway_id")
        .join(transfers, "gtw_txn_id")
        .filter(~reported.eqNullSafe(expected))
    )
    cause = first_match(
        {
            "NOT_REPORTED": reported.isNull() | (reported == 0),
            "SIGN_FLIPPED": reported == -expected,
            "WRONG_UNIT": (reported == expected * 100) | (reported * 100 == expected),
            "ROUNDING": F.abs(reported - expected) < 1,
            "FEE_SIZED": F.abs(reported - expected) <= expected * max_fee_rate,
        },
        "UNEXPLAINED",
    )
    return mismatches.groupBy("gateway_id", cause.alias("cause")).agg(
        count("*").alias("n_callbacks"),
        total(reported - expected).alias("net_difference"),
        F.min("log_id").alias("example_log_id"),
    )


def repeated_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions reconciled more than once by overlapping runs, and whether the runs agreed."""
    return find_duplicate_verdicts(Books(spark, data_dir).verdicts)


def idempotency_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report idempotency keys reused for a different payment, which posting would drop as a retry."""
    books = Books(spark, data_dir)
    return find_idempotency_key_conflicts(books.requests, books.headers)


def amount_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each gateway's amounts differ from the transfer amounts, so the cause can be fixed upstream."""
    books = Books(spark, data_dir)
    return classify_amount_mismatches(books.callbacks, books.headers)


REPEATED_VERDICTS_SQL = """
SELECT gtw_txn_id, count(*) AS n_verdicts, count(*) FILTER (action_taken = 'ROLLBACK') AS n_rollbacks,
       first(result ORDER BY recon_id) AS first_result, last(result ORDER BY recon_id) AS last_result,
       count(DISTINCT coalesce(result, '')) = 1 AS results_agree
FROM reconciliation WHERE gtw_txn_id IS NOT NULL GROUP BY gtw_txn_id HAVING count(*) > 1
"""

IDEMPOTENCY_KEY_CONFLICTS_SQL = f"""
WITH uses (idempotency_key, request_id, gtw_txn_id, payment) AS (
    SELECT idempotency_key, request_id, NULL::VARCHAR,
           [sender_account_id, receiver_account_id, {parse_amount_sql("trim(amount, ' ')")}]::VARCHAR
    FROM transfer_requests WHERE idempotency_key IS NOT NULL
    UNION ALL
    SELECT idempotency_key, NULL, gtw_txn_id, [sender_account_id, receiver_account_id, amount]::VARCHAR FROM gateway_txn
)
SELECT idempotency_key, count(request_id) AS n_requests, min(request_id) AS first_request_id,
       min(gtw_txn_id) AS posted_txn_id
FROM uses GROUP BY idempotency_key HAVING count(DISTINCT payment) > 1
"""

AMOUNT_MISMATCH_CAUSES_SQL = """
SELECT h.gateway_id,
       CASE WHEN coalesce(l.amount, 0) = 0 THEN 'NOT_REPORTED' WHEN l.amount = -h.amount THEN 'SIGN_FLIPPED'
            WHEN l.amount = 100 * h.amount OR 100 * l.amount = h.amount THEN 'WRONG_UNIT'
            WHEN abs(l.amount - h.amount) < 1 THEN 'ROUNDING'
            WHEN abs(l.amount - h.amount) <= 0.05 * h.amount THEN 'FEE_SIZED' ELSE 'UNEXPLAINED' END AS cause,
       count(*) AS n_callbacks, coalesce(sum(l.amount - h.amount), 0)::DECIMAL(25,2) AS net_difference,
       min(log_id) AS example_log_id
FROM gateway_logs l JOIN gateway_txn h USING (gtw_txn_id) WHERE l.amount IS DISTINCT FROM h.amount GROUP BY ALL
"""
