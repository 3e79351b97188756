"""Detect suspicious customer activity: duplicate charges, split transfers, outliers and pass-through transfers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from ledgermatch.functions.clock import DAY, MINUTE, seconds_between
from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.operators.ledger import filter_settled_transfers, with_account
from ledgermatch.operators.quantiles import exact_percentiles
from ledgermatch.operators.timeline import (
    count_within,
    join_time_range,
    latest_within,
    session_bucket,
    sessionize,
    sum_within,
)
from ledgermatch.policy import LARGE_AT_INTAKE, LARGE_AT_RECONCILIATION
from ledgermatch.schemas import TOTAL
from ledgermatch.sources.books import Books


def find_duplicate_charges(headers: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Return transfers that repeat the same parties and amount within ``max_gap``, each with its session's first."""
    payment_key = ["sender_account_id", "receiver_account_id", "amount"]
    settled = filter_settled_transfers(headers)
    buckets = sessionize(
        settled,
        payment_key,
        ["created_at", "gtw_txn_id"],
        max_gap,
        count("*").alias("n"),
    )
    duplicate_buckets = buckets.filter(
        (col("n") > 1) | (col("period") > session_bucket("opener.created_at", max_gap))
    )
    bucketed_transfers = settled.select("*", session_bucket("created_at", max_gap))
    candidates = skew_safe_join(
        bucketed_transfers, duplicate_buckets, [*payment_key, "period"], "inner"
    )
    return candidates.filter(col("gtw_txn_id") != col("opener.gtw_txn_id")).select(
        "gtw_txn_id",
        col("opener.gtw_txn_id").alias("original_txn_id"),
        *payment_key,
        seconds_between("opener.created_at", "created_at").alias("seconds_after"),
    )


def find_split_transfers(
    headers: DataFrame,
    accounts: DataFrame,
    min_amount: Decimal = LARGE_AT_INTAKE.threshold,
    audit_threshold: Decimal = LARGE_AT_RECONCILIATION.threshold,
    min_transfers: int = 3,
) -> DataFrame:
    """Return large transfers below the audit threshold if the customer made ``min_transfers`` or more in 24 hours."""
    below_threshold = filter_settled_transfers(headers, min_amount).filter(
        col("amount") < audit_threshold
    )
    transfers = with_account(
        below_threshold, accounts, "sender", "cust_id"
    ).withColumnRenamed("sender_cust_id", "cust_id")
    rolling_totals = join_time_range(
        transfers,
        transfers,
        on=["cust_id"],
        row_time="created_at",
        event_time="created_at",
        n_pieces=count_within(-DAY, 0),
        window_amount=sum_within("amount", -DAY, 0),
    )
    alerts = rolling_totals.filter(col("n_pieces") >= min_transfers)
    return alerts.select(
        "gtw_txn_id", "cust_id", "n_pieces", col("window_amount").cast(TOTAL)
    )


def find_amount_outliers(
    headers: DataFrame, min_transfers: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return transfers more than ``iqr_multiplier`` interquartile ranges above their sender's third quartile."""
    quartiles = exact_percentiles(
        headers, ["sender_account_id"], "amount", {"q1": 25, "q3": 75}
    )
    upper_fence = (col("q3") + (col("q3") - col("q1")) * iqr_multiplier).cast(TOTAL)
    fences = quartiles.filter(col("n_values") >= min_transfers).withColumn(
        "fence", upper_fence
    )
    outliers = skew_safe_join(headers, fences, "sender_account_id", "inner").filter(
        col("amount") > col("fence")
    )
    return outliers.select(
        "gtw_txn_id", "sender_account_id", "amount", "q1", "q3", "fence"
    )


def find_pass_through_transfers(
    headers: DataFrame,
    min_amount: Decimal = LARGE_AT_INTAKE.threshold,
    min_ratio: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Return transfers that forward nearly all of the sender's latest large incoming payment within 24 hours."""
    transfers = filter_settled_transfers(headers, min_amount).filter(
        "sender_account_id != receiver_account_id"
    )
    with_source = join_time_range(
        transfers.withColumnRenamed("sender_account_id", "account_id"),
        transfers.withColumnRenamed("receiver_account_id", "account_id"),
        on=["account_id"],
        row_time="created_at",
        event_time="created_at",
        source=latest_within(struct("gtw_txn_id", "amount", "created_at"), -DAY, -1),
    )
    amount_in = col("source.amount")
    return with_source.filter(
        col("amount").between(amount_in * min_ratio, amount_in)
    ).select(
        "gtw_txn_id",
        "account_id",
        col("source.gtw_txn_id").alias("source_txn_id"),
        amount_in.alias("amount_in"),
        col("amount").alias("amount_out"),
        seconds_between("source.created_at", "created_at").alias("held_seconds"),
    )


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate charges caused by a form being resubmitted with a new idempotency key."""
    return find_duplicate_charges(Books(spark, data_dir).headers)


def split_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: splitting an amount across transfers or accounts to evade the large-transfer audit."""
    books = Books(spark, data_dir)
    return find_split_transfers(books.headers, books.accounts)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that are unusually large for their sender."""
    return find_amount_outliers(Books(spark, data_dir).headers)


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible money mule activity: accounts that forward a large payment soon after receiving it."""
    return find_pass_through_transfers(Books(spark, data_dir).headers)


DOUBLE_CHARGE_SUSPECTS_SQL = """
WITH gaps AS (
    SELECT *, date_diff('second', lag(created_at) OVER alike, created_at) AS gap
    FROM gateway_txn WHERE status = 'SUCCESS' AND created_at IS NOT NULL
    WINDOW alike AS (PARTITION BY sender_account_id, receiver_account_id, amount ORDER BY created_at, gtw_txn_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (
        PARTITION BY sender_account_id, receiver_account_id, amount ORDER BY created_at, gtw_txn_id
    ) AS n FROM gaps
)
SELECT gtw_txn_id, first_value(gtw_txn_id) OVER series AS original_txn_id, sender_account_id, receiver_account_id,
       amount, date_diff('second', first_value(created_at) OVER series, created_at) AS seconds_after
FROM numbered
WINDOW series AS (PARTITION BY sender_account_id, receiver_account_id, amount, n ORDER BY created_at, gtw_txn_id)
QUALIFY gtw_txn_id <> original_txn_id
"""

SPLIT_TRANSFER_ALERTS_SQL = """
SELECT gtw_txn_id, cust_id, count(*) OVER recent AS n_pieces, sum(amount) OVER recent::DECIMAL(25,2) AS window_amount
FROM gateway_txn h JOIN accounts ON account_id = sender_account_id
WHERE status = 'SUCCESS' AND h.created_at IS NOT NULL AND amount >= 10000 AND amount < 20000
WINDOW recent AS (PARTITION BY cust_id ORDER BY h.created_at RANGE INTERVAL 24 HOURS PRECEDING)
QUALIFY n_pieces >= 3
"""

AMOUNT_OUTLIERS_SQL = """
WITH quartiles AS (
    SELECT sender_account_id, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM gateway_txn GROUP BY sender_account_id HAVING count(*) >= 8
)
SELECT gtw_txn_id, sender_account_id, amount, q1, q3, (q3 + 3 * (q3 - q1))::DECIMAL(25,2) AS fence
FROM gateway_txn JOIN quartiles USING (sender_account_id) WHERE amount > fence
"""

PASS_THROUGH_TRANSFERS_SQL = """
WITH taken AS (
    SELECT * FROM gateway_txn WHERE status = 'SUCCESS' AND amount >= 10000 AND sender_account_id <> receiver_account_id
)
SELECT t.gtw_txn_id, t.sender_account_id AS account_id, s.gtw_txn_id AS source_txn_id, s.amount AS amount_in,
       t.amount AS amount_out, date_diff('second', s.created_at, t.created_at) AS held_seconds
FROM taken t JOIN taken s ON s.receiver_account_id = t.sender_account_id AND s.created_at < t.created_at
QUALIFY row_number() OVER (PARTITION BY t.gtw_txn_id ORDER BY s.created_at DESC, s.gtw_txn_id) = 1
    AND held_seconds <= 86400 AND t.amount BETWEEN 0.9 * s.amount AND s.amount
"""
