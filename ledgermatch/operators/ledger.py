"""Shared aggregations and lookups for jobs on the payment tables."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from ledgermatch.functions.columns import zero_fill_exprs
from ledgermatch.functions.money import debit_credit_aggs, signed_amount, total
from ledgermatch.operators.joins import first_per_key, skew_safe_join

ARRIVAL_ORDER = ("log_timestamp", "log_id")


def aggregate_ledger_totals(legs: DataFrame) -> DataFrame:
    """Compute ``debit``, ``credit``, ``n_legs`` and ``first_posted_at`` per transaction, over legs of any status."""
    return legs.groupBy("gtw_txn_id").agg(
        *debit_credit_aggs(),
        count("*").alias("n_legs"),
        F.min("created_at").alias("first_posted_at"),
    )


def join_ledger_totals(
    rows: DataFrame, legs: DataFrame, repeats: bool = False
) -> DataFrame:
    """Add each transaction's ``debit``, ``credit`` and ``n_legs``, defaulting to 0 if it has no legs.

    Set ``repeats`` to use a skew-safe join if a transaction can have many ``rows``. Otherwise the totals are joined
    without being reshuffled.
    """
    totals = aggregate_ledger_totals(legs).drop("first_posted_at")
    joined = (
        skew_safe_join(rows, totals, "gtw_txn_id")
        if repeats
        else rows.join(totals, "gtw_txn_id", "left")
    )
    return joined.withColumns(zero_fill_exprs("debit", "credit", "n_legs"))


def find_unbalanced_transactions(legs: DataFrame) -> DataFrame:
    """Return the ledger totals of transactions with a non-zero ``imbalance`` (debit minus credit)."""
    totals = aggregate_ledger_totals(legs).withColumn(
        "imbalance", col("debit") - col("credit")
    )
    return totals.filter(col("imbalance") != 0)


def get_effective_legs(legs: DataFrame, headers: DataFrame) -> DataFrame:
    """Exclude the legs of rolled-back transfers. A rollback voids the legs without posting reversing entries."""
    return legs.join(
        headers.filter(col("status") == "ROLLEDBACK"), "gtw_txn_id", "left_anti"
    )


def compute_net_deltas(legs: DataFrame) -> DataFrame:
    """Compute ``delta`` (credits minus debits) for each account with at least one leg."""
    return legs.groupBy("account_id").agg(total(signed_amount()).alias("delta"))


def apply_deltas(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the accounts that have a ``delta``, adding it to ``balance`` and keeping the original as ``old_balance``."""
    joined = accounts.join(deltas, "account_id")
    return joined.withColumns(
        {"old_balance": col("balance"), "balance": col("balance") + col("delta")}
    )


def with_account(
    rows: DataFrame, accounts: DataFrame, party: str, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join columns from the ``sender`` or ``receiver`` account, each prefixed with ``party``."""
    party_accounts = accounts.select(
        [col(column).alias(f"{party}_{column}") for column in ("account_id", *columns)]
    )
    return rows.join(party_accounts, f"{party}_account_id", how)


def filter_settled_transfers(
    headers: DataFrame, min_amount: Decimal = Decimal(0)
) -> DataFrame:
    """Return successful transfers of at least ``min_amount`` with a non-null ``created_at``."""
    return headers.filter(
        (col("status") == "SUCCESS")
        & (col("amount") >= min_amount)
        & isnotnull("created_at")
    )


def first_verdicts(verdicts: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each transaction's first verdict. Overlapping runs may have written several."""
    keyed_verdicts = verdicts.filter(col("gtw_txn_id").isNotNull()).select(
        "gtw_txn_id", "recon_id", *columns
    )
    return first_per_key(keyed_verdicts, ["gtw_txn_id"], ["recon_id"]).drop("recon_id")


def aggregate_callbacks(callbacks: DataFrame) -> DataFrame:
    """Compute ``n_callbacks`` and ``first_callback_at`` per transaction."""
    return callbacks.groupBy("gtw_txn_id").agg(
        count("*").alias("n_callbacks"),
        F.min("log_timestamp").alias("first_callback_at"),
    )


LEDGER_TOTALS_SQL = """
totals AS (
    SELECT gtw_txn_id,
           coalesce(sum(amount) FILTER (entry_type = 'DEBIT'), 0)::DECIMAL(25,2) AS debit,
           coalesce(sum(amount) FILTER (entry_type = 'CREDIT'), 0)::DECIMAL(25,2) AS credit,
           count(*) AS n_legs, min(created_at) AS first_posted_at
    FROM transaction_log GROUP BY gtw_txn_id
)"""

STANDING_LEGS_SQL = """
standing AS (
    SELECT *, CASE WHEN entry_type = 'CREDIT' THEN amount ELSE -amount END AS signed_amount
    FROM transaction_log
    WHERE gtw_txn_id NOT IN (SELECT gtw_txn_id FROM gateway_txn WHERE status = 'ROLLEDBACK')
)"""

FIRST_VERDICTS_SQL = """
first_verdicts AS (
    SELECT gtw_txn_id, result, action_taken FROM reconciliation
    QUALIFY row_number() OVER (PARTITION BY gtw_txn_id ORDER BY recon_id) = 1
)"""
