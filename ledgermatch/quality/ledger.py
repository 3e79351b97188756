"""Ledger checks for transactions that no gateway reported, unbalanced transfers and invalid legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from ledgermatch.functions.columns import first_match
from ledgermatch.functions.money import is_debit
from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.operators.ledger import (
    LEDGER_TOTALS_SQL,
    aggregate_ledger_totals,
    find_unbalanced_transactions,
)
from ledgermatch.schemas import OPEN_STATUSES, TOTAL
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize


def find_unreported_transactions(legs: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Return ledger totals for transactions with no callback. Reconciliation starts from callbacks and misses them."""
    unreported = aggregate_ledger_totals(legs).join(
        callbacks.select("gtw_txn_id").distinct(), "gtw_txn_id", "left_anti"
    )
    return unreported.withColumn("result", lit("MISSING_GATEWAY"))


def find_unbalanced_transfers(legs: DataFrame, headers: DataFrame) -> DataFrame:
    """Return transactions whose debits and credits differ. Amounts are positive, so a side totaling 0 has no legs."""
    kind = first_match(
        {"DEBIT_ONLY": col("credit") == 0, "CREDIT_ONLY": col("debit") == 0}, "UNEQUAL"
    )
    return (
        find_unbalanced_transactions(legs)
        .select(
            "gtw_txn_id",
            "debit",
            "credit",
            col("imbalance").cast(TOTAL),
            kind.alias("kind"),
        )
        .join(
            headers.select("gtw_txn_id", col("status").alias("header_status")),
            "gtw_txn_id",
            "left",
        )
    )


def find_invalid_legs(legs: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per leg and failed check.

    The few transactions with duplicate postings are flagged on the headers. A single join then filters the legs to
    candidates, and only those are joined to their original postings.
    """
    dedup_keys = ["gtw_txn_id", "account_id", "entry_type", "amount"]
    postings = legs.groupBy(*dedup_keys).agg(
        F.min("txn_id").alias("original_id"), count("*").alias("n_postings")
    )
    duplicates = materialize(postings.filter("n_postings > 1"))
    transfers = headers.selectExpr(
        "gtw_txn_id", "sender_account_id", "receiver_account_id", "status AS expected"
    ).join(
        duplicates.select("gtw_txn_id", lit(True).alias("has_double")).distinct(),
        "gtw_txn_id",
        "left",
    )

    expected_account = when(is_debit(), col("sender_account_id")).otherwise(
        col("receiver_account_id")
    )
    is_settled = col("status") == "SUCCESS"
    checks = {
        "WRONG_ACCOUNT": col("account_id") != expected_account,
        "NOT_PAYABLE": is_settled & col("expected").isin(*OPEN_STATUSES, "FAILED"),
        "UNSETTLED": ~is_settled & (col("expected") == "SUCCESS"),
    }
    is_candidate = col("has_double") | first_match(checks).isNotNull()
    candidates = skew_safe_join(
        skew_safe_join(legs, transfers, "gtw_txn_id", "inner").filter(is_candidate),
        duplicates,
        dedup_keys,
    )
    checks["REPEATED"] = col("txn_id") > col("original_id")
    fault = explode(
        array_compact(
            array(*(when(condition, code) for code, condition in checks.items()))
        )
    )
    return candidates.select(
        "txn_id", fault.alias("fault"), "gtw_txn_id", "account_id", "amount"
    )


def missing_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ledger transactions that have no gateway callback."""
    books = Books(spark, data_dir)
    return find_unreported_transactions(books.legs, books.callbacks)


def partial_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partially processed transfers (debits and credits don't balance), with or without a gateway callback."""
    books = Books(spark, data_dir)
    return find_unbalanced_transfers(books.legs, books.headers)


def ledger_leg_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors that totals can hide: wrong accounts, duplicate postings and leg/header status mismatches."""
    books = Books(spark, data_dir)
    return find_invalid_legs(books.legs, books.headers)


MISSING_GATEWAY_SQL = f"""
WITH {LEDGER_TOTALS_SQL}
SELECT *, 'MISSING_GATEWAY' AS result FROM totals ANTI JOIN gateway_logs USING (gtw_txn_id)
"""

PARTIAL_TRANSFERS_SQL = f"""
WITH {LEDGER_TOTALS_SQL}
SELECT gtw_txn_id, debit, credit, (debit - credit)::DECIMAL(25,2) AS imbalance,
       CASE WHEN credit = 0 THEN 'DEBIT_ONLY' WHEN debit = 0 THEN 'CREDIT_ONLY' ELSE 'UNEQUAL' END AS kind,
       status AS header_status
FROM totals LEFT JOIN gateway_txn USING (gtw_txn_id) WHERE debit <> credit
"""

LEDGER_LEG_FAULTS_SQL = """
WITH legs AS (
    SELECT l.*, h.status AS header_status, sender_account_id, receiver_account_id,
           row_number() OVER (PARTITION BY gtw_txn_id, account_id, entry_type, l.amount ORDER BY txn_id) AS nth
    FROM transaction_log l JOIN gateway_txn h USING (gtw_txn_id)
)
SELECT txn_id, fault, gtw_txn_id, account_id, amount FROM (
    SELECT *, 'WRONG_ACCOUNT' AS fault FROM legs
    WHERE account_id <> CASE entry_type WHEN 'DEBIT' THEN sender_account_id ELSE receiver_account_id END
    UNION ALL SELECT *, 'REPEATED' FROM legs WHERE nth > 1
    UNION ALL SELECT *, 'NOT_PAYABLE' FROM legs
    WHERE status = 'SUCCESS' AND header_status IN ('INITIATED', 'PENDING', 'FAILED')
    UNION ALL SELECT *, 'UNSETTLED' FROM legs WHERE header_status = 'SUCCESS' AND status <> 'SUCCESS'
)
"""
