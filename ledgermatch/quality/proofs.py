"""Verify stored data against source records: balances against all movements, and the audit trail against verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, min_by

from ledgermatch.functions.columns import first_match, is_true, zero_fill_exprs
from ledgermatch.functions.money import signed_amount, total
from ledgermatch.operators.joins import union_all
from ledgermatch.operators.ledger import STANDING_LEGS_SQL, get_effective_legs
from ledgermatch.plans.closing import CARRIED_FORWARD
from ledgermatch.schemas import AUDIT, MONEY, MOVEMENTS, TOTAL
from ledgermatch.sources.books import Books


def verify_balances(
    accounts: DataFrame, movements: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compare each account's stored balance with its booked cash movements plus the ``delta`` of its postings."""
    entries = union_all(
        [movements.filter("booked").select("account_id", "kind", "amount"), postings]
    )
    totals = entries.groupBy("account_id").agg(
        total(where=col("kind") == "DEPOSIT").alias("deposits"),
        total(where=col("kind") == "WITHDRAWAL").alias("withdrawals"),
        total("delta").alias("ledger_net"),
    )
    expected = expr("deposits - withdrawals + ledger_net")
    difference = col("balance") - expected
    return (
        accounts.join(totals, "account_id", "left")
        .withColumns(zero_fill_exprs(*totals.columns[1:]))
        .select(
            *totals.columns,
            expected.cast(TOTAL).alias("expected_balance"),
            col("balance").cast(MONEY).alias("stored_balance"),
            difference.cast(TOTAL).alias("difference"),
            first_match(
                {"PROVED": difference == 0, "SURPLUS": difference > 0}, "SHORTFALL"
            ).alias("finding"),
        )
    )


def verify_audit_trail(verdicts: DataFrame, audits: DataFrame) -> DataFrame:
    """Compare each transaction's LARGE_TRANSACTION verdicts and audit rows by count and amount, in one shuffle."""
    large_txns = verdicts.filter(col("result") == "LARGE_TRANSACTION").select(
        "gtw_txn_id", "recon_id", "gateway_amount"
    )
    summary = (
        union_all([large_txns, audits.select("gtw_txn_id", "audit_id", "amount")])
        .groupBy("gtw_txn_id")
        .agg(
            count("recon_id").alias("n_verdicts"),
            count("audit_id").alias("n_audits"),
            min_by("gateway_amount", "recon_id").alias("verdict_amount"),
            expr(
                "IF(count(amount) = count(audit_id) AND min(amount) = max(amount), min(amount), NULL) AS audited"
            ),
        )
    )
    checks = {
        "NO_ID": col("gtw_txn_id").isNull(),
        "NOT_AUDITED": col("n_audits") == 0,
        "NO_VERDICT": col("n_verdicts") == 0,
        "COUNT_DIFFERS": col("n_audits") != col("n_verdicts"),
        "AMOUNT_DIFFERS": ~is_true(col("audited") == col("verdict_amount")),
    }
    return summary.withColumn("finding", first_match(checks, "COMPLETE")).drop(
        "audited"
    )


def balance_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every stored balance against deposits, withdrawals and the ledger, and report any difference."""
    books = Books(spark, data_dir)
    postings = get_effective_legs(books.legs, books.headers).select(
        "account_id", signed_amount().alias("delta")
    )
    return verify_balances(
        books.accounts,
        books.read(MOVEMENTS),
        union_all([postings, books.read(CARRIED_FORWARD)]),
    )


def audit_trail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every transfer has one audit row per LARGE_TRANSACTION verdict, with a matching amount."""
    books = Books(spark, data_dir)
    return verify_audit_trail(books.verdicts, books.read(AUDIT))


BALANCE_PROOF_SQL = f"""
WITH {STANDING_LEGS_SQL},
sums AS (
    SELECT account_id, balance,
           (SELECT coalesce(sum(amount), 0) FROM cash_movements m
            WHERE m.account_id = a.account_id AND booked AND kind = 'DEPOSIT')::DECIMAL(25,2) AS deposits,
           (SELECT coalesce(sum(amount), 0) FROM cash_movements m
            WHERE m.account_id = a.account_id AND booked AND kind = 'WITHDRAWAL')::DECIMAL(25,2) AS withdrawals,
           (SELECT coalesce(sum(signed_amount), 0) FROM standing s
            WHERE s.account_id = a.account_id)::DECIMAL(25,2) AS ledger_net
    FROM accounts a
)
SELECT account_id, deposits, withdrawals, ledger_net,
       (deposits - withdrawals + ledger_net)::DECIMAL(25,2) AS expected_balance, balance AS stored_balance,
       (balance - expected_balance)::DECIMAL(25,2) AS difference,
       CASE sign(difference) WHEN 0 THEN 'PROVED' WHEN 1 THEN 'SURPLUS' ELSE 'SHORTFALL' END AS finding
FROM sums
"""

AUDIT_TRAIL_GAPS_SQL = """
WITH v AS (
    SELECT gtw_txn_id, count(*) AS n, first(gateway_amount ORDER BY recon_id) AS amount
    FROM reconciliation WHERE result = 'LARGE_TRANSACTION' GROUP BY gtw_txn_id
),
a AS (SELECT gtw_txn_id, count(*) AS n, list(amount) AS amounts FROM large_transaction_audit GROUP BY gtw_txn_id)
SELECT coalesce(v.gtw_txn_id, a.gtw_txn_id) AS gtw_txn_id, coalesce(v.n, 0) AS n_verdicts,
       coalesce(a.n, 0) AS n_audits, v.amount AS verdict_amount,
       CASE WHEN coalesce(v.gtw_txn_id, a.gtw_txn_id) IS NULL THEN 'NO_ID'
            WHEN a.n IS NULL THEN 'NOT_AUDITED' WHEN v.n IS NULL THEN 'NO_VERDICT' WHEN a.n <> v.n THEN 'COUNT_DIFFERS'
            WHEN len([x FOR x IN amounts IF x = v.amount]) < a.n THEN 'AMOUNT_DIFFERS' ELSE 'COMPLETE' END AS finding
FROM v FULL JOIN a ON v.gtw_txn_id IS NOT DISTINCT FROM a.gtw_txn_id
"""
