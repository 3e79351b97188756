"""Checks on stored verdicts: revalidation against the ledger, rollback tracking and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from ledgermatch.functions.columns import first_match, zero_fill_exprs
from ledgermatch.functions.verdicts import ledger_result, ledger_result_sql, is_rollback
from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.operators.ledger import LEDGER_TOTALS_SQL, join_ledger_totals
from ledgermatch.operators.ordering import running_sum, with_running_aggregates
from ledgermatch.schemas import TOTAL
from ledgermatch.sources.books import Books


def recheck_verdicts(verdicts: DataFrame, legs: DataFrame) -> DataFrame:
    """Return verdicts that the current ledger contradicts (CHANGED) or whose flag hides a ledger mismatch (MASKED)."""
    stored = verdicts.dropna(subset="gtw_txn_id").withColumnRenamed(
        "result", "stored_result"
    )
    rechecked = join_ledger_totals(stored, legs, repeats=True).withColumn(
        "ledger_result", ledger_result("gateway_amount")
    )
    is_flagged = col("stored_result").isin("OUT_OF_ORDER", "LARGE_TRANSACTION")
    expected_result = when(is_flagged, "MATCH").otherwise(col("stored_result"))
    finding = when(is_flagged, "MASKED").otherwise("CHANGED").alias("finding")
    mismatches = rechecked.filter(~expected_result.eqNullSafe(col("ledger_result")))
    return mismatches.select(
        "recon_id",
        "gtw_txn_id",
        "stored_result",
        "ledger_result",
        "debit",
        "credit",
        finding,
    )


def track_rollbacks(
    verdicts: DataFrame, headers: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return one finding per transaction that has a rollback request or a ROLLEDBACK header."""
    rollbacks = (
        verdicts.filter(is_rollback()).dropna(subset="gtw_txn_id").groupBy("gtw_txn_id")
    )
    rollbacks = rollbacks.agg(
        count("*").alias("n_orders"), F.min("created_at").alias("ordered_at")
    )
    late_legs = skew_safe_join(legs, rollbacks, "gtw_txn_id", "inner").filter(
        col("created_at") > col("ordered_at")
    )
    status = col("header_status")
    finding = first_match(
        {
            "NO_HEADER": status.isNull(),
            "NO_ORDER": col("n_orders") == 0,
            "NOT_MARKED": status != "ROLLEDBACK",
            "ORDERED_TWICE": col("n_orders") > 1,
            "LATE_LEGS": col("n_late_legs") > 0,
        },
        "DONE",
    )
    return (
        rollbacks.join(
            headers.select("gtw_txn_id", col("status").alias("header_status")),
            "gtw_txn_id",
            "full",
        )
        .filter(col("n_orders").isNotNull() | (status == "ROLLEDBACK"))
        .join(
            late_legs.groupBy("gtw_txn_id").agg(count("*").alias("n_late_legs")),
            "gtw_txn_id",
            "left",
        )
        .withColumns(zero_fill_exprs("n_orders", "n_late_legs"))
        .withColumn("finding", finding)
    )


def monetary_unit_sample(
    verdicts: DataFrame, first_point: int = 5_000, step: int = 100_000
) -> DataFrame:
    """Sample verdicts at fixed intervals of the cumulative amount, separately for each result."""
    if not 0 < first_point <= step:
        raise ValueError("the first point must lie within the first step")

    def count_sample_points(amount_expr: str) -> Column:
        return expr(f"({amount_expr} + {step - first_point}) DIV {step}")

    population = verdicts.filter(
        col("result").isNotNull() & (col("gateway_amount") > 0)
    )
    population = population.select("recon_id", "gtw_txn_id", "result", "gateway_amount")
    cumulative = with_running_aggregates(
        population,
        ["result"],
        ["recon_id"],
        cumulative_amount=running_sum("gateway_amount"),
    )
    n_hits = count_sample_points("cumulative_amount") - count_sample_points(
        "cumulative_amount - gateway_amount"
    )
    with_hits = cumulative.select(
        *population.columns,
        col("cumulative_amount").cast(TOTAL),
        n_hits.alias("n_hits"),
    )
    return with_hits.filter("n_hits > 0")


def recheck_stored_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report verdicts invalidated by late-arriving legs, and mismatches masked by OUT_OF_ORDER or LARGE_TRANSACTION."""
    books = Books(spark, data_dir)
    return recheck_verdicts(books.verdicts, books.legs)


def rollback_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every requested rollback was applied exactly once, with no legs posted after it."""
    books = Books(spark, data_dir)
    return track_rollbacks(books.verdicts, books.headers, books.legs)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary-unit sample of stored verdicts for manual review, stratified by result."""
    return monetary_unit_sample(Books(spark, data_dir).verdicts)


RECHECK_STORED_VERDICTS_SQL = f"""
WITH {LEDGER_TOTALS_SQL},
rejudged AS (
    SELECT recon_id, gtw_txn_id, result AS stored_result, {ledger_result_sql("gateway_amount")} AS ledger_result,
           coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
           CASE WHEN result IN ('OUT_OF_ORDER', 'LARGE_TRANSACTION')
                THEN CASE WHEN ledger_result <> 'MATCH' THEN 'MASKED' END
                WHEN result IS DISTINCT FROM ledger_result THEN 'CHANGED' END AS finding
    FROM reconciliation LEFT JOIN totals USING (gtw_txn_id) WHERE gtw_txn_id IS NOT NULL
)
SELECT * FROM rejudged WHERE finding IS NOT NULL
"""

ROLLBACK_TRACKING_SQL = """
WITH ordered AS (
    SELECT gtw_txn_id, count(*) AS n, min(created_at) AS ordered_at FROM reconciliation
    WHERE action_taken = 'ROLLBACK' AND gtw_txn_id IS NOT NULL GROUP BY gtw_txn_id
),
tracked AS (
    SELECT gtw_txn_id, coalesce(n, 0) AS n_orders, ordered_at, status AS header_status,
           (SELECT count(*) FROM transaction_log l WHERE l.gtw_txn_id = o.gtw_txn_id AND l.created_at > ordered_at)
               AS n_late_legs
    FROM ordered o FULL JOIN gateway_txn USING (gtw_txn_id) WHERE n > 0 OR status = 'ROLLEDBACK'
)
SELECT *, CASE WHEN header_status IS NULL THEN 'NO_HEADER' WHEN n_orders = 0 THEN 'NO_ORDER'
               WHEN header_status <> 'ROLLEDBACK' THEN 'NOT_MARKED' WHEN n_orders > 1 THEN 'ORDERED_TWICE'
               WHEN n_late_legs > 0 THEN 'LATE_LEGS' ELSE 'DONE' END AS finding
FROM tracked
"""

AUDIT_SAMPLE_SQL = """
WITH laid_out AS (
    SELECT recon_id, gtw_txn_id, result, gateway_amount,
           sum(gateway_amount) OVER (PARTITION BY result ORDER BY recon_id)::DECIMAL(25,2) AS cumulative_amount
    FROM reconciliation WHERE result IS NOT NULL AND gateway_amount > 0
)
SELECT *, (floor(cumulative_amount + 95000)::HUGEINT // 100000
           - floor(cumulative_amount - gateway_amount + 95000)::HUGEINT // 100000)::BIGINT AS n_hits
FROM laid_out WHERE n_hits > 0
"""
