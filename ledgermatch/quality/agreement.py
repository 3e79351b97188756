"""Consistency checks across independent records of the same payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from ledgermatch.functions.clock import truncate_to_day
from ledgermatch.functions.columns import first_match, is_true
from ledgermatch.functions.money import debit_credit_aggs
from ledgermatch.operators.joins import union_all
from ledgermatch.operators.ledger import ARRIVAL_ORDER, LEDGER_TOTALS_SQL
from ledgermatch.schemas import LEDGER_UPLOAD
from ledgermatch.sources.books import Books
from ledgermatch.sources.cells import clean_cells, clean_cells_sql
from ledgermatch.sources.csv_files import LEDGER_FILE


def compare_three_ways(
    headers: DataFrame, callbacks: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return one finding per transaction in any of the tables. Aggregating their union avoids two outer joins."""
    records = union_all(
        [
            headers.select("gtw_txn_id", struct("status", "amount").alias("header")),
            callbacks.select(
                "gtw_txn_id",
                struct(*ARRIVAL_ORDER, "status", "amount").alias("gateway"),
            ),
            legs.select("gtw_txn_id", "entry_type", "amount"),
        ]
    )
    by_transaction = records.dropna(subset="gtw_txn_id").groupBy("gtw_txn_id")
    by_transaction = by_transaction.agg(
        F.max("header").alias("header"),
        F.max("gateway").alias("gateway"),
        count("entry_type").alias("n_legs"),
        *debit_credit_aggs(),
    )
    status = col("header.status")
    amount = col("header.amount")
    has_legs = col("n_legs") > 0
    amounts_match = (
        (col("gateway.amount") == amount)
        & (col("debit") == amount)
        & (col("credit") == amount)
    )
    finding = first_match(
        {
            "NO_HEADER": status.isNull(),
            "ROLLED_BACK": status == "ROLLEDBACK",
            "NO_CALLBACK": col("gateway").isNull(),
            "STATUS_DIFFERS": col("gateway.status") != status,
            "UNEXPECTED_LEGS": (status != "SUCCESS") & has_legs,
            "NO_LEGS": (status == "SUCCESS") & ~has_legs,
            "AMOUNT_DIFFERS": (status == "SUCCESS") & ~is_true(amounts_match),
        },
        "AGREED",
    )
    return by_transaction.select(
        "gtw_txn_id",
        status.alias("header_status"),
        col("gateway.status").alias("gateway_status"),
        amount.alias("header_amount"),
        col("gateway.amount").alias("gateway_amount"),
        "debit",
        "credit",
        finding.alias("finding"),
    )


def diff_cells(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Return the trimmed rows whose occurrence counts differ between two DataFrames of string columns."""
    lines = clean_cells(stored).withColumn("is_stored", lit(True))
    lines = lines.unionByName(clean_cells(uploaded).withColumn("is_stored", lit(False)))
    line_counts = lines.groupBy(*stored.columns).agg(
        count_if("is_stored").alias("n_stored"),
        count_if(~col("is_stored")).alias("n_uploaded"),
    )
    presence_checks = {
        "ONLY_STORED": col("n_uploaded") == 0,
        "ONLY_UPLOADED": col("n_stored") == 0,
    }
    return line_counts.filter("n_stored != n_uploaded").withColumn(
        "difference", first_match(presence_checks, "COUNT_DIFFERS")
    )


def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare header, latest callback and ledger. The check is status-aware: a failed payment needs no legs."""
    books = Books(spark, data_dir)
    return compare_three_ways(books.headers, books.callbacks, books.legs)


def upload_vs_stored_diff(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 11, 10),
    last_day: date = date(2025, 11, 23),
) -> DataFrame:
    """Diff the uploaded ledger file against the stored ledger for the given date range."""
    books = Books(spark, data_dir)
    stored = LEDGER_FILE.render(
        books.legs.filter(truncate_to_day("created_at").between(first_day, last_day))
    )
    return diff_cells(stored, books.read(LEDGER_UPLOAD))


THREE_WAY_MATCH_SQL = f"""
WITH {LEDGER_TOTALS_SQL},
latest AS (
    SELECT * FROM gateway_logs WHERE gtw_txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp DESC NULLS LAST, log_id DESC) = 1
)
SELECT gtw_txn_id, h.status AS header_status, l.status AS gateway_status, h.amount AS header_amount,
       l.amount AS gateway_amount, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
       CASE WHEN h.status IS NULL THEN 'NO_HEADER'
            WHEN h.status = 'ROLLEDBACK' THEN 'ROLLED_BACK'
            WHEN l.status IS NULL THEN 'NO_CALLBACK'
            WHEN l.status <> h.status THEN 'STATUS_DIFFERS'
            WHEN h.status <> 'SUCCESS' THEN CASE WHEN n_legs > 0 THEN 'UNEXPECTED_LEGS' ELSE 'AGREED' END
            WHEN n_legs IS NULL THEN 'NO_LEGS'
            WHEN l.amount = h.amount AND debit = h.amount AND credit = h.amount THEN 'AGREED'
            ELSE 'AMOUNT_DIFFERS' END AS finding
FROM gateway_txn h FULL JOIN latest l USING (gtw_txn_id) FULL JOIN totals USING (gtw_txn_id)
"""

UPLOAD_VS_STORED_DIFF_SQL = f"""
WITH rendered (transaction_id, account_id, entry_type, amount, status, ts) AS (
    SELECT gtw_txn_id, account_id::VARCHAR, entry_type, amount::VARCHAR, status, created_at::VARCHAR
    FROM transaction_log WHERE created_at::DATE BETWEEN '2025-11-10' AND '2025-11-23'
),
counted AS (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_uploaded
    FROM (
        SELECT *, true AS is_stored FROM ({clean_cells_sql(LEDGER_UPLOAD, "rendered")})
        UNION ALL SELECT *, false FROM ({clean_cells_sql(LEDGER_UPLOAD)})
    ) GROUP BY ALL
)
SELECT *, CASE WHEN n_uploaded = 0 THEN 'ONLY_STORED' WHEN n_stored = 0 THEN 'ONLY_UPLOADED'
               ELSE 'COUNT_DIFFERS' END AS difference
FROM counted WHERE n_stored <> n_uploaded
"""
