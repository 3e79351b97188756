"""Reconcile an uploaded gateway file against an uploaded ledger file.

The files contain no creation times or balances, so transactions are never flagged as out of order or large. Verdicts
are persisted, but balances and headers are not updated because an upload is not the system of record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgermatch.functions.clock import parse_time_bound
from ledgermatch.functions.columns import is_true
from ledgermatch.functions.parsing import parse_amount_sql, parse_time_sql
from ledgermatch.functions.verdicts import ledger_result_sql
from ledgermatch.operators.ordering import with_global_row_number
from ledgermatch.plans.exports import export_window, in_window
from ledgermatch.plans.jobs import (
    EVIDENCE,
    VERDICT_COLUMNS,
    Job,
    append_results,
    next_job,
    run_recorded,
)
from ledgermatch.plans.judging import classify, get_first_callbacks, skip_reconciled
from ledgermatch.schemas import GATEWAY_UPLOAD, LEDGER_UPLOAD
from ledgermatch.session import run_concurrently
from ledgermatch.sources import cells, scratch
from ledgermatch.sources.books import Books, Run, append, create_working_copy
from ledgermatch.sources.csv_files import (
    GATEWAY_FILE,
    LEDGER_FILE,
    FileLayout,
    Upload,
    read_upload,
    write_cells,
)


def validate_file(spark: SparkSession, path: str | None, layout: FileLayout) -> Upload:
    """Parse a file once and set ``reason`` on rows with a missing ID or a malformed amount or timestamp."""
    rejection_rules = {
        "NO_ID": col("transaction_id").isNull(),
        "BAD_AMOUNT": cells.is_malformed("amount"),
        "BAD_TIME": cells.is_malformed("ts"),
    }
    upload = read_upload(spark, path, layout)
    return Upload(
        scratch.materialize(cells.screen(upload.cells, rejection_rules)), upload.file_id
    )


def classify_file_transactions(
    callbacks: DataFrame, legs: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return one classified row per unreconciled uploaded transaction, with ``actual_seq`` in arrival order."""
    unreconciled = skip_reconciled(
        get_first_callbacks(callbacks, ["log_timestamp", "amount", "status"]), verdicts
    )
    classified = classify(
        unreconciled.withColumns({"out_of_order": lit(False), "is_large": lit(False)}),
        legs,
    )
    numbered = with_global_row_number(
        classified, ["log_timestamp", "gtw_txn_id"], "actual_seq"
    )
    return numbered.withColumns(
        {"expected_seq": col("actual_seq"), "log_id": lit(None)}
    )


def write_file_verdicts(
    run: Run, job: Job, gateway_path: str | None, ledger_path: str | None
) -> None:
    """Reconcile a pair of CSV files, write the verdicts and quarantine invalid rows."""
    books = run.books
    gateway_upload, ledger_upload = run_concurrently(
        books.spark,
        lambda: validate_file(books.spark, gateway_path, GATEWAY_FILE),
        lambda: validate_file(books.spark, ledger_path, LEDGER_FILE),
    )
    classified = classify_file_transactions(
        cells.normalize_gateway(gateway_upload.cells),
        cells.normalize_ledger(ledger_upload.cells),
        books.verdicts,
    )
    run.write(
        append(EVIDENCE, job.stamp(classified)),
        append_results(books, classified, job),
        cells.quarantine(
            cells.GATEWAY_QUARANTINE, gateway_upload.cells, run, gateway_upload.file_id
        ),
        cells.quarantine(
            cells.LEDGER_QUARANTINE, ledger_upload.cells, run, ledger_upload.file_id
        ),
    )


def _reconcile_file_pair(books: Books, paths: Sequence[str]) -> DataFrame:
    job = next_job(books)
    return run_recorded(books, job, lambda run: write_file_verdicts(run, job, *paths))


def reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the source CSV files from the two upload tables and reconcile their transactions."""
    books = create_working_copy(spark, data_dir)
    upload_dir = scratch.create_scoped_dir(spark, "uploads").path
    paths = run_concurrently(
        spark,
        lambda: write_cells(books.read(GATEWAY_UPLOAD), GATEWAY_FILE, upload_dir),
        lambda: write_cells(books.read(LEDGER_UPLOAD), LEDGER_FILE, upload_dir),
    )
    return _reconcile_file_pair(books, paths).select("gtw_txn_id", *VERDICT_COLUMNS)


def export_then_reconcile(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-10-10T09:30",
    end: str = "2025-11-09T18:00",
) -> DataFrame:
    """Export both logs for a time window and reconcile the files, flagging transactions with legs outside it."""
    books = create_working_copy(spark, data_dir)
    paths = export_window(
        books.callbacks,
        books.legs,
        start,
        end,
        scratch.create_scoped_dir(spark, "export").path,
    )
    classified = _reconcile_file_pair(books, paths)
    excluded_legs = books.legs.filter(
        ~is_true(in_window(LEDGER_FILE, parse_time_bound(start), parse_time_bound(end)))
    )
    incomplete_transactions = (
        excluded_legs.select("gtw_txn_id")
        .distinct()
        .withColumn("cut_by_range", lit(True))
    )
    return classified.join(incomplete_transactions, "gtw_txn_id", "left").select(
        "gtw_txn_id",
        "gateway_amount",
        "debit",
        "credit",
        "result",
        is_true("cut_by_range").alias("cut_by_range"),
    )


_READABLE_ROWS_SQL = f"""
    SELECT *, transaction_id AS gtw_txn_id, {parse_amount_sql("amount")} AS money, {parse_time_sql("ts")} AS logged_at
    FROM cleaned
    WHERE transaction_id IS NOT NULL AND (amount IS NULL) = (money IS NULL) AND (ts IS NULL) = (logged_at IS NULL)"""

_JUDGED_FILES_SQL = f"""
totals AS (
    SELECT gtw_txn_id, count(*) AS n_legs,
           coalesce(sum(money) FILTER (entry_type = 'DEBIT'), 0)::DECIMAL(25,2) AS debit,
           coalesce(sum(money) FILTER (entry_type = 'CREDIT'), 0)::DECIMAL(25,2) AS credit
    FROM posted GROUP BY gtw_txn_id
),
judged AS (
    SELECT gtw_txn_id, status, money, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
           {ledger_result_sql("money")} AS result
    FROM reported ANTI JOIN reconciliation USING (gtw_txn_id) LEFT JOIN totals USING (gtw_txn_id)
    QUALIFY row_number() OVER (
        PARTITION BY gtw_txn_id ORDER BY logged_at NULLS FIRST, money NULLS FIRST, status NULLS FIRST
    ) = 1
)"""

RECONCILE_FILES_SQL = f"""
WITH reported AS (WITH cleaned AS ({cells.clean_cells_sql(GATEWAY_UPLOAD)}) {_READABLE_ROWS_SQL}),
posted AS (WITH cleaned AS ({cells.clean_cells_sql(LEDGER_UPLOAD)}) {_READABLE_ROWS_SQL}),
{_JUDGED_FILES_SQL}
SELECT gtw_txn_id, status AS gateway_status,
       CASE result WHEN 'MISSING_INTERNAL' THEN 'MISSING' WHEN 'MISMATCH' THEN 'FAILED' ELSE 'SUCCESS' END
           AS internal_status,
       money AS gateway_amount, credit AS internal_amount, result,
       CASE result WHEN 'MATCH' THEN 'NONE' ELSE 'ROLLBACK' END AS action_taken
FROM judged
"""

EXPORT_THEN_RECONCILE_SQL = f"""
WITH legs AS (
    SELECT *, coalesce(created_at BETWEEN '2025-10-10 09:30:00' AND '2025-11-09 18:00:00', false) AS exported
    FROM transaction_log
),
reported AS (
    SELECT trim(gtw_txn_id, ' ') AS gtw_txn_id, status, amount AS money, log_timestamp AS logged_at FROM gateway_logs
    WHERE log_timestamp BETWEEN '2025-10-10 09:30:00' AND '2025-11-09 18:00:00' AND trim(gtw_txn_id, ' ') <> ''
),
posted AS (SELECT trim(gtw_txn_id, ' ') AS gtw_txn_id, entry_type, amount AS money FROM legs WHERE exported),
{_JUDGED_FILES_SQL}
SELECT gtw_txn_id, money AS gateway_amount, debit, credit, result,
       gtw_txn_id IN (SELECT gtw_txn_id FROM legs WHERE NOT exported) AS cut_by_range
FROM judged
"""
