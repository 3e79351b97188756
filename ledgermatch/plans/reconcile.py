"""Main job: reconcile callbacks against the ledger, store the verdicts and apply the resulting actions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgermatch.functions.clock import timestamp_literal
from ledgermatch.operators.joins import union_all
from ledgermatch.plans.bookkeeping import append_audit, mark_processed
from ledgermatch.plans.file_mode import write_file_verdicts
from ledgermatch.plans.jobs import (
    EVIDENCE,
    VERDICT_COLUMNS,
    Job,
    append_results,
    next_job,
    run_recorded,
)
from ledgermatch.plans.judging import classify_backlog, classification_sql
from ledgermatch.plans.rollback import (
    HELD,
    REVERSALS,
    hold_overdrafts,
    mark_rolled_back,
    reverse_legs,
    rollback_legs,
    write_balances,
)
from ledgermatch.policy import LARGE_AT_RECONCILIATION, LargeAmountRule
from ledgermatch.schemas import HEADERS, MONEY, TOTAL
from ledgermatch.session import run_concurrently
from ledgermatch.sources.books import Books, Run, append, upsert, create_working_copy

MODES = ("tables", "files")


def reconcile(
    books: Books,
    job: Job,
    mode: str = "tables",
    *,
    gateway_path: str | None = None,
    ledger_path: str | None = None,
    only: Column | None = None,
    rule: LargeAmountRule = LARGE_AT_RECONCILIATION,
    strict: bool = False,
    hold: bool = False,
) -> DataFrame:
    """Run one reconciliation job on the books, and return the evidence for the verdicts it stored.

    Mode ``tables`` classifies the stored callback backlog, optionally filtered by the ``only`` predicate. It audits
    large transfers, rolls back mismatched transfers and marks the callbacks it used as processed. Overdrafts are
    reported in ``balance_adjustments``, or fail the job if ``strict`` is set. With ``hold``, rollbacks that would cause
    an overdraft are deferred to ``held_rollbacks``. Mode ``files`` compares two CSV files and only stores the verdicts.

    All changes are committed atomically, and a completed job id is not run again.
    """

    def write_reconciliation(run: Run) -> None:
        if mode == "tables":
            write_outcome(run, job, classify_backlog(books, rule, only), strict, hold)
        elif mode == "files":
            write_file_verdicts(run, job, gateway_path, ledger_path)
        else:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")

    return run_recorded(books, job, write_reconciliation)


def arrived_before(cutoff: datetime) -> Column:
    """Return a predicate for callbacks that arrived before ``cutoff``. Null timestamps are treated as earliest."""
    return col("log_timestamp").isNull() | (
        col("log_timestamp") < timestamp_literal(cutoff)
    )


def write_outcome(
    run: Run, job: Job, classified: DataFrame, strict: bool = False, hold: bool = False
) -> None:
    """Write the verdicts for classified rows, along with all downstream table updates."""
    evidence = write_evidence(run, job, classified)
    if not evidence.isEmpty():
        actionable = write_holds(run, job, evidence) if hold else evidence
        run_concurrently(
            run.books.spark,
            lambda: write_balances(
                run, job, write_reversals(run, job, actionable), strict
            ),
            lambda: write_verdicts(run, job, evidence, actionable),
        )


def write_evidence(run: Run, job: Job, classified: DataFrame) -> DataFrame:
    """Materialize the classification once in the evidence table. All other outputs derive from the returned rows."""
    [evidence] = run.write(append(EVIDENCE, job.stamp(classified)))
    return evidence


def write_holds(run: Run, job: Job, evidence: DataFrame) -> DataFrame:
    """Store the rollbacks that would overdraw an account, and return the evidence without them."""
    held = hold_overdrafts(
        reverse_legs(rollback_legs(run.books.legs, evidence)), run.books.accounts
    ).dropna()
    [held] = run.write(
        append(HELD, job.stamp(held).withColumn("released_on", lit(None)))
    )
    return evidence.join(held, "gtw_txn_id", "left_anti")


def write_reversals(run: Run, job: Job, orders: DataFrame) -> DataFrame:
    """Write and return the reversal entries for the classified rows that require a rollback."""
    [reversals] = run.write(
        append(
            REVERSALS, job.stamp(reverse_legs(rollback_legs(run.books.legs, orders)))
        )
    )
    return reversals


def write_verdicts(run: Run, job: Job, evidence: DataFrame, orders: DataFrame) -> None:
    """Write the verdicts, audit rows and processed flags, and upsert the headers for the rollbacks in ``orders``."""
    books = run.books
    run.write(
        append_results(books, evidence, job),
        append_audit(books, evidence, job.run_time),
        upsert(HEADERS, mark_rolled_back(books.headers, orders, job.run_time)),
        mark_processed(evidence),
    )


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the full callback backlog, and return one verdict per newly reconciled transaction."""
    books = create_working_copy(spark, data_dir)
    return reconcile(books, next_job(books)).select(
        "gtw_txn_id", "log_id", *VERDICT_COLUMNS
    )


def reconcile_successive_runs(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2025, 10, 20), datetime(2025, 11, 10)),
) -> DataFrame:
    """Reconcile incrementally: one run per cutoff and one for the remainder, each using the previous run's state."""
    books = create_working_copy(spark, data_dir)
    run_results = [
        reconcile(books, next_job(books), only=predicate).withColumn(
            "run_no", lit(run_no)
        )
        for run_no, predicate in enumerate(
            [*map(arrived_before, cutoffs), None], start=1
        )
    ]
    return union_all(run_results).select("gtw_txn_id", "log_id", "run_no", "result")


def reconcile_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a run before it writes balances, restart it, then run another job.

    The returned balances match those of a single uninterrupted run, because the interrupted run never committed and
    the extra job finds every transaction already reconciled.
    """
    books = create_working_copy(spark, data_dir)
    opening_balances = books.accounts.select(
        "account_id", col("balance").cast(MONEY).alias("old_balance")
    )
    job = next_job(books)
    interrupted_run = books.begin(job.name)
    evidence = write_evidence(interrupted_run, job, classify_backlog(books))
    write_verdicts(interrupted_run, job, evidence, orders=evidence)

    books = Books(spark, books.folder.path)
    reconcile(books, job)
    reconcile(books, next_job(books))
    return opening_balances.join(books.accounts, "account_id").select(
        "account_id",
        "old_balance",
        (col("balance") - col("old_balance")).cast(TOTAL).alias("delta"),
        col("balance").alias("new_balance"),
        (col("balance") < 0).alias("overdrawn"),
    )


RECONCILE_TABLES_SQL = f"""
WITH {classification_sql()}
SELECT gtw_txn_id, log_id, status AS gateway_status,
       CASE WHEN n_legs = 0 THEN 'MISSING' WHEN debit = credit THEN 'SUCCESS' ELSE 'FAILED' END AS internal_status,
       amount AS gateway_amount, credit AS internal_amount, result,
       CASE WHEN gtw_txn_id IN (SELECT gtw_txn_id FROM rolled_back) THEN 'ROLLBACK' ELSE 'NONE' END AS action_taken
FROM judged
"""


def balances_sql(rolled_back_table: str) -> str:
    return f"""
    SELECT account_id, a.balance AS old_balance, coalesce(delta, 0)::DECIMAL(25,2) AS delta,
           (a.balance + coalesce(delta, 0))::DECIMAL(25,2) AS balance
    FROM accounts a LEFT JOIN (
        SELECT account_id, sum(CASE entry_type WHEN 'DEBIT' THEN amount ELSE -amount END) AS delta
        FROM transaction_log SEMI JOIN {rolled_back_table} USING (gtw_txn_id) GROUP BY account_id
    ) USING (account_id)"""


RECONCILE_RESTART_SQL = f"""
WITH {classification_sql()}
SELECT account_id, old_balance, delta, balance AS new_balance, balance < 0 AS overdrawn
FROM ({balances_sql("rolled_back")})
"""


def _run_sql(run_no: int, cutoff: str) -> str:
    previous_cte = f"after_{run_no - 1}"
    return f"""
after_{run_no} AS MATERIALIZED (
    WITH seen AS (
        SELECT * FROM gateway_logs ANTI JOIN {previous_cte} USING (log_id)
        WHERE log_timestamp IS NULL OR log_timestamp < TIMESTAMP '{cutoff}'
    ),
    undone AS (SELECT gtw_txn_id FROM {previous_cte} WHERE result IN ('MISMATCH', 'AMOUNT_MISMATCH')),
    balances AS ({balances_sql("undone")}),
    history AS (SELECT gtw_txn_id FROM reconciliation UNION ALL SELECT gtw_txn_id FROM {previous_cte}),
    {classification_sql("seen", "balances", "history")}
    SELECT gtw_txn_id, log_id, {run_no} AS run_no, result FROM judged UNION ALL SELECT * FROM {previous_cte}
)"""


RECONCILE_SUCCESSIVE_RUNS_SQL = f"""
WITH after_0 AS (SELECT gtw_txn_id, log_id, 0 AS run_no, status AS result FROM gateway_logs WHERE false),
{_run_sql(1, "2025-10-20")}, {_run_sql(2, "2025-11-10")}, {_run_sql(3, "infinity")}
SELECT * FROM after_3
"""
