"""Pure transformations that classify callbacks against the ledger. ``plans.reconcile`` persists the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgermatch.functions.money import is_large, total
from ledgermatch.functions.verdicts import (
    action_taken,
    final_result,
    internal_status,
    ledger_result,
    ledger_result_sql,
)
from ledgermatch.operators.joins import first_per_key, prefilter_by_batch_keys
from ledgermatch.operators.ledger import (
    ARRIVAL_ORDER,
    LEDGER_TOTALS_SQL,
    join_ledger_totals,
    with_account,
)
from ledgermatch.operators.ordering import with_global_row_number
from ledgermatch.policy import LARGE_AT_RECONCILIATION, LargeAmountRule
from ledgermatch.sources.books import Books


def filter_unprocessed(callbacks: DataFrame) -> DataFrame:
    """Return callbacks not yet used for a verdict. Rows with a null ``processed_flag`` are excluded."""
    return callbacks.filter(~col("processed_flag"))


def attach_header(callbacks: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the transfer's ``created_at`` and ``sender_account_id``. Callbacks without a header are dropped."""
    return callbacks.join(
        headers.select("gtw_txn_id", "created_at", "sender_account_id"), "gtw_txn_id"
    )


def attach_sender_balance(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return with_account(df, accounts, "sender", "balance")


def build_unprocessed_batch(
    callbacks: DataFrame, headers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build a run's input batch from the unprocessed callbacks whose header and sender account exist."""
    return attach_sender_balance(
        attach_header(filter_unprocessed(callbacks), headers), accounts
    )


def rank_arrivals(batch: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``expected_seq`` (creation order), ``actual_seq`` (arrival order) and ``out_of_order`` to each callback.

    Each ordering uses the other as a tiebreaker, so equal timestamps alone never set the flag. With ``within``, rows
    are sorted by those columns first, so the flag depends only on rows in the same group.
    """
    expected = with_global_row_number(
        batch, [*within, "created_at", "log_timestamp", "log_id"], "expected_seq"
    )
    ranked = with_global_row_number(
        expected, [*within, "log_timestamp", "created_at", "log_id"], "actual_seq"
    )
    return ranked.withColumn("out_of_order", col("expected_seq") != col("actual_seq"))


def get_first_callbacks(
    callbacks: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest callback for each transaction, which determines its verdict."""
    return first_per_key(callbacks, ["gtw_txn_id"], order_by)


def skip_reconciled(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop transactions that already have a verdict. Verdicts are final, which makes reruns idempotent."""
    return transactions.join(
        verdicts.select("gtw_txn_id").distinct(), "gtw_txn_id", "left_anti"
    )


def classify(first_callbacks: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute each transaction's verdict from its first callback. Requires ``out_of_order`` and ``is_large``."""
    gateway_records = first_callbacks.withColumnsRenamed(
        {"status": "gateway_status", "amount": "gateway_amount"}
    )
    ledger_columns = {
        "ledger_result": ledger_result("gateway_amount"),
        "internal_status": internal_status(),
        "internal_amount": col("credit"),
    }
    joined = join_ledger_totals(gateway_records, legs).withColumns(ledger_columns)
    return joined.withColumn("result", final_result()).withColumn(
        "action_taken", action_taken()
    )


def classify_batch(
    batch: DataFrame,
    legs: DataFrame,
    verdicts: DataFrame,
    rule: LargeAmountRule = LARGE_AT_RECONCILIATION,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one classified row per unreconciled transaction in the batch.

    The full batch is ranked first, so duplicates and callbacks of reconciled transactions still count toward the
    sequence numbers. All later steps are keyed by transaction and reuse the same partitioning.
    """
    flagged = batch.withColumn("is_large", is_large(rule=rule)).drop(
        "sender_account_id", "sender_balance"
    )
    first_callbacks = get_first_callbacks(
        rank_arrivals(flagged, within).drop("created_at", "processed_flag")
    )
    return classify(skip_reconciled(first_callbacks, verdicts), legs)


def classify_backlog(
    books: Books,
    rule: LargeAmountRule = LARGE_AT_RECONCILIATION,
    predicate: Column | None = None,
) -> DataFrame:
    """Classify the unprocessed callbacks in ``books``, optionally filtered by ``predicate``."""
    backlog = filter_unprocessed(
        books.callbacks if predicate is None else books.callbacks.filter(predicate)
    )
    headers, legs, verdicts = prefilter_by_batch_keys(
        backlog, "gtw_txn_id", books.headers, books.legs, books.verdicts
    )
    return classify_batch(
        build_unprocessed_batch(backlog, headers, books.accounts), legs, verdicts, rule
    )


def arrival_order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual arrival rank of each unprocessed callback, to explain out-of-order verdicts."""
    books = Books(spark, data_dir)
    batch = build_unprocessed_batch(books.callbacks, books.headers, books.accounts)
    ranked = rank_arrivals(
        batch.select("log_id", "gtw_txn_id", "created_at", "log_timestamp")
    )
    return ranked.drop("created_at", "log_timestamp")


def reconcile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of the next reconciliation by ``result`` and the ``ledger_result`` a flag may override."""
    classified = classify_backlog(Books(spark, data_dir))
    return classified.groupBy("result", "ledger_result", "action_taken").agg(
        count("*").alias("n_transactions"),
        total("gateway_amount").alias("gateway_total"),
        total(col("debit") - col("credit")).alias("imbalance"),
    )


def classification_sql(
    callbacks: str = "gateway_logs",
    accounts: str = "accounts",
    verdicts: str = "reconciliation",
    within: str = "",
) -> str:
    """Return the SQL equivalent of ``classify_batch`` as the CTEs ``ranked``, ``judged`` and ``rolled_back``."""
    return f"""{LEDGER_TOTALS_SQL},
ranked AS (
    SELECT l.*, coalesce(l.amount >= 20000 AND l.amount >= 0.8 * a.balance, false) AS is_large,
           row_number() OVER ({within} ORDER BY h.created_at NULLS FIRST, log_timestamp NULLS FIRST, log_id)
               AS expected_seq,
           row_number() OVER ({within} ORDER BY log_timestamp NULLS FIRST, h.created_at NULLS FIRST, log_id)
               AS actual_seq
    FROM {callbacks} l
    JOIN gateway_txn h USING (gtw_txn_id)
    JOIN {accounts} a ON a.account_id = h.sender_account_id
    WHERE NOT l.processed_flag
),
judged AS (
    SELECT r.*, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, coalesce(n_legs, 0) AS n_legs,
           {ledger_result_sql("r.amount")} AS ledger_result,
           CASE WHEN expected_seq <> actual_seq THEN 'OUT_OF_ORDER'
                WHEN is_large THEN 'LARGE_TRANSACTION' ELSE ledger_result END AS result
    FROM ranked r ANTI JOIN {verdicts} USING (gtw_txn_id) LEFT JOIN totals USING (gtw_txn_id)
    QUALIFY row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp NULLS FIRST, log_id) = 1
),
rolled_back AS (SELECT gtw_txn_id FROM judged WHERE result IN ('MISSING_INTERNAL', 'MISMATCH', 'AMOUNT_MISMATCH'))"""


ARRIVAL_ORDER_RANKS_SQL = f"""
WITH {classification_sql()}
SELECT log_id, gtw_txn_id, expected_seq, actual_seq, expected_seq <> actual_seq AS out_of_order FROM ranked
"""

RECONCILE_PREVIEW_SQL = f"""
WITH {classification_sql()}
SELECT result, ledger_result,
       CASE WHEN gtw_txn_id IN (SELECT gtw_txn_id FROM rolled_back) THEN 'ROLLBACK' ELSE 'NONE' END AS action_taken,
       count(*) AS n_transactions, coalesce(sum(amount), 0)::DECIMAL(25,2) AS gateway_total,
       sum(debit - credit)::DECIMAL(25,2) AS imbalance
FROM judged GROUP BY result, ledger_result, action_taken
"""
