"""Denormalized transfer fact table for dashboards, partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermatch.functions.clock import truncate_to_day, truncate_to_month
from ledgermatch.functions.columns import or_zero
from ledgermatch.operators import ledger
from ledgermatch.operators.joins import prefilter_by_batch_keys
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books
from ledgermatch.sources.publishing import refresh_partitions


def transfer_facts(books: Books, headers: DataFrame) -> DataFrame:
    """Build one fact row per header with its gateway, banks, callback metrics, ledger totals and verdict.

    Callbacks, legs and verdicts are first aggregated to one row per transaction to avoid join fan-out. Banks and
    branches are joined to accounts, which has far fewer rows than transfers.
    """
    accounts = books.accounts.join(
        books.banks.select("bank_id", col("bank_code").alias("bank")), "bank_id", "left"
    ).join(books.branches.select("branch_id", "ifsc"), "branch_id", "left")
    gateways = books.gateways.withColumnsRenamed(
        {"name": "gateway_name", "type": "gateway_type"}
    )
    legs, callbacks, verdicts = prefilter_by_batch_keys(
        headers, "gtw_txn_id", books.legs, books.callbacks, books.verdicts
    )
    facts = (
        ledger.join_ledger_totals(headers, legs)
        .join(ledger.aggregate_callbacks(callbacks), "gtw_txn_id", "left")
        .join(ledger.first_verdicts(verdicts, "result"), "gtw_txn_id", "left")
        .transform(ledger.with_account, accounts, "sender", "bank", "ifsc", how="left")
        .transform(ledger.with_account, accounts, "receiver", "bank", how="left")
        .join(gateways, "gateway_id", "left")
    )
    return facts.select(
        "gtw_txn_id",
        truncate_to_day("created_at").alias("transfer_day"),
        "amount",
        "status",
        "gateway_name",
        "gateway_type",
        "sender_bank",
        "receiver_bank",
        "sender_ifsc",
        or_zero("n_callbacks").alias("n_callbacks"),
        "first_callback_at",
        "debit",
        "credit",
        col("result").alias("stored_result"),
    )


def publish_facts(
    books: Books, output_dir: str, month: date | None = None
) -> DataFrame:
    """Write ``transfer_facts`` partitioned by month, refreshing only ``month`` if given, and return the full table."""
    months = [month.replace(day=1)] if month else None
    headers = (
        books.headers.filter(truncate_to_month("created_at").isin(months))
        if months
        else books.headers
    )
    facts = transfer_facts(books, headers).withColumn(
        "transfer_month", truncate_to_month("transfer_day")
    )
    published = refresh_partitions(
        facts,
        output_dir,
        "transfer_facts",
        "transfer_month",
        key="gtw_txn_id",
        only=months,
    )
    return published.drop("transfer_month")


def transfer_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transfer fact table for dashboards."""
    return publish_facts(
        Books(spark, data_dir), scratch.create_scoped_dir(spark, "facts").path
    )


TRANSFER_FACT_TABLE_SQL = f"""
WITH {ledger.LEDGER_TOTALS_SQL}, {ledger.FIRST_VERDICTS_SQL},
parties AS (
    SELECT account_id, bank_code, ifsc FROM accounts LEFT JOIN bank USING (bank_id) LEFT JOIN branch USING (branch_id)
),
callbacks AS (SELECT gtw_txn_id, count(*) AS n, min(log_timestamp) AS first_at FROM gateway_logs GROUP BY gtw_txn_id)
SELECT gtw_txn_id, h.created_at::DATE AS transfer_day, amount, status, g.name AS gateway_name, g.type AS gateway_type,
       s.bank_code AS sender_bank, r.bank_code AS receiver_bank, s.ifsc AS sender_ifsc, coalesce(n, 0) AS n_callbacks,
       first_at AS first_callback_at, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
       result AS stored_result
FROM gateway_txn h
LEFT JOIN gateway g USING (gateway_id)
LEFT JOIN parties s ON s.account_id = sender_account_id
LEFT JOIN parties r ON r.account_id = receiver_account_id
LEFT JOIN callbacks USING (gtw_txn_id)
LEFT JOIN totals USING (gtw_txn_id)
LEFT JOIN first_verdicts USING (gtw_txn_id)
"""
