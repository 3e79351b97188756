"""Period close: archive settled records from the live tables so that later runs scan less data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnull, lit

from ledgermatch.functions.clock import timestamp_literal
from ledgermatch.functions.columns import is_true, zero_fill_exprs
from ledgermatch.functions.money import signed_amount, total
from ledgermatch.operators.joins import union_all
from ledgermatch.operators.ledger import compute_net_deltas, get_effective_legs
from ledgermatch.schemas import CALLBACKS, ID, LEGS, TOTAL, Table
from ledgermatch.sources.books import (
    Books,
    append,
    remove,
    replace,
    create_working_copy,
)
from ledgermatch.sources.scratch import materialize

ARCHIVED_LEGS = Table("transaction_log_archive", LEGS.columns, LEGS.key)
ARCHIVED_CALLBACKS = Table("gateway_logs_archive", CALLBACKS.columns, CALLBACKS.key)
CARRIED_FORWARD = Table(
    "carried_forward", {"account_id": ID, "delta": TOTAL}, key=("account_id",)
)


def find_closed_transfers(
    headers: DataFrame, legs: DataFrame, verdicts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return IDs of reconciled transfers entirely before the cutoff that were rolled back, or succeeded and matched."""
    is_before_cutoff = is_true(col("created_at") < timestamp_literal(cutoff))
    reconciled = verdicts.groupBy("gtw_txn_id").agg(
        every(is_true(col("result") == "MATCH")).alias("all_match")
    )
    settled = headers.filter(is_before_cutoff).join(reconciled, "gtw_txn_id")
    settled = settled.filter(
        "status = 'ROLLEDBACK' OR status = 'SUCCESS' AND all_match"
    ).select("gtw_txn_id")
    return settled.join(
        legs.filter(~is_before_cutoff).select("gtw_txn_id").distinct(),
        "gtw_txn_id",
        "left_anti",
    )


def close_period(books: Books, cutoff: datetime) -> None:
    """Archive the legs and processed callbacks of closed transfers, and add their net amounts to ``carried_forward``.

    The operation is atomic and idempotent.
    """
    closed_ids = materialize(
        find_closed_transfers(books.headers, books.legs, books.verdicts, cutoff)
    )
    run = books.begin("close-period")
    legs, callbacks = run.write(
        append(ARCHIVED_LEGS, books.legs.join(closed_ids, "gtw_txn_id", "left_semi")),
        append(
            ARCHIVED_CALLBACKS,
            books.callbacks.filter("processed_flag").join(
                closed_ids, "gtw_txn_id", "left_semi"
            ),
        ),
    )
    deltas = union_all(
        [
            books.read(CARRIED_FORWARD),
            compute_net_deltas(get_effective_legs(legs, books.headers)),
        ]
    )
    carried_forward = deltas.groupBy("account_id").agg(total("delta").alias("delta"))
    run.write(
        remove(LEGS, legs),
        remove(CALLBACKS, callbacks),
        replace(CARRIED_FORWARD, carried_forward),
    )
    run.commit()


def archive_closed_transfers(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Close the period before ``cutoff`` and return archived and live totals per account."""
    books = create_working_copy(spark, data_dir)
    close_period(books, cutoff)
    rolled_back = books.headers.filter("status = 'ROLLEDBACK'").select(
        "gtw_txn_id", lit(True).alias("is_undone")
    )
    live = books.legs.join(rolled_back, "gtw_txn_id", "left").groupBy("account_id")
    callback_counts = (
        books.read(ARCHIVED_CALLBACKS)
        .groupBy("gtw_txn_id")
        .count()
        .join(books.headers, "gtw_txn_id")
    )
    report = books.accounts.select("account_id")
    for metrics in (
        books.read(ARCHIVED_LEGS)
        .groupBy("account_id")
        .agg(count("*").alias("n_archived_legs")),
        live.agg(
            count("*").alias("n_live_legs"),
            total(signed_amount(), isnull("is_undone")).alias("live_net"),
        ),
        books.read(CARRIED_FORWARD).toDF("account_id", "carried_forward"),
        callback_counts.groupBy(col("sender_account_id").alias("account_id")).agg(
            F.sum("count").alias("n_archived_callbacks")
        ),
    ):
        report = report.join(metrics, "account_id", "left")
    metric_columns = (
        "n_archived_legs",
        "n_live_legs",
        "carried_forward",
        "live_net",
        "n_archived_callbacks",
    )
    return report.select("account_id", *metric_columns).withColumns(
        zero_fill_exprs(*metric_columns)
    )


ARCHIVE_CLOSED_TRANSFERS_SQL = """
WITH closed AS (
    SELECT * FROM gateway_txn h
    WHERE created_at < '2025-10-01' AND gtw_txn_id IN (SELECT gtw_txn_id FROM reconciliation)
      AND gtw_txn_id NOT IN (SELECT gtw_txn_id FROM transaction_log WHERE (created_at < '2025-10-01') IS NOT TRUE)
      AND (status = 'ROLLEDBACK' OR status = 'SUCCESS' AND NOT EXISTS (
          SELECT 1 FROM reconciliation r WHERE r.gtw_txn_id = h.gtw_txn_id AND result IS DISTINCT FROM 'MATCH'))
),
legs AS (
    SELECT account_id, gtw_txn_id IN (SELECT gtw_txn_id FROM closed) AS archived,
           CASE WHEN h.status = 'ROLLEDBACK' THEN 0 WHEN entry_type = 'CREDIT' THEN l.amount ELSE -l.amount END AS net
    FROM transaction_log l LEFT JOIN gateway_txn h USING (gtw_txn_id)
)
SELECT account_id, count(*) FILTER (archived) AS n_archived_legs, count(*) FILTER (NOT archived) AS n_live_legs,
       coalesce(sum(net) FILTER (archived), 0)::DECIMAL(25,2) AS carried_forward,
       coalesce(sum(net) FILTER (NOT archived), 0)::DECIMAL(25,2) AS live_net,
       (SELECT count(*) FROM gateway_logs JOIN closed USING (gtw_txn_id)
        WHERE processed_flag AND sender_account_id = account_id) AS n_archived_callbacks
FROM accounts LEFT JOIN legs USING (account_id) GROUP BY account_id
"""
