"""Post transfer requests: write headers, double-entry legs, callbacks and account balances."""

from collections.abc import Callable
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from ledgermatch.functions.clock import timestamp_literal
from ledgermatch.functions.columns import or_zero
from ledgermatch.functions.money import total
from ledgermatch.operators.admission import unfunded_at_opening, unfunded_in_turn
from ledgermatch.operators.joins import (
    broadcast_if_small,
    skew_safe_join,
    prefilter_by_batch_keys,
    union_all,
)
from ledgermatch.operators.ledger import apply_deltas, compute_net_deltas, with_account
from ledgermatch.operators.ordering import (
    running_sum,
    with_global_row_number,
    with_running_aggregates,
)
from ledgermatch.plans.intake import (
    SCREENED_SQL,
    payment_rejection_reason,
    prevalidate_requests,
)
from ledgermatch.plans.jobs import next_job
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.policy import PERIOD_CLOSE
from ledgermatch.schemas import (
    ACCOUNTS,
    CALLBACKS,
    HEADERS,
    ID,
    LEGS,
    REQUESTS,
    TEXT,
    TOTAL,
    Table,
)
from ledgermatch.sources.books import Books, Run, append, upsert, create_working_copy
from ledgermatch.sources.scratch import AppendOnlyTable, materialize

FundingRule = Callable[[DataFrame], DataFrame]

POSTED = Table(
    "posted_requests",
    {
        "request_id": ID,
        "gtw_txn_id": TEXT,
        "gateway_id": ID,
        "sender_account_id": ID,
        "receiver_account_id": ID,
        "status": TEXT,
    },
    key=("request_id",),
)

REJECTED = Table(
    "rejected_requests", {**REQUESTS.columns, "reason": TEXT}, key=("request_id",)
)


def get_used_idempotency_keys(books: Books) -> DataFrame:
    """Return the unique idempotency keys already used by a header or a rejected request."""
    rejected = books.read(REJECTED).filter(
        (col("reason") != "RETRY") & col("idempotency_key").isNotNull()
    )
    return books.headers.select("idempotency_key").union(
        rejected.select("idempotency_key")
    )


def filter_unprocessed_requests(requests: DataFrame, books: Books) -> DataFrame:
    """Drop requests already posted or rejected. This also prevents reprocessing those without an idempotency key."""
    processed_ids = (
        books.read(POSTED)
        .select("request_id")
        .union(books.read(REJECTED).select("request_id"))
    )
    return requests.join(processed_ids, "request_id", "left_anti")


def with_rejection_reason(prevalidated: DataFrame, funding: FundingRule) -> DataFrame:
    """Add a rejection ``reason`` to each prevalidated request, or null if it is accepted."""
    valid_requests = prevalidated.filter(col("fault").isNull()).select(
        "request_id",
        "sender_account_id",
        "receiver_account_id",
        "amount",
        "sender_balance",
        "moves",
    )
    checked = prevalidated.join(
        funding(valid_requests).withColumn("unfunded", lit(True)), "request_id", "left"
    )
    return checked.withColumn(
        "reason", coalesce("fault", payment_rejection_reason(col("unfunded")))
    )


def transaction_id(idempotency_key: Column) -> Column:
    """Derive a deterministic transaction id from the idempotency key, so recomputed tasks produce the same id."""
    return concat(lit("TXN_"), substring(sha2(idempotency_key, 256), 1, 32))


def build_transfer_headers(accepted: DataFrame, run_time: datetime) -> DataFrame:
    """Build headers from accepted requests, deriving any missing idempotency key from the request id and payload."""
    payload = to_json(
        struct("request_id", "sender_account_id", "receiver_account_id", "amount")
    )
    key = coalesce("idempotency_key", concat(lit("request-"), sha2(payload, 256)))
    now = timestamp_literal(run_time)
    return accepted.withColumns(
        {
            "idempotency_key": key,
            "gtw_txn_id": transaction_id(key),
            "created_at": now,
            "updated_at": now,
        }
    )


def build_ledger_legs(headers: DataFrame, last_leg_id: int) -> DataFrame:
    """Build a sender DEBIT followed by a receiver CREDIT for each successful header, with ids in ``seq`` order."""

    def build_leg(entry_type: str, party: str, offset: int) -> Column:
        return struct(
            (col("seq") * 2 + offset + last_leg_id).alias("txn_id"),
            col(f"{party}_account_id").alias("account_id"),
            lit(entry_type).alias("entry_type"),
        )

    legs = inline(
        array(build_leg("DEBIT", "sender", -1), build_leg("CREDIT", "receiver", 0))
    )
    return headers.filter(col("status") == "SUCCESS").select(
        legs, "gtw_txn_id", "amount", "status", "created_at"
    )


def build_callbacks(headers: DataFrame, last_log_id: int) -> DataFrame:
    """Build one unprocessed callback per header, with ids in ``seq`` order."""
    return headers.withColumns(
        {
            "log_id": col("seq") + last_log_id,
            "log_timestamp": col("created_at"),
            "processed_flag": lit(False),
        }
    )


def write_postings(
    run: Run,
    requests: DataFrame,
    run_time: datetime,
    funding: FundingRule = unfunded_in_turn,
) -> None:
    """Validate requests, then write the postings for accepted ones and the rejection reasons for the rest."""
    books = run.books
    prevalidated = prevalidate_requests(
        filter_unprocessed_requests(requests, books),
        books.accounts,
        books.gateways,
        get_used_idempotency_keys(books),
    )
    validated = with_rejection_reason(materialize(prevalidated), funding)
    accepted = validated.filter(col("reason").isNull()).select(
        "request_id",
        "idempotency_key",
        "gateway_id",
        "sender_account_id",
        "receiver_account_id",
        "amount",
        "status",
    )
    headers = build_transfer_headers(
        with_global_row_number(accepted, ["request_id"], "seq"), run_time
    )
    legs = build_ledger_legs(headers, books.last_id(LEGS))
    run.write(
        append(HEADERS, headers),
        append(LEGS, legs),
        append(CALLBACKS, build_callbacks(headers, books.last_id(CALLBACKS))),
        upsert(ACCOUNTS, apply_deltas(books.accounts, compute_net_deltas(legs))),
        append(POSTED, headers),
        append(
            REJECTED,
            validated.filter(col("reason").isNotNull()).withColumn(
                "amount", col("amount_text")
            ),
        ),
    )


def post(
    books: Books,
    requests: DataFrame,
    run_time: datetime = PERIOD_CLOSE,
    funding: FundingRule = unfunded_in_turn,
) -> None:
    """Post requests to the books atomically. Each request id is processed at most once."""
    run = books.begin("post")
    write_postings(run, requests, run_time, funding)
    run.commit()


def assign_posting_rounds(payments: DataFrame) -> DataFrame:
    """Return each payment's ``posted_round`` when unfunded ones are retried under the bulk rule; null if never posted.

    Each sender's payments are posted in order, so a payment posts as soon as the opening balance plus all receipts
    cover the sender's running total up to it. Its ``shortfall`` against the opening balance is computed once. Each
    iteration then writes only the payments whose shortfall is newly covered by the sender's receipts.
    """
    running_totals = with_running_aggregates(
        payments, ["sender_account_id"], ["request_id"], needed=running_sum("amount")
    )
    shortfall = (col("needed") - col("sender_balance")).cast(TOTAL)
    queued = materialize(
        running_totals.withColumn("shortfall", shortfall).drop(
            "needed", "sender_balance"
        )
    )
    posted = AppendOnlyTable(
        queued.filter("shortfall <= 0").withColumn("posted_round", lit(1))
    )
    payee = col("receiver_account_id").alias("sender_account_id")
    total_received = total().alias("received")
    for round_no in count(1):
        if not (n_posted := posted.latest().count()):
            break
        [history] = prefilter_by_batch_keys(
            posted.latest(), "receiver_account_id", posted.so_far()
        )
        prior_received = or_zero(
            F.sum(when(col("posted_round") < round_no, col("amount")))
        ).alias("earlier")
        receipts = (
            history.groupBy(payee)
            .agg(total_received, prior_received)
            .filter("received > earlier")
        )
        candidates = skew_safe_join(
            queued, broadcast_if_small(receipts, n_posted), "sender_account_id", "inner"
        )
        newly_funded = candidates.filter(
            "shortfall > earlier AND shortfall <= received"
        )
        posted.append(newly_funded.withColumn("posted_round", lit(round_no + 1)))
    with_final_receipts = skew_safe_join(
        queued, posted.so_far().groupBy(payee).agg(total_received), "sender_account_id"
    )
    unfunded = with_final_receipts.filter(col("shortfall") > or_zero("received"))
    return union_all([posted.so_far(), unfunded]).select(
        "request_id", "amount", "posted_round"
    )


def post_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the submitted requests in order against running balances, and return the decision for each."""
    books = create_working_copy(spark, data_dir)
    post(books, books.requests)
    accepted = books.read(POSTED).select(
        "request_id", lit("ACCEPTED").alias("decision"), "gateway_id", "status"
    )
    return union_all(
        [
            accepted,
            books.read(REJECTED).select("request_id", col("reason").alias("decision")),
        ]
    )


def post_transfers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the submitted requests in bulk against opening balances only, and return the new legs."""
    books = create_working_copy(spark, data_dir)
    last_leg_id = books.last_id(LEGS)
    post(books, books.requests, funding=unfunded_at_opening)
    new_legs = books.legs.filter(col("txn_id") > last_leg_id)
    return new_legs.join(
        books.read(POSTED).select("gtw_txn_id", "request_id"), "gtw_txn_id"
    ).select(
        "request_id",
        "entry_type",
        "txn_id",
        "gtw_txn_id",
        "account_id",
        "amount",
        "status",
    )


def post_then_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and post payments in bulk, then reconcile the callbacks generated by that run."""
    books = create_working_copy(spark, data_dir)
    last_log_id = books.last_id(CALLBACKS)
    post(books, books.requests, funding=unfunded_at_opening)
    posted = with_account(books.read(POSTED), books.accounts, "sender", "balance")
    reconciled = reconcile(books, next_job(books), only=col("log_id") > last_log_id)
    return (
        posted.join(reconciled.select("gtw_txn_id", "result"), "gtw_txn_id")
        .join(
            books.headers.select("gtw_txn_id", col("status").alias("header_status")),
            "gtw_txn_id",
        )
        .select("request_id", "sender_balance", "result", "header_status")
    )


def resubmit_unfunded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resubmit unfunded bulk payments iteratively, so that receipts from one round can fund the next."""
    books = Books(spark, data_dir)
    prevalidated = prevalidate_requests(
        filter_unprocessed_requests(books.requests, books),
        books.accounts,
        books.gateways,
        get_used_idempotency_keys(books),
    )
    columns = (
        "request_id",
        "sender_account_id",
        "receiver_account_id",
        "amount",
        "sender_balance",
    )
    return assign_posting_rounds(prevalidated.filter("moves").select(*columns))


_ACCEPTED_IN_BULK_SQL = f"""{SCREENED_SQL},
accepted AS (
    SELECT *, outcome IS NOT DISTINCT FROM 'SUCCESS' AS moves FROM screened
    WHERE NOT is_retry AND receiver_known AND sender_account_id <> receiver_account_id AND gateway_id IS NOT NULL
      AND amount > 0
    QUALIFY amount + coalesce(sum(amount) FILTER (outcome = 'SUCCESS') OVER (
        PARTITION BY sender_account_id ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) <= balance
)"""

POST_THEN_RECONCILE_SQL = f"""
WITH {_ACCEPTED_IN_BULK_SQL},
deltas AS (
    SELECT account_id, sum(amount) AS delta FROM (
        SELECT receiver_account_id AS account_id, amount FROM accepted WHERE moves
        UNION ALL SELECT sender_account_id, -amount FROM accepted WHERE moves
    ) GROUP BY account_id
)
SELECT request_id, (balance + coalesce(delta, 0))::DECIMAL(25,2) AS sender_balance,
       CASE WHEN amount >= 20000 AND amount >= 0.8 * sender_balance THEN 'LARGE_TRANSACTION'
            WHEN moves THEN 'MATCH' ELSE 'MISSING_INTERNAL' END AS result,
       CASE WHEN result = 'MISSING_INTERNAL' THEN 'ROLLEDBACK'
            WHEN outcome IN ('SUCCESS', 'FAILED') THEN outcome ELSE 'PENDING' END AS header_status
FROM accepted LEFT JOIN deltas ON account_id = sender_account_id
"""
