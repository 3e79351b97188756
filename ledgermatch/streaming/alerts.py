"""Per-callback alerts for large amounts and pending payments that time out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ledgermatch.functions.clock import HOUR, seconds_since_year_one, add_seconds
from ledgermatch.functions.money import is_large
from ledgermatch.operators.joins import prefilter_by_batch_keys, union_all
from ledgermatch.operators.timeline import count_within, join_time_range
from ledgermatch.plans.judging import (
    attach_header,
    attach_sender_balance,
    get_first_callbacks,
)
from ledgermatch.policy import LARGE_AT_RECONCILIATION, LargeAmountRule
from ledgermatch.schemas import CALLBACKS, FINAL_STATUSES, ID, MONEY, TEXT, TIME, Table
from ledgermatch.sources.books import Books, Run, append, replace, create_working_copy
from ledgermatch.sources.scratch import materialize
from ledgermatch.streaming.replay import replay, create_table_feed
from ledgermatch.streaming.sink import create_batch_writer

LARGE_ALERTS = Table(
    "large_alerts",
    {
        "gtw_txn_id": TEXT,
        "log_id": ID,
        "amount": MONEY,
        "sender_account_id": ID,
        "sender_balance": MONEY,
    },
    key=("gtw_txn_id",),
)

TIMEOUT_ALERTS = Table(
    "timeout_alerts",
    {
        "log_id": ID,
        "gtw_txn_id": TEXT,
        "pending_at": TIME,
        "deadline": TIME,
        "amount": MONEY,
    },
    key=("log_id",),
)

# Unresolved PENDING callbacks, plus final callbacks from the latest second, which may resolve a PENDING arriving later.
TRACKED_CALLBACKS = Table("callbacks_watched", CALLBACKS.columns)


def alert_on_large_transfers(
    callbacks: DataFrame,
    payment_books: Books,
    books: Books,
    rule: LargeAmountRule = LARGE_AT_RECONCILIATION,
) -> DataStreamWriter:
    """Emit one alert per transaction, in the first micro-batch that reports a large amount for it.

    Reads headers and balances from ``payment_books``, which other jobs may be updating. Writes alerts to ``books``.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        payment_books.refresh()
        [headers] = prefilter_by_batch_keys(
            batch_df, "gtw_txn_id", payment_books.headers
        )
        enriched_df = attach_sender_balance(
            attach_header(batch_df, headers), payment_books.accounts
        )
        alerts = get_first_callbacks(
            LARGE_ALERTS.conform(enriched_df.filter(is_large(rule=rule))), ["log_id"]
        )
        run.write(
            append(
                LARGE_ALERTS,
                alerts.join(books.read(LARGE_ALERTS), "gtw_txn_id", "left_anti"),
            )
        )

    return create_batch_writer(
        callbacks.filter(col("amount") >= rule.threshold),
        books,
        LARGE_ALERTS.name,
        process_batch,
    )


def alert_on_timeouts(
    callbacks: DataFrame, books: Books, timeout_seconds: int = HOUR
) -> DataStreamWriter:
    """Emit an alert for each PENDING callback once event time passes its deadline without a final status.

    Callbacks must arrive in ``log_timestamp`` order. Unresolved callbacks are kept in a state table and matched by
    time range, so a transaction with many callbacks causes neither a join explosion nor a skewed task.
    """
    is_pending = col("status") == "PENDING"
    event_seconds = seconds_since_year_one("log_timestamp")

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        combined_df = batch_df.unionByName(books.read(TRACKED_CALLBACKS))
        max_event_seconds = combined_df.agg(F.max(event_seconds)).first()[0]
        final_callbacks = combined_df.filter(col("status").isin(*FINAL_STATUSES))
        pending_with_counts = join_time_range(
            combined_df.filter(is_pending),
            final_callbacks,
            on=["gtw_txn_id"],
            row_time="log_timestamp",
            event_time="log_timestamp",
            n_finals=count_within(0, timeout_seconds),
        )
        unresolved_df = materialize(pending_with_counts.filter("n_finals = 0"))
        is_expired = event_seconds + timeout_seconds < max_event_seconds
        latest_finals = (
            final_callbacks.filter(event_seconds == max_event_seconds)
            .select("gtw_txn_id", "status", "log_timestamp")
            .distinct()
        )
        run.write(
            append(
                TIMEOUT_ALERTS,
                _add_deadlines(unresolved_df.filter(is_expired), timeout_seconds),
            ),
            replace(
                TRACKED_CALLBACKS,
                union_all([unresolved_df.filter(~is_expired), latest_finals]),
            ),
        )

    return create_batch_writer(
        callbacks.dropna(subset=["gtw_txn_id", "log_timestamp"]),
        books,
        TIMEOUT_ALERTS.name,
        process_batch,
    )


def close_timeouts(books: Books, timeout_seconds: int = HOUR) -> None:
    """Time out all remaining PENDING callbacks once the stream has permanently ended."""
    tracked_callbacks = books.read(TRACKED_CALLBACKS)
    alerts = _add_deadlines(
        tracked_callbacks.filter(col("status") == "PENDING"), timeout_seconds
    )
    books.commit(
        "close-timeouts",
        append(TIMEOUT_ALERTS, alerts),
        replace(TRACKED_CALLBACKS, tracked_callbacks.limit(0)),
    )


def _add_deadlines(pending_callbacks: DataFrame, timeout_seconds: int) -> DataFrame:
    pending_at = col("log_timestamp")
    return pending_callbacks.withColumns(
        {"pending_at": pending_at, "deadline": add_seconds(pending_at, timeout_seconds)}
    )


def stream_large_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per large transfer as soon as it is reported, even if callbacks arrive out of order."""
    books = create_working_copy(spark, data_dir, leave_out=[LARGE_ALERTS])
    feed = create_table_feed(books, CALLBACKS, "log_id")
    replay(alert_on_large_transfers(feed.stream, Books(spark, data_dir), books), feed)
    return books.read(LARGE_ALERTS)


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on payments that a gateway reported as pending, with no final status within an hour."""
    books = create_working_copy(
        spark, data_dir, leave_out=[TIMEOUT_ALERTS, TRACKED_CALLBACKS]
    )
    feed = create_table_feed(books, CALLBACKS, "log_timestamp")
    replay(alert_on_timeouts(feed.stream, books), feed)
    close_timeouts(books)
    return books.read(TIMEOUT_ALERTS)


STREAM_LARGE_ALERTS_SQL = """
SELECT gtw_txn_id, log_id, l.amount, sender_account_id, balance AS sender_balance
FROM gateway_logs l JOIN gateway_txn USING (gtw_txn_id) JOIN accounts ON account_id = sender_account_id
WHERE l.amount >= 20000 AND l.amount >= 0.8 * balance
QUALIFY row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_id) = 1
"""

STREAM_PENDING_TIMEOUTS_SQL = f"""
SELECT log_id, gtw_txn_id, log_timestamp AS pending_at, log_timestamp + INTERVAL 60 MINUTE AS deadline, amount
FROM gateway_logs p
WHERE status = 'PENDING' AND gtw_txn_id IS NOT NULL AND log_timestamp IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM gateway_logs f WHERE f.gtw_txn_id = p.gtw_txn_id AND f.status IN {FINAL_STATUSES}
       AND f.log_timestamp BETWEEN p.log_timestamp AND p.log_timestamp + INTERVAL 60 MINUTE
)
"""
