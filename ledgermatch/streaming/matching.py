"""Match the callback stream against the ledger stream.

A stream-stream join would pair every callback of a transaction with every leg in a single task. Instead, both sides
are buffered in a state table until they can no longer match, and joined by time range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ledgermatch.functions.clock import HOUR, seconds_since_year_one
from ledgermatch.functions.columns import or_zero
from ledgermatch.functions.money import is_credit, is_debit
from ledgermatch.functions.verdicts import ledger_result, ledger_result_sql
from ledgermatch.operators.joins import union_all
from ledgermatch.operators.timeline import join_time_range, sum_within
from ledgermatch.schemas import (
    CALLBACKS,
    COUNT,
    ID,
    LEGS,
    MONEY,
    TEXT,
    TIME,
    TOTAL,
    Table,
)
from ledgermatch.sources.books import (
    Books,
    Run,
    append,
    remove,
    replace,
    create_working_copy,
)
from ledgermatch.streaming.replay import replay, create_table_feed
from ledgermatch.streaming.sink import create_batch_writer

MATCHES = Table(
    "live_matches",
    {
        "log_id": ID,
        "gtw_txn_id": TEXT,
        "n_legs": COUNT,
        "debit": TOTAL,
        "credit": TOTAL,
        "result": TEXT,
    },
    key=("log_id",),
)

# Callbacks awaiting a match (rows with a log_id) and the legs that they or future callbacks may need. Legs from the
# same second share a key, since they expire together.
MATCH_BUFFER = Table(
    "live_matches_in_flight",
    {"log_id": ID, "gtw_txn_id": TEXT, "entry_type": TEXT, "amount": MONEY, "at": TIME},
    key=("log_id", "at"),
)


def match_streams(
    callbacks: DataFrame, legs: DataFrame, books: Books, tolerance_seconds: int = HOUR
) -> DataStreamWriter:
    """Match each callback to the legs within ``tolerance_seconds`` of it, once ledger event time passes that range.

    Each stream must arrive in its own event-time order. Either may run arbitrarily far ahead of the other: a
    micro-batch rewrites only the files that contain expired rows.
    """
    is_callback = col("log_id").isNotNull()
    event_seconds = seconds_since_year_one("at")

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        buffered_df = books.read(MATCH_BUFFER)
        combined_df = batch_df.unionByName(buffered_df)
        watermark_aggs = [
            or_zero(F.max(when(side_filter, event_seconds)))
            for side_filter in (is_callback, ~is_callback)
        ]
        callback_watermark, ledger_watermark = combined_df.agg(*watermark_aggs).first()
        is_window_closed = event_seconds < ledger_watermark - tolerance_seconds
        min_open_callback_seconds = min(
            callback_watermark, ledger_watermark - tolerance_seconds
        )
        should_retain = when(is_callback, ~is_window_closed).otherwise(
            event_seconds >= min_open_callback_seconds - tolerance_seconds
        )
        run.write(
            append(
                MATCHES,
                _match_callbacks_to_legs(
                    combined_df.filter(is_callback & is_window_closed),
                    combined_df.filter(~is_callback),
                    tolerance_seconds,
                ),
            ),
            remove(
                MATCH_BUFFER,
                buffered_df.filter(~should_retain).select(*MATCH_BUFFER.key).distinct(),
            ),
        )
        run.write(append(MATCH_BUFFER, batch_df.filter(should_retain)))

    events = union_all(
        [
            callbacks.withColumnRenamed("log_timestamp", "at"),
            legs.withColumnRenamed("created_at", "at"),
        ]
    )
    return create_batch_writer(
        MATCH_BUFFER.conform(events).dropna(subset=["gtw_txn_id", "at"]),
        books,
        MATCHES.name,
        process_batch,
    )


def close_matching(books: Books, tolerance_seconds: int = HOUR) -> None:
    """Match the remaining callbacks and clear the buffer once both streams have permanently ended."""
    buffered_df = books.read(MATCH_BUFFER)
    matches = _match_callbacks_to_legs(
        buffered_df.filter("log_id IS NOT NULL"),
        buffered_df.filter("log_id IS NULL"),
        tolerance_seconds,
    )
    books.commit(
        "close-matching",
        append(MATCHES, matches),
        replace(MATCH_BUFFER, buffered_df.limit(0)),
    )


def _match_callbacks_to_legs(
    callbacks: DataFrame, legs: DataFrame, tolerance_seconds: int
) -> DataFrame:
    amount = col("amount")
    value_exprs = {
        "n_legs": lit(1),
        "debit": when(is_debit(), amount),
        "credit": when(is_credit(), amount),
    }
    range_aggs = {
        name: sum_within(expr, -tolerance_seconds, tolerance_seconds)
        for name, expr in value_exprs.items()
    }
    joined_df = join_time_range(
        callbacks, legs, ["gtw_txn_id"], "at", "at", **range_aggs
    )
    return joined_df.withColumn("result", ledger_result(amount))


def stream_match_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stored callbacks and legs as two streams, waiting an hour before reporting legs as missing."""
    books = create_working_copy(spark, data_dir, leave_out=[MATCHES, MATCH_BUFFER])
    callback_feed = create_table_feed(books, CALLBACKS, "log_timestamp")
    leg_feed = create_table_feed(books, LEGS, "created_at")
    replay(
        match_streams(callback_feed.stream, leg_feed.stream, books),
        callback_feed,
        leg_feed,
    )
    close_matching(books)
    return books.read(MATCHES)


STREAM_MATCH_LEDGER_SQL = f"""
WITH matched AS (
    SELECT log_id, c.gtw_txn_id, c.amount, count(txn_id) AS n_legs,
           coalesce(sum(l.amount) FILTER (entry_type = 'DEBIT'), 0)::DECIMAL(25,2) AS debit,
           coalesce(sum(l.amount) FILTER (entry_type = 'CREDIT'), 0)::DECIMAL(25,2) AS credit
    FROM gateway_logs c LEFT JOIN transaction_log l
      ON l.gtw_txn_id = c.gtw_txn_id AND abs(date_diff('second', created_at, log_timestamp)) <= 3600
    WHERE c.gtw_txn_id IS NOT NULL AND log_timestamp IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (amount), {ledger_result_sql("amount")} AS result FROM matched
"""
