"""Streaming aggregations for gateway health, account positions and transfer velocity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from ledgermatch.functions.clock import HOUR, MINUTE, add_seconds, truncate_to_period
from ledgermatch.functions.money import debit_credit_aggs, total
from ledgermatch.operators.joins import union_all
from ledgermatch.schemas import (
    CALLBACKS,
    COUNT,
    HEADERS,
    ID,
    LEGS,
    STATUSES,
    TIME,
    TOTAL,
    Table,
)
from ledgermatch.sources.books import create_working_copy
from ledgermatch.streaming.replay import replay, create_table_feed
from ledgermatch.streaming.sink import event_time, upsert_aggregate, salt

GATEWAY_HEALTH = Table(
    "gateway_health",
    {
        "gateway_id": ID,
        "hour_start": TIME,
        "n_callbacks": COUNT,
        "n_success": COUNT,
        "n_failed": COUNT,
        "n_pending": COUNT,
        "success_amount": TOTAL,
        "failure_rate": "double",
    },
    key=("gateway_id", "hour_start"),
)

POSITIONS = Table(
    "account_positions",
    {
        "account_id": ID,
        "n_legs": COUNT,
        "debit": TOTAL,
        "credit": TOTAL,
        "delta": TOTAL,
        "last_posted_at": TIME,
    },
    key=("account_id",),
)

VELOCITY_ALERTS = Table(
    "velocity_alerts",
    {
        "sender_account_id": ID,
        "window_start": TIME,
        "n_transfers": COUNT,
        "n_receivers": COUNT,
        "total_amount": TOTAL,
    },
    key=("sender_account_id", "window_start"),
)


def aggregate_hourly_health(callbacks: DataFrame) -> DataFrame:
    """Aggregate callback counts, successful amount and failure rate per gateway and hour.

    There is no watermark, so late data always updates its hour. State grows by 24 rows per gateway per day.
    """
    status = col("status")
    hourly_df = callbacks.dropna(subset="log_timestamp")
    hourly_df = hourly_df.groupBy(
        "gateway_id", truncate_to_period("log_timestamp", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_callbacks"),
        *(count_if(status == name).alias(f"n_{name.lower()}") for name in STATUSES),
        total(where=status == "SUCCESS").alias("success_amount"),
    )
    return hourly_df.withColumn("failure_rate", col("n_failed") / col("n_callbacks"))


def account_positions(legs: DataFrame) -> DataFrame:
    """Aggregate each account's debits, credits and net movement. Keeps one state row per account."""
    positions = legs.groupBy("account_id").agg(
        count("*").alias("n_legs"),
        *debit_credit_aggs(),
        F.max("created_at").alias("last_posted_at"),
    )
    return positions.withColumn("delta", col("credit") - col("debit"))


def find_high_velocity_windows(
    headers: DataFrame,
    min_transfers: int = 5,
    slide_seconds: int = 5 * MINUTE,
    slides_per_window: int = 2,
) -> DataFrame:
    """Find sliding windows in which a sender made at least ``min_transfers``. State is evicted once a window closes.

    Distinct receivers are counted exactly without a per-sender set, which would grow too large for a pool account:
    receivers are deduplicated per sender and window in the stream, then counted alongside the transfers.
    """
    latest_window_start = truncate_to_period("created_at", slide_seconds)
    window_starts = explode(
        array(
            *(
                add_seconds(latest_window_start, -n * slide_seconds)
                for n in range(slides_per_window)
            )
        )
    )
    windowed_df = (
        headers.dropna(subset="created_at")
        .withColumn("window_start", window_starts)
        .withColumn("opened", event_time("window_start"))
        .withWatermark("opened", f"{slide_seconds * slides_per_window} seconds")
    )
    group_keys = ["sender_account_id", "window_start", "opened"]
    partially_deduped_df = windowed_df.select(
        *group_keys, "receiver_account_id", salt("gtw_txn_id")
    ).dropDuplicates()
    distinct_receivers = partially_deduped_df.drop("salt").dropDuplicates()
    grouped = union_all(
        [windowed_df.select(*group_keys, "amount"), distinct_receivers]
    ).groupBy(*group_keys)
    return grouped.agg(
        count("amount").alias("n_transfers"),
        count("receiver_account_id").alias("n_receivers"),
        total().alias("total_amount"),
    ).filter(col("n_transfers") >= min_transfers)


def stream_gateway_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts, successful amount and failure rate per gateway from an unordered callback stream."""
    books = create_working_copy(spark, data_dir, leave_out=[GATEWAY_HEALTH])
    feed = create_table_feed(books, CALLBACKS)
    replay(
        upsert_aggregate(aggregate_hourly_health(feed.stream), books, GATEWAY_HEALTH),
        feed,
    )
    return books.read(GATEWAY_HEALTH)


def stream_account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's running debits, credits and net movement from an unordered stream of legs."""
    books = create_working_copy(spark, data_dir, leave_out=[POSITIONS])
    feed = create_table_feed(books, LEGS)
    replay(upsert_aggregate(account_positions(feed.stream), books, POSITIONS), feed)
    return books.read(POSITIONS)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on accounts that send five or more transfers within a ten-minute window."""
    books = create_working_copy(spark, data_dir, leave_out=[VELOCITY_ALERTS])
    feed = create_table_feed(books, HEADERS, "created_at")
    replay(
        upsert_aggregate(
            find_high_velocity_windows(feed.stream), books, VELOCITY_ALERTS
        ),
        feed,
    )
    return books.read(VELOCITY_ALERTS)


STREAM_GATEWAY_HEALTH_SQL = """
SELECT gateway_id, date_trunc('hour', log_timestamp) AS hour_start, count(*) AS n_callbacks,
       count(*) FILTER (status = 'SUCCESS') AS n_success, count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (status = 'PENDING') AS n_pending,
       coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0)::DECIMAL(25,2) AS success_amount,
       n_failed / n_callbacks AS failure_rate
FROM gateway_logs WHERE log_timestamp IS NOT NULL GROUP BY gateway_id, hour_start
"""

STREAM_ACCOUNT_POSITIONS_SQL = """
SELECT account_id, count(*) AS n_legs, coalesce(sum(amount) FILTER (entry_type = 'DEBIT'), 0)::DECIMAL(25,2) AS debit,
       coalesce(sum(amount) FILTER (entry_type = 'CREDIT'), 0)::DECIMAL(25,2) AS credit,
       (credit - debit)::DECIMAL(25,2) AS delta, max(created_at) AS last_posted_at
FROM transaction_log GROUP BY account_id
"""

STREAM_VELOCITY_ALERTS_SQL = """
SELECT sender_account_id, window_start, count(*) AS n_transfers, count(DISTINCT receiver_account_id) AS n_receivers,
       sum(amount)::DECIMAL(25,2) AS total_amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM gateway_txn WHERE created_at IS NOT NULL
)
GROUP BY sender_account_id, window_start HAVING count(*) >= 5
"""
