"""Service-level reports: open item aging, callback delays, gateway outages and reconciliation lag."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgermatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    truncate_to_day,
    timestamp_literal,
    seconds_between,
    truncate_to_week,
)
from ledgermatch.functions.columns import first_match
from ledgermatch.functions.money import total
from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.operators.ledger import aggregate_callbacks
from ledgermatch.operators.quantiles import exact_percentiles
from ledgermatch.operators.timeline import sessionize
from ledgermatch.plans.judging import filter_unprocessed
from ledgermatch.policy import PERIOD_CLOSE
from ledgermatch.schemas import OPEN_STATUSES
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize

# Aging report buckets and their exclusive upper bounds, in seconds.
AGE_BUCKETS = {"HOUR": HOUR, "DAY": DAY, "WEEK": 7 * DAY, "MONTH": 30 * DAY}


def age_open_items(
    headers: DataFrame, callbacks: DataFrame, verdicts: DataFrame, now: datetime
) -> DataFrame:
    """Aggregate open transfers and unprocessed callbacks without a verdict by gateway and age bucket."""

    def to_items(df: DataFrame, kind: str, time_col: str) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            "gateway_id",
            "amount",
            col(time_col).alias("since"),
        )

    open_transfers = headers.filter(col("status").isin(*OPEN_STATUSES))
    open_callbacks = skew_safe_join(
        filter_unprocessed(callbacks),
        verdicts.select("gtw_txn_id").distinct(),
        "gtw_txn_id",
        "left_anti",
    )
    items = to_items(open_transfers, "OPEN_TRANSFER", "created_at").union(
        to_items(open_callbacks, "UNJUDGED_CALLBACK", "log_timestamp")
    )
    age = seconds_between("since", timestamp_literal(now))
    bucket = first_match(
        {
            "UNKNOWN": age.isNull(),
            **{name: age < end for name, end in AGE_BUCKETS.items()},
        },
        "OLDER",
    )
    return items.groupBy("kind", "gateway_id", bucket.alias("age_bucket")).agg(
        count("*").alias("n_items"),
        total().alias("total_amount"),
        F.min("since").alias("oldest_at"),
    )


def callback_delays(headers: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Return each timestamped transfer's ``delay`` in seconds to its first callback, or null if it has none."""
    transfers = headers.dropna(subset="created_at").join(
        aggregate_callbacks(callbacks), "gtw_txn_id", "left"
    )
    delay = seconds_between("created_at", "first_callback_at").alias("delay")
    return transfers.select("gateway_id", "created_at", "amount", delay)


def weekly_delay_percentiles(delays: DataFrame) -> DataFrame:
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    weekly = delays.withColumn("week_start", truncate_to_week("created_at"))
    return exact_percentiles(
        weekly, ["gateway_id", "week_start"], "delay", percentiles
    ).select(
        "gateway_id",
        "week_start",
        col("n_rows").alias("n_transfers"),
        (col("n_rows") - col("n_values")).alias("n_unanswered"),
        *percentiles,
    )


def find_incidents(
    delays: DataFrame, min_delay: int = 5 * MINUTE, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each gateway's delayed transfers into incidents, splitting at creation time gaps over ``max_gap``."""
    metrics = {
        "ended_at": (F.max, "created_at"),
        "n_transfers": (F.sum, lit(1)),
        "total_amount": (total, "amount"),
        "max_delay_seconds": (F.max, "delay"),
    }
    partial_aggs = [
        agg_func(column).alias(name) for name, (agg_func, column) in metrics.items()
    ]
    periods = sessionize(
        delays.filter(col("delay") >= min_delay),
        ["gateway_id"],
        ["created_at"],
        max_gap,
        *partial_aggs,
    )
    incidents = periods.groupBy(
        "gateway_id", col("opener.created_at").alias("started_at")
    )
    return incidents.agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in metrics.items())
    )


def daily_verdict_lag(callbacks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute transaction counts and time-to-first-verdict percentiles, grouped by first callback date.

    A verdict with a null timestamp counts toward ``n_judged`` but is excluded from the percentiles.
    """
    reported = aggregate_callbacks(callbacks).dropna()
    reconciled = verdicts.groupBy("gtw_txn_id").agg(
        F.min("created_at").alias("judged_at"), lit(True).alias("is_judged")
    )
    lag = seconds_between("first_callback_at", "judged_at").alias("lag")
    lags = reported.join(reconciled, "gtw_txn_id", "left")
    lags = materialize(
        lags.select(
            truncate_to_day("first_callback_at").alias("arrival_day"), "is_judged", lag
        )
    )
    counts = lags.groupBy("arrival_day").agg(
        count("*").alias("n_reported"), count("is_judged").alias("n_judged")
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    daily = exact_percentiles(lags, ["arrival_day"], "lag", percentiles)
    return counts.join(daily.select("arrival_day", *percentiles), "arrival_day")


def open_items_aging(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Build the per-gateway aging report for open transfers and callbacks awaiting a verdict."""
    books = Books(spark, data_dir)
    return age_open_items(books.headers, books.callbacks, books.verdicts, now)


def callback_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact weekly callback delay percentiles per gateway."""
    books = Books(spark, data_dir)
    return weekly_delay_percentiles(callback_delays(books.headers, books.callbacks))


def gateway_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group delayed callbacks into outages per gateway, with the time range and total amount affected."""
    books = Books(spark, data_dir)
    return find_incidents(callback_delays(books.headers, books.callbacks))


def verdict_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily reconciliation coverage and the lag from first callback to first verdict."""
    books = Books(spark, data_dir)
    return daily_verdict_lag(books.callbacks, books.verdicts)


OPEN_ITEMS_AGING_SQL = f"""
WITH items (kind, gateway_id, amount, since) AS (
    SELECT 'OPEN_TRANSFER', gateway_id, amount, created_at FROM gateway_txn WHERE status IN {OPEN_STATUSES}
    UNION ALL
    SELECT 'UNJUDGED_CALLBACK', gateway_id, amount, log_timestamp
    FROM gateway_logs ANTI JOIN reconciliation USING (gtw_txn_id) WHERE NOT processed_flag
)
SELECT kind, gateway_id,
       CASE WHEN since IS NULL THEN 'UNKNOWN' WHEN since > '2025-11-30 23:00:00' THEN 'HOUR'
            WHEN since > '2025-11-30' THEN 'DAY' WHEN since > '2025-11-24' THEN 'WEEK'
            WHEN since > '2025-11-01' THEN 'MONTH' ELSE 'OLDER' END AS age_bucket,
       count(*) AS n_items, coalesce(sum(amount), 0)::DECIMAL(25,2) AS total_amount, min(since) AS oldest_at
FROM items GROUP BY ALL
"""

_DELAYS_SQL = """
delays AS (
    SELECT h.gateway_id, created_at, h.amount, date_diff('second', created_at, min(log_timestamp)) AS delay
    FROM gateway_txn h LEFT JOIN gateway_logs USING (gtw_txn_id) WHERE created_at IS NOT NULL
    GROUP BY gtw_txn_id, h.gateway_id, created_at, h.amount
)"""

CALLBACK_DELAY_PERCENTILES_SQL = f"""
WITH {_DELAYS_SQL},
weekly AS (
    SELECT gateway_id, date_trunc('week', created_at)::DATE AS week_start, count(*) AS n_transfers, count(delay) AS n,
           list(delay ORDER BY delay NULLS LAST) AS in_order
    FROM delays GROUP BY ALL
)
SELECT gateway_id, week_start, n_transfers, n_transfers - n AS n_unanswered,
       in_order[(50 * n + 99) // 100] AS p50_seconds, in_order[(95 * n + 99) // 100] AS p95_seconds,
       in_order[(99 * n + 99) // 100] AS p99_seconds, in_order[n] AS max_seconds
FROM weekly
"""

GATEWAY_INCIDENTS_SQL = f"""
WITH {_DELAYS_SQL},
gaps AS (
    SELECT *, date_diff('second', lag(created_at) OVER (PARTITION BY gateway_id ORDER BY created_at), created_at) AS gap
    FROM delays WHERE delay >= 300
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY gateway_id ORDER BY created_at) AS n FROM gaps)
SELECT gateway_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_transfers,
       sum(amount)::DECIMAL(25,2) AS total_amount, max(delay) AS max_delay_seconds
FROM numbered GROUP BY gateway_id, n
"""

VERDICT_LAG_SQL = """
WITH reported AS (
    SELECT gtw_txn_id, min(log_timestamp) AS first_at FROM gateway_logs
    WHERE gtw_txn_id IS NOT NULL AND log_timestamp IS NOT NULL GROUP BY gtw_txn_id
),
waits AS (
    SELECT first_at::DATE AS arrival_day, date_diff('second', first_at, min(created_at)) AS waited,
           count(recon_id) > 0 AS is_judged
    FROM reported LEFT JOIN reconciliation USING (gtw_txn_id) GROUP BY gtw_txn_id, first_at
),
daily AS (
    SELECT arrival_day, count(*) AS n_reported, count(waited) AS n, list(waited ORDER BY waited NULLS LAST) AS in_order,
           count(*) FILTER (is_judged) AS n_judged
    FROM waits GROUP BY arrival_day
)
SELECT arrival_day, n_reported, n_judged, in_order[(50 * n + 99) // 100] AS p50_seconds,
       in_order[(95 * n + 99) // 100] AS p95_seconds, in_order[n] AS max_seconds
FROM daily
"""
