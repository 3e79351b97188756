"""Fraud scores for prioritizing the investigation queue.

There are no labelled cases to train on, so scoring is unsupervised, following Li et al., "ECOD: Unsupervised Outlier
Detection Using Empirical Cumulative Distribution Functions" (2022). Each signal is numeric, and higher values are more
suspicious. Its *surprisal* is the negative log10 of the fraction of transfers with at least that value. The score is
the sum of the surprisals, and the signal with the largest surprisal is reported as the reason.
"""

from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    floor,
    get,
    greatest,
    isnull,
    lit,
    log,
    log10,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from ledgermatch.functions.clock import DAY, MINUTE, seconds_between
from ledgermatch.functions.columns import is_true
from ledgermatch.operators.joins import skew_safe_join, union_all
from ledgermatch.operators.ledger import (
    join_ledger_totals,
    filter_settled_transfers,
    with_account,
)
from ledgermatch.operators.ordering import with_global_row_number
from ledgermatch.operators.timeline import join_time_range, latest_within, sum_within
from ledgermatch.policy import LARGE_AT_RECONCILIATION
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize

_BURST_SECONDS = 10 * MINUTE

# Signals use log-scale bins about 5% wide, with no upper bound. Even a value of a trillion needs fewer than 600 bins.
_BINS_PER_LOG_UNIT = 20


def add_context_features(
    headers: DataFrame, accounts: DataFrame, callbacks: DataFrame, legs: DataFrame
) -> DataFrame:
    """Enrich each transfer with callback and ledger amounts, sender statistics and recent sender activity."""
    sender_key = ["sender_account_id"]
    pair_key = ["sender_account_id", "receiver_account_id"]
    amount_range = callbacks.groupBy("gtw_txn_id").agg(
        F.min("amount").alias("lowest"), F.max("amount").alias("highest")
    )
    sent = headers.select("gtw_txn_id", *pair_key, "amount", "status", "created_at")
    received = filter_settled_transfers(headers).select(
        "receiver_account_id", "created_at", "amount"
    )
    transfers = join_time_range(
        sent,
        union_all([sent, received.toDF(*sender_key, "created_at", "received")]),
        on=sender_key,
        row_time="created_at",
        event_time="created_at",
        n_recent=sum_within(isnull("received").cast("int"), -_BURST_SECONDS, 0),
        last_received=latest_within("received", -DAY, -1),
    )
    transfers = join_ledger_totals(
        transfers.join(amount_range, "gtw_txn_id", "left"), legs
    )

    stats = headers.groupBy(*sender_key).agg(
        F.count("*").alias("n_sent"),
        avg(log("amount")).alias("usual_size"),
        var_pop(log("amount")).alias("size_variance"),
        seconds_between(F.min("created_at"), F.max("created_at")).alias(
            "active_seconds"
        ),
    )
    transfers = skew_safe_join(
        transfers,
        with_account(stats, accounts, "sender", "balance", how="left"),
        sender_key,
    )
    return skew_safe_join(
        transfers,
        headers.groupBy(*pair_key).agg(F.min("created_at").alias("first_paid_at")),
        pair_key,
    )


def build_signal_exprs(hour_counts: list[int]) -> dict[str, Column]:
    """Build signal expressions over the output of ``add_context_features``, given transfer counts by hour of day."""
    amount, n_sent = col("amount"), col("n_sent")
    log_amount = log10(amount + 1)
    threshold = LARGE_AT_RECONCILIATION.threshold
    # Shrink the variance towards 1 to stabilize the estimate for senders with little history.
    stddev = sqrt((col("size_variance") * n_sent + 2) / (n_sent + 2))
    expected_count = n_sent * _BURST_SECONDS / greatest("active_seconds", lit(DAY))
    hour_rarity = lit([max(hour_counts) / max(count, 1) for count in hour_counts])
    ledger_mismatch = (col("n_legs") > 0) & (
        (col("debit") != amount) | (col("credit") != amount)
    )
    failed_but_posted = (col("n_legs") > 0) & (col("status") == "FAILED")
    callback_mismatch = is_true((col("lowest") != amount) | (col("highest") != amount))
    return {
        "UNUSUAL_AMOUNT": (log(amount) - col("usual_size")) / stddev,
        "DRAINS_ACCOUNT": log_amount
        * amount
        / (amount + greatest("sender_balance", lit(0))),
        "NEW_PAYEE": when(col("created_at") == col("first_paid_at"), log_amount),
        "BURST": (col("n_recent") - 1 - expected_count) / sqrt(expected_count + 1),
        "PASSED_ON": when(
            amount.between(col("last_received") * Decimal("0.9"), col("last_received")),
            log_amount,
        ),
        "JUST_UNDER_LIMIT": when(
            (amount >= threshold * Decimal("0.9")) & (amount < threshold), 1
        ),
        "QUIET_HOUR": log(get(hour_rarity, F.hour("created_at"))),
        "RECORDS_DISAGREE": ledger_mismatch.cast("int")
        + failed_but_posted.cast("int")
        + callback_mismatch.cast("int"),
    }


def _log_bin(signal: Column) -> Column:
    return floor(log1p(greatest(signal, lit(0))) * _BINS_PER_LOG_UNIT).cast("int")


def add_anomaly_score(binned: DataFrame, signal_cols: list[str]) -> DataFrame:
    """Add ``score`` and ``main_reason``, computed from the integer bin indices in ``signal_cols``."""
    histogram = (
        binned.unpivot([], signal_cols, "signal", "step")
        .groupBy("signal", "step")
        .count()
        .collect()
    )
    surprisals = []
    for name in signal_cols:
        counts = np.zeros(max((row["step"] for row in histogram), default=0) + 1)
        for row in histogram:
            if row["signal"] == name:
                counts[row["step"]] = row["count"]
        tail_counts = np.maximum(np.cumsum(counts[::-1])[::-1], 1)
        surprisal = get(lit(np.log10(tail_counts[0] / tail_counts)), col(name))
        surprisals.append(
            struct(surprisal.alias("surprise"), lit(name).alias("reason"))
        )
    top_signal = greatest(*surprisals)
    return binned.withColumns(
        {
            "score": F.round(sum(signal["surprise"] for signal in surprisals), 6),
            "main_reason": when(top_signal["surprise"] > 0, top_signal["reason"]),
        }
    )


def score_transfers(
    headers: DataFrame, accounts: DataFrame, callbacks: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return each transfer with its ``score``, ``main_reason`` and 1-based ``queue_position``."""
    hour_counts = dict(headers.groupBy(F.hour("created_at")).count().collect())
    signals = build_signal_exprs([hour_counts.get(hour, 0) + 1 for hour in range(24)])
    bin_exprs = [_log_bin(expr).alias(name) for name, expr in signals.items()]
    base_cols = ("gtw_txn_id", "sender_account_id", "amount")
    binned = materialize(
        add_context_features(headers, accounts, callbacks, legs).select(
            *base_cols, *bin_exprs
        )
    )
    scored = add_anomaly_score(binned, list(signals)).select(
        *base_cols, "score", "main_reason"
    )
    return with_global_row_number(
        scored, [desc("score"), "gtw_txn_id"], "queue_position"
    )


def fraud_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transfer for fraud based on its amount, timing, counterparties and sender history."""
    books = Books(spark, data_dir)
    return score_transfers(books.headers, books.accounts, books.callbacks, books.legs)
