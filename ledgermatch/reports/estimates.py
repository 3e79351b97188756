"""Low-cost estimates from mergeable sketches, for dashboards and for screening between full runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgermatch.functions.clock import truncate_to_day, truncate_to_month
from ledgermatch.operators.joins import broadcast_if_small, union_all
from ledgermatch.operators.ledger import aggregate_ledger_totals
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUPS = 256


def estimate_active_senders(headers: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct sender counts per gateway.

    Transfers are scanned once to build daily HyperLogLog sketches, which are merged for each seven-day window.
    """
    daily = headers.dropna(subset="created_at").groupBy(
        "gateway_id", truncate_to_day("created_at").alias("day")
    )
    daily = daily.agg(
        count("*").alias("n"),
        hll_sketch_agg("sender_account_id", _HLL_BITS).alias("senders"),
    )
    exploded = daily.withColumn(
        "transfer_day", explode(sequence("day", date_add("day", 6)))
    )
    is_same_day = col("day") == col("transfer_day")
    estimates = exploded.groupBy("gateway_id", "transfer_day").agg(
        F.max(when(is_same_day, col("n"))).alias("n_transfers"),
        F.max(when(is_same_day, hll_sketch_estimate("senders"))).alias("senders_1d"),
        hll_sketch_estimate(hll_union_agg("senders")).alias("senders_7d"),
    )
    return estimates.dropna(subset="n_transfers")


def estimate_amount_quantiles(
    callbacks: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 callback amounts per gateway and month, with rank error at most ``1 / accuracy``."""
    valid_callbacks = callbacks.dropna(subset=["gateway_id", "amount", "log_timestamp"])
    monthly = valid_callbacks.groupBy(
        "gateway_id", truncate_to_month("log_timestamp").alias("month_start")
    ).agg(
        count("*").alias("n_callbacks"),
        percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("at"),
    )
    return monthly.withColumns(
        {name: col("at")[i] for i, name in enumerate(("p50", "p90", "p99"))}
    ).drop("at")


def find_heavy_hitter_accounts(legs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every account with at least ``min_share`` of the ledger legs, and none with less than half of that.

    A frequent-items sketch with m counters has an error of at most ``2 / m`` of the row count, here a tenth of
    ``min_share``. Filtering the estimates at ``0.75 * min_share`` therefore satisfies both guarantees.
    """
    top_k = int(2 / min_share)
    capacity = int(20 / min_share)
    # Merge sketches in two stages so that no single task receives a sketch from every input partition.
    groups = legs.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    sketches = groups.agg(
        expr(f"approx_top_k_accumulate(account_id, {capacity}) AS sketch"),
        count("*").alias("n"),
    )
    estimate = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    merged = sketches.groupBy(lit("all")).agg(
        estimate.alias("top"), F.sum("n").alias("total_legs")
    )
    candidates = merged.select(
        inline("top").alias("account_id", "est_legs"), "total_legs"
    )
    return candidates.filter(col("est_legs") >= col("total_legs") * (0.75 * min_share))


def find_unreported_approx(legs: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Return ledger totals for transactions without a callback, with rare false negatives and no false positives.

    Only 8-byte ID hashes are shuffled, and only the legs of the few unreported hashes are aggregated. A transaction
    is missed if its hash collides with that of a reported transaction.
    """
    id_hash = xxhash64("gtw_txn_id").alias("id_hash")
    hash_dfs = [
        df.select(id_hash, lit(df is callbacks).alias("is_reported"))
        for df in (legs, callbacks)
    ]
    hashes = (
        union_all(hash_dfs)
        .groupBy("id_hash")
        .agg(F.max("is_reported").alias("is_reported"))
    )
    unreported = materialize(hashes.filter("NOT is_reported").select("id_hash"))
    unreported_legs = legs.select("*", id_hash).join(
        broadcast_if_small(unreported, unreported.count()), "id_hash", "left_semi"
    )
    return aggregate_ledger_totals(unreported_legs).select(
        "gtw_txn_id", "n_legs", "credit"
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active sender accounts per gateway."""
    return estimate_active_senders(Books(spark, data_dir).headers)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate callback amount quantiles per gateway and month, for calibrating large-transfer thresholds."""
    return estimate_amount_quantiles(Books(spark, data_dir).callbacks)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in the ledger without computing exact per-account counts."""
    return find_heavy_hitter_accounts(Books(spark, data_dir).legs)


def approx_missing_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a low-cost check for ledger transactions without a callback. May miss a few, but has no false positives."""
    books = Books(spark, data_dir)
    return find_unreported_approx(books.legs, books.callbacks)
