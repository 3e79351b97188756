"""Payment graph analysis: clusters of unbalanced transfers, tracing of flagged funds and risk propagation."""

from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgermatch.functions.columns import or_zero
from ledgermatch.functions.money import total
from ledgermatch.operators.graphs import connected_components
from ledgermatch.operators.joins import broadcast_if_small, skew_safe_join, union_all
from ledgermatch.operators.ledger import (
    LEDGER_TOTALS_SQL,
    filter_settled_transfers,
    find_unbalanced_transactions,
    with_account,
)
from ledgermatch.policy import LARGE_AT_INTAKE
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import AppendOnlyTable, materialize

# Iterations in one query plan reuse a single shuffle of the edges. For longer plans, optimizer time outweighs the gain.
_STEPS_PER_PLAN = 5


def filter_flagged_large_transfers(
    headers: DataFrame, verdicts: DataFrame
) -> DataFrame:
    flagged_ids = (
        verdicts.filter(col("result") == "LARGE_TRANSACTION")
        .select("gtw_txn_id")
        .distinct()
    )
    return headers.join(flagged_ids, "gtw_txn_id", "left_semi")


def cluster_breaks(headers: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each account involved in an unbalanced transfer, with the metrics of its connected component."""
    breaks = headers.join(find_unbalanced_transactions(legs), "gtw_txn_id")
    breaks = materialize(
        breaks.select(
            "sender_account_id", "receiver_account_id", F.abs("imbalance").alias("gap")
        )
    )
    members = connected_components(
        breaks, "sender_account_id", "receiver_account_id"
    ).toDF("account_id", "cluster_id")
    sender_totals = breaks.groupBy(col("sender_account_id").alias("account_id"))
    sender_totals = sender_totals.agg(
        F.count("*").alias("n_sent"), total("gap").alias("gap")
    )
    clusters = members.join(sender_totals, "account_id", "left").groupBy("cluster_id")
    clusters = clusters.agg(
        F.count("*").alias("n_accounts"),
        F.sum("n_sent").alias("n_breaks"),
        total("gap").alias("exposure"),
    )
    # One cluster may contain nearly all accounts. Materializing gives Spark the size of the cluster table,
    # so it can avoid shuffling the accounts when that table is small.
    return skew_safe_join(members, materialize(clusters), "cluster_id", "inner").select(
        "account_id", *clusters.columns
    )


def find_reachable_accounts(transfers: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the accounts reachable from a seed transfer along a path with strictly increasing timestamps.

    Iteration k finds each account's earliest arrival within k hops. Only accounts whose arrival time just improved
    can start new paths, so only they are written and form the frontier for the next iteration.
    """
    edges = materialize(
        transfers.selectExpr(
            "sender_account_id AS account_id", "receiver_account_id", "created_at"
        )
    )
    receiver = col("receiver_account_id").alias("account_id")
    earliest = F.min("reached_at").alias("reached_at")
    arrivals = AppendOnlyTable(
        seeds.groupBy(receiver).agg(
            F.min("created_at").alias("reached_at"), lit(1).alias("n_hops")
        )
    )
    for n_hops in count(2):
        frontier = arrivals.latest()
        if not (frontier_size := frontier.count()):
            return (
                arrivals.so_far()
                .groupBy("account_id")
                .agg(earliest, F.min("n_hops").alias("min_hops"))
            )
        outgoing = edges.join(
            broadcast_if_small(frontier, frontier_size), "account_id"
        ).filter("created_at > reached_at")
        combined = union_all(
            [arrivals.so_far(), outgoing.select(receiver, "created_at")]
        )
        candidates = combined.groupBy("account_id").agg(
            earliest, F.min("created_at").alias("offered")
        )
        improved = candidates.filter(
            "reached_at IS NULL AND offered IS NOT NULL OR offered < reached_at"
        )
        arrivals.append(
            improved.withColumns({"reached_at": col("offered"), "n_hops": lit(n_hops)})
        )


def propagate_risk(
    flows: DataFrame, accounts: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute personalized PageRank over ``flows`` (src, dst, amount) for ``accounts`` (account_id, is_seed).

    The score that teleports back to the seeds is held by a virtual restart node with a null id, which distributes it
    exactly as the seeds would. Each iteration is then one join and one aggregation, with no total to collect between.
    """
    n_seeds = max(accounts.filter("is_seed").count(), 1)
    outflows = flows.groupBy("src").agg(F.sum("amount").alias("outflow"))
    senders = accounts.withColumnRenamed("account_id", "src").join(
        outflows, "src", "left"
    )
    edge_weight = (
        col("amount").cast("double") / col("outflow").cast("double") * damping
    ).alias("share")
    restart_weight = (
        when(col("outflow").isNull(), 1.0).otherwise(1 - damping).alias("share")
    )
    transitions = union_all(
        [
            skew_safe_join(flows, senders, "src", "inner").select(
                "src", "dst", edge_weight, "is_seed"
            ),
            senders.select("src", restart_weight, "is_seed"),
        ]
    )
    restart_transitions = (
        transitions.filter("is_seed")
        .groupBy("dst")
        .agg((F.sum("share") / n_seeds).alias("share"))
    )
    transitions = materialize(
        union_all([transitions.drop("is_seed"), restart_transitions])
    )

    scores = flows.sparkSession.range(1).selectExpr(
        "bigint(NULL) AS account_id", "double(1) AS score"
    )
    for iteration in range(1, n_iterations + 1):
        contributions = transitions.join(
            scores, col("src").eqNullSafe(col("account_id"))
        )
        scores = contributions.groupBy(col("dst").alias("account_id")).agg(
            expr("sum(score * share) AS score")
        )
        if iteration % _STEPS_PER_PLAN == 0 or iteration == n_iterations:
            scores = materialize(scores)

    restart_score = (
        scores.filter(col("account_id").isNull())
        .agg(or_zero(F.sum("score")))
        .first()[0]
    )
    score = or_zero("score") + when(col("is_seed"), restart_score / n_seeds).otherwise(
        0
    )
    return accounts.join(scores, "account_id", "left").select(
        "account_id", "is_seed", score.alias("score")
    )


def break_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by unbalanced transfers into clusters that can be corrected independently."""
    books = Books(spark, data_dir)
    return cluster_breaks(books.headers, books.legs)


def trace_flagged_funds(
    spark: SparkSession, data_dir: str, min_amount: Decimal = LARGE_AT_INTAKE.threshold
) -> DataFrame:
    """Return the accounts reachable from transfers flagged as large, with earliest arrival and minimum hop count."""
    books = Books(spark, data_dir)
    transfers = filter_settled_transfers(books.headers, min_amount)
    return find_reachable_accounts(
        transfers, filter_flagged_large_transfers(transfers, books.verdicts)
    )


def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account by how much of its inflow traces back to senders of transfers flagged as large."""
    books = Books(spark, data_dir)
    flagged = filter_flagged_large_transfers(books.headers, books.verdicts).selectExpr(
        "sender_account_id AS account_id", "true AS seed"
    )
    accounts = materialize(
        books.accounts.select("account_id").join(
            flagged.distinct(), "account_id", "left"
        )
    )
    no_seeds = accounts.filter("seed").isEmpty()
    accounts = accounts.select(
        "account_id", coalesce("seed", lit(no_seeds)).alias("is_seed")
    )

    transfers = books.headers.filter(
        "status = 'SUCCESS' AND sender_account_id != receiver_account_id"
    )
    flows = transfers.groupBy("sender_account_id", "receiver_account_id").agg(
        total().alias("amount")
    )
    flows = with_account(with_account(flows, accounts, "sender"), accounts, "receiver")
    return propagate_risk(
        materialize(
            flows.selectExpr(
                "sender_account_id AS src", "receiver_account_id AS dst", "amount"
            )
        ),
        accounts,
    )


BREAK_CLUSTERS_SQL = f"""
WITH RECURSIVE {LEDGER_TOTALS_SQL},
breaks (a, b, gap) AS (
    SELECT sender_account_id, receiver_account_id, abs(debit - credit)
    FROM gateway_txn JOIN totals USING (gtw_txn_id) WHERE debit <> credit
),
links AS (SELECT a, b FROM breaks UNION SELECT b, a FROM breaks),
reach (origin, account_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION SELECT origin, b FROM reach JOIN links ON a = account_id WHERE b > origin
),
members AS (SELECT account_id, min(origin) AS cluster_id FROM reach GROUP BY account_id),
figures AS (
    SELECT cluster_id, count(*) AS n_breaks, sum(gap)::DECIMAL(25,2) AS exposure
    FROM breaks JOIN members ON account_id = a GROUP BY cluster_id
)
SELECT account_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_accounts, n_breaks, exposure
FROM members JOIN figures USING (cluster_id)
"""
