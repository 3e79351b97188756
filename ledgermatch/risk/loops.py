"""Cycle detection for large round-trip transfers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, isnotnull, when

from ledgermatch.functions.clock import (
    DAY,
    seconds_since_year_one,
    period_index,
    add_seconds,
)
from ledgermatch.operators.graphs import find_directed_triangles
from ledgermatch.operators.joins import union_all
from ledgermatch.operators.ledger import filter_settled_transfers
from ledgermatch.operators.ordering import running_min, with_running_aggregates
from ledgermatch.operators.timeline import (
    earliest_within,
    join_time_range,
    latest_within,
)
from ledgermatch.policy import LARGE_AT_RECONCILIATION
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize


def find_transfer_cycles(
    headers: DataFrame,
    min_amount: Decimal = LARGE_AT_RECONCILIATION.threshold,
    max_seconds: int = DAY,
) -> DataFrame:
    """Find transfers a -> b where funds return to a within ``max_seconds``, directly or via one intermediary.

    Cycles are not enumerated, since a pool account would produce a cubic number of them. Instead, each account pair
    gets a timeline of return paths, and each transfer looks up the earliest return among paths that start after it.
    """
    candidates = filter_settled_transfers(headers, min_amount).filter(
        "sender_account_id != receiver_account_id"
    )
    candidates = candidates.select(
        "gtw_txn_id", "sender_account_id", "receiver_account_id", "created_at"
    )
    transfers = candidates.toDF("gtw_txn_id", "src", "dst", "at")
    edges = materialize(transfers.drop("gtw_txn_id").distinct())
    direct_paths = edges.selectExpr(
        "dst AS a", "src AS b", "at AS left_at", "at AS back_at", "at AS directly_at"
    )
    timeline = union_all(
        [
            candidates.toDF("gtw_txn_id", "a", "b", "left_at"),
            direct_paths,
            _find_two_hop_return_paths(edges, max_seconds),
        ]
    )

    # Transfers sort first within the same second, so they match only return paths that start strictly later.
    earliest_returns = with_running_aggregates(
        timeline,
        ["a", "b"],
        [desc("left_at"), desc("gtw_txn_id")],
        returned_at=running_min("back_at"),
        returned_directly_at=running_min("directly_at"),
    )
    deadline = add_seconds("left_at", max_seconds)
    return earliest_returns.filter(
        isnotnull("gtw_txn_id") & (col("returned_at") <= deadline)
    ).select(
        "gtw_txn_id",
        col("a").alias("sender_account_id"),
        when(col("returned_directly_at") <= deadline, 2)
        .otherwise(3)
        .alias("shortest_loop"),
        "returned_at",
    )


def _find_two_hop_return_paths(edges: DataFrame, max_seconds: int) -> DataFrame:
    """Find candidate return paths b -> c -> a for transfers a -> b, with their start and end timestamps.

    Every cycle fits inside one of a series of sliding windows with 50% overlap, so triangles are found per window.
    Of a triangle's two return edges, only the one with fewer transfers is expanded. Each of its transfers is joined
    to the nearest eligible transfer in time on the other edge, since any other would start earlier or end later.
    """
    period = period_index(seconds_since_year_one("at"), max_seconds)
    windowed_edges = edges.withColumn("span", explode(array(period - 1, period)))
    weighted_edges = windowed_edges.groupBy("span", "src", "dst").agg(
        count("*").alias("weight")
    )
    triangles = materialize(find_directed_triangles(weighted_edges, "span"))

    first_hops = triangles.filter("bc <= ca").join(
        windowed_edges.toDF("b", "c", "left_at", "span"), ["span", "b", "c"]
    )
    second_hops = triangles.filter("bc > ca").join(
        windowed_edges.toDF("c", "a", "back_at", "span"), ["span", "c", "a"]
    )
    forward_matches = join_time_range(
        first_hops,
        edges.toDF("c", "a", "at"),
        ["c", "a"],
        "left_at",
        "at",
        back_at=earliest_within("at", 1, max_seconds),
    )
    backward_matches = join_time_range(
        second_hops,
        edges.toDF("b", "c", "at"),
        ["b", "c"],
        "back_at",
        "at",
        left_at=latest_within("at", -max_seconds, -1),
    )
    complete_paths = union_all([forward_matches, backward_matches]).dropna(
        subset=["left_at", "back_at"]
    )
    return complete_paths.groupBy("a", "b", "left_at").agg(
        F.min("back_at").alias("back_at")
    )


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report large transfers that return to their sender within a day, directly or via one intermediary account."""
    return find_transfer_cycles(Books(spark, data_dir).headers)


ROUND_TRIP_TRANSFERS_SQL = """
WITH taken (id, src, dst, t) AS (
    SELECT gtw_txn_id, sender_account_id, receiver_account_id, created_at FROM gateway_txn
    WHERE status = 'SUCCESS' AND amount >= 20000 AND sender_account_id <> receiver_account_id
),
two_steps AS (
    SELECT x.id, x.src, x.t + INTERVAL 24 HOURS AS deadline, y.dst, y.t
    FROM taken x JOIN taken y ON y.src = x.dst AND y.t > x.t AND y.t <= x.t + INTERVAL 24 HOURS
),
loops (gtw_txn_id, sender_account_id, n, t) AS (
    SELECT id, src, 2, t FROM two_steps WHERE dst = src
    UNION ALL
    SELECT p.id, p.src, 3, z.t FROM two_steps p JOIN taken z ON z.src = p.dst AND z.dst = p.src
    WHERE z.t > p.t AND z.t <= deadline
)
SELECT gtw_txn_id, sender_account_id, min(n) AS shortest_loop, min(t) AS returned_at FROM loops GROUP BY ALL
"""
