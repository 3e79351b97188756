"""What-if analysis of the large-transfer rule: alternative thresholds and point-in-time balances."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    when,
)

from ledgermatch.functions.columns import zero_fill_exprs
from ledgermatch.functions.money import is_large, signed_amount, total
from ledgermatch.operators.joins import semi_join_on_key, union_all
from ledgermatch.operators.ledger import (
    STANDING_LEGS_SQL,
    get_effective_legs,
    with_account,
)
from ledgermatch.operators.ordering import running_sum, with_running_aggregates
from ledgermatch.policy import (
    AUDIT_LIMIT,
    LARGE_AT_INTAKE,
    LARGE_AT_RECONCILIATION,
    LargeAmountRule,
)
from ledgermatch.schemas import MONEY, TOTAL
from ledgermatch.sources.books import Books

THRESHOLDS = (LARGE_AT_INTAKE.threshold, LARGE_AT_RECONCILIATION.threshold, AUDIT_LIMIT)


def compare_thresholds(
    headers: DataFrame,
    accounts: DataFrame,
    gateways: DataFrame,
    thresholds: Sequence[Decimal] = THRESHOLDS,
) -> DataFrame:
    """Aggregate the transfers each threshold would flag per gateway type, with and without the sender balance check."""
    balance_shares = {
        "AMOUNT_ONLY": None,
        "WITH_BALANCE": LARGE_AT_RECONCILIATION.balance_share,
    }
    variants = {
        LargeAmountRule(limit, share): struct(
            lit(limit).cast(MONEY).alias("threshold"), lit(name).alias("rule_name")
        )
        for limit in thresholds
        for name, share in balance_shares.items()
    }
    gateway_types = gateways.select("gateway_id", col("type").alias("gateway_type"))
    candidates = with_account(
        headers.filter(col("amount") >= min(thresholds)), accounts, "sender", "balance"
    )
    matched_rules = array_compact(
        array(*(when(is_large(rule=rule), label) for rule, label in variants.items()))
    )
    keys = ["gateway_type", "threshold", "rule_name"]
    metrics = (
        candidates.join(gateway_types, "gateway_id")
        .select("gateway_type", "sender_account_id", "amount", inline(matched_rules))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_flagged"),
            count_distinct("sender_account_id").alias("n_senders"),
            total().alias("flagged_amount"),
        )
    )
    combinations = (
        gateway_types.select("gateway_type")
        .distinct()
        .select("*", inline(array(*variants.values())))
    )
    comparison = combinations.join(metrics, keys, "left")
    return comparison.withColumns(
        zero_fill_exprs("n_flagged", "n_senders", "flagged_amount")
    )


def compare_large_flags_over_time(
    headers: DataFrame,
    legs: DataFrame,
    accounts: DataFrame,
    rule: LargeAmountRule = LARGE_AT_RECONCILIATION,
) -> DataFrame:
    """Evaluate transfers at or above the threshold against the sender's pre-transfer and current balances.

    Transfers and legs are unioned into one timeline per account. Historical balances are reconstructed by subtracting
    a reverse-chronological running sum of the legs from the stored balance.
    """
    candidates = headers.filter(col("amount") >= rule.threshold)
    senders = candidates.select(col("sender_account_id").alias("account_id"))
    legs = semi_join_on_key(legs, senders, "account_id")
    timeline = union_all(
        [
            with_account(candidates, accounts, "sender", "balance").select(
                col("sender_account_id").alias("account_id"),
                "created_at",
                "gtw_txn_id",
                "amount",
                "sender_balance",
            ),
            get_effective_legs(legs, headers).select(
                "account_id", "created_at", "txn_id", signed_amount().alias("moved")
            ),
        ]
    )
    # Legs have a null gtw_txn_id here, so they sort before transfers within the same second.
    newest_first = [desc("created_at"), "gtw_txn_id", "txn_id"]
    running_totals = with_running_aggregates(
        timeline.dropna(subset="created_at"),
        ["account_id"],
        newest_first,
        since=running_sum("moved"),
    )
    balance_before = (col("sender_balance") - col("since")).cast(TOTAL)
    return running_totals.dropna(subset="gtw_txn_id").select(
        "gtw_txn_id",
        "amount",
        balance_before.alias("balance_before"),
        is_large(balance=balance_before, rule=rule).alias("large_then"),
        is_large(rule=rule).alias("large_now"),
    )


def large_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers each of the three policy thresholds would flag, with and without the balance check."""
    books = Books(spark, data_dir)
    return compare_thresholds(books.headers, books.accounts, books.gateways)


def large_at_transfer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate large transfers against the sender's point-in-time balance and the current one reconciliation uses."""
    books = Books(spark, data_dir)
    return compare_large_flags_over_time(books.headers, books.legs, books.accounts)


LARGE_THRESHOLD_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"""SELECT type AS gateway_type, {limit}::DECIMAL(15,2) AS threshold, '{name}' AS rule_name,
               count(amount) AS n_flagged, count(DISTINCT account_id) AS n_senders,
               coalesce(sum(amount), 0)::DECIMAL(25,2) AS flagged_amount
        FROM gateway LEFT JOIN (
            SELECT gateway_id, account_id, amount FROM gateway_txn JOIN accounts ON account_id = sender_account_id
            WHERE amount >= {limit} AND {predicate}
        ) USING (gateway_id) GROUP BY type"""
    for limit in THRESHOLDS
    for name, predicate in {
        "AMOUNT_ONLY": "true",
        "WITH_BALANCE": "amount >= 0.8 * balance",
    }.items()
)

LARGE_AT_TRANSFER_TIME_SQL = f"""
WITH {STANDING_LEGS_SQL},
rebuilt AS (
    SELECT h.gtw_txn_id, h.amount, balance, (balance - coalesce(sum(signed_amount), 0))::DECIMAL(25,2) AS balance_before
    FROM gateway_txn h JOIN accounts a ON a.account_id = sender_account_id
    LEFT JOIN standing l ON l.account_id = sender_account_id AND l.created_at >= h.created_at
    WHERE h.amount >= 20000 AND h.created_at IS NOT NULL GROUP BY h.gtw_txn_id, h.amount, balance
)
SELECT gtw_txn_id, amount, balance_before, amount >= 0.8 * balance_before AS large_then,
       amount >= 0.8 * balance AS large_now
FROM rebuilt
"""
