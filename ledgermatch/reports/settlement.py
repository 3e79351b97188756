"""Finance reports: trial balance, gateway and interbank settlement, and payment volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    least,
    lit,
    when,
)

from ledgermatch.functions.clock import truncate_to_day
from ledgermatch.functions.columns import first_match
from ledgermatch.functions.money import debit_credit_aggs, is_credit, total
from ledgermatch.operators.joins import first_per_key, union_all
from ledgermatch.operators.ledger import ARRIVAL_ORDER, LEDGER_TOTALS_SQL, with_account
from ledgermatch.schemas import TOTAL
from ledgermatch.sources.books import Books

# Grouping sets for the volume report by level name, from the finest grain to the coarsest.
VOLUME_LEVELS = {
    "BRANCH_TYPE": ("bank_id", "branch_id", "gateway_type"),
    "BANK_TYPE": ("bank_id", "gateway_type"),
    "BANK": ("bank_id",),
    "TYPE": ("gateway_type",),
    "TOTAL": (),
}


def trial_balance(legs: DataFrame) -> DataFrame:
    """Compute daily debit and credit totals and their difference.

    ``timing_difference`` is the portion caused by transactions that balance across multiple posting days.
    """
    postings = legs.groupBy(
        "gtw_txn_id", truncate_to_day("created_at").alias("posting_day")
    )
    postings = postings.agg(count("*").alias("n_legs"), *debit_credit_aggs())
    # In both windows below, each partition holds at most one row per calendar day.
    difference = col("debit") - col("credit")
    flagged = postings.withColumn(
        "balances", F.sum(difference).over(Window.partitionBy("gtw_txn_id")) == 0
    )
    daily = flagged.groupBy("posting_day").agg(
        F.sum("n_legs").alias("n_legs"),
        total("debit").alias("debit"),
        total("credit").alias("credit"),
        total(difference).alias("difference"),
        total(difference, where=col("balances")).alias("timing_difference"),
    )
    running_total = F.sum("difference").over(Window.orderBy("posting_day"))
    return daily.withColumn("cumulative_difference", running_total.cast(TOTAL))


def gateway_settlement(
    callbacks: DataFrame, legs: DataFrame, headers: DataFrame
) -> DataFrame:
    """Compare successful callbacks with ledger credits per gateway and day.

    Callbacks are deduplicated to the first success per transaction. Those without a transaction ID are all kept.
    """
    paid = callbacks.filter(col("status") == "SUCCESS").select(
        "gtw_txn_id", *ARRIVAL_ORDER, "gateway_id", "amount"
    )
    has_id = col("gtw_txn_id").isNotNull()
    reported = first_per_key(
        paid.filter(has_id), ["gtw_txn_id"], ARRIVAL_ORDER
    ).unionByName(paid.filter(~has_id))
    credited = legs.filter(is_credit()).join(
        headers.select("gtw_txn_id", "gateway_id"), "gtw_txn_id"
    )

    def normalize(df: DataFrame, time_col: str, from_gateway: bool) -> DataFrame:
        day = truncate_to_day(time_col).alias("settlement_day")
        return df.select("gateway_id", day, "amount", lit(from_gateway).alias("report"))

    is_callback = col("report")
    combined = union_all(
        [
            normalize(reported, "log_timestamp", True),
            normalize(credited, "created_at", False),
        ]
    )
    daily = combined.groupBy("gateway_id", "settlement_day").agg(
        count_if(is_callback).alias("n_reported"),
        count_if(~is_callback).alias("n_credits"),
        total(where=is_callback).alias("reported_amount"),
        total(where=~is_callback).alias("credited_amount"),
    )
    return daily.withColumn(
        "difference", (col("reported_amount") - col("credited_amount")).cast(TOTAL)
    )


def compute_interbank_netting(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute successful transfer totals in each direction and the net settlement amount per day and bank pair."""
    sender_bank = col("sender_bank_id")
    receiver_bank = col("receiver_bank_id")
    transfers = with_account(
        headers.filter(col("status") == "SUCCESS"), accounts, "sender", "bank_id"
    )
    transfers = with_account(transfers, accounts, "receiver", "bank_id").filter(
        sender_bank != receiver_bank
    )
    pair_totals = transfers.groupBy(
        truncate_to_day("created_at").alias("settlement_day"),
        least(sender_bank, receiver_bank).alias("bank_a"),
        greatest(sender_bank, receiver_bank).alias("bank_b"),
    ).agg(
        count("*").alias("n_transfers"),
        total(where=sender_bank < receiver_bank).alias("a_to_b"),
        total(where=sender_bank > receiver_bank).alias("b_to_a"),
    )
    net = col("a_to_b") - col("b_to_a")
    payer = when(net > 0, col("bank_a")).when(net < 0, col("bank_b"))
    return pair_totals.withColumns(
        {"net_amount": F.abs(net).cast(TOTAL), "paying_bank": payer}
    )


def aggregate_volume_by_level(
    headers: DataFrame, accounts: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Aggregate payment volume at each level in ``VOLUME_LEVELS``.

    Transfers are pre-aggregated by sender, so the grouping sets expand sender totals instead of individual transfers.
    """
    succeeded = col("status") == "SUCCESS"
    per_sender = (
        headers.join(
            gateways.select("gateway_id", col("type").alias("gateway_type")),
            "gateway_id",
        )
        .groupBy(col("sender_account_id").alias("account_id"), "gateway_type")
        .agg(
            count("*").alias("n"),
            count_if(succeeded).alias("n_success"),
            total(where=succeeded).alias("amount"),
        )
        .join(accounts, "account_id")
    )
    dimensions = VOLUME_LEVELS["BRANCH_TYPE"]
    grouping_flags = array(*(grouping(dim) == 0 for dim in dimensions))
    level = first_match(
        {
            name: grouping_flags == lit([dim in keys for dim in dimensions])
            for name, keys in VOLUME_LEVELS.items()
        }
    )
    totals = per_sender.groupingSets(list(VOLUME_LEVELS.values()), *dimensions).agg(
        level.alias("level_name"),
        F.sum("n").alias("n_transfers"),
        count_distinct("account_id").alias("n_senders"),
        total().alias("success_amount"),
        (F.sum("n_success") / F.sum("n")).alias("success_rate"),
    )
    return totals.select(
        "level_name",
        *dimensions,
        "n_transfers",
        "n_senders",
        "success_amount",
        "success_rate",
    )


def daily_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily trial balance, distinguishing timing differences from permanent ones."""
    return trial_balance(Books(spark, data_dir).legs)


def gateway_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gateway-reported payments with ledger credits per gateway and day."""
    books = Books(spark, data_dir)
    return gateway_settlement(books.callbacks, books.legs, books.headers)


def interbank_net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each day's successful transfers into one settlement amount per bank pair."""
    books = Books(spark, data_dir)
    return compute_interbank_netting(books.headers, books.accounts)


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment volume and success rate by bank, branch and gateway type, with subtotals."""
    books = Books(spark, data_dir)
    return aggregate_volume_by_level(books.headers, books.accounts, books.gateways)


DAILY_TRIAL_BALANCE_SQL = f"""
WITH {LEDGER_TOTALS_SQL},
legs AS (
    SELECT created_at::DATE AS posting_day, debit = credit AS balanced,
           CASE entry_type WHEN 'DEBIT' THEN amount ELSE 0 END AS dr,
           CASE entry_type WHEN 'CREDIT' THEN amount ELSE 0 END AS cr
    FROM transaction_log JOIN totals USING (gtw_txn_id)
)
SELECT posting_day, count(*) AS n_legs, sum(dr)::DECIMAL(25,2) AS debit, sum(cr)::DECIMAL(25,2) AS credit,
       sum(dr - cr)::DECIMAL(25,2) AS difference,
       coalesce(sum(dr - cr) FILTER (balanced), 0)::DECIMAL(25,2) AS timing_difference,
       sum(sum(dr - cr)) OVER (ORDER BY posting_day NULLS FIRST)::DECIMAL(25,2) AS cumulative_difference
FROM legs GROUP BY posting_day
"""

GATEWAY_DAILY_SETTLEMENT_SQL = """
WITH sides (gateway_id, settlement_day, is_report, reported, credited) AS (
    SELECT gateway_id, log_timestamp::DATE, true, coalesce(amount, 0), 0 FROM gateway_logs WHERE status = 'SUCCESS'
    QUALIFY gtw_txn_id IS NULL
         OR row_number() OVER (PARTITION BY gtw_txn_id ORDER BY log_timestamp NULLS FIRST, log_id) = 1
    UNION ALL
    SELECT gateway_id, l.created_at::DATE, false, 0, l.amount
    FROM transaction_log l JOIN gateway_txn USING (gtw_txn_id) WHERE entry_type = 'CREDIT'
)
SELECT gateway_id, settlement_day, count(*) FILTER (is_report) AS n_reported,
       count(*) FILTER (NOT is_report) AS n_credits, sum(reported)::DECIMAL(25,2) AS reported_amount,
       sum(credited)::DECIMAL(25,2) AS credited_amount, sum(reported - credited)::DECIMAL(25,2) AS difference
FROM sides GROUP BY ALL
"""

INTERBANK_NET_SETTLEMENT_SQL = """
WITH pairs AS (
    SELECT h.created_at::DATE AS settlement_day, least(s.bank_id, r.bank_id) AS bank_a,
           greatest(s.bank_id, r.bank_id) AS bank_b, count(*) AS n_transfers,
           coalesce(sum(amount) FILTER (s.bank_id < r.bank_id), 0)::DECIMAL(25,2) AS a_to_b,
           coalesce(sum(amount) FILTER (s.bank_id > r.bank_id), 0)::DECIMAL(25,2) AS b_to_a
    FROM gateway_txn h
    JOIN accounts s ON s.account_id = sender_account_id
    JOIN accounts r ON r.account_id = receiver_account_id
    WHERE status = 'SUCCESS' AND s.bank_id <> r.bank_id GROUP BY ALL
)
SELECT *, abs(a_to_b - b_to_a)::DECIMAL(25,2) AS net_amount,
       CASE WHEN a_to_b > b_to_a THEN bank_a WHEN b_to_a > a_to_b THEN bank_b END AS paying_bank
FROM pairs
"""

VOLUME_ROLLUP_SQL = """
SELECT CASE grouping(bank_id, branch_id, type) WHEN 0 THEN 'BRANCH_TYPE' WHEN 2 THEN 'BANK_TYPE' WHEN 3 THEN 'BANK'
            WHEN 6 THEN 'TYPE' ELSE 'TOTAL' END AS level_name,
       bank_id, branch_id, type AS gateway_type, count(*) AS n_transfers, count(DISTINCT account_id) AS n_senders,
       coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0)::DECIMAL(25,2) AS success_amount,
       count(*) FILTER (status = 'SUCCESS') / count(*) AS success_rate
FROM gateway_txn JOIN accounts ON account_id = sender_account_id JOIN gateway USING (gateway_id)
GROUP BY GROUPING SETS ((bank_id, branch_id, type), (bank_id, type), (bank_id), (type), ())
HAVING count(*) > 0
"""
