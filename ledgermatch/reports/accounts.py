"""Reports on accounts: search, statements, balances over time and exposure to unbalanced transfers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from ledgermatch.functions.clock import truncate_to_day, truncate_to_month
from ledgermatch.functions.columns import or_zero
from ledgermatch.functions.money import signed_amount, total
from ledgermatch.functions.parsing import like_to_regex
from ledgermatch.operators import ledger
from ledgermatch.operators.joins import union_all
from ledgermatch.operators.ordering import (
    group_sum,
    running_sum,
    with_running_aggregates,
)
from ledgermatch.schemas import TOTAL
from ledgermatch.sources.books import Books

SEARCHES = ("77", "acc1", "sb-", "4_7", "1%99", "no such")


def find_top_matches(
    accounts: DataFrame, search_terms: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the matching accounts with the lowest IDs for each search term.

    All searches share one scan. Spark applies the limit in every task before the shuffle, so even a term that
    matches every account shuffles few rows.
    """
    match_exprs = [
        when(col("acc_no").rlike(like_to_regex(term)), lit(term))
        for term in dict.fromkeys(search_terms)
    ]
    matches = accounts.select(
        explode(array(*match_exprs)).alias("q"), "account_id", "acc_no"
    ).dropna(subset="q")
    ranked = matches.withColumn(
        "place", row_number().over(Window.partitionBy("q").orderBy("account_id"))
    )
    return ranked.filter(col("place") <= limit).select(
        "q", "account_id", "acc_no", col("acc_no").alias("name")
    )


def build_statement_lines(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one numbered statement line per leg, with a running balance that ends at the account's stored balance.

    The stored balance is unioned in as an extra row per account to avoid joining it to every leg.
    """
    entries = legs.select(
        "txn_id", "account_id", "created_at", signed_amount().alias("signed_amount")
    )
    lines = with_running_aggregates(
        union_all([entries, accounts.select("account_id", "balance")]),
        ["account_id"],
        ["created_at", "txn_id"],
        line_no=running_sum(isnotnull("txn_id").cast("int")),
        moved=running_sum("signed_amount"),
        opening=group_sum(coalesce("balance", -col("signed_amount"))),
        n_accounts=group_sum(isnotnull("balance").cast("int")),
    )
    balance_after = (col("opening") + col("moved")).cast(TOTAL).alias("balance_after")
    statement_lines = lines.filter("txn_id IS NOT NULL AND n_accounts > 0")
    return statement_lines.select(
        "txn_id", "account_id", "line_no", "signed_amount", balance_after
    )


def monthly_balances(
    legs: DataFrame, accounts: DataFrame, first_month: date, n_months: int
) -> DataFrame:
    """Return the minimum, average and last daily closing balance per account and month.

    Each balance is weighted by the days until the next active day, so inactive days need no rows. Legs after the
    period are aggregated into one bucket, which limits each account to at most one row per day of the period.
    """
    start = lit(first_month.replace(day=1))
    end = add_months(start, n_months)
    movements = legs.filter(truncate_to_day("created_at") >= start).select(
        "account_id",
        least(truncate_to_day("created_at"), end).alias("day"),
        signed_amount().alias("net"),
    )
    month_starts = explode(array(*(add_months(start, n) for n in range(n_months))))
    month_spine = accounts.select("account_id", month_starts.alias("day"), "balance")
    daily_totals = movements.unionByName(month_spine, allowMissingColumns=True).groupBy(
        "account_id", "day"
    )
    daily_totals = daily_totals.agg(
        total("net").alias("net"), F.max("balance").alias("balance")
    )

    account_window = Window.partitionBy("account_id")
    day_desc_window = account_window.orderBy(desc("day"))
    subsequent_net = or_zero(
        F.sum("net").over(day_desc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    balance_intervals = daily_totals.withColumns(
        {
            "closing": (F.max("balance").over(account_window) - subsequent_net).cast(
                TOTAL
            ),
            "n_days": datediff(coalesce(lag("day").over(day_desc_window), end), "day"),
        }
    )
    within_period = balance_intervals.filter(
        (col("day") < end) & col("closing").isNotNull()
    )
    return within_period.groupBy(
        "account_id", truncate_to_month("day").alias("month_start")
    ).agg(
        F.min("closing").alias("min_balance"),
        (F.sum(col("closing") * col("n_days")) / F.sum("n_days"))
        .cast(TOTAL)
        .alias("avg_balance"),
        max_by("closing", "day").alias("closing_balance"),
    )


def rank_senders_by_exposure(
    headers: DataFrame,
    legs: DataFrame,
    accounts: DataFrame,
    banks: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each bank's top senders by total absolute debit/credit imbalance, excluding rolled-back transfers."""
    effective_headers = headers.filter(col("status") != "ROLLEDBACK")
    exposures = (
        effective_headers.join(ledger.find_unbalanced_transactions(legs), "gtw_txn_id")
        .groupBy(col("sender_account_id").alias("account_id"))
        .agg(
            count("*").alias("n_transfers"), total(F.abs("imbalance")).alias("exposure")
        )
        .join(accounts, "account_id")
    )
    # Spark applies the limit in every task before the shuffle, which avoids sending all of a bank's accounts to one task.
    rank = row_number().over(
        Window.partitionBy("bank_id").orderBy(desc("exposure"), "account_id")
    )
    top_senders = (
        exposures.withColumn("place", rank)
        .filter(col("place") <= limit)
        .join(banks, "bank_id")
    )
    return top_senders.select(
        "bank_id",
        "place",
        "bank_code",
        "account_id",
        "acc_no",
        "n_transfers",
        "exposure",
    )


def search_accounts(
    spark: SparkSession, data_dir: str, search_terms: Sequence[str] = SEARCHES
) -> DataFrame:
    """Run a batch of account number searches and return up to five suggestions for each."""
    return find_top_matches(Books(spark, data_dir).accounts, search_terms)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every account's statement, with a running balance that ends at its current balance."""
    books = Books(spark, data_dir)
    return build_statement_lines(
        ledger.get_effective_legs(books.legs, books.headers), books.accounts
    )


def average_daily_balances(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 9, 1),
    n_months: int = 3,
) -> DataFrame:
    """Compute each account's monthly minimum, average and last daily closing balance from the ledger."""
    books = Books(spark, data_dir)
    return monthly_balances(
        ledger.get_effective_legs(books.legs, books.headers),
        books.accounts,
        first_month,
        n_months,
    )


def top_exposed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bank's top ten senders by exposure to unbalanced transfers that are not rolled back."""
    books = Books(spark, data_dir)
    return rank_senders_by_exposure(
        books.headers, books.legs, books.accounts, books.banks
    )


SEARCH_ACCOUNTS_SQL = f"""
SELECT q, account_id, acc_no, acc_no AS name
FROM (SELECT unnest({list(SEARCHES)}) AS q) JOIN accounts ON lower(acc_no) LIKE '%' || q || '%'
QUALIFY row_number() OVER (PARTITION BY q ORDER BY account_id) <= 5
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH {ledger.STANDING_LEGS_SQL}
SELECT txn_id, account_id, row_number() OVER in_order AS line_no, signed_amount,
       (balance - coalesce(sum(signed_amount) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0))
           ::DECIMAL(25,2) AS balance_after
FROM standing l JOIN accounts USING (account_id)
WINDOW in_order AS (PARTITION BY account_id ORDER BY l.created_at NULLS FIRST, txn_id)
"""

AVERAGE_DAILY_BALANCES_SQL = f"""
WITH {ledger.STANDING_LEGS_SQL},
closings AS (
    SELECT a.account_id, on_day, balance - coalesce(sum(signed_amount), 0) AS closing
    FROM (SELECT account_id, balance, DATE '2025-09-01' + unnest(range(91))::INT AS on_day FROM accounts) a
    LEFT JOIN standing l ON l.account_id = a.account_id AND l.created_at::DATE > on_day
    GROUP BY a.account_id, on_day, balance
),
monthly AS (
    SELECT account_id, date_trunc('month', on_day)::DATE AS month_start, min(closing) AS lowest,
           arg_max(closing, on_day) AS latest, (sum(closing) * 100)::HUGEINT AS cents, count(*) AS n
    FROM closings GROUP BY ALL
)
SELECT account_id, month_start, lowest::DECIMAL(25,2) AS min_balance,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(25,0) * 0.01)::DECIMAL(25,2) AS avg_balance,
       latest::DECIMAL(25,2) AS closing_balance
FROM monthly
"""

TOP_EXPOSED_ACCOUNTS_SQL = f"""
WITH {ledger.LEDGER_TOTALS_SQL},
exposures AS (
    SELECT sender_account_id AS account_id, count(*) AS n_transfers, sum(abs(debit - credit))::DECIMAL(25,2) AS exposure
    FROM gateway_txn JOIN totals USING (gtw_txn_id) WHERE status <> 'ROLLEDBACK' AND debit <> credit GROUP BY ALL
)
SELECT bank_id, row_number() OVER (PARTITION BY bank_id ORDER BY exposure DESC, account_id)::INT AS place, bank_code,
       account_id, acc_no, n_transfers, exposure
FROM exposures JOIN accounts USING (account_id) JOIN bank USING (bank_id) QUALIFY place <= 10
"""
