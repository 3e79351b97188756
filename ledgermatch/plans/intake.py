"""Transfer request validation: parsing, retry detection, account lookup, gateway routing and rejection reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, trim, when

from ledgermatch.functions.columns import first_match
from ledgermatch.functions.money import is_large
from ledgermatch.functions.parsing import parse_amount, parse_amount_sql
from ledgermatch.operators.joins import prefilter_by_batch_keys
from ledgermatch.operators.ledger import with_account
from ledgermatch.policy import LARGE_AT_INTAKE, LargeAmountRule
from ledgermatch.schemas import FINAL_STATUSES
from ledgermatch.sources.books import Books


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``amount`` as a decimal (null if malformed) and keep the raw input in ``amount_text``."""
    return requests.withColumns(
        {"amount_text": col("amount"), "amount": parse_amount(trim("amount"))}
    )


def resolve_parties(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``sender_balance`` and ``receiver_known``. Each is null if the corresponding account does not exist."""
    with_sender = with_account(requests, accounts, "sender", "balance", how="left")
    return with_account(
        with_sender,
        accounts.withColumn("known", lit(True)),
        "receiver",
        "known",
        how="left",
    )


def route_gateway(requests: DataFrame, gateways: DataFrame) -> DataFrame:
    """Add the lowest ``gateway_id`` of the requested type; null if there is no such gateway."""
    routes = gateways.groupBy(col("type").alias("txn_type")).agg(
        F.min("gateway_id").alias("gateway_id")
    )
    # Safe to broadcast: there is one route per gateway type, and the set of types is fixed.
    return requests.join(broadcast(routes), "txn_type", "left")


def flag_retries(requests: DataFrame, used_keys: DataFrame) -> DataFrame:
    """Add ``is_retry``, true if the idempotency key appears in ``used_keys`` or on an earlier request.

    The first use of each key is joined back on request ID, so a hot key does not cause skew.
    """
    has_key = col("idempotency_key").isNotNull()
    first_uses = (
        requests.filter(has_key)
        .groupBy("idempotency_key")
        .agg(F.min("request_id").alias("request_id"))
    )
    [filtered_keys] = prefilter_by_batch_keys(requests, "idempotency_key", used_keys)
    new_requests = first_uses.join(filtered_keys, "idempotency_key", "left_anti")
    flagged = requests.join(
        new_requests.select("request_id", lit(False).alias("is_retry")),
        "request_id",
        "left",
    )
    return flagged.withColumn("is_retry", coalesce("is_retry", has_key))


def party_rejection_reason() -> Column:
    """Return the rejection reason from the checks that precede the balance check, or null if they all pass."""
    sender = col("sender_account_id")
    receiver = col("receiver_account_id")
    return first_match(
        {
            "MALFORMED": sender.isNull() | receiver.isNull() | col("amount").isNull(),
            "UNKNOWN_SENDER": col("sender_balance").isNull(),
            "UNKNOWN_RECEIVER": col("receiver_known").isNull(),
            "SAME_ACCOUNT": sender == receiver,
        }
    )


def payment_rejection_reason(insufficient_balance: Column) -> Column:
    """Return the rejection reason for a request with a valid sender and receiver, or null if it is accepted."""
    return first_match(
        {
            "INSUFFICIENT_BALANCE": insufficient_balance,
            "INVALID_TYPE": col("gateway_id").isNull(),
            "NOT_POSITIVE": col("amount") <= 0,
        }
    )


def prevalidate_requests(
    requests: DataFrame, accounts: DataFrame, gateways: DataFrame, used_keys: DataFrame
) -> DataFrame:
    """Run all request checks that do not depend on account balances.

    Adds ``fault`` (any rejection reason that precedes the balance check), ``gateway_id``, ``status`` (the header
    status if the request is accepted) and ``moves`` (whether it transfers funds, given a sufficient balance).
    """
    routed = route_gateway(
        resolve_parties(parse_requests(flag_retries(requests, used_keys)), accounts),
        gateways,
    )
    outcome = col("outcome")
    validated = routed.withColumns(
        {
            "fault": first_match({"RETRY": col("is_retry")}, party_rejection_reason()),
            "status": when(outcome.isin(*FINAL_STATUSES), outcome).otherwise("PENDING"),
        }
    )
    is_valid = col("fault").isNull() & payment_rejection_reason(lit(False)).isNull()
    return validated.withColumn("moves", is_valid & (col("status") == "SUCCESS")).drop(
        "is_retry", "receiver_known"
    )


def validate_transfers(
    requests: DataFrame,
    accounts: DataFrame,
    gateways: DataFrame,
    rule: LargeAmountRule = LARGE_AT_INTAKE,
) -> DataFrame:
    """Validate each request independently against the stored balances."""
    routed = route_gateway(
        resolve_parties(parse_requests(requests), accounts), gateways
    )
    reason = coalesce(
        party_rejection_reason(),
        payment_rejection_reason(col("sender_balance") < col("amount")),
    )
    return routed.select(
        "request_id",
        "amount",
        is_large(rule=rule).alias("is_large"),
        "gateway_id",
        reason.alias("reject_reason"),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submitted transfer requests without posting them."""
    books = Books(spark, data_dir)
    return validate_transfers(books.requests, books.accounts, books.gateways)


SCREENED_SQL = f"""
screened AS (
    SELECT r.* REPLACE ({parse_amount_sql("trim(r.amount, ' ')")} AS amount), s.balance,
           t.account_id IS NOT NULL AS receiver_known,
           (SELECT min(gateway_id) FROM gateway WHERE type = txn_type) AS gateway_id,
           idempotency_key IS NOT NULL AND (
               idempotency_key IN (SELECT idempotency_key FROM gateway_txn)
               OR request_id > min(request_id) OVER (PARTITION BY idempotency_key)
           ) AS is_retry
    FROM transfer_requests r
    LEFT JOIN accounts s ON s.account_id = sender_account_id
    LEFT JOIN accounts t ON t.account_id = receiver_account_id
)"""

VALIDATE_REQUESTS_SQL = f"""
WITH {SCREENED_SQL}
SELECT request_id, amount, coalesce(amount >= 10000, false) AS is_large, gateway_id,
       CASE WHEN sender_account_id IS NULL OR receiver_account_id IS NULL OR amount IS NULL THEN 'MALFORMED'
            WHEN balance IS NULL THEN 'UNKNOWN_SENDER'
            WHEN NOT receiver_known THEN 'UNKNOWN_RECEIVER'
            WHEN sender_account_id = receiver_account_id THEN 'SAME_ACCOUNT'
            WHEN balance < amount THEN 'INSUFFICIENT_BALANCE'
            WHEN gateway_id IS NULL THEN 'INVALID_TYPE'
            WHEN amount <= 0 THEN 'NOT_POSITIVE' END AS reject_reason
FROM screened
"""
