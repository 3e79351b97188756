"""Exact decimal arithmetic on amounts and ledger legs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgermatch.functions.columns import ColumnOrName, as_column, is_true, or_zero
from ledgermatch.policy import LARGE_AT_RECONCILIATION, LargeAmountRule
from ledgermatch.schemas import TOTAL


def total(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Sum the non-null amounts of rows matching ``where``, returning 0 if there are none."""
    filtered_amount = (
        as_column(amount) if where is None else when(where, as_column(amount))
    )
    return or_zero(F.sum(filtered_amount)).cast(TOTAL)


def is_debit() -> Column:
    return col("entry_type") == "DEBIT"


def is_credit() -> Column:
    return col("entry_type") == "CREDIT"


def debit_credit_aggs() -> list[Column]:
    """Return aggregate expressions for the ``debit`` and ``credit`` totals of ledger legs."""
    return [
        total(where=is_debit()).alias("debit"),
        total(where=is_credit()).alias("credit"),
    ]


def signed_amount() -> Column:
    """Return a leg's effect on its account balance: positive for credits, negative for debits."""
    return when(is_credit(), col("amount")).otherwise(-col("amount"))


def is_large(
    amount: ColumnOrName = "amount",
    balance: ColumnOrName = "sender_balance",
    rule: LargeAmountRule = LARGE_AT_RECONCILIATION,
) -> Column:
    """Check whether an amount is large under ``rule``. The comparison is exact, and nulls evaluate to false."""
    condition = as_column(amount) >= lit(rule.threshold)
    if rule.balance_share is not None:
        condition &= as_column(amount) >= as_column(balance) * lit(rule.balance_share)
    return is_true(condition)
