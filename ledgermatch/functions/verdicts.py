"""Reconciliation rules that derive a verdict from a reported amount and a transaction's ledger totals.

Ledger totals are read from the ``n_legs``, ``debit`` and ``credit`` columns, which are 0 if there are no legs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

from ledgermatch.functions.columns import ColumnOrName, as_column, first_match
from ledgermatch.schemas import ROLLBACK_RESULTS


def ledger_result(amount: ColumnOrName) -> Column:
    """Return the reconciliation result based on amounts only. A null amount never matches."""
    reported = as_column(amount)
    debit = col("debit")
    credit = col("credit")
    return first_match(
        {
            "MISSING_INTERNAL": col("n_legs") == 0,
            "MATCH": (debit == reported) & (credit == reported),
            "MISMATCH": debit != credit,
        },
        "AMOUNT_MISMATCH",
    )


def final_result() -> Column:
    """Return the result to store. The order of precedence is ``out_of_order``, ``is_large``, ``ledger_result``."""
    flags = {"OUT_OF_ORDER": col("out_of_order"), "LARGE_TRANSACTION": col("is_large")}
    return first_match(flags, col("ledger_result"))


def internal_status() -> Column:
    """Derive the transaction status from the ledger, regardless of what the gateway reported."""
    return first_match(
        {"MISSING": col("n_legs") == 0, "SUCCESS": col("debit") == col("credit")},
        "FAILED",
    )


def action_taken(result: ColumnOrName = "result") -> Column:
    return first_match({"ROLLBACK": as_column(result).isin(*ROLLBACK_RESULTS)}, "NONE")


def is_rollback() -> Column:
    return col("action_taken") == "ROLLBACK"


def result_group(result: ColumnOrName = "result") -> Column:
    """Map a reconciliation result to its dashboard badge category."""
    result = as_column(result)
    return first_match(
        {
            "match": result == "MATCH",
            "mismatch": result.isin("MISMATCH", "AMOUNT_MISMATCH"),
            "outoforder": result == "OUT_OF_ORDER",
            "large": result == "LARGE_TRANSACTION",
        },
        "missing",
    )


def ledger_result_sql(amount: str) -> str:
    """Return the DuckDB SQL equivalent of ``ledger_result``. The totals may be null if there are no legs."""
    return f"""CASE WHEN coalesce(n_legs, 0) = 0 THEN 'MISSING_INTERNAL'
                    WHEN debit = {amount} AND credit = {amount} THEN 'MATCH'
                    WHEN debit <> credit THEN 'MISMATCH'
                    ELSE 'AMOUNT_MISMATCH' END"""
