"""Cleaning and validation of the raw string fields in uploaded files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit

from ledgermatch.functions.columns import first_match
from ledgermatch.functions.parsing import (
    trim_to_null,
    parse_amount,
    parse_id,
    parse_time,
)
from ledgermatch.schemas import GATEWAY_UPLOAD, LEDGER_UPLOAD, TEXT, Table
from ledgermatch.sources.books import Change, Run, append
from ledgermatch.sources.csv_files import RAW_LINE

MAX_ID_LENGTH = 50

_FINDINGS = dict.fromkeys((RAW_LINE, "reason", "file_id", "run_name"), TEXT)
GATEWAY_QUARANTINE = Table(
    "gateway_quarantine", {**GATEWAY_UPLOAD.columns, **_FINDINGS}
)
LEDGER_QUARANTINE = Table("ledger_quarantine", {**LEDGER_UPLOAD.columns, **_FINDINGS})

_PARSERS = {
    "gateway_id": parse_id,
    "account_id": parse_id,
    "amount": parse_amount,
    "ts": parse_time,
}


def clean_cells(cells: DataFrame) -> DataFrame:
    """Trim every column except ``raw_line`` and convert empty strings to null."""
    return cells.withColumns(
        {column: trim_to_null(column) for column in cells.columns if column != RAW_LINE}
    )


def with_parsed_values(cells: DataFrame) -> DataFrame:
    """Add a parsed ``<column>_value`` for each numeric or timestamp column. Malformed values become null."""
    return cells.withColumns(
        {
            f"{column}_value": _PARSERS[column](column)
            for column in cells.columns
            if column in _PARSERS
        }
    )


def value(column: str) -> Column:
    return col(f"{column}_value")


def is_malformed(column: str) -> Column:
    """Check whether a non-null value failed to parse. Empty values are not considered malformed."""
    return col(column).isNotNull() & value(column).isNull()


def is_null_or_not_in(column: str, allowed: tuple[str, ...]) -> Column:
    return col(column).isNull() | ~col(column).isin(*allowed)


def id_validation_checks() -> dict[str, Column]:
    """Return the conditions that make a transaction id invalid, keyed by rejection reason."""
    return {
        "NO_ID": col("transaction_id").isNull(),
        "ID_TOO_LONG": length("transaction_id") > MAX_ID_LENGTH,
    }


def screen(cells: DataFrame, faults: Mapping[str, Column]) -> DataFrame:
    """Clean, parse and validate each row, setting ``reason`` to the first matching entry in ``faults``."""
    return with_parsed_values(clean_cells(cells)).withColumn(
        "reason", first_match(faults)
    )


def get_rejected_rows(
    validated: DataFrame, run: Run, file_id: str | None = None
) -> DataFrame:
    lineage_columns = {"file_id": lit(file_id), "run_name": lit(run.name)}
    return validated.filter(col("reason").isNotNull()).withColumns(lineage_columns)


def quarantine(table: Table, validated: DataFrame, run: Run, file_id: str) -> Change:
    """Append a file's rejected rows and reasons to the quarantine table, unless an earlier run already did so."""
    is_new_file = run.books.read(table).filter(col("file_id") == file_id).isEmpty()
    return append(
        table, get_rejected_rows(validated, run, file_id).filter(lit(is_new_file))
    )


def normalize_gateway(validated: DataFrame) -> DataFrame:
    """Return the valid rows of a gateway file with the column names and types of the callbacks table."""
    return validated.filter(col("reason").isNull()).select(
        col("transaction_id").alias("gtw_txn_id"),
        value("gateway_id").alias("gateway_id"),
        value("amount").alias("amount"),
        "status",
        value("ts").alias("log_timestamp"),
    )


def normalize_ledger(validated: DataFrame) -> DataFrame:
    """Return the valid rows of a ledger file with the column names and types of the legs table."""
    return validated.filter(col("reason").isNull()).select(
        col("transaction_id").alias("gtw_txn_id"),
        value("account_id").alias("account_id"),
        "entry_type",
        value("amount").alias("amount"),
        "status",
        value("ts").alias("created_at"),
    )


def clean_cells_sql(table: Table, source: str | None = None) -> str:
    """Return the SQL equivalent of ``clean_cells`` for use in SQL query definitions."""
    select_list = ", ".join(
        f"nullif(trim({column}, ' '), '') AS {column}" for column in table.columns
    )
    return f"SELECT {select_list} FROM {source or table.name}"
