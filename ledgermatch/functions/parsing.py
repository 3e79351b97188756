"""Strict parsing of user-entered or uploaded text. Malformed input yields null instead of failing the job.

A plain cast is too permissive for money: it would accept ``1e3`` and round ``1.005`` to ``1.01``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, when

from ledgermatch.functions.columns import ColumnOrName, as_column
from ledgermatch.schemas import ID, MONEY, TIME

AMOUNT_PATTERN = "-?[0-9]{1,13}([.][0-9]{1,2})?"
ID_PATTERN = "[0-9]{1,18}"
TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(as_column(text)), lit(""))


def parse_amount(text: ColumnOrName) -> Column:
    return _parse(as_column(text), AMOUNT_PATTERN, MONEY)


def parse_id(text: ColumnOrName) -> Column:
    return _parse(as_column(text), ID_PATTERN, ID)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp. Invalid calendar dates, including year 0, yield null."""
    return when(
        ~as_column(text).startswith("0000"), _parse(as_column(text), TIME_PATTERN, TIME)
    )


def like_to_regex(text: str) -> str:
    """Convert a LIKE pattern to a regex that ignores ASCII case: ``_`` matches one character, ``%`` zero or more."""
    wildcards = {"_": ".", "%": ".*"}
    return "(?is)" + "".join(
        wildcards.get(character, rf"\x{{{ord(character):x}}}") for character in text
    )


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_amount_sql(text: str) -> str:
    """Return the DuckDB SQL equivalent of ``parse_amount``."""
    return f"CASE WHEN regexp_full_match({text}, '{AMOUNT_PATTERN}') THEN TRY_CAST({text} AS DECIMAL(15,2)) END"


def parse_id_sql(text: str) -> str:
    """Return the DuckDB SQL equivalent of ``parse_id``."""
    return f"CASE WHEN regexp_full_match({text}, '{ID_PATTERN}') THEN TRY_CAST({text} AS BIGINT) END"


def parse_time_sql(text: str) -> str:
    """Return the DuckDB SQL equivalent of ``parse_time``."""
    well_formed = (
        f"regexp_full_match({text}, '{TIME_PATTERN}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {well_formed} THEN TRY_CAST({text} AS TIMESTAMP) END"
