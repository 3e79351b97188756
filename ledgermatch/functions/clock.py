"""Wall-clock arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    make_dt_interval,
    pmod,
    trunc,
    when,
)

from ledgermatch.functions.columns import ColumnOrName, as_column
from ledgermatch.schemas import TIME

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a wall-clock timestamp literal truncated to whole seconds."""
    return lit(timestamp.isoformat(" ", "seconds")).cast(TIME)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return as_column(timestamp) + make_dt_interval(secs=lit(seconds))


def seconds_since_year_one(timestamp: ColumnOrName) -> Column:
    """Return seconds since the start of year 1. This epoch keeps the value positive for any real-world timestamp."""
    return seconds_between(timestamp_literal(datetime.min), timestamp)


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains ``seconds``."""
    return floor(seconds / period_seconds)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_period(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``period_seconds``, such as the start of the hour."""
    return as_column(timestamp) - make_dt_interval(
        secs=pmod(seconds_since_year_one(timestamp), lit(period_seconds))
    )


def time_ago(timestamp: ColumnOrName, now: datetime) -> Column:
    """Format elapsed time in its largest whole unit, such as ``5m ago``. Future timestamps yield negative seconds."""
    age = seconds_between(timestamp, timestamp_literal(now))

    def format_age(unit_seconds: int, suffix: str) -> Column:
        return concat(
            period_index(age, unit_seconds).cast("string"), lit(f"{suffix} ago")
        )

    return (
        when(age < MINUTE, format_age(1, "s"))
        .when(age < HOUR, format_age(MINUTE, "m"))
        .when(age < DAY, format_age(HOUR, "h"))
        .otherwise(format_age(DAY, "d"))
    )


def parse_time_bound(text: str) -> datetime:
    """Parse a time range bound such as ``2025-10-01T09:30`` as the start of that minute."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}", text):
        raise ValueError(f"a bound must look like 2025-10-01T09:30, not {text!r}")
    return datetime.fromisoformat(text)
