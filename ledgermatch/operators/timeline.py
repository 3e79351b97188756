"""Time-range joins, as-of joins and sessionization without a per-key Cartesian product.

Timestamps have one-second resolution. Each operator pre-aggregates its input to at most one row per key and second,
so window partition size is bounded by the time span rather than by the key's row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lag, lit, sequence, struct, when

from ledgermatch.functions.clock import (
    DAY,
    seconds_since_year_one,
    period_index,
    seconds_between,
)
from ledgermatch.functions.columns import (
    ColumnOrName,
    as_column,
    is_true,
    or_zero,
    zero_fill_exprs,
)
from ledgermatch.operators.joins import skew_safe_join, union_all

_SECOND = "_second"
_BLOCK = "_block"
_IS_QUERY_ROW = "_asked"


@dataclass(frozen=True)
class TimeRangeAggregate:
    """An aggregate over the events from ``start`` to ``end`` seconds after a row's timestamp, inclusive.

    ``per_second`` pre-aggregates the values in each second, and ``read`` computes the result over the key's window.
    """

    value: Column
    start: int
    end: int
    per_second: Callable[[Column], Column]
    read: Callable[[Column, WindowSpec], Column]


def sum_within(value: ColumnOrName, start: int, end: int) -> TimeRangeAggregate:
    """Define a sum over the events in the range, defaulting to 0 if there are none."""

    def evaluate(values: Column, window: WindowSpec) -> Column:
        # Subtract two cumulative sums: Spark recomputes a sliding frame per row but updates a growing one incrementally.
        return F.sum(values).over(_cumulative_window(window, end)) - or_zero(
            F.sum(values).over(_cumulative_window(window, start - 1))
        )

    return TimeRangeAggregate(as_column(value), start, end, F.sum, evaluate)


def count_within(start: int, end: int) -> TimeRangeAggregate:
    return sum_within(lit(1), start, end)


def latest_within(value: ColumnOrName, start: int, end: int) -> TimeRangeAggregate:
    """Select the last non-null value in the range, or null. Ties within a second resolve to the minimum value."""

    def evaluate(values: Column, window: WindowSpec) -> Column:
        last = F.max(_timestamped_value(values)).over(_cumulative_window(window, end))
        return when(last[_SECOND] >= col(_SECOND) + start, last["value"])

    return TimeRangeAggregate(as_column(value), start, end, F.min, evaluate)


def earliest_within(value: ColumnOrName, start: int, end: int) -> TimeRangeAggregate:
    """Select the first non-null value in the range, or null. Ties within a second resolve to the minimum value."""

    def evaluate(values: Column, window: WindowSpec) -> Column:
        first = F.min(_timestamped_value(values)).over(
            window.orderBy(desc(_SECOND)).rangeBetween(
                Window.unboundedPreceding, -start
            )
        )
        return when(first[_SECOND] <= col(_SECOND) + end, first["value"])

    return TimeRangeAggregate(as_column(value), start, end, F.min, evaluate)


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.orderBy(_SECOND).rangeBetween(Window.unboundedPreceding, offset)


def _timestamped_value(values: Column) -> Column:
    return when(values.isNotNull(), struct(_SECOND, values.alias("value")))


def join_time_range(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_time: str,
    **aggregates: TimeRangeAggregate
) -> DataFrame:
    """Add time-range aggregates over the events matching each row's join keys. Null keys and timestamps never match."""
    second = col(_SECOND)
    query_rows = df.withColumn(_SECOND, seconds_since_year_one(row_time))
    value_cols = [spec.value.alias(name) for name, spec in aggregates.items()]
    timeline = union_all(
        [
            events.select(
                *on,
                seconds_since_year_one(event_time).alias(_SECOND),
                lit(False).alias(_IS_QUERY_ROW),
                *value_cols
            ),
            query_rows.select(*on, _SECOND, lit(True).alias(_IS_QUERY_ROW)),
        ]
    )
    by_second = timeline.dropna(subset=[*on, _SECOND]).groupBy(*on, _SECOND)
    by_second = by_second.agg(
        F.max(_IS_QUERY_ROW).alias(_IS_QUERY_ROW),
        *(spec.per_second(name).alias(name) for name, spec in aggregates.items())
    )

    # Partition each key into time blocks. Rows near a boundary are replicated to the adjacent block whose ranges cover them.
    min_offset = min(0, *(spec.start for spec in aggregates.values()))
    max_offset = max(0, *(spec.end for spec in aggregates.values()))
    block_seconds = max(DAY, 4 * (max_offset - min_offset))
    block_ids = sequence(
        period_index(second - max_offset, block_seconds),
        period_index(second - min_offset, block_seconds),
    )
    block_window = Window.partitionBy(*on, _BLOCK)
    range_aggs = (
        by_second.withColumn(_BLOCK, explode(block_ids))
        .withColumns(
            {
                name: spec.read(col(name), block_window)
                for name, spec in aggregates.items()
            }
        )
        .filter(
            col(_IS_QUERY_ROW) & (col(_BLOCK) == period_index(second, block_seconds))
        )
        .select(*on, _SECOND, *aggregates)
    )
    sum_cols = [name for name, spec in aggregates.items() if spec.per_second is F.sum]
    return (
        skew_safe_join(query_rows, range_aggs, [*on, _SECOND])
        .withColumns(zero_fill_exprs(*sum_cols))
        .select(*df.columns, *aggregates)
    )


def session_bucket(time_col: ColumnOrName, gap_seconds: int) -> Column:
    """Return the index of a time bucket narrow enough that all of a key's rows in it belong to one session."""
    return period_index(seconds_since_year_one(time_col), gap_seconds + 1).alias(
        "period"
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate per key and ``session_bucket``, adding the ``order_by`` values of the session's first row as ``opener``.

    The first ``order_by`` column must be a non-null timestamp. A new session starts when consecutive rows are more
    than ``gap_seconds`` apart. Only the buckets are sorted, not the individual rows.
    """
    time_col = order_by[0]
    buckets = df.groupBy(*keys, session_bucket(time_col, gap_seconds)).agg(
        F.min(struct(*order_by)).alias("_first"),
        F.max(time_col).alias("_last"),
        *aggregates
    )
    window = Window.partitionBy(*keys).orderBy("period")
    is_same_session = is_true(
        seconds_between(lag("_last").over(window), col("_first")[time_col])
        <= gap_seconds
    )
    session_starts = buckets.withColumn("opener", when(~is_same_session, col("_first")))
    return session_starts.withColumn(
        "opener", F.last("opener", ignorenulls=True).over(window)
    ).drop("_first", "_last")
