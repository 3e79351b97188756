"""Exact ranks and running aggregates that avoid sending a whole table or group to a single task.

A standard window sends every row of a group to one task. Here the rows are range-partitioned on both the group keys
and the sort columns into similarly sized partitions, called slices, so a skewed key or timestamp spans many slices.
Each slice is processed independently and then merged with the carry-over from preceding slices. The carry-over has
at most two rows per slice, regardless of input size.

Range boundaries are sampled, so the slices are materialized to keep them stable across downstream stages and
retries after executor loss.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgermatch.functions.columns import ColumnOrName, as_column, or_zero
from ledgermatch.sources.scratch import get_parquet_codec, materialize

SLICE_COL = "_slice"
_GROUP_COL = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a frame from the group's first row to offset ``up_to`` from the current row.

    ``merge`` combines two partial aggregates.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    up_to: int


def _null_safe_add(a: Column, b: Column) -> Column:
    return or_zero(a) + or_zero(b)


def running_sum(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative sum that defaults to 0 when there are no values."""
    return RunningAggregate(
        as_column(value), F.sum, _null_safe_add, 0 if include_current else -1
    )


def running_count() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(lit(1))


def running_min(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    return RunningAggregate(
        as_column(value), F.min, least, 0 if include_current else -1
    )


def running_max(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative maximum. For a struct that starts with the sort columns, this selects the latest row."""
    return RunningAggregate(
        as_column(value), F.max, greatest, 0 if include_current else -1
    )


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over the row's entire group, avoiding a separate aggregation and join."""
    return RunningAggregate(
        as_column(value), F.sum, _null_safe_add, Window.unboundedFollowing
    )


def slice_by(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` and materialize the rows with their slice IDs, which follow the sort order.

    If ``n_slices`` is omitted, Spark chooses the partition count as it does for any shuffle.
    """
    partitioned = (
        df.repartitionByRange(n_slices, *order_by)
        if n_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(SLICE_COL, spark_partition_id()))


def count_slices(sliced: DataFrame) -> int:
    """Count the slices in a ``slice_by`` result, which has one file per slice. Does not trigger a Spark job."""
    return max(len(sliced.inputFiles()), 1)


def repartition_by_slice(
    df: DataFrame, n_slices: int, slice_col: str = SLICE_COL
) -> DataFrame:
    """Put each slice in its own partition. Hash partitioning would send several slices of a hot key to one task."""
    return df.repartitionById(n_slices, slice_col)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, starting at ``after + 1``. Requires one shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = sorted_df.withColumns(
        {SLICE_COL: spark_partition_id(), output_col: monotonically_increasing_id()}
    )
    indexed = materialize(indexed, compression=get_parquet_codec(df.sparkSession))
    slice_stats = sorted(
        indexed.groupBy(SLICE_COL).agg(count("*"), F.min(output_col)).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 0)
    for slice_id, n_rows, first_id in slice_stats:
        offsets[slice_id] = after + 1 - first_id
        after += n_rows
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col(SLICE_COL))
    return indexed.withColumn(output_col, col(output_col) + offset).drop(SLICE_COL)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per group, sorted by ``order_by``.

    Null keys form their own group. If ``keys`` is empty, all rows form a single group.
    """
    sliced = slice_by(df, [*keys, *order_by])
    sliced = repartition_by_slice(
        with_cross_slice_aggregates(sliced, keys, **aggregates), count_slices(sliced)
    )
    slice_window = Window.partitionBy(SLICE_COL, *keys).orderBy(*order_by)
    agg_exprs = {}
    for name, spec in aggregates.items():
        frame = slice_window.rowsBetween(Window.unboundedPreceding, spec.up_to)
        agg_exprs[name] = spec.merge(col(name), spec.aggregate(spec.value).over(frame))
    return sliced.withColumns(agg_exprs).drop(SLICE_COL)


def with_cross_slice_aggregates(
    sliced: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add each aggregate's partial result from other slices, or null if there is none."""
    grouped = sliced.withColumn(
        _GROUP_COL, struct(*keys) if keys else col(SLICE_COL) >= 0
    )
    partial_aggs = grouped.groupBy(SLICE_COL, _GROUP_COL).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    # Only the first and last groups of a slice can span other slices, which bounds the broadcast size.
    summary = struct(_GROUP_COL, *aggregates)
    first_and_last = array_distinct(array(F.min(summary), F.max(summary)))
    boundary_groups = (
        partial_aggs.groupBy(SLICE_COL)
        .agg(first_and_last.alias("_edges"))
        .select(SLICE_COL, inline("_edges"))
    )
    group_window = Window.partitionBy(_GROUP_COL).orderBy(SLICE_COL)
    carry_exprs = {}
    for name, spec in aggregates.items():
        carry_exprs[name] = spec.aggregate(col(name)).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        if spec.up_to == Window.unboundedFollowing:
            following_window = (
                Window.partitionBy(_GROUP_COL)
                .orderBy(desc(SLICE_COL))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            carry_exprs[name] = spec.merge(
                carry_exprs[name], spec.aggregate(col(name)).over(following_window)
            )
    return grouped.join(
        broadcast(boundary_groups.withColumns(carry_exprs)),
        [SLICE_COL, _GROUP_COL],
        "left",
    ).drop(_GROUP_COL)
