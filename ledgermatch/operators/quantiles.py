"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgermatch.operators.ordering import (
    group_sum,
    running_sum,
    with_running_aggregates,
)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with ``n_rows``, ``n_values`` (the non-null count) and the named percentiles.

    Uses the nearest-rank method: percentile p is the value at 1-based rank ``ceil(p * n / 100)``. Spark's built-in
    exact percentile collects a group's values in one task, so this uses a range-partitioned histogram instead.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        count("*").alias("_rows"), count(value_col).alias("_values")
    )
    cumulative = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        _reached=running_sum("_values"),
        n_values=group_sum("_values"),
    )
    percentile_exprs = [
        F.min(
            when(col("_reached") * 100 >= col("n_values") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*keys, "n_values").agg(
        F.sum("_rows").alias("n_rows"), *percentile_exprs
    )
