"""Per-event inversion counts (out-of-order arrivals), computed without a pairwise self-join."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from ledgermatch.functions.columns import or_zero
from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.operators.ordering import (
    SLICE_COL,
    count_slices,
    repartition_by_slice,
    running_max,
    slice_by,
    with_cross_slice_aggregates,
)
from ledgermatch.sources.scratch import materialize

# Each task holds one slice in memory, at a few hundred bytes per (started, arrived) pair.
SLICE_PAIRS = 1_000_000

_ARRIVAL_SLICE = "_arrival_slice"


def count_inversions(events: DataFrame, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """Count inversions for each distinct pair of the non-null integer columns ``started`` and ``arrived``.

    An event has one inversion for each event that started strictly later and arrived strictly earlier. Returns the
    pairs with inversions, with the number of such events (``n_overtakers``) and their ``latest_start``.

    The pairs are range-partitioned into slices by arrival and, separately, by start. Two inverted events share an
    arrival slice, share only a start slice, or share neither. The first two cases are counted within a slice, and the
    third on a sparse grid of (arrival slice, start slice) cells. The pairs are counted up front to limit each slice
    to about ``slice_pairs`` rows regardless of input size.
    """
    pairs = materialize(
        events.groupBy("started", "arrived").agg(count("*").alias("weight"))
    )
    n_slices = max(pairs.count() // slice_pairs + 1, len(pairs.inputFiles()))
    by_arrival = slice_by(pairs, ["arrived", "started"], n_slices)
    initial_counts = with_cross_slice_aggregates(
        by_arrival, [], latest_start=running_max("started")
    ).withColumns(
        {
            "latest_start": coalesce("latest_start", "started"),
            "n_overtakers": lit(0).cast("bigint"),
        }
    )
    local_counts = _count_within_slices(
        initial_counts.withColumnRenamed(SLICE_COL, _ARRIVAL_SLICE),
        _ARRIVAL_SLICE,
        count_slices(by_arrival),
    )
    by_start = slice_by(local_counts, ["started", "arrived"], n_slices)
    local_counts = _count_within_slices(by_start, SLICE_COL, count_slices(by_start))
    all_counts = skew_safe_join(
        local_counts, _count_across_slices(by_start), [_ARRIVAL_SLICE, SLICE_COL]
    )
    n_inversions = (col("n_overtakers") + or_zero("n_far")).alias("n_overtakers")
    return all_counts.select("started", "arrived", n_inversions, "latest_start").where(
        "n_overtakers > 0"
    )


def _count_within_slices(pairs: DataFrame, slice_col: str, n_slices: int) -> DataFrame:
    """Add within-slice inversions to ``n_overtakers``, without double counting across arrival and start slices."""

    def count_weighted_inversions(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each element's higher-ranked predecessors, comparing at the highest differing bit."""
        counts = np.zeros(len(ranks), dtype=np.int64)
        order = np.arange(len(ranks))
        for bit in reversed(range(int(ranks.max()).bit_length())):
            prefix = ranks[order] >> (bit + 1)
            is_set = (ranks[order] >> bit) & 1
            preceding_weight = (
                np.cumsum(is_set * weights[order]) - is_set * weights[order]
            )
            counts[order] += (1 - is_set) * (
                preceding_weight - preceding_weight[np.searchsorted(prefix, prefix)]
            )
            order = order[np.argsort(ranks[order] >> bit, kind="stable")]
        return counts

    def update_slice_counts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["arrived", "started"])

        def count_inversions_by(*rank_cols: str) -> np.ndarray:
            return count_weighted_inversions(
                pdf.groupby(list(rank_cols)).ngroup().to_numpy(),
                pdf["weight"].to_numpy(),
            )

        pdf["n_overtakers"] += count_inversions_by("started")
        if slice_col == _ARRIVAL_SLICE:
            pdf["latest_start"] = np.maximum(
                pdf["latest_start"], pdf["started"].cummax()
            )
        else:
            pdf["n_overtakers"] -= count_inversions_by(_ARRIVAL_SLICE, "started")
        return pdf

    return (
        repartition_by_slice(pairs, n_slices, slice_col)
        .groupBy(slice_col)
        .applyInPandas(update_slice_counts, pairs.schema)
    )


def expand_cells_by_level(pairs: DataFrame) -> DataFrame:
    """Explode each non-empty grid cell into one row per bit of its start slice ID, with the higher bits as ``prefix``."""
    n_levels = max((pairs.agg(F.max(SLICE_COL)).first()[0] or 0).bit_length(), 1)
    cells = pairs.groupBy(_ARRIVAL_SLICE, SLICE_COL).agg(
        F.sum("weight").alias("weight")
    )
    return cells.withColumn("level", explode(lit(list(range(n_levels))))).selectExpr(
        "*",
        f"shiftright({SLICE_COL}, level + 1) AS prefix",
        f"bit_get({SLICE_COL}, level) AS bit",
    )


def _count_across_slices(pairs: DataFrame) -> DataFrame:
    """Compute ``n_far`` per grid cell: the total weight of cells with an earlier arrival slice and a later start slice.

    Start slice IDs are compared at their highest differing bit, so empty cells cost nothing.
    """
    cells = expand_cells_by_level(pairs)
    keys = ["level", "prefix", _ARRIVAL_SLICE]
    preceding_window = (
        Window.partitionBy("level", "prefix")
        .orderBy(_ARRIVAL_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_starts = cells.groupBy(*keys).agg(
        F.sum(col("weight") * col("bit")).alias("n_far")
    )
    level_counts = cells.where("bit = 0").join(
        later_starts.withColumn("n_far", F.sum("n_far").over(preceding_window)), keys
    )
    return level_counts.groupBy(_ARRIVAL_SLICE, SLICE_COL).agg(
        F.sum("n_far").alias("n_far")
    )
