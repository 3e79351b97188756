"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Each round range-sorts the pending pieces together with the *gaps* (the remaining capacity of open sequences) and scans
them in descending size order. Each piece is assigned to the smallest gap that fits it. When several pieces compete for
a gap, the first by rank is assigned and the rest fall back to the next larger gaps. Each gap is then reduced by the
tokens assigned to it, and the next round begins.

The scan is equivalent to bracket matching, with gaps as opening brackets and pieces as closing brackets. No task has
to scan the full ordering: a row's nesting level is derived from its rank, and matching rows are adjacent within a
level. Only row counts per size are collected to the driver, at most two counts per token of sequence capacity.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    crc32,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from ledgermatch.llm.corpus import read_table
from ledgermatch.llm.tokens import ID, encode_documents, read_tokenizer
from ledgermatch.operators.joins import union_all
from ledgermatch.sources.scratch import materialize

CAPACITY = 2048
TOLERANCE = 0.002
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def split_into_pieces(encoded_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split each document's ``token_ids`` into pieces of ``capacity`` tokens, with any remainder as the first piece."""
    with_lengths = encoded_df.select(
        "doc_id", "token_ids", expr(f"length(token_ids) DIV {ID.itemsize}").alias("n")
    )
    ends = sequence(
        (col("n") - 1) % capacity + 1, col("n"), lit(capacity).cast("bigint")
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    return with_lengths.select("*", posexplode(ends).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        substring("token_ids", start * ID.itemsize + 1, length * ID.itemsize).alias(
            "token_ids"
        ),
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to narrow rows with a ``length`` from 1 to ``capacity``.

    Ties in length are broken by the row's columns, so the result is independent of partitioning. Iteration stops once
    further rounds could save at most ``tolerance`` of all sequences; the remaining pieces are then packed sequentially
    into new sequences.
    """
    input_df = pieces.drop("sequence_id", "offset")
    active_df = materialize(
        input_df.select(
            col("length").cast("int").alias("size"), struct("*").alias("row")
        )
    ).withColumn("sequence_id", lit(None).cast("bigint"))
    assigned_dfs, n_sequences = [], 0
    while True:
        ranked_df, piece_counts, gap_counts = _rank_within_size(active_df, capacity)
        n_new = _min_new_sequences(piece_counts, gap_counts)
        next_fit_df, n_next_fit = _pack_into_new_sequences(
            ranked_df.filter("is_piece"), piece_counts, n_sequences
        )
        if n_next_fit - n_new <= tolerance * (n_sequences + n_new):
            return union_all([*assigned_dfs, next_fit_df]).select(
                "row.*", "sequence_id", col("offset").cast("bigint")
            )
        matched_df = materialize(
            _match_pieces_to_gaps(
                ranked_df,
                piece_counts,
                gap_counts,
                range(n_sequences, n_sequences + n_new),
            )
        )
        n_sequences += n_new
        assigned_dfs.append(matched_df.filter("offset IS NOT NULL"))
        active_df = matched_df.filter("offset IS NULL").drop("offset")


def _rank_within_size(
    df: DataFrame, capacity: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Add each row's ``rank`` among pieces or gaps of the same size. Also return the piece and gap counts by size."""
    sort_cols = ["is_piece", "size", "sequence_id", "row"]
    partitioned_df = df.withColumn(
        "is_piece", isnull("sequence_id")
    ).repartitionByRange(*sort_cols)
    position_cols = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumns(position_cols)
    )
    runs = (
        indexed_df.groupBy("slice", "is_piece", "size")
        .agg(count("*"), F.min("place").alias("first"))
        .collect()
    )
    runs.sort(key=lambda run: run.first)
    counts, start_indices = np.zeros((2, 2, capacity + 1), np.int64)
    partition_offsets = [0] * (runs[-1].slice + 1 if runs else 0)
    rows_seen = 0
    for partition_id, is_piece, size, n_rows, first_row_id in runs:
        if size is None or not 1 <= size <= capacity:
            raise ValueError(
                f"a piece of length {size} does not fit sequences of 1 to {capacity} tokens"
            )
        partition_offsets[partition_id] = rows_seen - first_row_id
        start_indices[int(is_piece), size] = rows_seen - counts[int(is_piece), size]
        counts[int(is_piece), size] += n_rows
        rows_seen += n_rows
    start_index = when(
        col("is_piece"), _array_lookup(start_indices[1], "size")
    ).otherwise(_array_lookup(start_indices[0], "size"))
    return (
        indexed_df.withColumn(
            "rank",
            col("place") + _array_lookup(partition_offsets, "slice") - start_index,
        ),
        counts[1],
        counts[0],
    )


def _array_lookup(values: Sequence[int], index_col: str) -> Column:
    return get(
        from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>"),
        col(index_col),
    )


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, using token and piece counts at or above each piece length."""
    capacity, lower_bound = len(piece_counts) - 1, 0
    for min_size in np.flatnonzero(piece_counts):
        sizes = np.arange(min_size, capacity + 1)
        pieces = piece_counts[min_size:]
        gaps = gap_counts[min_size:]
        token_bound = -((gaps - pieces) @ sizes // capacity)
        count_bound = -(
            (gaps @ (sizes // min_size) - pieces.sum()) // (capacity // min_size)
        )
        lower_bound = max(lower_bound, token_bound, count_bound)
    return int(lower_bound)


def _match_pieces_to_gaps(
    ranked_df: DataFrame,
    piece_counts: np.ndarray,
    gap_counts: np.ndarray,
    new_ids: range,
) -> DataFrame:
    """Run one matching round and return assigned pieces with their ``offset``, unassigned pieces and usable gaps.

    Short pieces of equal length are assigned in bundles to reduce the number of rounds. A bundle has fewer pieces than
    the average gap has yet to receive, and at most half as many tokens, which reserves short pieces for small gaps.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    min_size = int(np.flatnonzero(piece_counts)[0])
    n_gaps = gap_counts[min_size:].sum() + len(new_ids)
    max_bundle_tokens = piece_counts @ sizes // n_gaps // 2
    pieces_per_bundle = (
        np.minimum(piece_counts, max_bundle_tokens // sizes.clip(1))
        .clip(max=piece_counts.sum() // n_gaps - 1)
        .clip(1)
    )
    steps, levels = _compute_nesting_levels(
        np.concatenate([sizes, sizes * pieces_per_bundle]),
        np.concatenate([gap_counts, -piece_counts // pieces_per_bundle]),
    )

    is_piece = col("is_piece")
    size = col("size")
    rank = col("rank")
    n_bundled = col("bundled")
    run_index = size + is_piece.cast("int") * len(sizes)
    events = ranked_df.withColumns(
        {"run": run_index, "bundled": _array_lookup(pieces_per_bundle, "size")}
    ).select(
        "size",
        "row",
        "sequence_id",
        _array_lookup(steps, "run").alias("step"),
        (
            _array_lookup(levels, "run")
            + expr("IF(is_piece, -(rank DIV bundled), rank + 1)")
        ).alias("level"),
        (rank % n_bundled * size).alias("in_bundle"),
        (
            least(
                n_bundled, _array_lookup(piece_counts, "size") - rank + rank % n_bundled
            )
            * size
        ).alias("bundle_size"),
    )
    empty_sequences = ranked_df.sparkSession.range(
        new_ids.start, new_ids.stop
    ).selectExpr(
        f"{capacity} AS size",
        "id AS sequence_id",
        "-1L AS step",
        f"{new_ids.start} - id AS level",
    )
    # Gaps and bundles alternate within a level, and a level holds at most one gap and one bundle of each size.
    level_window = (
        Window.partitionBy("level")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_gap = col("sequence_id").isNotNull()
    last_gap = last(when(is_gap, struct("sequence_id", "size")), ignorenulls=True).over(
        level_window
    )
    assigned_tokens = lead("bundle_size", default=0).over(
        Window.partitionBy("level").orderBy("step")
    )
    matched_df = union_all([events, empty_sequences]).withColumns(
        {"gap": last_gap, "taken": assigned_tokens}
    )
    return matched_df.select(
        when(is_gap, size - col("taken")).otherwise(size).cast("int").alias("size"),
        "row",
        "gap.sequence_id",
        when(~is_gap, capacity - col("gap.size") + col("in_bundle")).alias("offset"),
    ).filter(size >= min_size)


def _compute_nesting_levels(
    sizes: np.ndarray, level_deltas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's position in descending size order and the nesting level before it.

    ``level_deltas`` holds the number of brackets each run opens (positive) or closes (negative).
    """
    order = np.argsort(-sizes, kind="stable")
    steps = np.argsort(order)
    return steps, np.cumsum(level_deltas[order])[steps] - level_deltas


def _pack_into_new_sequences(
    pieces: DataFrame, piece_counts: np.ndarray, first_id: int
) -> tuple[DataFrame, int]:
    """Pack pieces into new sequences using next-fit decreasing. Return the assignments and the sequence count."""
    capacity = len(piece_counts) - 1
    last_ids, start_offsets = np.zeros((2, capacity + 1), np.int64)
    last_id, used_tokens = first_id - 1, capacity
    for size in np.flatnonzero(piece_counts)[::-1]:
        last_ids[size], start_offsets[size] = last_id, used_tokens
        overflow = piece_counts[size] - (capacity - used_tokens) // size
        if overflow > 0:
            n_full, last_piece_index = divmod(overflow - 1, capacity // size)
            last_id = last_id + 1 + n_full
            used_tokens = (last_piece_index + 1) * size
        else:
            used_tokens += piece_counts[size] * size
    overflow_rank = f"(rank - ({capacity} - fill) DIV size)"
    pieces_per_sequence = f"({capacity} DIV size)"
    assigned_df = pieces.withColumns(
        {
            "last_id": _array_lookup(last_ids, "size"),
            "fill": _array_lookup(start_offsets, "size"),
        }
    ).selectExpr(
        "row",
        f"IF({overflow_rank} < 0, last_id, last_id + 1 + {overflow_rank} DIV {pieces_per_sequence}) AS sequence_id",
        f"IF({overflow_rank} < 0, fill + rank * size, {overflow_rank} % {pieces_per_sequence} * size) AS offset",
    )
    return assigned_df, int(last_id + 1 - first_id)


def pack_sequences(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per packed sequence, with its ``sequence_id``, ``token_ids`` and ordered ``pieces``."""
    split_df = split_into_pieces(encode_documents(docs, tokenizer, end_id), capacity)
    pieces = materialize(split_df.withColumn("number", monotonically_increasing_id()))
    assignments = assign_pieces_to_sequences(
        pieces.select("doc_id", "piece", "length", "number"), capacity
    )
    piece_struct = struct("offset", "doc_id", "piece", "length", "token_ids")
    joined_df = assignments.join(pieces.select("number", "token_ids"), "number")
    sequences = joined_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
        transform("parts", lambda piece: piece.dropFields("token_ids")).alias("pieces"),
    )


def build_packing_layout(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids.

    An empty text produces one piece containing only ``end_id``.
    """
    pieces = split_into_pieces(encode_documents(docs, tokenizer, end_id), capacity)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), capacity
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, splitting only documents that exceed the limit."""
    return build_packing_layout(
        read_table(spark, data_dir, "documents"), read_tokenizer(TOKENIZER)
    )
