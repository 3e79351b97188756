"""Skew-tolerant joins and per-key deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgermatch.sources.scratch import materialize

# Row count threshold for broadcasting a narrow DataFrame (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000

# Above this many keys, the false positive rate of a ``KeyBloomFilter`` exceeds 40%.
MAX_BLOOM_FILTER_KEYS = 32 * MAX_BROADCAST_ROWS


def broadcast_if_small(
    df: DataFrame, row_count_bound: int, threshold: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count's upper bound is within ``threshold``; otherwise let Spark decide."""
    return broadcast(df) if row_count_bound <= threshold else df


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with repeated keys to an aggregate that has one row per key.

    Spark splits a skewed join partition only when both sides come directly from a shuffle. An aggregate is already
    partitioned by its key and would be joined in place, sending all rows of a hot key to one task. Wrapping the join
    key in a no-op expression forces a small shuffle of the aggregate, so skewed partitions can still be split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    rekeyed = agg_df.withColumns(
        {key: when(col(key).isNotNull(), col(key)) for key in keys}
    )
    return df.join(rekeyed, keys, how)


def semi_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``. The key may be skewed on both sides."""
    return skew_safe_join(left, right.select(key).distinct(), key, "left_semi").select(
        left.columns
    )


class KeyBloomFilter:
    """A Bloom filter on a batch's keys, used to filter other tables during the scan.

    It has at most ``n_words`` rows of 64 bits, so it can be broadcast regardless of batch size. More keys only raise
    the false positive rate, so an exact join must follow. Null is treated as a regular key value.
    """

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], n_words: int = MAX_BROADCAST_ROWS
    ):
        self._types = {key: batch.schema[key].dataType for key in keys}
        self._n_words = n_words
        word_index, bitmask = self._position()
        self._words = broadcast(
            materialize(
                batch.groupBy(word_index.alias("_word")).agg(
                    bit_or(bitmask).alias("_bits")
                )
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch, plus any false positives."""
        return self._sift(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``candidates``: rows whose key is definitely not in the batch."""
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = self._position()
        missing_bits = bitmask.bitwiseAND(bitwise_not("_bits"))
        return df.join(
            self._words, (word_index == col("_word")) & (missing_bits == 0), how
        )

    def _position(self) -> tuple[Column, Column]:
        """Return a key's word index and two-bit mask. Keys are cast first because the hash depends on the data type."""
        key_hash = xxhash64(
            *(col(key).try_cast(data_type) for key, data_type in self._types.items())
        )
        first_bit, second_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
            )
            for offset in (0, 6)
        )
        return shiftrightunsigned(key_hash, 12) % self._n_words, first_bit.bitwiseOR(
            second_bit
        )


def prefilter_by_batch_keys(
    batch: DataFrame,
    key: str,
    *tables: DataFrame,
    max_rows: int = MAX_BLOOM_FILTER_KEYS,
) -> list[DataFrame]:
    """Drop most rows that cannot match the batch, so that joining a small batch does not shuffle the full history.

    The batch is counted first. Its key hashes, or a ``KeyBloomFilter`` if there are too many, are broadcast to
    filter the tables during the scan. If the batch exceeds ``max_rows``, the tables are returned unfiltered.
    """
    n_rows = batch.count()
    if n_rows > max_rows:
        return list(tables)
    if n_rows > MAX_BROADCAST_ROWS:
        return list(map(KeyBloomFilter(batch, [key]).candidates, tables))
    hashes = broadcast(batch.select(xxhash64(key).alias("_hash")))
    return [
        table.join(hashes, xxhash64(key) == col("_hash"), "left_semi")
        for table in tables
    ]


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no null-safe key match in ``right``. Keys must not be skewed in ``right``."""
    return _null_safe_join(left, right, keys, "left_anti")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a null-safe key match in ``right``, the complement of ``null_safe_anti_join``."""
    return _null_safe_join(left, right, keys, "left_semi")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select([col(key).alias(f"_other_{key}") for key in keys])
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), using partial aggregation before the shuffle."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), using partial aggregation before the shuffle."""
    return _extreme_per_key(df, keys, order_by, F.max)


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    combined, *rest = tables
    for table in rest:
        combined = combined.unionByName(table, allowMissingColumns=True)
    return combined
