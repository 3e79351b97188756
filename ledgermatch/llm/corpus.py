"""Helpers for reading corpus tables and joining results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, translate, xxhash64

from ledgermatch.functions.columns import ColumnOrName
from ledgermatch.operators.joins import broadcast_if_small
from ledgermatch.sources.scratch import materialize

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, _CAPITALS, _CAPITALS.lower())


def document_join_key(*extra_key_cols: str) -> Column:
    """Build a non-null join key that distinguishes different texts even if their ids are duplicated or null.

    ``extra_key_cols`` lists any additional columns that the result depends on.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_key_cols).alias(
        "document"
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join wide rows to a narrow summary, which is counted first and broadcast if small to avoid shuffling ``df``."""
    summary = materialize(summary)
    return df.join(broadcast_if_small(summary, summary.count()), on, how)


def drop_documents(
    docs: DataFrame, excluded_keys: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` column of ``excluded_keys``, preserving all input columns."""
    keyed = docs.select(document_join_key(*extra_key_cols), struct("*").alias("row"))
    return join_summary(
        keyed, excluded_keys.select("document").distinct(), "document", "left_anti"
    ).select("row.*")
