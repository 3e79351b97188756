"""Uniqueness and referential integrity checks. Unlike a database, file-based tables enforce neither constraint."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, spark_partition_id, when

from ledgermatch.operators.joins import union_all
from ledgermatch.schemas import (
    ACCOUNTS,
    BANKS,
    BRANCHES,
    CALLBACKS,
    GATEWAYS,
    HEADERS,
    LEGS,
    REQUESTS,
    STORED_TABLES,
    VERDICTS,
    Table,
)
from ledgermatch.sources.books import Books

ROWS_PER_TASK = 500_000

# The columns that must be unique besides each table's primary key.
_ALTERNATE_KEYS = {
    BANKS: ("bank_code",),
    BRANCHES: ("ifsc",),
    ACCOUNTS: ("acc_no",),
    HEADERS: ("idempotency_key",),
    VERDICTS: ("gtw_txn_id",),
    REQUESTS: ("idempotency_key",),
}
UNIQUE_KEYS = {
    table: (*table.key, *_ALTERNATE_KEYS.get(table, ()))
    for table in (*STORED_TABLES, REQUESTS)
}

# (child table, foreign key column, parent table). Each column references the parent's primary key.
FOREIGN_KEYS = (
    (BRANCHES, "bank_id", BANKS),
    (ACCOUNTS, "bank_id", BANKS),
    (ACCOUNTS, "branch_id", BRANCHES),
    (HEADERS, "gateway_id", GATEWAYS),
    (HEADERS, "sender_account_id", ACCOUNTS),
    (HEADERS, "receiver_account_id", ACCOUNTS),
    (LEGS, "gtw_txn_id", HEADERS),
    (LEGS, "account_id", ACCOUNTS),
    (CALLBACKS, "gtw_txn_id", HEADERS),
    (CALLBACKS, "gateway_id", GATEWAYS),
    (VERDICTS, "gtw_txn_id", HEADERS),
)


def find_duplicate_values(
    df: DataFrame, column: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the duplicate non-null values in ``column`` as strings, with their row counts.

    Spark sizes input partitions by compressed bytes, which for a single key column puts many millions of values in
    one hash table. To avoid this, count the rows first and repartition large tables to about ``rows_per_task`` rows
    per partition.
    """
    values = df.select(col(column).alias("value"), lit(1).alias("n_rows")).dropna()
    n_rows = df.count()
    if n_rows > rows_per_task:
        values = _count_duplicate_candidates(
            values, ceil(n_rows / rows_per_task), rows_per_task
        )
    counts = values.groupBy("value").agg(F.sum("n_rows").alias("n_rows"))
    return counts.filter("n_rows > 1").select(
        col("value").cast("string").alias("key_value"), "n_rows"
    )


def _count_duplicate_candidates(
    values: DataFrame, n_partitions: int, rows_per_task: int
) -> DataFrame:
    """Return partial counts that sum to the exact count of each duplicate value.

    Hot keys, estimated by sampling to have at least a quarter of ``rows_per_task`` rows, are salted with the input
    partition ID. Sampling affects only the partitioning, not the final counts.
    """
    sample = values.sample(min(1.0, 100 / rows_per_task), seed=0)
    hot_keys = sample.groupBy("value").count().filter("count >= 25")
    salt = when(col("count").isNotNull(), spark_partition_id()).alias("part")
    salted = values.join(broadcast(hot_keys), "value", "left").select("value", salt)
    counts = (
        salted.repartition(n_partitions, "value", "part")
        .groupBy("value", "part")
        .agg(count("*").alias("n_rows"))
    )
    return counts.filter("n_rows > 1 OR part IS NOT NULL")


def find_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose ``foreign_key`` is null or has no matching parent row."""
    parent_keys = parent.select(col(parent_key).alias("_parent"))
    return child.join(parent_keys, col(foreign_key) == col("_parent"), "left_anti")


def _label_columns(table: Table, column: str) -> list[Column]:
    return [lit(table.name).alias("table_name"), lit(column).alias("column_name")]


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that violate a primary key or unique constraint."""
    books = Books(spark, data_dir)
    return union_all(
        [
            find_duplicate_values(books.read(table), key).select(
                *_label_columns(table, key), "*"
            )
            for table, keys in UNIQUE_KEYS.items()
            for key in keys
        ]
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with null or unmatched foreign keys, including callbacks excluded from reconciliation."""
    books = Books(spark, data_dir)
    return union_all(
        [
            find_orphans(
                books.read(child), column, books.read(parent), *parent.key
            ).select(
                *_label_columns(child, column),
                col(*child.key).cast("string").alias("row_key"),
                col(column).cast("string").alias("ref_value"),
                when(col(column).isNull(), "NULL_REFERENCE")
                .otherwise("NO_PARENT")
                .alias("reason"),
            )
            for child, column, parent in FOREIGN_KEYS
        ]
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{key}' AS column_name, {key}::VARCHAR AS key_value, count(*) AS n_rows
        FROM {table.name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, keys in UNIQUE_KEYS.items()
    for key in keys
)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child.name}' AS table_name, '{column}' AS column_name, c.{child.key[0]}::VARCHAR AS row_key,
               c.{column}::VARCHAR AS ref_value,
               CASE WHEN c.{column} IS NULL THEN 'NULL_REFERENCE' ELSE 'NO_PARENT' END AS reason
        FROM {child.name} c WHERE NOT EXISTS (SELECT 1 FROM {parent.name} p WHERE p.{parent.key[0]} = c.{column})"""
    for child, column, parent in FOREIGN_KEYS
)
