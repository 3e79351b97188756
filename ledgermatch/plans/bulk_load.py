"""Bulk loading of data deliveries, with daily control totals for validation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from ledgermatch.functions.clock import truncate_to_day
from ledgermatch.functions.money import total
from ledgermatch.operators.joins import union_all
from ledgermatch.schemas import CALLBACKS, HEADERS, LEGS, Table
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books, append, replace

# Maps each large table to the timestamp column that determines its load day.
TIMESTAMP_COLUMNS = {
    HEADERS: "created_at",
    LEGS: "created_at",
    CALLBACKS: "log_timestamp",
}


def load_delivery(
    books: Books,
    delivery_id: str,
    delivery: Mapping[Table, DataFrame],
    empty_first: bool = False,
) -> None:
    """Load a delivery into its tables atomically. Idempotent: an already loaded ``delivery_id`` is skipped."""
    write_op = replace if empty_first else append
    changes = [write_op(table, table.check(df)) for table, df in delivery.items()]
    if not books.has_run(f"delivery-{delivery_id}"):
        books.commit(f"delivery-{delivery_id}", *changes)


def control_totals(table: Table, df: DataFrame) -> DataFrame:
    """Compute the daily row count, distinct key count and total amount for one of the large tables."""
    daily_totals = df.groupBy(
        truncate_to_day(TIMESTAMP_COLUMNS[table]).alias("load_day")
    ).agg(
        count("*").alias("n_rows"),
        count_distinct(*table.key).alias("n_keys"),
        total().alias("total_amount"),
    )
    return daily_totals.select(lit(table.name).alias("table_name"), "*")


def bulk_load_tables(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2025, 10, 1),
    second_cutoff: date = date(2025, 11, 1),
) -> DataFrame:
    """Copy the large tables to a new store in stages and return control totals to verify each row loaded exactly once.

    The initial extract is overwritten by a full reload up to ``second_cutoff``. The remaining rows are then appended,
    and the append is retried to exercise idempotency.
    """
    source = Books(spark, data_dir)
    target = Books(spark, scratch.create_scoped_dir(spark, "books").path)

    def extract(date_filter) -> dict[Table, DataFrame]:
        return {
            table: source.read(table).filter(date_filter(truncate_to_day(time_col)))
            for table, time_col in TIMESTAMP_COLUMNS.items()
        }

    load_delivery(target, "early", extract(lambda day: day < first_cutoff))
    load_delivery(
        target,
        "reload",
        extract(lambda day: day.isNull() | (day < second_cutoff)),
        empty_first=True,
    )
    incremental_delivery = extract(lambda day: day >= second_cutoff)
    load_delivery(target, "later", incremental_delivery)
    load_delivery(target, "later", incremental_delivery)
    return union_all(
        [control_totals(table, target.read(table)) for table in TIMESTAMP_COLUMNS]
    )


BULK_LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, {time_col}::DATE AS load_day, count(*) AS n_rows,
               count(DISTINCT {table.key[0]}) AS n_keys, coalesce(sum(amount), 0)::DECIMAL(25,2) AS total_amount
        FROM {table.name} GROUP BY load_day"""
    for table, time_col in TIMESTAMP_COLUMNS.items()
)
