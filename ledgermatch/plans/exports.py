"""CSV exports: gateway and ledger logs for a time window, and full table dumps for analysts."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from ledgermatch.functions.clock import timestamp_literal, parse_time_bound
from ledgermatch.functions.columns import or_zero
from ledgermatch.operators.joins import union_all
from ledgermatch.schemas import STORED_TABLES
from ledgermatch.session import run_concurrently
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books
from ledgermatch.sources.csv_files import (
    GATEWAY_FILE,
    LEDGER_FILE,
    FileLayout,
    read_cells,
    read_csv,
    write_cells,
    write_csv,
)


def in_window(layout: FileLayout, start: datetime, end: datetime) -> Column:
    """Return whether a log row's timestamp is within the inclusive window, or null if the timestamp is null."""
    return col(layout.time_column).between(
        timestamp_literal(start), timestamp_literal(end)
    )


def export_log(
    rows: DataFrame, layout: FileLayout, start: datetime, end: datetime, folder: str
) -> str:
    return write_cells(
        layout.render(rows.filter(in_window(layout, start, end))), layout, folder
    )


def export_window(
    callbacks: DataFrame, legs: DataFrame, start: str, end: str, folder: str
) -> tuple[str, str]:
    """Export both logs between two ``yyyy-MM-ddTHH:mm`` bounds and return the gateway and ledger paths.

    Each log is filtered on its own timestamp, so a bound can fall between the two legs of a transfer, which then
    appears unbalanced in the export.
    """
    window = parse_time_bound(start), parse_time_bound(end)
    gateway_path, ledger_path = run_concurrently(
        callbacks.sparkSession,
        partial(export_log, callbacks, GATEWAY_FILE, *window, folder),
        partial(export_log, legs, LEDGER_FILE, *window, folder),
    )
    return gateway_path, ledger_path


def catalog_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return all tables and views in the session's current database, keyed by name."""
    return {table.name: spark.table(table.name) for table in spark.catalog.listTables()}


def export_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame] | None = None
) -> dict[str, str]:
    """Export ``tables`` (default: all catalog tables) to one CSV directory each and return the paths by table name."""
    tables = catalog_tables(spark) if tables is None else tables
    paths = run_concurrently(
        spark, *(partial(write_csv, df, folder, name) for name, df in tables.items())
    )
    return dict(zip(tables, paths))


def control_figures(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Count the rows, empty fields and characters in each column of an exported table, in a single scan."""
    df = read_csv(spark, path)
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(column).isNull()).alias("n_empty"),
            or_zero(F.sum(length(column))).alias("n_chars"),
        )
        for column in df.columns
    ]
    return df.agg(array(*column_stats).alias("figures")).select(
        lit(name).alias("table_name"), inline("figures")
    )


def export_window_csv(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-10-01T00:00",
    end: str = "2025-10-31T23:59",
) -> DataFrame:
    """Export both logs for a time window as the CSV pair that file mode reads, and return the exported rows."""
    books = Books(spark, data_dir)
    paths = export_window(
        books.callbacks,
        books.legs,
        start,
        end,
        scratch.create_scoped_dir(spark, "export").path,
    )
    exported_dfs = [
        read_cells(spark, path, layout).withColumn("file_name", lit(layout.name))
        for path, layout in zip(paths, (GATEWAY_FILE, LEDGER_FILE))
    ]
    return union_all(exported_dfs).select(
        "file_name",
        "transaction_id",
        "gateway_id",
        "account_id",
        "entry_type",
        "amount",
        "status",
        "ts",
    )


def export_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored table to CSV and return control totals from the files for checking completeness."""
    books = Books(spark, data_dir)
    tables = {table.name: books.read(table) for table in STORED_TABLES}
    paths = export_tables(spark, scratch.create_scoped_dir(spark, "dump").path, tables)
    return union_all(
        run_concurrently(
            spark,
            *(partial(control_figures, spark, *export) for export in paths.items()),
        )
    )


EXPORT_WINDOW_CSV_SQL = """
SELECT 'gateway_logs' AS file_name, nullif(gtw_txn_id, '') AS transaction_id, gateway_id::VARCHAR AS gateway_id,
       NULL::VARCHAR AS account_id, NULL::VARCHAR AS entry_type, amount::VARCHAR AS amount, status,
       log_timestamp::VARCHAR AS ts
FROM gateway_logs WHERE log_timestamp BETWEEN '2025-10-01 00:00:00' AND '2025-10-31 23:59:00'
UNION ALL
SELECT 'transaction_logs', nullif(gtw_txn_id, ''), NULL, account_id::VARCHAR, entry_type, amount::VARCHAR, status,
       created_at::VARCHAR
FROM transaction_log WHERE created_at BETWEEN '2025-10-01 00:00:00' AND '2025-10-31 23:59:00'
"""

EXPORT_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count(nullif("{column}"::VARCHAR, '')) AS n_empty,
               coalesce(sum(length("{column}"::VARCHAR)), 0)::BIGINT AS n_chars
        FROM {table.name}"""
    for table in STORED_TABLES
    for column in table.columns
)
