"""Import and export the payment tables over JDBC."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgermatch.operators.ledger import join_ledger_totals
from ledgermatch.schemas import (
    ACCOUNTS,
    CALLBACKS,
    HEADERS,
    ID,
    LEGS,
    MONEY,
    VERDICTS,
    Table,
)
from ledgermatch.session import run_concurrently
from ledgermatch.sources.books import Books, replace
from ledgermatch.sources.jdbc import Database, embedded_database
from ledgermatch.sources.scratch import materialize

URL_SETTING = "spark.ledgermatch.jdbc.url"

RUN_INPUTS = (CALLBACKS, HEADERS, ACCOUNTS, LEGS)

# Widths of the non-nullable string columns. Other string columns use the database's default text type.
_TEXT_WIDTHS = {
    CALLBACKS: {"status": 10},
    HEADERS: {"gtw_txn_id": 50, "idempotency_key": 100, "status": 10},
    ACCOUNTS: {"acc_no": 30, "account_type": 10},
    LEGS: {"gtw_txn_id": 50, "entry_type": 10, "status": 10},
}


def write_database_tables(
    books: Books, database: Database, tables: Sequence[Table] = RUN_INPUTS
) -> None:
    """Overwrite each database table with its contents in ``books``."""

    def write_table(table: Table) -> None:
        # Double the width: some databases count a character outside the Basic Multilingual Plane as two.
        column_types = {
            column: f"VARCHAR({2 * width})"
            for column, width in _TEXT_WIDTHS.get(table, {}).items()
        }
        database.reload(books.read(table), table.name, column_types)
        database.ensure_index(table.name, *table.key)

    run_concurrently(books.spark, *(partial(write_table, table) for table in tables))


def read_database_table(database: Database, table: Table) -> DataFrame:
    """Read a full database table and cast it to the schema of ``table``. The read is partitioned if the key is numeric.

    Older databases have no ``job_id`` column on verdicts, so it is filled with null.
    """
    [key] = table.key
    df = database.read_table(table.name, key if table.columns[key] == ID else None)
    return table.conform(
        df if "job_id" in df.columns else df.withColumn("job_id", lit(None))
    )


def import_database_tables(
    database: Database, books: Books, tables: Sequence[Table] = (*RUN_INPUTS, VERDICTS)
) -> None:
    """Atomically overwrite the given tables in ``books`` with their contents in the database."""
    books.commit(
        "pull",
        *(replace(table, read_database_table(database, table)) for table in tables),
    )


def read_unprocessed_batch(database: Database) -> DataFrame:
    """Read unprocessed callbacks with header creation time and sender balance, pushing the joins down to the database.

    Database collations may ignore case or trailing spaces, so the join keys are compared again in Spark.
    """
    q = database.quote
    query = f"""
        SELECT {", ".join(f"c.{q(column)}" for column in CALLBACKS.columns)}, h.{q("gtw_txn_id")} AS {q("header_id")},
               h.{q("created_at")}, h.{q("sender_account_id")}, a.{q("balance")}
        FROM {CALLBACKS.name} c
        JOIN {HEADERS.name} h ON h.{q("gtw_txn_id")} = CAST(c.{q("gtw_txn_id")} AS CHAR(100))
        JOIN {ACCOUNTS.name} a ON a.{q("account_id")} = h.{q("sender_account_id")}
        WHERE NOT c.{q("processed_flag")}"""
    df = materialize(
        database.read_query(query, "log_id", database.bounds(CALLBACKS.name, "log_id"))
    )
    return df.filter(col("gtw_txn_id") == col("header_id")).select(
        *CALLBACKS.columns,
        "created_at",
        "sender_account_id",
        col("balance").cast(MONEY).alias("sender_balance"),
    )


def load_and_extract(books: Books, database: Database) -> DataFrame:
    """Load a run's input tables into the database, then read back the batch with each transaction's ``n_legs``."""
    write_database_tables(books, database)
    batch = read_unprocessed_batch(database)
    return join_ledger_totals(
        batch, read_database_table(database, LEGS), repeats=True
    ).select(*batch.columns, "n_legs")


def run_with_database(
    spark: SparkSession, database: Database | None, job: Callable[[Database], DataFrame]
) -> DataFrame:
    """Run a job against ``database``, falling back to the one configured in ``spark.ledgermatch.jdbc.url``.

    If neither is set, a local session uses an embedded database that exists only for the duration of the job.
    """
    url = spark.conf.get(URL_SETTING, None)
    if database or url:
        return job(database or Database(spark, url))
    with embedded_database(spark) as embedded:
        return materialize(job(embedded))


def database_load_and_extract(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Bulk load the payment tables into a database, and read the input of a reconciliation run back from it."""
    return run_with_database(
        spark, database, partial(load_and_extract, Books(spark, data_dir))
    )


DATABASE_LOAD_AND_EXTRACT_SQL = """
SELECT l.*, h.created_at, h.sender_account_id, a.balance AS sender_balance,
       (SELECT count(*) FROM transaction_log t WHERE t.gtw_txn_id = l.gtw_txn_id) AS n_legs
FROM gateway_logs l JOIN gateway_txn h USING (gtw_txn_id) JOIN accounts a ON a.account_id = h.sender_account_id
WHERE NOT l.processed_flag
"""
