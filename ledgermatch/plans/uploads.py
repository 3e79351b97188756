"""Load uploaded files into the stored logs. Loads are idempotent: reloading a file adds no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, coalesce, col, count, desc, lit

from ledgermatch.functions.columns import first_match
from ledgermatch.functions.parsing import parse_amount_sql, parse_id_sql, parse_time_sql
from ledgermatch.operators.joins import (
    semi_join_on_key,
    skew_safe_join,
    null_safe_anti_join,
)
from ledgermatch.operators.ordering import with_global_row_number
from ledgermatch.schemas import (
    CALLBACKS,
    ENTRY_TYPES,
    GATEWAY_UPLOAD,
    LEDGER_UPLOAD,
    LEGS,
    STATUSES,
)
from ledgermatch.sources import cells, scratch
from ledgermatch.sources.books import Books, append, create_working_copy
from ledgermatch.sources.csv_files import (
    GATEWAY_FILE,
    LEDGER_FILE,
    read_upload,
    write_cells,
)

# Deduplication key for callbacks. Also the sort order used to assign ids to new ones.
_CALLBACK_CONTENT_COLUMNS = (
    "log_timestamp",
    "gtw_txn_id",
    "gateway_id",
    "amount",
    "status",
)


def load_callbacks(books: Books, path: str) -> DataFrame:
    """Append new valid callbacks from a gateway file, quarantine invalid rows, and return the appended rows."""
    validation_checks = {
        **cells.id_validation_checks(),
        "BAD_STATUS": cells.is_null_or_not_in("status", STATUSES),
        "BAD_GATEWAY": cells.is_malformed("gateway_id"),
        "BAD_AMOUNT": cells.is_malformed("amount"),
        "BAD_TIME": cells.is_malformed("ts"),
    }
    upload = read_upload(books.spark, path, GATEWAY_FILE)
    validated = scratch.materialize(cells.screen(upload.cells, validation_checks))
    uploaded = cells.normalize_gateway(validated)
    existing = (
        semi_join_on_key(books.callbacks, uploaded, "gtw_txn_id")
        .select(*_CALLBACK_CONTENT_COLUMNS)
        .distinct()
    )
    new_callbacks = null_safe_anti_join(
        uploaded.select(*_CALLBACK_CONTENT_COLUMNS).distinct(),
        existing,
        _CALLBACK_CONTENT_COLUMNS,
    )
    numbered = with_global_row_number(
        new_callbacks,
        _CALLBACK_CONTENT_COLUMNS,
        "log_id",
        after=books.last_id(CALLBACKS),
    )

    run = books.begin("load-callbacks")
    appended, _ = run.write(
        append(CALLBACKS, numbered.withColumn("processed_flag", lit(False))),
        cells.quarantine(cells.GATEWAY_QUARANTINE, validated, run, upload.file_id),
    )
    run.commit()
    return appended


def validate_ledger_lines(
    upload: DataFrame, legs: DataFrame, headers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Deduplicate and validate ledger file lines, adding ``n_copies`` and a rejection ``reason`` (null if valid)."""
    lines = cells.with_parsed_values(
        cells.clean_cells(upload)
        .groupBy(*upload.columns)
        .agg(count("*").alias("n_copies"))
    )
    match_flag = lit(True)
    transaction_id = col("gtw_txn_id").alias("transaction_id")
    posted_legs = legs.select(
        transaction_id, "entry_type", match_flag.alias("is_posted")
    ).distinct()
    joined = (
        skew_safe_join(lines, posted_legs, ["transaction_id", "entry_type"])
        .join(
            headers.select(transaction_id, match_flag.alias("has_header")),
            "transaction_id",
            "left",
        )
        .join(
            accounts.select("account_id", match_flag).toDF(
                "account_id_value", "has_account"
            ),
            "account_id_value",
            "left",
        )
    )
    parse_failures = array(
        *(cells.value(column).isNull() for column in ("account_id", "amount", "ts"))
    )
    is_malformed = (
        first_match(cells.id_validation_checks()).isNotNull()
        | array_contains(parse_failures, True)
        | cells.is_null_or_not_in("entry_type", ENTRY_TYPES)
        | cells.is_null_or_not_in("status", STATUSES)
    )
    reason = first_match(
        {
            "MALFORMED": is_malformed,
            "NOT_POSITIVE": cells.value("amount") <= 0,
            "UNKNOWN_TRANSACTION": col("has_header").isNull(),
            "UNKNOWN_ACCOUNT": col("has_account").isNull(),
            "ALREADY_POSTED": col("is_posted"),
        }
    )
    return joined.select(*lines.columns, reason.alias("reason"))


def load_legs(books: Books, path: str) -> DataFrame:
    """Backfill missing debit or credit legs from a ledger file, and return the decision for each line."""
    upload = read_upload(books.spark, path, LEDGER_FILE)
    validated = scratch.materialize(
        validate_ledger_lines(upload.cells, books.legs, books.headers, books.accounts)
    )
    posting_order = [
        "created_at",
        "gtw_txn_id",
        desc("entry_type"),
        "account_id",
        "amount",
        "status",
    ]
    numbered = with_global_row_number(
        cells.normalize_ledger(validated),
        posting_order,
        "txn_id",
        after=books.last_id(LEGS),
    )

    run = books.begin("load-legs")
    run.write(
        append(LEGS, numbered),
        cells.quarantine(cells.LEDGER_QUARANTINE, validated, run, upload.file_id),
    )
    run.commit()
    return validated.select(
        *LEDGER_FILE.cells,
        "n_copies",
        coalesce("reason", lit("LOADED")).alias("decision"),
    )


def load_gateway_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the uploaded gateway file and append the callbacks missing from the stored log, with new ids."""
    books = create_working_copy(spark, data_dir)
    path = write_cells(
        books.read(GATEWAY_UPLOAD),
        GATEWAY_FILE,
        scratch.create_scoped_dir(spark, "uploads").path,
    )
    return load_callbacks(books, path)


def load_ledger_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ledger entries from the uploaded file, enforcing column and foreign key constraints."""
    books = create_working_copy(spark, data_dir)
    path = write_cells(
        books.read(LEDGER_UPLOAD),
        LEDGER_FILE,
        scratch.create_scoped_dir(spark, "uploads").path,
    )
    return load_legs(books, path)


LOAD_GATEWAY_UPLOAD_SQL = f"""
WITH parsed AS (
    SELECT *, {parse_id_sql("gateway_id")} AS gateway, {parse_amount_sql("amount")} AS money,
           {parse_time_sql("ts")} AS log_timestamp
    FROM ({cells.clean_cells_sql(GATEWAY_UPLOAD)})
),
fresh (gtw_txn_id, gateway_id, amount, status, log_timestamp) AS (
    SELECT transaction_id, gateway, money, status, log_timestamp FROM parsed
    WHERE length(transaction_id) <= 50 AND status IN {STATUSES} AND (gateway_id IS NULL) = (gateway IS NULL)
      AND (amount IS NULL) = (money IS NULL) AND (ts IS NULL) = (log_timestamp IS NULL)
    EXCEPT SELECT gtw_txn_id, gateway_id, amount, status, log_timestamp FROM gateway_logs
)
SELECT (SELECT coalesce(max(log_id), 0) FROM gateway_logs) + row_number() OVER (
           ORDER BY log_timestamp NULLS FIRST, gtw_txn_id, gateway_id NULLS FIRST, amount NULLS FIRST, status
       ) AS log_id, *, false AS processed_flag
FROM fresh
"""

LOAD_LEDGER_UPLOAD_SQL = f"""
WITH lines AS (SELECT *, count(*) AS n_copies FROM ({cells.clean_cells_sql(LEDGER_UPLOAD)}) GROUP BY ALL)
SELECT *, CASE
    WHEN (
        length(transaction_id) <= 50 AND entry_type IN {ENTRY_TYPES} AND status IN {STATUSES}
        AND {parse_id_sql("account_id")} IS NOT NULL AND {parse_amount_sql("amount")} IS NOT NULL
        AND {parse_time_sql("ts")} IS NOT NULL
    ) IS NOT TRUE THEN 'MALFORMED'
    WHEN {parse_amount_sql("amount")} <= 0 THEN 'NOT_POSITIVE'
    WHEN transaction_id NOT IN (SELECT gtw_txn_id FROM gateway_txn) THEN 'UNKNOWN_TRANSACTION'
    WHEN {parse_id_sql("account_id")} NOT IN (SELECT account_id FROM accounts) THEN 'UNKNOWN_ACCOUNT'
    WHEN EXISTS (
        SELECT 1 FROM transaction_log l WHERE l.gtw_txn_id = lines.transaction_id AND l.entry_type = lines.entry_type
    ) THEN 'ALREADY_POSTED'
    ELSE 'LOADED' END AS decision
FROM lines
"""
