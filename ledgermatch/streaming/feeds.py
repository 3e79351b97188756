"""Gateway feed ingestion: deduplicate callbacks and load uploaded files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from ledgermatch.functions.parsing import parse_amount_sql, parse_time_sql
from ledgermatch.operators.joins import semi_join_on_key
from ledgermatch.schemas import (
    CALLBACKS,
    COUNT,
    GATEWAY_UPLOAD,
    MONEY,
    STATUSES,
    TEXT,
    TIME,
    Table,
)
from ledgermatch.sources import cells
from ledgermatch.sources.books import Books, Run, append, upsert, create_working_copy
from ledgermatch.sources.csv_files import GATEWAY_FILE, read_file_batch
from ledgermatch.sources.scratch import materialize
from ledgermatch.streaming.replay import create_csv_feed, replay, create_table_feed
from ledgermatch.streaming.sink import event_time, create_batch_writer, salt

PASSED_ON = Table("callbacks_passed_on", CALLBACKS.columns, CALLBACKS.key)
QUARANTINED_CALLBACKS = Table("callbacks_set_aside", CALLBACKS.columns, CALLBACKS.key)

REPORTED_STATE = Table(
    "reported_state",
    {
        "gtw_txn_id": TEXT,
        "status": TEXT,
        "amount": MONEY,
        "log_timestamp": TIME,
        "n_rows": COUNT,
    },
    key=("gtw_txn_id",),
)

DEDUPE_WINDOW = timedelta(hours=2)

_HAS_ID_AND_TIMESTAMP = "gtw_txn_id IS NOT NULL AND log_timestamp IS NOT NULL"


def dedupe_stream(
    callbacks: DataFrame, dedupe_window: timedelta = DEDUPE_WINDOW
) -> DataFrame:
    """Deduplicate a time-ordered callback stream by transaction, within ``dedupe_window`` of event time.

    Spark retains a key for the watermark delay and then waits for the watermark, which lags by the same delay. The
    delay is therefore half of ``dedupe_window``, which is also the allowed lateness for a callback.
    """
    salted_df = callbacks.select(
        "*", event_time("log_timestamp").alias("event_time"), salt("log_id")
    )
    watermarked_df = salted_df.withWatermark(
        "event_time", f"{dedupe_window.total_seconds() / 2} seconds"
    )
    partially_deduped_df = watermarked_df.dropDuplicatesWithinWatermark(
        ["gtw_txn_id", "salt"]
    )
    return partially_deduped_df.dropDuplicatesWithinWatermark(["gtw_txn_id"]).select(
        callbacks.columns
    )


def ingest_callbacks(
    callbacks: DataFrame, books: Books, dedupe_window: timedelta = DEDUPE_WINDOW
) -> DataStreamWriter:
    """Deduplicate and store callbacks, quarantining those with no transaction id or timestamp."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run.write(
            append(PASSED_ON, batch_df.filter(_HAS_ID_AND_TIMESTAMP)),
            append(
                QUARANTINED_CALLBACKS, batch_df.filter(~expr(_HAS_ID_AND_TIMESTAMP))
            ),
        )

    deduped_df = dedupe_stream(callbacks.filter(_HAS_ID_AND_TIMESTAMP), dedupe_window)
    return create_batch_writer(
        deduped_df.unionByName(callbacks.filter(~expr(_HAS_ID_AND_TIMESTAMP))),
        books,
        PASSED_ON.name,
        process_batch,
    )


def merge_reports(state_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each reported transaction's latest state. Break timestamp ties by status priority, then highest amount."""
    updates = REPORTED_STATE.conform(reports.withColumn("n_rows", lit(1)))
    status_priority = -array_position(lit(list(STATUSES)), col("status"))
    grouped = updates.unionByName(
        semi_join_on_key(state_df, updates, "gtw_txn_id")
    ).groupBy("gtw_txn_id")
    return grouped.agg(
        F.max(
            struct(
                "log_timestamp", status_priority.alias("finality"), "amount", "status"
            )
        ).alias("latest"),
        F.sum("n_rows").alias("n_rows"),
    ).select("gtw_txn_id", "latest.*", "n_rows")


def ingest_uploads(files: DataFrame, books: Books) -> DataStreamWriter:
    """Upsert each transaction's latest reported state from a stream of gateway file paths; quarantine invalid rows."""
    validation_checks = {
        **cells.id_validation_checks(),
        "BAD_STATUS": cells.is_null_or_not_in("status", STATUSES),
        "BAD_AMOUNT": cells.is_malformed("amount"),
        "BAD_TIME": cells.value("ts").isNull(),
    }

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        validated_df = materialize(
            cells.screen(read_file_batch(batch_df, GATEWAY_FILE), validation_checks)
        )
        run.write(
            upsert(
                REPORTED_STATE,
                merge_reports(
                    books.read(REPORTED_STATE), cells.normalize_gateway(validated_df)
                ),
            ),
            append(
                cells.GATEWAY_QUARANTINE, cells.get_rejected_rows(validated_df, run)
            ),
        )

    return create_batch_writer(files, books, REPORTED_STATE.name, process_batch)


def stream_dedupe_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored callbacks as a stream, and count the output rows per transaction."""
    books = create_working_copy(
        spark, data_dir, leave_out=[PASSED_ON, QUARANTINED_CALLBACKS]
    )
    feed = create_table_feed(books, CALLBACKS, "log_timestamp")
    replay(ingest_callbacks(feed.stream, books), feed)
    return books.read(PASSED_ON).groupBy("gtw_txn_id").agg(count("*").alias("n_passed"))


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the gateway upload as a series of CSV files, and return each transaction's latest reported state."""
    books = create_working_copy(spark, data_dir, leave_out=[REPORTED_STATE])
    feed = create_csv_feed(books.read(GATEWAY_UPLOAD), GATEWAY_FILE)
    replay(ingest_uploads(feed.stream, books), feed)
    return books.read(REPORTED_STATE)


STREAM_UPLOAD_INGEST_SQL = f"""
WITH parsed AS (
    SELECT *, {parse_amount_sql("amount")} AS money, {parse_time_sql("ts")} AS log_timestamp
    FROM ({cells.clean_cells_sql(GATEWAY_UPLOAD)})
)
SELECT transaction_id AS gtw_txn_id, status, money AS amount, log_timestamp,
       count(*) OVER (PARTITION BY transaction_id) AS n_rows
FROM parsed
WHERE length(transaction_id) <= 50 AND status IN {STATUSES} AND log_timestamp IS NOT NULL
  AND (parsed.amount IS NULL) = (money IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY log_timestamp DESC, status <> 'SUCCESS', status <> 'FAILED', money DESC NULLS LAST
) = 1
"""
