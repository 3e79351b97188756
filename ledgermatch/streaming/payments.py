"""Streaming versions of the two main jobs: callback reconciliation and request posting."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgermatch.functions.columns import or_zero
from ledgermatch.operators.joins import prefilter_by_batch_keys
from ledgermatch.plans.jobs import EVIDENCE, next_job, record
from ledgermatch.plans.judging import (
    classify_batch,
    build_unprocessed_batch,
    filter_unprocessed,
)
from ledgermatch.plans.posting import POSTED, write_postings
from ledgermatch.plans.reconcile import write_outcome
from ledgermatch.policy import PERIOD_CLOSE
from ledgermatch.schemas import CALLBACKS, REQUESTS, Table
from ledgermatch.sources.books import Books, Run, append, upsert, create_working_copy
from ledgermatch.sources.scratch import materialize
from ledgermatch.streaming.replay import replay, create_table_feed
from ledgermatch.streaming.sink import create_batch_writer

# Callbacks that arrived before their header. Each is flagged as processed here once a later batch reconciles it.
DEFERRED_CALLBACKS = Table("callbacks_deferred", CALLBACKS.columns, CALLBACKS.key)


def reconcile_stream(
    callbacks: DataFrame,
    books: Books,
    clock: Callable[[], datetime] = datetime.now,
    accounts: DataFrame | None = None,
) -> DataStreamWriter:
    """Reconcile each micro-batch of callbacks as a separate job, evaluating arrival order within the batch.

    Every callback is appended to the stored log, whether or not it produces a verdict. Callbacks without a header
    are retried in each later batch until it arrives. The large-transfer check uses live balances by default; pass a
    fixed ``accounts`` snapshot to make it independent of batch boundaries.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        job = next_job(books, clock())
        [existing_callbacks] = prefilter_by_batch_keys(
            batch_df, "log_id", books.callbacks
        )
        run.write(
            append(
                CALLBACKS,
                batch_df.dropDuplicates(["log_id"]).join(
                    existing_callbacks, "log_id", "left_anti"
                ),
            )
        )
        new_callbacks = filter_unprocessed(batch_df)
        deferred_callbacks = filter_unprocessed(books.read(DEFERRED_CALLBACKS)).dropna(
            subset="gtw_txn_id"
        )
        candidates = new_callbacks.unionByName(deferred_callbacks)
        headers, legs, verdicts = prefilter_by_batch_keys(
            candidates, "gtw_txn_id", books.headers, books.legs, books.verdicts
        )
        reconcilable_df = materialize(
            build_unprocessed_batch(
                candidates, headers, books.accounts if accounts is None else accounts
            )
        )
        write_outcome(run, job, classify_batch(reconcilable_df, legs, verdicts))

        processed_deferred = deferred_callbacks.join(
            reconcilable_df, "log_id", "left_semi"
        ).withColumn("processed_flag", lit(True))
        deferred_updates = new_callbacks.join(
            reconcilable_df, "log_id", "left_anti"
        ).unionByName(processed_deferred)
        run.write(
            upsert(DEFERRED_CALLBACKS, deferred_updates), record(books, job, "SUCCESS")
        )

    return create_batch_writer(callbacks, books, "reconcile", process_batch)


def post_stream(
    requests: DataFrame, books: Books, clock: Callable[[], datetime] = datetime.now
) -> DataStreamWriter:
    """Post requests against live balances. Requests must arrive in id order."""
    return create_batch_writer(
        requests,
        books,
        "post-stream",
        lambda run, batch_df: write_postings(run, batch_df, clock()),
    )


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored callbacks as a stream, with one final verdict per transaction across restarts."""
    books = create_working_copy(spark, data_dir)
    batch_id = col("job_id") - next_job(books).job_id
    feed = create_table_feed(books, CALLBACKS, "log_timestamp")
    replay(
        reconcile_stream(feed.stream, books, lambda: PERIOD_CLOSE, books.accounts), feed
    )
    evidence = books.read(EVIDENCE).filter(batch_id >= 0)
    return evidence.select(
        "gtw_txn_id",
        "log_id",
        batch_id.alias("batch_id"),
        "is_large",
        "ledger_result",
        "result",
    )


def stream_post_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the submitted requests as a stream, and return each account's final balance and number of payments."""
    books = create_working_copy(spark, data_dir)
    feed = create_table_feed(books, REQUESTS, "request_id")
    replay(post_stream(feed.stream, books, lambda: PERIOD_CLOSE), feed)
    successful_payments = books.read(POSTED).filter(col("status") == "SUCCESS")
    unpivoted_df = successful_payments.unpivot(
        [], ["sender_account_id", "receiver_account_id"], "side", "account_id"
    )
    is_sender = col("side") == "sender_account_id"
    counts = unpivoted_df.groupBy("account_id").agg(
        count_if(is_sender).alias("n_sent"), count_if(~is_sender).alias("n_received")
    )
    return books.accounts.join(counts, "account_id", "left").select(
        "account_id",
        "balance",
        or_zero("n_sent").alias("n_sent"),
        or_zero("n_received").alias("n_received"),
    )
