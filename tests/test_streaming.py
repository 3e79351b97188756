"""Test behaviour across micro-batches. Each job stops after processing its input and restarts for the next."""

from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgermatch.functions.clock import HOUR
from ledgermatch.plans.judging import classification_sql, filter_unprocessed
from ledgermatch.schemas import CALLBACKS, HEADERS, LEGS
from ledgermatch.sources.books import Books, append
from ledgermatch.sources.cells import GATEWAY_QUARANTINE
from ledgermatch.sources.csv_files import GATEWAY_FILE, stream_files
from ledgermatch.streaming import alerts, feeds, matching, monitors, payments
from ledgermatch.streaming.replay import run_available_now
from ledgermatch.streaming.sink import upsert_aggregate, read_feed
from tests.support import (
    START,
    account,
    assert_same_rows,
    at,
    collect_by_key,
    callback,
    header,
    make_leg,
    run_sql,
    write_table,
)


class FileStreamSource:
    def __init__(self, spark, source_dir: Path, table):
        source_dir.mkdir()
        self.folder = source_dir
        self.table = table
        self.numbers = count()
        self.stream = read_feed(spark, source_dir, table)

    def send(self, *rows) -> None:
        write_table(self.folder / f"{next(self.numbers)}.parquet", self.table, rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path / table.name, table)


def get_checkpoint_dir(books) -> Path:
    [checkpoint_dir] = (Path(urlparse(books.folder.path).path) / "_streams").iterdir()
    return checkpoint_dir


def delete_last_commit(books) -> None:
    """Delete the last checkpoint commit to simulate a crash after writing a batch, so that Spark replays it."""
    commits_dir = get_checkpoint_dir(books) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def read_state_keys(books, operator_id=0) -> list:
    state_df = (
        books.spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(str(get_checkpoint_dir(books)))
    )
    return [row.key for row in state_df.collect()]


def ids(df) -> list[int]:
    return sorted(row.log_id for row in df.collect())


def test_callback_is_deferred_until_header_arrives_and_replay_is_idempotent(
    spark, make_books, inbox
):
    books = make_books(
        accounts=[account(1, 0)],
        gateway_txn=[header("early")],
        transaction_log=[make_leg(1, "late", 1, "DEBIT")],
    )
    source = inbox(CALLBACKS)
    job = payments.reconcile_stream(source.stream, books, lambda: START)
    source.send(callback(1, "early"), callback(2, "late"))
    run_available_now(job)
    assert ids(filter_unprocessed(books.read(payments.DEFERRED_CALLBACKS))) == [2]

    books.commit(
        "header", append(HEADERS, spark.createDataFrame([header("late")], HEADERS.ddl))
    )
    source.send(callback(3, "early", arrived=5))
    run_available_now(job)
    delete_last_commit(books)
    run_available_now(job)
    expected = {"early": ("MISSING_INTERNAL", 1), "late": ("MISMATCH", 2)}
    assert collect_by_key(books.verdicts, "gtw_txn_id", "result", "job_id") == expected
    assert collect_by_key(books.accounts, "account_id", "balance") == {1: 100}
    assert (
        books.jobs.count() == 2
        and ids(filter_unprocessed(books.read(payments.DEFERRED_CALLBACKS))) == []
    )
    assert collect_by_key(books.callbacks, "log_id", "processed_flag") == {
        1: True,
        2: True,
        3: False,
    }


def test_out_of_order_detection_is_scoped_to_each_micro_batch(make_books, inbox):
    txn_ids = ("first", "second", "third", "fourth")
    books = make_books(
        accounts=[account(1, 0)],
        gateway_txn=[header(txn_id, created=n) for n, txn_id in enumerate(txn_ids)],
    )
    source = inbox(CALLBACKS)
    job = payments.reconcile_stream(source.stream, books, lambda: START)
    source.send(
        callback(1, "second", arrived=10),
        callback(2, "fourth", arrived=11),
        callback(3, "third", arrived=12),
    )
    run_available_now(job)
    source.send(callback(4, "first", arrived=13))
    run_available_now(job)
    results = collect_by_key(books.verdicts, "gtw_txn_id", "result")
    assert [results[txn_id] == "OUT_OF_ORDER" for txn_id in txn_ids] == [
        False,
        False,
        True,
        True,
    ]


def test_only_out_of_order_result_depends_on_batch_boundaries(spark, awkward_dir):
    rows = payments.stream_reconcile(spark, awkward_dir).collect()
    sql_result = run_sql(
        awkward_dir,
        f"WITH {classification_sql()} SELECT gtw_txn_id, log_id, is_large, ledger_result FROM judged",
    )
    assert_same_rows(
        [(row.gtw_txn_id, row.log_id, row.is_large, row.ledger_result) for row in rows],
        sql_result[1],
    )
    for row in rows:
        assert row.result in (
            "OUT_OF_ORDER",
            "LARGE_TRANSACTION" if row.is_large else row.ledger_result,
        )

    _, arrivals = run_sql(
        awkward_dir,
        "SELECT log_id FROM gateway_logs ORDER BY log_timestamp NULLS FIRST, log_id",
    )
    batch_id_by_log_id = {row.log_id: row.batch_id for row in rows}
    batch_ids = [
        batch_id_by_log_id[log_id]
        for (log_id,) in arrivals
        if log_id in batch_id_by_log_id
    ]
    assert batch_ids == sorted(batch_ids) and len(set(batch_ids)) > 1


def test_aggregate_upsert_is_idempotent_on_batch_replay(make_books, inbox):
    books, source = make_books(), inbox(LEGS)
    job = upsert_aggregate(
        monitors.account_positions(source.stream), books, monitors.POSITIONS
    )
    source.send(make_leg(1, "T", 1, "DEBIT"), make_leg(2, "T", 2, "CREDIT"))
    run_available_now(job)
    delete_last_commit(books)
    source.send(make_leg(3, "U", 1, "CREDIT", 30))
    run_available_now(job)
    assert collect_by_key(
        books.read(monitors.POSITIONS), "account_id", "n_legs", "delta"
    ) == {1: (2, -70), 2: (1, 100)}


def test_historical_replay_is_isolated_from_live_job_on_same_dataset(
    spark, make_books, inbox
):
    books = make_books(transaction_log=[make_leg(1, "stored", 5, "CREDIT")])
    source = inbox(LEGS)
    source.send(make_leg(2, "live", 1, "DEBIT"))
    run_available_now(
        upsert_aggregate(
            monitors.account_positions(source.stream), books, monitors.POSITIONS
        )
    )
    assert collect_by_key(
        monitors.stream_account_positions(spark, books.folder.path),
        "account_id",
        "delta",
    ) == {5: 100}
    assert collect_by_key(books.read(monitors.POSITIONS), "account_id", "delta") == {
        1: -100
    }


def test_drops_duplicates_within_two_hours_then_evicts_state(make_books, inbox):
    books, source = make_books(), inbox(CALLBACKS)
    job = feeds.ingest_callbacks(source.stream, books)
    first_callback = callback(1, "T")
    other_callback = callback(5, "U", arrived=9 * HOUR)
    source.send(first_callback, callback(2, None), callback(3, "T", arrived=None))
    run_available_now(job)
    source.send(callback(4, "T", arrived=2 * HOUR - 1), other_callback)
    run_available_now(job)
    assert_same_rows(
        books.read(feeds.PASSED_ON).collect(),
        [first_callback.values(), other_callback.values()],
    )
    assert ids(books.read(feeds.QUARANTINED_CALLBACKS)) == [2, 3]
    assert [
        key.gtw_txn_id
        for operator_id in (0, 1)
        for key in read_state_keys(books, operator_id)
    ] == ["U", "U"]


@pytest.mark.parametrize(
    ("now", "passed"), [(2 * HOUR - 1, [1, 2]), (2 * HOUR + 1, [1, 2, 3])]
)
def test_deduplication_state_expires_just_after_two_hours(
    make_books, inbox, now, passed
):
    books, source = make_books(), inbox(CALLBACKS)
    job = feeds.ingest_callbacks(source.stream, books)
    for rows in (
        [callback(1, "T"), callback(2, "U", arrived=now)],
        [callback(3, "T", arrived=now)],
    ):
        source.send(*rows)
        run_available_now(job)
    assert ids(books.read(feeds.PASSED_ON)) == passed


def test_deduplication_emits_every_transaction_at_least_once(spark, awkward_dir):
    emitted_counts = collect_by_key(
        feeds.stream_dedupe_callbacks(spark, awkward_dir), "gtw_txn_id", "n_passed"
    )
    _, max_counts = run_sql(
        awkward_dir,
        """SELECT gtw_txn_id,
                  CASE WHEN max(log_timestamp) < min(log_timestamp) + INTERVAL 2 HOUR THEN 1 ELSE count(*) END
           FROM gateway_logs WHERE gtw_txn_id IS NOT NULL AND log_timestamp IS NOT NULL GROUP BY gtw_txn_id""",
    )
    assert len(emitted_counts) == len(max_counts) and all(
        1 <= emitted_counts[txn_id] <= limit for txn_id, limit in max_counts
    )


def test_velocity_windows_aggregate_across_batches_then_expire(make_books, inbox):
    books, source = make_books(), inbox(HEADERS)
    job = upsert_aggregate(
        monitors.find_high_velocity_windows(source.stream),
        books,
        monitors.VELOCITY_ALERTS,
    )
    source.send(*(header(f"T{offset}", 1, 2, created=offset) for offset in (0, 1, 599)))
    run_available_now(job)
    source.send(
        header("U", 1, 2, created=599),
        header("V", 1, 3, created=599),
        header("W", 7, 3, created=HOUR),
    )
    run_available_now(job)
    assert books.read(monitors.VELOCITY_ALERTS).collect() == [(1, START, 5, 2, 500)]
    assert {
        key.sender_account_id
        for operator_id in (0, 1)
        for key in read_state_keys(books, operator_id)
    } == {7}


def test_pending_callback_times_out_only_after_deadline(make_books, inbox):
    books, source = make_books(), inbox(CALLBACKS)
    job = alerts.alert_on_timeouts(source.stream, books)
    pending = [
        callback(1, "stuck", status="PENDING"),
        callback(2, "slow", status="PENDING"),
    ]
    batches = [
        ([*pending, callback(3, "tie", arrived=HOUR)], []),
        (
            [
                callback(4, "slow", arrived=HOUR),
                callback(5, "tie", arrived=HOUR, status="PENDING"),
            ],
            [],
        ),
        ([callback(6, "last", arrived=HOUR + 1, status="PENDING")], [1]),
    ]
    for rows, expected_alert_ids in batches:
        source.send(*rows)
        run_available_now(job)
        assert ids(books.read(alerts.TIMEOUT_ALERTS)) == expected_alert_ids
    assert ids(books.read(alerts.TRACKED_CALLBACKS)) == [6]
    alerts.close_timeouts(books)
    assert collect_by_key(books.read(alerts.TIMEOUT_ALERTS), "log_id", "deadline") == {
        1: at(HOUR),
        6: at(2 * HOUR + 1),
    }


@pytest.mark.parametrize("ahead", [CALLBACKS, LEGS], ids=lambda table: table.name)
def test_stream_matching_waits_for_slower_stream(make_books, inbox, ahead):
    books = make_books()
    sources = {table: inbox(table) for table in (CALLBACKS, LEGS)}
    job = matching.match_streams(sources[CALLBACKS].stream, sources[LEGS].stream, books)
    rows_by_table = {
        CALLBACKS: [callback(1, "T"), callback(2, "U", arrived=9 * HOUR)],
        LEGS: [
            make_leg(1, "T", 1, "DEBIT", created=-HOUR),
            make_leg(2, "T", 2, "CREDIT", created=HOUR),
            make_leg(3, "U", 1, "DEBIT", created=9 * HOUR),
        ],
    }
    for table in sorted(sources, key=lambda table: table is not ahead):
        assert ids(books.read(matching.MATCHES)) == []
        sources[table].send(*rows_by_table[table])
        run_available_now(job)
    assert collect_by_key(books.read(matching.MATCHES), "log_id", "result") == {
        1: "MATCH"
    }
    assert {row.gtw_txn_id for row in books.read(matching.MATCH_BUFFER).collect()} == {
        "U"
    }
    matching.close_matching(books)
    assert collect_by_key(books.read(matching.MATCHES), "log_id", "result") == {
        1: "MATCH",
        2: "MISMATCH",
    }


def test_stream_matching_does_not_rewrite_buffered_rows(make_books, inbox):
    books = make_books()
    callback_source = inbox(CALLBACKS)
    current_files = set()
    job = matching.match_streams(callback_source.stream, inbox(LEGS).stream, books)
    for log_id in (1, 2):
        callback_source.send(callback(log_id, "T", arrived=9 * log_id * HOUR))
        run_available_now(job)
        previous_files = current_files
        current_files = set(books.read(matching.MATCH_BUFFER).inputFiles())
        assert previous_files < current_files
    assert ids(books.read(matching.MATCH_BUFFER)) == [1, 2]


def test_csv_upload_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, make_books, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_screen = feeds.cells.screen
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    books = Books(session, make_books().folder.path)
    # Ingestion ignores gateway_id, so use that column to record the partition of each quarantined row.
    partition_id = spark_partition_id().cast("string")
    monkeypatch.setattr(
        feeds.cells,
        "screen",
        lambda df, checks: original_screen(
            df.withColumn("gateway_id", partition_id), checks
        ),
    )
    job = feeds.ingest_uploads(stream_files(session, tmp_path), books)

    def ingest_csv(filename, *lines):
        (tmp_path / filename).write_text(
            "\n".join([",".join(GATEWAY_FILE.headings.values()), *lines])
            if lines
            else ""
        )
        run_available_now(job)

    # These gateway reports and their invalid rows are synthetic test data.
    timestamp = "2024-01-01 00:00:00"
    ingest_csv(
        "large [1] 100%.csv",
        *(
            f"T{n},1,5.00,{'SUCCESS' if n % 2 else 'ODD'},{timestamp}"
            for n in range(2000)
        ),
    )
    assert books.read(GATEWAY_QUARANTINE).select("gateway_id").distinct().count() == 5
    ingest_csv("empty.csv")
    ingest_csv("breaks.csv", f'"two\nlines",1,5.00,FAILED,{timestamp}', "short,1")
    expected = {f"T{n}": "SUCCESS" for n in range(1, 2000, 2)} | {
        "two\nlines": "FAILED"
    }
    assert (
        collect_by_key(
            books.read(feeds.REPORTED_STATE).filter("n_rows = 1"),
            "gtw_txn_id",
            "status",
        )
        == expected
    )
    assert collect_by_key(
        books.read(GATEWAY_QUARANTINE).groupBy("raw_line").count(), "raw_line", "count"
    ) == {None: 1000, "short,1": 1}
