"""Tests for CSV exports, uploads and file mode. The malformed lines are synthetic test data."""

import csv
from pathlib import Path

import pytest

from ledgermatch.plans import exports, uploads
from ledgermatch.sources.cells import GATEWAY_QUARANTINE, LEDGER_QUARANTINE
from ledgermatch.sources.csv_files import GATEWAY_FILE, read_csv, read_upload, write_csv
from tests.support import (
    account,
    assert_same_rows,
    at,
    collect_by_key,
    callback,
    header,
    make_leg,
    money,
)

GATEWAY_CSV = """Status,Note,Timestamp,Amount,Gateway ID,Transaction ID
SUCCESS,"two
lines",2025-10-15 12:00:00, 1000.00 ,1,paid
PENDING,,2025-10-15 12:00:01,1000,1,pending
PENDING,,2025-10-15 12:00:01,1000.0,01,pending
SUCCESS,,2025-10-15 12:00:02,"1,000",1,garbled
SUCCESS,,2025-10-15 12:00:03,5,1,
"""

LEDGER_CSV = """Transaction ID,Account ID,Type,Amount,Status,Timestamp
paid,1,DEBIT,1000.00,SUCCESS,2025-10-15 12:00:00
paid,2,CREDIT,1000.00,SUCCESS,2025-10-15 12:00:01
pending,2,CREDIT,1000.00,SUCCESS,yesterday
"""


@pytest.fixture
def files(tmp_path):
    """Write the gateway and ledger CSVs like spreadsheet exports, with a byte order mark and CRLF line endings."""
    paths = {
        "gateway_path": tmp_path / "gateway.csv",
        "ledger_path": tmp_path / "ledger.csv",
    }
    for path, text in zip(paths.values(), (GATEWAY_CSV, LEDGER_CSV)):
        path.write_text(text, encoding="utf-8-sig", newline="\r\n")
    return paths


def read_csv_rows(folder) -> list[list[str]]:
    files = sorted(Path(folder).glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.reader(file.open(newline="", encoding="utf-8"))
    ]


def test_special_characters_round_trip_through_spark_and_standard_csv_readers(
    spark, tmp_path
):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " padded ",
        '"',
        '""',
        '",',
        "\\",
        '\\"',
        "#",
        "\0",
        "﻿",
        "é😀",
        "\t",
    ]
    rows = [(first, last) for first in texts for last in texts]
    path = write_csv(
        spark.createDataFrame(rows, "first string, last string").coalesce(1),
        tmp_path,
        "texts",
    )
    assert_same_rows(read_csv(spark, path).collect(), rows)
    assert_same_rows(read_csv_rows(path)[1:], rows)


def test_export_includes_both_bounds_and_overwrites_previous_export(
    make_books, tmp_path
):
    books = make_books(
        gateway_logs=[
            callback(t, f"T{t}", None if t else 5, t) for t in (-1, 0, 60, 61)
        ]
    )
    logs = books.callbacks, books.legs
    exports.export_window(*logs, "2025-01-01T00:00", "2026-01-01T00:00", tmp_path)
    gateway_path, ledger_path = exports.export_window(
        *logs, "2025-10-15T12:00", "2025-10-15T12:01", tmp_path
    )
    assert read_csv_rows(gateway_path) == [
        ["Transaction ID", "Gateway ID", "Amount", "Status", "Timestamp"],
        ["T0", "1", "5.00", "SUCCESS", "2025-10-15 12:00:00"],
        ["T60", "1", "", "SUCCESS", "2025-10-15 12:01:00"],
    ]
    assert read_csv_rows(ledger_path) == [
        ["Transaction ID", "Account ID", "Type", "Amount", "Status", "Timestamp"]
    ]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = write_csv(spark.range(1, numPartitions=1), tmp_path, "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        write_csv(
            spark.range(1).selectExpr("string(raise_error('made-up failure')) AS id"),
            tmp_path,
            "numbers",
        )
    assert read_csv_rows(path) == [["id"], ["0"]] and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["numbers"]


def test_export_tables_defaults_to_catalog_tables(spark, tmp_path):
    session = spark.newSession()
    session.range(1, numPartitions=1).createTempView("numbers")
    assert {
        name: read_csv_rows(path)
        for name, path in exports.export_tables(session, tmp_path).items()
    } == {"numbers": [["id"], ["0"]]}


def test_gateway_file_load_is_idempotent(make_books, files):
    existing_row = callback(50, "paid", 1000, 0, processed_flag=True)
    books = make_books(gateway_logs=[existing_row])
    assert [
        uploads.load_callbacks(books, files["gateway_path"]).count() for _ in range(2)
    ] == [1, 0]
    inserted_row = (51, "pending", 1, money(1000), "PENDING", at(1), False)
    assert_same_rows(books.callbacks.collect(), [existing_row.values(), inserted_row])
    assert books.read(GATEWAY_QUARANTINE).count() == 2


def test_ledger_file_load_inserts_missing_leg_and_is_idempotent(make_books, files):
    books = make_books(
        accounts=[account(1, 0), account(2, 0)],
        gateway_txn=[header("paid")],
        transaction_log=[make_leg(9, "paid", 1, "DEBIT", 1000)],
    )
    first_load = collect_by_key(
        uploads.load_legs(books, files["ledger_path"]), "decision", "entry_type"
    )
    assert first_load == {
        "ALREADY_POSTED": "DEBIT",
        "LOADED": "CREDIT",
        "MALFORMED": "CREDIT",
    }
    assert set(collect_by_key(books.read(LEDGER_QUARANTINE), "reason", "ts")) == {
        "ALREADY_POSTED",
        "MALFORMED",
    }
    uploads.load_legs(books, files["ledger_path"])
    assert collect_by_key(books.legs, "txn_id", "account_id", "created_at") == {
        9: (1, at(0)),
        10: (2, at(1)),
    }


def test_quarantines_all_invalid_rows_of_each_new_file_with_raw_lines(
    make_books, tmp_path
):
    books = make_books()
    csv_header = "Transaction ID,Gateway ID,Amount,Status,Timestamp"
    no_id = ",1,5,SUCCESS,2025-10-15 12:00:00"
    ragged = "T,1,1,000.00,SUCCESS,2025-10-15 12:00:09"
    for name, lines, n_quarantined in [
        ("a", [no_id], 1),
        ("b", [no_id, no_id], 3),
        ("a", [no_id], 3),
        ("a", [ragged], 4),
    ]:
        (tmp_path / name).write_text("\n".join([csv_header, *lines]))
        uploads.load_callbacks(books, tmp_path / name)
        assert books.read(GATEWAY_QUARANTINE).count() == n_quarantined
    assert books.read(GATEWAY_QUARANTINE).select("raw_line").dropna().collect() == [
        (ragged,)
    ]


@pytest.mark.parametrize(
    ("odd_id", "is_split"), [('a,"b"', True), ("two\nlines", False), ('"\r"', False)]
)
def test_large_file_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, tmp_path, odd_id, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    rows = [
        (
            odd_id if n % 500 == 0 else f"T{n}",
            "1",
            "5.00",
            "SUCCESS",
            "2025-10-15 12:00:00",
        )
        for n in range(2000)
    ]
    with (tmp_path / "big file.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [GATEWAY_FILE.headings.values(), *rows]
        )
    raw_df = read_upload(session, tmp_path / "big file.csv", GATEWAY_FILE).cells
    assert (raw_df.rdd.getNumPartitions() > 3) == is_split
    assert_same_rows(raw_df.collect(), [(*row, None) for row in rows])
