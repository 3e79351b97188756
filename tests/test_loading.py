"""Tests for bulk loads, database import and export, merges and published tables."""

from datetime import date

import pytest

from ledgermatch.functions.clock import DAY
from ledgermatch.plans import database
from ledgermatch.plans.bulk_load import load_delivery
from ledgermatch.plans.facts import publish_facts
from ledgermatch.plans.statuses import close_open_transfers
from ledgermatch.quality import integrity, rules
from ledgermatch.schemas import HEADERS, LEGS, STORED_TABLES, SchemaError
from ledgermatch.sources.books import upsert
from tests.support import (
    account,
    assert_same_rows,
    at,
    collect_by_key,
    callback,
    header,
    make_leg,
)


def test_bulk_load_writes_nothing_on_schema_mismatch_or_not_null_violation(make_books):
    books = make_books(
        gateway_txn=[header("T")], transaction_log=[make_leg(1, "T", None, "DEBIT")]
    )
    with pytest.raises(SchemaError, match="amount"):
        load_delivery(
            books, "bad", {HEADERS: books.headers, LEGS: books.legs.drop("amount")}
        )
    with pytest.raises(Exception, match="account_id must not be null"):
        load_delivery(books, "bad", {HEADERS: books.headers, LEGS: books.legs})
    assert books.headers.count() == 1


def test_status_merge_is_idempotent(make_books):
    pending_header = header("T", status="PENDING")
    books = make_books(
        gateway_txn=[pending_header],
        gateway_logs=[callback(1, "T", arrived=5, status="FAILED")],
    )
    books.commit(
        "merge", upsert(HEADERS, close_open_transfers(books.headers, books.callbacks))
    )
    assert [row.asDict() for row in books.headers.collect()] == [
        pending_header | {"status": "FAILED", "updated_at": at(5)}
    ]
    assert close_open_transfers(books.headers, books.callbacks).count() == 0


def test_monthly_fact_refresh_preserves_other_months(make_books, tmp_path):
    times = {"october": 0, "november": 30 * DAY, "undated": None}

    def make_books_with_amount(amount):
        return make_books(
            gateway_txn=[
                header(name, amount=amount, created=time)
                for name, time in times.items()
            ]
        )

    publish_facts(make_books_with_amount(1), tmp_path)
    refreshed_df = publish_facts(
        make_books_with_amount(2), tmp_path, date(2025, 11, 20)
    )
    assert collect_by_key(refreshed_df, "gtw_txn_id", "amount") == {
        "october": 1,
        "november": 2,
        "undated": 1,
    }


def test_header_moved_to_another_month_is_not_duplicated(make_books, tmp_path):
    publish_facts(
        make_books(
            gateway_txn=[
                header("moved", created=30 * DAY),
                header("undated", created=None),
            ]
        ),
        tmp_path,
    )
    updated_books = make_books(gateway_txn=[header("moved")])
    for month in (10, 11):
        published_df = publish_facts(updated_books, tmp_path, date(2025, month, 1))
    assert collect_by_key(published_df, "gtw_txn_id", "transfer_day") == {
        "moved": date(2025, 10, 15),
        "undated": None,
    }
    assert publish_facts(updated_books, tmp_path).count() == 1


def test_detects_constraint_violations(make_books):
    # These rows are intentionally invalid.
    books = make_books(
        accounts=[account(1, -1), account(1, 5, acc_no="x" * 31)],
        transaction_log=[make_leg(1, None, 2, "debit", 0)],
    )
    expected_violations = {
        ("accounts", "balance", "NOT_NEGATIVE"),
        ("accounts", "acc_no", "LENGTH"),
        ("transaction_log", "gtw_txn_id", "NOT_NULL"),
        ("transaction_log", "entry_type", "DOMAIN"),
        ("transaction_log", "amount", "POSITIVE"),
    }
    assert {
        row[:3] for row in rules.check_rules(books).filter("n_broken = 1").collect()
    } == expected_violations
    assert_same_rows(
        books.read(rules.VIOLATIONS).drop("row_json").collect(), expected_violations
    )
    assert integrity.duplicate_keys(books.spark, books.folder.path).collect() == [
        ("accounts", "account_id", "1", 2)
    ]
    assert (
        integrity.find_orphans(
            books.legs, "account_id", books.accounts, "account_id"
        ).count()
        == 1
    )
