import re

import pytest

from ledgermatch.operators.admission import unfunded_at_opening, unfunded_in_turn
from ledgermatch.plans.posting import POSTED, REJECTED, post, post_transfers_batch
from tests.support import (
    GATEWAYS,
    START,
    account,
    assert_same_rows,
    to_multiset,
    collect_by_key,
    callback,
    header,
    make_leg,
    make_payment_request,
)

REQUESTS = [
    make_payment_request(1, "a", 9, 9, "10"),
    make_payment_request(2, "b", 1, 9, "10"),
    make_payment_request(3, "c", 1, 1, "10"),
    make_payment_request(4, "d", 1, 2, "10", "CARD"),
    make_payment_request(5, "e", 1, 2, "0"),
    make_payment_request(6, None, 1, 2, "100", outcome="FAILED"),
    make_payment_request(7, None, 1, 2, "100", outcome="OTHER"),
    make_payment_request(8, "h", 1, 2, " 100 "),
    make_payment_request(9, "h", 1, 2, "100"),
    make_payment_request(10, "i", 1, 2, "0.01"),
    make_payment_request(11, "j", 2, 1, "50"),
    make_payment_request(12, "key-old", 1, 2, "1"),
    make_payment_request(13, "k", 1, 2, "1e1"),
]
EXPECTED_REASONS = {
    1: "UNKNOWN_SENDER",
    2: "UNKNOWN_RECEIVER",
    3: "SAME_ACCOUNT",
    4: "INVALID_TYPE",
    5: "NOT_POSITIVE",
    9: "RETRY",
    10: "INSUFFICIENT_BALANCE",
    12: "RETRY",
    13: "MALFORMED",
}


@pytest.fixture
def books(make_books):
    return make_books(
        gateway=GATEWAYS,
        accounts=[account(1, 100), account(2, 0)],
        gateway_txn=[header("old")],
        transaction_log=[make_leg(70, "old", 1, "DEBIT")],
        gateway_logs=[callback(30, "old", processed_flag=True)],
        transfer_requests=REQUESTS,
    )


@pytest.mark.parametrize(
    ("funding", "further_reasons", "balances"),
    [
        (unfunded_in_turn, {}, {1: 50, 2: 50}),
        (unfunded_at_opening, {11: "INSUFFICIENT_BALANCE"}, {1: 0, 2: 100}),
    ],
)
def test_posting_writes_all_tables_and_is_idempotent(
    books, funding, further_reasons, balances
):
    post(books, books.requests, START, funding)
    assert (
        collect_by_key(books.read(REJECTED), "request_id", "reason")
        == EXPECTED_REASONS | further_reasons
    )
    assert collect_by_key(books.accounts, "account_id", "balance") == balances

    statuses = collect_by_key(books.read(POSTED), "gtw_txn_id", "status")
    assert sorted(statuses.values()) == ["FAILED", "PENDING"] + ["SUCCESS"] * (
        2 - len(further_reasons)
    )
    assert collect_by_key(books.headers, "gtw_txn_id", "status") == statuses | {
        "old": "SUCCESS"
    }
    assert set(
        collect_by_key(books.headers, "idempotency_key", "gateway_id").values()
    ) == {1}
    assert (
        collect_by_key(
            books.callbacks.filter("log_id > 30 AND NOT processed_flag"),
            "gtw_txn_id",
            "status",
        )
        == statuses
    )
    assert_same_rows(
        collect_by_key(
            books.legs.filter("txn_id > 70"), "txn_id", "gtw_txn_id", "entry_type"
        ).values(),
        [
            (txn, side)
            for txn, status in statuses.items()
            if status == "SUCCESS"
            for side in ("DEBIT", "CREDIT")
        ],
    )

    def snapshot_tables():
        tables = (
            books.headers,
            books.legs,
            books.callbacks,
            books.accounts,
            books.read(REJECTED),
        )
        return [to_multiset(table.collect()) for table in tables]

    first_run_snapshot = snapshot_tables()
    post(books, books.requests, START, funding)
    assert snapshot_tables() == first_run_snapshot
