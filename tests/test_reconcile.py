from datetime import date
from itertools import count

import pytest

from ledgermatch.functions.clock import DAY
from ledgermatch.plans.backfill import backfill
from ledgermatch.schemas import AUDIT, STORED_TABLES
from tests.support import account, at, collect_by_key, callback, header, make_leg

BALANCES = {1: 100000, 2: 25000, 3: "25000.15", 4: 50, 5: 1000}

# Transaction ID -> (sender, receiver, creation time, arrival times, reported amount, debits, credits, expected result).
CASES = {
    "clean": (1, 5, 10, [11], 100, [100], [100], "MATCH"),
    "split legs": (1, 5, 20, [21], 0.3, [0.1, 0.2], [0.3], "MATCH"),
    "no legs": (1, 5, 30, [31], 100, [], [], "MISSING_INTERNAL"),
    "debit only": (1, 5, 40, [41], 100, [100], [], "MISMATCH"),
    "credit only": (1, 5, 50, [51], 100, [], [100], "MISMATCH"),
    "wrong amount": (1, 5, 60, [61], 125, [100], [100], "AMOUNT_MISMATCH"),
    "no amount": (1, 5, 70, [71], None, [100], [100], "AMOUNT_MISMATCH"),
    "on both limits": (2, 5, 80, [81], 20000, [20000], [20000], "LARGE_TRANSACTION"),
    "under the threshold": (4, 5, 90, [91], 19999.99, [19999.99], [19999.99], "MATCH"),
    "under the share": (1, 5, 100, [101], 20000, [20000], [20000], "MATCH"),
    "large without legs": (2, 5, 110, [111], 20000, [], [], "LARGE_TRANSACTION"),
    "exact share": (
        3,
        5,
        120,
        [121],
        20000.12,
        [20000.12],
        [20000.12],
        "LARGE_TRANSACTION",
    ),
    "late": (1, 5, 130, [145], 100, [100], [100], "OUT_OF_ORDER"),
    "displaced": (2, 5, 140, [141], 20000, [], [], "OUT_OF_ORDER"),
    "repeated": (1, 5, 150, [151, 152], 100, [100], [100], "MATCH"),
    "overdraws": (1, 4, 160, [161], 125, [100], [100], "AMOUNT_MISMATCH"),
}
ROLLED_BACK = {
    "no legs",
    "debit only",
    "credit only",
    "wrong amount",
    "no amount",
    "overdraws",
}


@pytest.fixture
def books(make_books):
    leg_ids = count(1)
    headers = []
    legs = []
    callbacks = []
    for name, (
        sender,
        receiver,
        created,
        arrivals,
        amount,
        debits,
        credits,
        _,
    ) in CASES.items():
        headers.append(header(name, sender, receiver, amount or 100, created))
        callbacks += [callback(arrived, name, amount, arrived) for arrived in arrivals]
        legs += [
            make_leg(next(leg_ids), name, sender, "DEBIT", debit) for debit in debits
        ]
        legs += [
            make_leg(next(leg_ids), name, receiver, "CREDIT", credit)
            for credit in credits
        ]
    return make_books(
        accounts=[account(*id_and_balance) for id_and_balance in BALANCES.items()],
        gateway_txn=headers,
        transaction_log=legs,
        gateway_logs=callbacks,
        reconciliation=[{"recon_id": 40, "gtw_txn_id": "earlier"}],
    )


def test_backfill_rerun_overwrites_only_requested_days(make_books, tmp_path):
    arrivals = {"first day": 0, "second day": DAY, "undated": None}
    tables = {
        "accounts": [account(1, 0)],
        "gateway_txn": [header(name, created=time) for name, time in arrivals.items()],
        "gateway_logs": [
            callback(n, name, arrived=time)
            for n, (name, time) in enumerate(arrivals.items())
        ],
    }
    backfill(make_books(**tables), tmp_path)
    late_legs = [make_leg(n, name, 1, "DEBIT") for n, name in enumerate(arrivals)]
    rerun_df = backfill(
        make_books(**tables, transaction_log=late_legs),
        tmp_path,
        [date(2025, 10, 16), None],
    )
    expected = {
        "first day": "MISSING_INTERNAL",
        "second day": "MISMATCH",
        "undated": "MISMATCH",
    }
    assert collect_by_key(rerun_df, "gtw_txn_id", "result") == expected

    new_verdicts = [
        {"recon_id": n, "gtw_txn_id": name} for n, name in enumerate(arrivals)
    ]
    remaining_df = backfill(
        make_books(**tables, reconciliation=new_verdicts),
        tmp_path,
        [date(2025, 10, 15), None],
    )
    assert collect_by_key(remaining_df, "gtw_txn_id", "result") == {
        "second day": "MISMATCH"
    }
