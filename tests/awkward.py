"""Generate small synthetic tables that satisfy the schema constraints while covering as many edge cases as possible.

The data is skewed towards one account, one transaction and one timestamp. Timestamps and amounts fall on and around
every boundary that a job checks, IDs are sparse and unordered, and strings are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

from ledgermatch import schemas
from tests.support import (
    GATEWAYS,
    account,
    callback,
    header,
    make_leg,
    money,
    make_movement,
    make_payment_request,
)

POOL_ACCOUNT_ID = 500
AMOUNTS = [
    "0.01",
    100,
    100,
    250.5,
    9000,
    "9999.99",
    10000,
    10000,
    18000,
    "19999.99",
    20000,
    20000,
    "20000.12",
    25000,
]
BALANCES = [0, 100, 20000, 25000, "25000.15", 90000, "9999999999999.99"]
TIME_OFFSETS_SECONDS = [
    0,
    1,
    59,
    60,
    61,
    299,
    300,
    600,
    1800,
    1801,
    3599,
    3600,
    3601,
    7200,
    86399,
    86400,
    86401,
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    ' a,"b"\n',
    "back\\slash\\",
    "line\r\nbreak",
    "#hash",
    "é😀",
    "\ttab",
    "Transaction ID",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " 100 ",
    "1e3",
    "1.005",
    "-5",
    "0",
    "５",
    "1,000",
    "12\n",
    "9" * 14,
    "9" * 13,
    "1.",
    "0100.0",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-11-10T09:30:00",
    "2025-11-10 24:00:00",
    "0000-01-01 00:00:00",
]

# Covers the jobs' date range boundaries, the Unix epoch, and the daylight saving time gap and overlap.
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 9, 14, 23, 30),
    datetime(2025, 9, 30, 23, 59),
    datetime(2025, 10, 10, 9, 29),
    datetime(2025, 10, 19, 23, 59),
    datetime(2025, 10, 31, 23, 58),
    datetime(2025, 11, 2, 0, 30),
    datetime(2025, 11, 9, 17, 59),
    datetime(2025, 11, 23, 23, 0),
    datetime(2025, 11, 30, 23, 0),
]


def generate_edge_case_tables(
    seed: int, n_transfers: int = 600
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = iter(rng.sample(range(-50, 10**12), 100 * n_transfers))
    accounts = _generate_accounts(rng)
    account_ids = [row["account_id"] for row in accounts]
    headers = _generate_headers(rng, account_ids[:-2], n_transfers)
    legs = _generate_legs(rng, ids, headers, account_ids[:-2])
    callbacks = _generate_callbacks(rng, ids, headers)
    return {
        "bank": [
            {"bank_id": n, "bank_code": f"B{n}", "bank_name": EDGE_CASE_STRINGS[n]}
            for n in (1, 2, 3)
        ],
        "branch": [
            {"branch_id": n, "bank_id": n % 3 + 1, "ifsc": f"I{n}", "address": text}
            for n, text in enumerate([None, *EDGE_CASE_STRINGS])
        ],
        "gateway": GATEWAYS,
        "accounts": accounts,
        "gateway_txn": headers,
        "transaction_log": legs,
        "gateway_logs": callbacks,
        "reconciliation": _generate_recon_results(rng, ids, headers),
        "reconciliation_jobs": [
            {
                "job_id": n,
                "status": "FAILED",
                "message": text,
                "created_at": _random_timestamp(rng),
                "completed_at": _random_timestamp(rng),
            }
            for n, text in enumerate([None, *EDGE_CASE_STRINGS], start=1)
        ],
        "transfer_requests": _generate_requests(
            rng, ids, headers, account_ids, n_transfers // 2
        ),
        "gateway_upload": _generate_upload_rows(
            rng, callbacks, schemas.GATEWAY_UPLOAD, "log_timestamp"
        ),
        "ledger_upload": _generate_upload_rows(
            rng,
            legs + _generate_legs(rng, ids, headers, [77]),
            schemas.LEDGER_UPLOAD,
            "created_at",
        ),
        "large_transaction_audit": [
            {
                "audit_id": next(ids),
                "gtw_txn_id": _maybe_replace(rng, row["gtw_txn_id"], [None]),
                "amount": row["amount"],
            }
            for row in rng.choices(headers, k=n_transfers)
        ],
        "cash_movements": _generate_movements(rng, ids, account_ids),
    }


def _maybe_replace(rng, value, replacements, probability=0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_timestamp(rng):
    return _maybe_replace(
        rng,
        rng.choice(BASE_TIMESTAMPS)
        + timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS)),
        [None],
        0.02,
    )


def _add_seconds(timestamp, seconds):
    return timestamp and timestamp + timedelta(seconds=seconds)


def _generate_accounts(rng):
    acc_no_prefixes = [
        "ACC1",
        "acc1",
        "SB-77",
        "4\n7",
        "4😀7",
        "1x99",
        "199",
        "ſb-",
        "47",
    ]
    return [
        account(
            account_id,
            300000 if account_id == POOL_ACCOUNT_ID else rng.choice(BALANCES),
            cust_id=rng.randrange(8),
            bank_id=rng.randint(1, 3),
            branch_id=rng.randrange(5),
            acc_no=f"{rng.choice(acc_no_prefixes)}/{account_id}",
            dob=rng.choice([None, date(1990, 2, 28)]),
        )
        for account_id in [POOL_ACCOUNT_ID, -3, 0, *rng.sample(range(1000, 10**10), 21)]
    ]


def _generate_headers(rng, account_ids, count):
    txn_ids = ["T", "T ", "t", *EDGE_CASE_STRINGS, *(f"T{n}" for n in range(count))][
        :count
    ]
    rows = []
    for txn_id in txn_ids:
        sender, receiver = (
            _maybe_replace(rng, rng.choice(account_ids), [POOL_ACCOUNT_ID], 1 / 3)
            for _ in range(2)
        )
        amount = _maybe_replace(
            rng, rng.choice(AMOUNTS), [900000, "9999999999999.99"], 0.02
        )
        created_at = _random_timestamp(rng)
        if rows and rng.random() < 0.2:
            sender, receiver, amount = (
                rows[-1][key]
                for key in ("sender_account_id", "receiver_account_id", "amount")
            )
            created_at = _add_seconds(rows[-1]["created_at"], rng.choice([0, 60, 61]))
        elif rng.random() < 0.2:
            created_at = BASE_TIMESTAMPS[6]
        overrides = {
            "status": _maybe_replace(rng, "SUCCESS", schemas.HEADER_STATUSES, 0.3),
            "updated_at": _random_timestamp(rng),
        }
        rows.append(
            header(
                txn_id,
                sender,
                receiver,
                amount,
                created_at,
                gateway_id=rng.choice([1, 1, 2, 4]),
                **overrides,
            )
        )
    rows[0]["created_at"] = BASE_TIMESTAMPS[5]
    return rows


def _generate_legs(rng, ids, headers, account_ids):
    return [
        make_leg(
            next(ids),
            row["gtw_txn_id"],
            _maybe_replace(rng, row[f"{party}_account_id"], account_ids, 0.05),
            entry_type,
            _maybe_replace(rng, row["amount"], AMOUNTS, 0.03),
            _maybe_replace(
                rng,
                row["created_at"],
                [
                    None,
                    _add_seconds(row["created_at"], rng.choice(TIME_OFFSETS_SECONDS)),
                ],
                0.2,
            ),
            _maybe_replace(rng, "SUCCESS", schemas.STATUSES),
        )
        for row in headers + headers[:1] * (len(headers) // 2)
        if rng.random() < 0.85
        for entry_type, party in (("DEBIT", "sender"), ("CREDIT", "receiver"))
        for _ in range(_maybe_replace(rng, 1, [0, 2], 0.05))
    ]


def _generate_callbacks(rng, ids, headers):
    rows = []
    for row in headers + headers[:1] * (len(headers) // 2):
        for _ in range(_maybe_replace(rng, 1, [0, 2, 3], 0.3)):
            delay = _maybe_replace(rng, 0, [-3600, -1, *TIME_OFFSETS_SECONDS], 0.3)
            arrived_at = _maybe_replace(
                rng, _add_seconds(row["created_at"], delay), [None], 0.02
            )
            # Mark most late rows as processed; otherwise nearly every result would be OUT_OF_ORDER.
            on_time = arrived_at == row["created_at"] or (
                arrived_at and rng.random() < 0.05
            )
            rows.append(
                callback(
                    next(ids),
                    _maybe_replace(
                        rng,
                        row["gtw_txn_id"],
                        [None, row["gtw_txn_id"] + " ", "unknown"],
                    ),
                    _maybe_replace(rng, row["amount"], [None, 0, -5, *AMOUNTS[:4]]),
                    arrived_at,
                    _maybe_replace(rng, "SUCCESS", schemas.STATUSES, 0.5),
                    gateway_id=_maybe_replace(rng, row["gateway_id"], [None, 99]),
                    processed_flag=_maybe_replace(rng, not on_time, [True, None]),
                )
            )
    return rows


def _generate_recon_results(rng, ids, headers):
    return [
        {
            "recon_id": next(ids),
            "gtw_txn_id": _maybe_replace(rng, row["gtw_txn_id"], [None, "unknown"]),
            "gateway_status": rng.choice([None, *EDGE_CASE_STRINGS]),
            "gateway_amount": _maybe_replace(
                rng, row["amount"], [None, money(-5), money(5000), money(100000)], 0.2
            ),
            "result": rng.choice([None, *schemas.RESULTS[:3], *schemas.RESULTS[4:]]),
            "action_taken": rng.choice([None, "NONE", "ROLLBACK", "rollback"]),
            "created_at": _random_timestamp(rng),
            "job_id": rng.choice([None, 1, 2, 3, 999]),
        }
        for row in rng.choices(headers[2:], k=len(headers) // 3)
        + headers[1:2] * (len(headers) // 6)
    ]


def _generate_movements(rng, ids, account_ids):
    timestamps = [None, datetime(2025, 12, 1), datetime(2025, 12, 2)]
    movement_types = ["DEPOSIT", "DEPOSIT", "WITHDRAWAL"]
    choices = (account_ids, AMOUNTS, timestamps, movement_types, [True, False, False])
    return [make_movement(next(ids), *map(rng.choice, choices)) for _ in range(200)]


def _generate_requests(rng, ids, headers, account_ids, count):
    def random_account_id():
        return _maybe_replace(
            rng,
            _maybe_replace(rng, rng.choice(account_ids), [POOL_ACCOUNT_ID], 1 / 3),
            [None, 77],
            0.04,
        )

    return [
        make_payment_request(
            next(ids),
            _maybe_replace(
                rng,
                f"new-{n}",
                [None, None, "", "new-1", "NEW-1", headers[5]["idempotency_key"]],
                0.2,
            ),
            random_account_id(),
            random_account_id(),
            _maybe_replace(rng, str(rng.choice(AMOUNTS)), EDGE_CASE_AMOUNTS),
            _maybe_replace(
                rng, rng.choice(["UPI", "BANK_TRANSFER"]), [None, "upi"], 0.05
            ),
            _maybe_replace(rng, "SUCCESS", [None, "FAILED", "success"], 0.2),
        )
        for n in range(count)
    ]


def _as_text(rng, value):
    return None if value is None else _maybe_replace(rng, f"{value}", [f" {value}  "])


def _generate_upload_rows(rng, rows, table, timestamp_column):
    source_columns = {"transaction_id": "gtw_txn_id", "ts": timestamp_column}
    edge_cases = {
        "amount": EDGE_CASE_AMOUNTS,
        "ts": EDGE_CASE_TIMESTAMPS,
        "transaction_id": [None, "x" * 50, "x" * 51, *EDGE_CASE_STRINGS],
    }
    upload_rows = [dict.fromkeys(table.columns)]
    for row in rng.choices(rows, k=len(rows)):
        raw_values = {
            column: _as_text(rng, row[source_columns.get(column, column)])
            for column in table.columns
        }
        default_edge_cases = [None, "", "007", "9" * 19, "debit"]
        upload_rows.append(
            {
                column: _maybe_replace(
                    rng, text, edge_cases.get(column, default_edge_cases), 0.05
                )
                for column, text in raw_values.items()
            }
        )
    return upload_rows
