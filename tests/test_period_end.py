"""Test period close, balance and audit proofs, and data quality rules against hand-computed cases."""

from datetime import date
from ledgermatch.plans import closing
from ledgermatch.quality import proofs, rules, verdicts
from ledgermatch.schemas import MOVEMENTS
from tests.support import (
    account,
    assert_same_rows,
    at,
    collect_by_key,
    callback,
    header,
    make_leg,
    make_balanced_legs,
    money,
    make_movement,
    verdict,
)


def balances(books) -> list:
    return [row.balance for row in books.accounts.orderBy("account_id").collect()]


def test_close_period_archives_settled_rows_once_and_preserves_balance_proof(
    spark, make_books
):
    names = ("matched", "doubted", "unjudged", "late leg")
    headers = [
        *(header(name, created=-1) for name in names),
        header("undone", created=-1, status="ROLLEDBACK"),
    ]
    headers += [header("at the cutoff"), header("undated", created=None)]
    legs = [
        *make_balanced_legs(headers),
        make_leg(99, "late leg", 3, "CREDIT", 1, created=0),
    ]
    reconciled_ids = [
        row["gtw_txn_id"] for row in headers if row["gtw_txn_id"] != "unjudged"
    ]
    books = make_books(
        accounts=[account(1, 400), account(2, 550.01), account(3, 0), account(4, 0)],
        gateway_txn=headers,
        transaction_log=legs,
        gateway_logs=[
            callback(n, "matched", processed_flag=flag)
            for n, flag in enumerate([True, False, None])
        ],
        reconciliation=[
            *(verdict(n, txn) for n, txn in enumerate(reconciled_ids)),
            verdict(9, "doubted", None),
        ],
        cash_movements=[
            make_movement(1, 1, 1000, None, booked=True),
            make_movement(2, 2, 50, 0, kind="WITHDRAWAL", booked=True),
            make_movement(3, 4, 7, 0),
        ],
    )
    expected = {
        1: (-600, 0, "PROVED"),
        2: (600, money(0.01), "SURPLUS"),
        3: (1, -1, "SHORTFALL"),
        4: (0, 0, "PROVED"),
    }
    for _ in range(2):
        proof_df = proofs.balance_proof(spark, books.folder.path)
        assert (
            collect_by_key(
                proof_df, "account_id", "ledger_net", "difference", "finding"
            )
            == expected
        )
        closing.close_period(books, at(0))
        archived_legs = books.read(closing.ARCHIVED_LEGS).collect()
        assert {row.gtw_txn_id for row in archived_legs} == {"matched", "undone"}
        assert_same_rows(
            archived_legs + books.legs.collect(), [row.values() for row in legs]
        )
        assert collect_by_key(
            books.read(closing.CARRIED_FORWARD), "account_id", "delta"
        ) == {1: -100, 2: 100}
        assert set(collect_by_key(books.callbacks, "log_id", "status")) == {1, 2}


def test_audit_trail_is_validated_by_count_and_amount(spark, make_books):
    cases = {
        None: ([5], [5], "NO_ID"),
        "": ([5], [], "NOT_AUDITED"),
        "t ": ([], [5], "NO_VERDICT"),
        "t": ([5], [5, 5], "COUNT_DIFFERS"),
        "off": ([5, 5], [5, 6], "AMOUNT_DIFFERS"),
        "blank": ([5, 5], [5, None], "AMOUNT_DIFFERS"),
        "first is blank": ([None, 5], [5, 5], "AMOUNT_DIFFERS"),
        "first counts": ([5, 6], [5, 5], "COMPLETE"),
    }
    reconciled, audited = (
        [(txn, amount) for txn, case in cases.items() for amount in case[side]]
        for side in (0, 1)
    )
    large_txn_verdicts = [
        verdict(n, txn, "LARGE_TRANSACTION", amount=amount)
        for n, (txn, amount) in enumerate(reconciled)
    ]
    books = make_books(
        reconciliation=[
            *large_txn_verdicts,
            verdict(99, "t "),
            verdict(-1, "first counts"),
        ],
        large_transaction_audit=[
            dict(audit_id=n, gtw_txn_id=txn, amount=money(amount))
            for n, (txn, amount) in enumerate(audited)
        ],
    )
    expected = [
        (txn, len(recon), len(audit), next(iter(recon), None), finding)
        for txn, (recon, audit, finding) in cases.items()
    ]
    assert_same_rows(
        proofs.audit_trail_gaps(spark, books.folder.path).collect(), expected
    )


def test_remaining_rules_detect_boundary_violations(make_books):
    # These rows are intentionally invalid.
    required_columns = {
        "bank": "bank_id bank_code bank_name",
        "branch": "branch_id bank_id ifsc",
        "gateway": "gateway_id name type",
        "accounts": "account_id cust_id bank_id branch_id acc_no balance account_type",
        "gateway_txn": "gtw_txn_id idempotency_key gateway_id sender_account_id receiver_account_id amount status",
        "transaction_log": "",
        "gateway_logs": "log_id",
        "reconciliation": "recon_id",
        "reconciliation_jobs": "job_id status",
        "large_transaction_audit": "audit_id",
    }
    max_lengths = {
        "bank": {"bank_code": 20, "bank_name": 100},
        "branch": {"ifsc": 20, "address": 255},
        "gateway": {"name": 100},
        "transaction_log": {"gtw_txn_id": 50},
        "reconciliation": {
            "gtw_txn_id": 50,
            "gateway_status": 100,
            "internal_status": 100,
            "action_taken": 100,
        },
        "large_transaction_audit": {"gtw_txn_id": 50, "remark": 100},
    }
    allowed_values = {
        "gateway": {"type": "NET_BANKING"},
        "reconciliation": {"result": "MISSING_GATEWAY"},
        "reconciliation_jobs": {"status": "RUNNING"},
    }

    def make_row(table, extra_chars):
        strings = {
            column: "😀" * (limit + extra_chars)
            for column, limit in max_lengths.get(table, {}).items()
        }
        return strings | {
            column: value + " " * extra_chars
            for column, value in allowed_values.get(table, {}).items()
        }

    books = make_books(
        **{
            table: [{}, make_row(table, 0), make_row(table, 1)]
            for table in required_columns
        }
    )
    expected = [
        (table, column, "LENGTH", 3, 1, 1)
        for table in max_lengths
        for column in max_lengths[table]
    ]
    expected += [
        (table, column, "DOMAIN", 3, 1, 1)
        for table in allowed_values
        for column in allowed_values[table]
    ]
    for table, columns in required_columns.items():
        expected += [
            (table, name, "NOT_NULL", 3, *[1 if name in make_row(table, 0) else 3] * 2)
            for name in columns.split()
        ]
    assert_same_rows(
        rules.check_rules(books, rules.REMAINING_RULES).collect(), expected
    )
    assert books.read(rules.VIOLATIONS).count() == sum(row[-1] for row in expected)
