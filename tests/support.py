"""Helpers for building small tables and comparing results. All test accounts, IDs and amounts are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgermatch import schemas

TABLES = (
    *schemas.STORED_TABLES,
    schemas.AUDIT,
    schemas.MOVEMENTS,
    schemas.REQUESTS,
    schemas.GATEWAY_UPLOAD,
    schemas.LEDGER_UPLOAD,
)
START = datetime(2025, 10, 15, 12)

_ARROW_TYPES = {
    schemas.ID: pa.int64(),
    schemas.TEXT: pa.string(),
    schemas.FLAG: pa.bool_(),
    schemas.TIME: pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(15, 2),
    schemas.TOTAL: pa.decimal128(15, 2),
    "date": pa.date32(),
}


def write_table(path, table, rows) -> None:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in table.columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **tables) -> str:
    assert set(tables) <= {table.name for table in TABLES}
    for table in TABLES:
        write_table(
            Path(folder) / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return str(folder)


def read_rows(folder, table_name) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()
    ]


def run_sql(folder, sql) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{folder}/{table.name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        not actual - expected and not expected - actual
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def collect_by_key(df, key_col, *value_cols) -> dict:
    """Collect a DataFrame into a dict mapping `key_col`, which must be unique, to a value or tuple of values."""
    rows = df.select(key_col, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def at(seconds) -> datetime | None:
    return START + timedelta(seconds=seconds) if isinstance(seconds, int) else seconds


def account(account_id, balance, **overrides) -> dict:
    row = dict(
        cust_id=account_id,
        bank_id=1,
        branch_id=1,
        acc_no=f"ACC{account_id}",
        account_type="SAVINGS",
    )
    return dict(row, account_id=account_id, balance=money(balance), **overrides)


def header(
    gtw_txn_id, sender=1, receiver=2, amount=100, created=0, **overrides
) -> dict:
    row = dict(
        gtw_txn_id=gtw_txn_id,
        idempotency_key=f"key-{gtw_txn_id}",
        gateway_id=1,
        status="SUCCESS",
        updated_at=at(created),
    )
    parties = dict(sender_account_id=sender, receiver_account_id=receiver)
    return dict(
        row, **parties, amount=money(amount), created_at=at(created), **overrides
    )


def make_leg(
    txn_id, gtw_txn_id, account_id, entry_type, amount=100, created=0, status="SUCCESS"
) -> dict:
    values = (
        txn_id,
        gtw_txn_id,
        account_id,
        entry_type,
        money(amount),
        status,
        at(created),
    )
    return dict(zip(schemas.LEGS.columns, values))


def make_balanced_legs(headers) -> list[dict]:
    """Return matching debit and credit legs for each header."""
    return [
        make_leg(
            2 * n + side,
            row["gtw_txn_id"],
            row[f"{party}_account_id"],
            entry_type,
            row["amount"],
            row["created_at"],
        )
        for n, row in enumerate(headers)
        for side, (party, entry_type) in enumerate(
            [("sender", "DEBIT"), ("receiver", "CREDIT")]
        )
    ]


def verdict(
    recon_id,
    gtw_txn_id,
    result="MATCH",
    action="NONE",
    amount=100,
    created=0,
    **overrides,
) -> dict:
    row = dict(
        recon_id=recon_id, gtw_txn_id=gtw_txn_id, result=result, action_taken=action
    )
    return dict(row, gateway_amount=money(amount), created_at=at(created), **overrides)


def make_movement(
    movement_id, account_id, amount, created, kind="DEPOSIT", booked=False
) -> dict:
    return dict(
        zip(
            schemas.MOVEMENTS.columns,
            (movement_id, account_id, kind, money(amount), at(created), booked),
        )
    )


def callback(
    log_id, gtw_txn_id, amount=100, arrived=0, status="SUCCESS", **overrides
) -> dict:
    return dict(
        zip(
            schemas.CALLBACKS.columns,
            (log_id, gtw_txn_id, 1, money(amount), status, at(arrived), False),
        ),
        **overrides,
    )


def make_payment_request(
    request_id,
    idempotency_key,
    sender,
    receiver,
    amount,
    txn_type="UPI",
    outcome="SUCCESS",
) -> dict:
    return dict(
        zip(
            schemas.REQUESTS.columns,
            (request_id, idempotency_key, sender, receiver, amount, txn_type, outcome),
        )
    )


GATEWAYS = [
    {"gateway_id": 4, "name": "Second", "type": "UPI"},
    {"gateway_id": 1, "name": "First", "type": "UPI"},
    {"gateway_id": 2, "name": 'Net, "quoted"', "type": "NET_BANKING"},
    {"gateway_id": 9, "name": "Idle", "type": "BANK_TRANSFER"},
]
