"""Table schemas for the payment system: columns, keys and allowed values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

ID = "bigint"
COUNT = "bigint"
TEXT = "string"
FLAG = "boolean"
TIME = "timestamp_ntz"
MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"

# Allowed values for the status, type and result columns.
STATUSES = ("SUCCESS", "FAILED", "PENDING")
FINAL_STATUSES = ("SUCCESS", "FAILED")
OPEN_STATUSES = ("INITIATED", "PENDING")
HEADER_STATUSES = ("INITIATED", "PENDING", "SUCCESS", "FAILED", "ROLLEDBACK")
ENTRY_TYPES = ("DEBIT", "CREDIT")
ACCOUNT_TYPES = ("SAVINGS", "CURRENT")
GATEWAY_TYPES = ("UPI", "NET_BANKING", "BANK_TRANSFER")
JOB_STATUSES = ("RUNNING", "SUCCESS", "FAILED")
RESULTS = (
    "MATCH",
    "MISMATCH",
    "MISSING_INTERNAL",
    "MISSING_GATEWAY",
    "AMOUNT_MISMATCH",
    "OUT_OF_ORDER",
    "LARGE_TRANSACTION",
)
ROLLBACK_RESULTS = ("MISMATCH", "AMOUNT_MISMATCH", "MISSING_INTERNAL")


class SchemaError(ValueError):
    """Raised when an input DataFrame or file does not match the expected schema."""


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table. A table that is not ``required`` reads as empty until it is first written."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: bool = False
    never_null: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in self.columns.items()
            )
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Validate that ``df`` has exactly this table's columns and types, in any order.

        Null checks are lazy: the returned DataFrame raises on evaluation if a key or ``never_null`` column is null.
        """
        expected = set(self.columns.items())
        actual = set(df.dtypes)
        if expected != actual:
            raise SchemaError(
                f"{self.name}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
        return df.withColumns(
            {
                column: coalesce(
                    column, raise_error(f"{self.name}.{column} must not be null")
                )
                for column in (*self.key, *self.never_null)
            }
        )


BANKS = Table(
    "bank",
    {"bank_id": ID, "bank_code": TEXT, "bank_name": TEXT},
    key=("bank_id",),
    required=True,
    never_null=("bank_code", "bank_name"),
)

BRANCHES = Table(
    "branch",
    {"branch_id": ID, "bank_id": ID, "ifsc": TEXT, "address": TEXT},
    key=("branch_id",),
    required=True,
    never_null=("bank_id", "ifsc"),
)

GATEWAYS = Table(
    "gateway",
    {"gateway_id": ID, "name": TEXT, "type": TEXT},
    key=("gateway_id",),
    required=True,
    never_null=("name", "type"),
)

# A balance is a sum of amounts, so it uses the wider decimal type. Files that store it as MONEY are widened on read.
ACCOUNTS = Table(
    "accounts",
    {
        "account_id": ID,
        "cust_id": ID,
        "bank_id": ID,
        "branch_id": ID,
        "acc_no": TEXT,
        "balance": TOTAL,
        "account_type": TEXT,
        "dob": "date",
        "created_at": TIME,
    },
    key=("account_id",),
    required=True,
    never_null=("cust_id", "bank_id", "branch_id", "acc_no", "balance", "account_type"),
)

HEADERS = Table(
    "gateway_txn",
    {
        "gtw_txn_id": TEXT,
        "idempotency_key": TEXT,
        "gateway_id": ID,
        "sender_account_id": ID,
        "receiver_account_id": ID,
        "amount": MONEY,
        "status": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    key=("gtw_txn_id",),
    required=True,
    never_null=(
        "idempotency_key",
        "gateway_id",
        "sender_account_id",
        "receiver_account_id",
        "amount",
        "status",
    ),
)

LEGS = Table(
    "transaction_log",
    {
        "txn_id": ID,
        "gtw_txn_id": TEXT,
        "account_id": ID,
        "entry_type": TEXT,
        "amount": MONEY,
        "status": TEXT,
        "created_at": TIME,
    },
    key=("txn_id",),
    required=True,
    never_null=("gtw_txn_id", "account_id", "entry_type", "amount", "status"),
)

CALLBACKS = Table(
    "gateway_logs",
    {
        "log_id": ID,
        "gtw_txn_id": TEXT,
        "gateway_id": ID,
        "amount": MONEY,
        "status": TEXT,
        "log_timestamp": TIME,
        "processed_flag": FLAG,
    },
    key=("log_id",),
    required=True,
    never_null=("status",),
)

VERDICTS = Table(
    "reconciliation",
    {
        "recon_id": ID,
        "gtw_txn_id": TEXT,
        "gateway_status": TEXT,
        "internal_status": TEXT,
        "gateway_amount": MONEY,
        "internal_amount": TOTAL,
        "result": TEXT,
        "action_taken": TEXT,
        "created_at": TIME,
        "job_id": ID,
    },
    key=("recon_id",),
)

JOBS = Table(
    "reconciliation_jobs",
    {
        "job_id": ID,
        "status": TEXT,
        "message": TEXT,
        "created_at": TIME,
        "completed_at": TIME,
    },
    key=("job_id",),
)

AUDIT = Table(
    "large_transaction_audit",
    {
        "audit_id": ID,
        "gtw_txn_id": TEXT,
        "amount": MONEY,
        "threshold_limit": MONEY,
        "remark": TEXT,
        "created_at": TIME,
    },
    key=("audit_id",),
)

MOVEMENTS = Table(
    "cash_movements",
    {
        "movement_id": ID,
        "account_id": ID,
        "kind": TEXT,
        "amount": MONEY,
        "created_at": TIME,
        "booked": FLAG,
    },
    key=("movement_id",),
    never_null=("account_id", "kind", "amount", "booked"),
)

REQUESTS = Table(
    "transfer_requests",
    {
        "request_id": ID,
        "idempotency_key": TEXT,
        "sender_account_id": ID,
        "receiver_account_id": ID,
        "amount": TEXT,
        "txn_type": TEXT,
        "outcome": TEXT,
    },
    key=("request_id",),
    required=True,
)

GATEWAY_UPLOAD = Table(
    "gateway_upload",
    dict.fromkeys(("transaction_id", "gateway_id", "amount", "status", "ts"), TEXT),
    required=True,
)

LEDGER_UPLOAD = Table(
    "ledger_upload",
    dict.fromkeys(
        ("transaction_id", "account_id", "entry_type", "amount", "status", "ts"), TEXT
    ),
    required=True,
)

STORED_TABLES = (
    BANKS,
    BRANCHES,
    GATEWAYS,
    ACCOUNTS,
    HEADERS,
    LEGS,
    CALLBACKS,
    VERDICTS,
    JOBS,
)
