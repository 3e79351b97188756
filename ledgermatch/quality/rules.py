"""Column validation rules and a scorecard of violations in stored and incoming data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from ledgermatch import schemas
from ledgermatch.operators.joins import union_all
from ledgermatch.schemas import ENTRY_TYPES, STATUSES, TEXT, Table
from ledgermatch.sources.books import Books, replace, create_working_copy

VIOLATIONS = Table(
    "rule_violations",
    {"table_name": TEXT, "column_name": TEXT, "rule_name": TEXT, "row_json": TEXT},
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. ``broken_when`` is a SQL predicate; a null result is not a violation."""

    column: str
    name: str
    broken_when: str

    def labels(self) -> list[Column]:
        return [
            lit(self.column).alias("column_name"),
            lit(self.name).alias("rule_name"),
        ]


def not_null(column: str) -> Rule:
    return Rule(column, "NOT_NULL", f"{column} IS NULL")


def one_of(column: str, values: tuple[str, ...]) -> Rule:
    return Rule(column, "DOMAIN", f"{column} NOT IN ({', '.join(map(repr, values))})")


def max_length(column: str, length: int) -> Rule:
    return Rule(column, "LENGTH", f"length({column}) > {length}")


def positive(column: str) -> Rule:
    return Rule(column, "POSITIVE", f"{column} <= 0")


def not_negative(column: str) -> Rule:
    return Rule(column, "NOT_NEGATIVE", f"{column} < 0")


RULES = {
    schemas.ACCOUNTS: [
        one_of("account_type", schemas.ACCOUNT_TYPES),
        max_length("acc_no", 30),
        not_negative("balance"),
    ],
    schemas.HEADERS: [
        one_of("status", schemas.HEADER_STATUSES),
        max_length("gtw_txn_id", 50),
        max_length("idempotency_key", 100),
        positive("amount"),
    ],
    schemas.LEGS: [
        *(
            not_null(column)
            for column in schemas.LEGS.columns
            if column != "created_at"
        ),
        one_of("status", STATUSES),
        one_of("entry_type", ENTRY_TYPES),
        positive("amount"),
    ],
    schemas.CALLBACKS: [
        not_null("status"),
        one_of("status", STATUSES),
        max_length("gtw_txn_id", 50),
        positive("amount"),
    ],
    schemas.GATEWAY_UPLOAD: [
        not_null("status"),
        one_of("status", STATUSES),
        max_length("transaction_id", 50),
    ],
    schemas.LEDGER_UPLOAD: [
        *map(not_null, schemas.LEDGER_UPLOAD.columns),
        one_of("status", STATUSES),
        one_of("entry_type", ENTRY_TYPES),
        max_length("transaction_id", 50),
    ],
}


def required(table: Table) -> list[Rule]:
    return [not_null(column) for column in (*table.key, *table.never_null)]


# Schema constraints not covered by RULES: those on master data, headers, verdicts, runs and audit rows.
REMAINING_RULES = {
    schemas.BANKS: [
        *required(schemas.BANKS),
        max_length("bank_code", 20),
        max_length("bank_name", 100),
    ],
    schemas.BRANCHES: [
        *required(schemas.BRANCHES),
        max_length("ifsc", 20),
        max_length("address", 255),
    ],
    schemas.GATEWAYS: [
        *required(schemas.GATEWAYS),
        one_of("type", schemas.GATEWAY_TYPES),
        max_length("name", 100),
    ],
    schemas.ACCOUNTS: required(schemas.ACCOUNTS),
    schemas.HEADERS: required(schemas.HEADERS),
    schemas.LEGS: [max_length("gtw_txn_id", 50)],
    schemas.CALLBACKS: [not_null("log_id")],
    schemas.VERDICTS: [
        not_null("recon_id"),
        one_of("result", schemas.RESULTS),
        max_length("gtw_txn_id", 50),
        *(
            max_length(column, 100)
            for column in ("gateway_status", "internal_status", "action_taken")
        ),
    ],
    schemas.JOBS: [
        not_null("job_id"),
        not_null("status"),
        one_of("status", schemas.JOB_STATUSES),
    ],
    schemas.AUDIT: [
        not_null("audit_id"),
        max_length("gtw_txn_id", 50),
        max_length("remark", 100),
    ],
}


def offending_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation, with the full input row as JSON. Uses a single scan."""
    invalid_rows = rows.filter(" OR ".join(f"({rule.broken_when})" for rule in rules))
    violations = array_compact(
        array(*(when(expr(rule.broken_when), struct(*rule.labels())) for rule in rules))
    )
    return invalid_rows.select(
        inline(violations), to_json(struct(*rows.columns)).alias("row_json")
    )


def scorecard(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with ``n_rows``, its column's ``n_null``, and ``n_broken``. Uses a single scan."""
    metrics = [
        struct(
            *rule.labels(),
            count("*").alias("n_rows"),
            count_if(isnull(rule.column)).alias("n_null"),
            count_if(expr(rule.broken_when)).alias("n_broken"),
        )
        for rule in rules
    ]
    return rows.agg(array(*metrics).alias("scores")).select(inline("scores"))


def check_rules(
    books: Books, rules: Mapping[Table, Sequence[Rule]] = RULES
) -> DataFrame:
    """Overwrite the ``rule_violations`` table with the invalid rows, and return the scorecard."""

    def apply_to_tables(check_fn) -> DataFrame:
        results = {
            table.name: check_fn(books.read(table), table_rules)
            for table, table_rules in rules.items()
        }
        return union_all(
            [
                df.select(lit(name).alias("table_name"), "*")
                for name, df in results.items()
            ]
        )

    books.commit("check-rules", replace(VIOLATIONS, apply_to_tables(offending_rows)))
    return apply_to_tables(scorecard)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality scorecard counting the stored and incoming rows that violate each column rule."""
    return check_rules(create_working_copy(spark, data_dir)).drop("n_null")


def remaining_schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check required values, allowed values and lengths in master data, headers, verdicts, runs and audit rows."""
    return check_rules(create_working_copy(spark, data_dir), REMAINING_RULES)


def _scorecard_sql(rules: Mapping[Table, Sequence[Rule]]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{table.name}' AS table_name, '{rule.column}' AS column_name, '{rule.name}' AS rule_name,
                   count(*) AS n_rows, count(*) - count({rule.column}) AS n_null,
                   count(*) FILTER ({rule.broken_when}) AS n_broken FROM {table.name}"""
        for table, table_rules in rules.items()
        for rule in table_rules
    )


RULE_VIOLATIONS_SQL = f"SELECT * EXCLUDE (n_null) FROM ({_scorecard_sql(RULES)})"
REMAINING_SCHEMA_CHECKS_SQL = _scorecard_sql(REMAINING_RULES)
