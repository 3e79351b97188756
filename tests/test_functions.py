from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from ledgermatch.functions import clock, parsing
from ledgermatch.functions.money import is_large
from ledgermatch.policy import LARGE_AT_INTAKE
from tests.support import START, at, money


@pytest.fixture
def evaluate(spark):
    return lambda columns: list(spark.range(1).select(list(columns)).first())


def test_time_ago_uses_largest_whole_unit(evaluate):
    labels = {
        -5: "-5s",
        0: "0s",
        59: "59s",
        60: "1m",
        3599: "59m",
        3600: "1h",
        86399: "23h",
        86400: "1d",
    }
    actual = evaluate(
        clock.time_ago(clock.timestamp_literal(at(-age)), START) for age in labels
    )
    assert actual == [f"{label} ago" for label in labels.values()]


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    midnight = clock.timestamp_literal(datetime(2025, 3, 9))
    dst_gap_time = clock.timestamp_literal(datetime(2025, 3, 9, 2, 30))
    actual = evaluate(
        [
            clock.seconds_between(midnight, dst_gap_time),
            clock.truncate_to_period(dst_gap_time, clock.HOUR),
        ]
    )
    assert actual == [9000, datetime(2025, 3, 9, 2)]


@pytest.mark.parametrize(
    "text",
    ["", "2025-10-01", "2025-10-01 00:00", "2025-10-01T00:00:00", "2025-02-30T00:00"],
)
def test_parse_time_bound_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        clock.parse_time_bound(text)


def test_parse_amount_accepts_only_plain_decimals(evaluate):
    valid = ["1", "-0.5", "007.25", "9" * 13]
    invalid = ["", "1e3", "1.005", "+1", "1.", ".5", "５", "1\n", "9" * 14, "NaN"]
    assert evaluate(parsing.parse_amount(lit(text)) for text in valid + invalid) == [
        *map(money, valid),
        *[None] * len(invalid),
    ]


def test_parse_time_accepts_only_valid_timestamps(evaluate):
    texts = [
        "2024-02-29 23:59:59",
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-1-1 00:00:00",
        "2025-01-01",
    ]
    parsed = evaluate(parsing.parse_time(lit(text)) for text in texts)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), None, None, None, None]


def test_like_to_regex_supports_sql_wildcards_and_ignores_only_ascii_case(evaluate):
    cases = {
        ("a.c", "abc"): False,
        ("a.c", "xA.C"): True,
        ("4_7", "4\n7"): True,
        ("1%9", "19"): True,
        ("é", "É"): False,
    }
    assert evaluate(
        lit(value).rlike(parsing.like_to_regex(pattern)) for pattern, value in cases
    ) == list(cases.values())


def test_is_large_is_exact_at_thresholds_and_false_for_nulls(evaluate):
    cases = {
        ("20000.12", "25000.15"): True,
        ("20000.11", "25000.15"): False,
        ("19999.99", "1"): False,
        (None, "1"): False,
        ("20000", None): False,
    }
    assert evaluate(
        is_large(*(lit(money(value)) for value in case)) for case in cases
    ) == list(cases.values())
    assert evaluate([is_large(lit(money(10000)), rule=LARGE_AT_INTAKE)]) == [True]
