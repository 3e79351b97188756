"""Test that sketch-based reports match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgermatch.quality.ledger import MISSING_GATEWAY_SQL
from ledgermatch.reports import estimates
from tests.support import read_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_accounts(spark, folder):
    senders = defaultdict(list)
    for row in read_rows(folder, "gateway_txn"):
        if row.created_at:
            senders[row.gateway_id, row.created_at.date()].append(row.sender_account_id)
    rows = estimates.approx_active_accounts(spark, folder).collect()
    assert {row[:2]: row.n_transfers for row in rows} == {
        key: len(group) for key, group in senders.items()
    }
    for row in rows:
        for n_days, estimate in ((1, row.senders_1d), (7, row.senders_7d)):
            days = (row.transfer_day - timedelta(n) for n in range(n_days))
            exact = len(
                {sender for day in days for sender in senders[row.gateway_id, day]}
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_amount_quantiles(spark, folder):
    amounts = defaultdict(list)
    for row in read_rows(folder, "gateway_logs"):
        if None not in (row.gateway_id, row.amount, row.log_timestamp):
            amounts[row.gateway_id, row.log_timestamp.date().replace(day=1)].append(
                row.amount
            )
    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert {row[:2]: row.n_callbacks for row in rows} == {
        key: len(group) for key, group in amounts.items()
    }
    for row in rows:
        values = sorted(amounts[row[:2]])
        tolerance = 1 + row.n_callbacks / 1000
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_heavy_hitter_accounts(spark, folder):
    exact = Counter(row.account_id for row in read_rows(folder, "transaction_log"))
    rows = estimates.approx_heavy_accounts(spark, folder).collect()
    assert {row.account_id for row in rows} >= {
        key for key, n in exact.items() if n >= 0.002 * exact.total()
    }
    for row in rows:
        assert row.total_legs == exact.total()
        assert (
            abs(row.est_legs - exact[row.account_id])
            <= 0.001 * row.total_legs
            <= exact[row.account_id]
        )


def test_heavy_hitter_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2 WHEN id % 1500 = 5 THEN -3 ELSE id END"
    rows = estimates.find_heavy_hitter_accounts(
        spark.range(600_000).selectExpr(f"{account_expr} AS account_id")
    ).collect()
    assert {row.account_id: row.est_legs for row in rows} == pytest.approx(
        {-1: 200_000, -2: 1200}, abs=600
    )


def test_approx_missing_gateway_has_no_false_positives(spark, folder):
    exact = {
        (txn, n_legs, credit)
        for txn, _, credit, n_legs, *_ in run_sql(folder, MISSING_GATEWAY_SQL)[1]
    }
    actual = set(estimates.approx_missing_gateway(spark, folder).collect())
    assert actual <= exact and len(exact - actual) <= max(3, 0.03 * len(exact))
