"""Tests for model quality on holdout data."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, lower, when

from ledgermatch.functions.clock import DAY
from ledgermatch.models import forecast, fraud, log_matching, rollback_risk, segments
from ledgermatch.sources.books import Books
from tests.support import GATEWAYS, account, collect_by_key, callback, header, make_leg


def test_rollback_risk_beats_baseline_on_time_of_day_pattern(
    spark, make_books, tmp_path
):
    rng = random.Random(1)
    headers = []
    recon_rows = []
    for n in range(3000):
        created = datetime(2025, 9, 1) + timedelta(hours=rng.randrange(50 * 24))
        is_rolled_back = rng.random() < (0.6 if created.hour < 6 else 0.1)
        headers.append(header(f"T{n}", created=created))
        recon_rows.append(
            {
                "recon_id": n,
                "gtw_txn_id": f"T{n}",
                "result": "MISMATCH" if is_rolled_back else "MATCH",
            }
        )
    tables = {
        "gateway": GATEWAYS,
        "accounts": [account(1, 0), account(2, 0)],
        "gateway_txn": headers,
    }

    books = make_books(**tables, reconciliation=recon_rows)
    scored_df = rollback_risk.rollback_risk_model(
        spark, books.folder.path, model_dir=tmp_path
    )
    risks = collect_by_key(scored_df, "gtw_txn_id", "risk")
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert (
        metrics["n_labelled"] == len(risks)
        and metrics["log_loss"] < 0.9 * metrics["baseline_log_loss"]
    )

    unlabelled_books = make_books(
        **tables,
        reconciliation=[row for row in recon_rows if row["gtw_txn_id"] not in risks],
    )
    rescored_df = rollback_risk.rollback_risk_model(spark, unlabelled_books.folder.path)
    assert collect_by_key(rescored_df, "gtw_txn_id", "risk") == pytest.approx(risks)


def test_rollback_risk_is_within_baseline_tolerance_on_sample_data(
    spark, sample_dir, tmp_path
):
    scored_df = rollback_risk.rollback_risk_model(spark, sample_dir, model_dir=tmp_path)
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["log_loss"] <= 1.05 * metrics["baseline_log_loss"]
    assert all(0 < row.risk < 1 for row in scored_df.collect())


def test_rollback_risk_defaults_to_half_without_history(spark, make_books):
    books = make_books(gateway_txn=[header("T")])
    assert rollback_risk.rollback_risk_model(spark, books.folder.path).collect() == [
        ("T", None, 0.5)
    ]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, sample_dir):
    rows = forecast.gateway_volume_forecast(spark, sample_dir).collect()
    books = Books(spark, sample_dir)
    first_day = min(row.forecast_day for row in rows)
    assert len(rows) == 14 * books.gateways.count()
    baseline_error = sum(abs(row.n_baseline - row.n_actual) for row in rows)
    assert sum(abs(row.forecast - row.n_actual) for row in rows) < baseline_error

    counts = Counter(
        (row.gateway_id, row.created_at.date())
        for row in books.headers.collect()
        if row.created_at
    )
    for row in rows:
        baseline_day = first_day + timedelta(
            (row.forecast_day - first_day).days % 7 - 7
        )
        assert (row.n_actual, row.n_baseline) == (
            counts[row[:2]],
            counts[row.gateway_id, baseline_day],
        )

    history_df = forecast.daily_counts(
        books.headers.filter(col("created_at") < first_day),
        books.gateways,
        first_day,
        14,
    )
    history_only_forecasts = {
        row[:2]: row.forecast
        for row in forecast.forecast_counts(history_df, first_day).collect()
    }
    assert history_only_forecasts == pytest.approx(
        {row[:2]: row.forecast for row in rows}
    )


def test_forecast_adapts_to_inactive_and_new_gateways(spark, make_books):
    active_days = {1: range(-30, 20), 2: range(26, 33)}
    headers = [
        header(f"{gateway}/{day}/{n}", created=day * DAY, gateway_id=gateway)
        for gateway, days in active_days.items()
        for day in days
        for n in range(10)
    ]
    forecast_df = forecast.gateway_volume_forecast(
        spark, make_books(gateway=GATEWAYS, gateway_txn=headers).folder.path
    )
    assert set(forecast_df.select("gateway_id", F.round("forecast")).collect()) == {
        (1, 0),
        (2, 10),
        (4, 0),
        (9, 0),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segment_inertia_does_not_exceed_quantile_baseline(spark, request, tables):
    rows = (
        segments.account_segments(spark, request.getfixturevalue(tables))
        .orderBy("account_id")
        .collect()
    )
    features = np.log1p(np.array([row[1:5] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    _, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [features[labels == n].mean(axis=0) for n in range(labels.max() + 1)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    buckets = np.array_split(
        features[np.argsort(features.sum(axis=1), kind="stable")], 5
    )
    assert len(centroids) <= 5 and (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
    )


def test_identical_accounts_share_a_segment(spark, make_books):
    books = make_books(accounts=[account(n, 0) for n in range(3)])
    assert (
        len(
            {
                row.segment
                for row in segments.account_segments(spark, books.folder.path).collect()
            }
        )
        == 1
    )


def test_linkage_recovers_masked_ids_despite_corrupted_fields(spark, sample_dir):
    # Deliberately null out or corrupt transaction IDs, and corrupt the gateway or amount on some of those rows.
    books = Books(spark, sample_dir)
    single_callback_txns_df = (
        books.callbacks.groupBy("gtw_txn_id")
        .count()
        .filter("count = 1")
        .join(books.headers, "gtw_txn_id", "semi")
    )
    ground_truth = collect_by_key(
        books.callbacks.join(single_callback_txns_df, "gtw_txn_id", "semi").filter(
            "log_id % 25 = 0"
        ),
        "log_id",
        "gtw_txn_id",
    )
    corruption_type = when(
        col("log_id").isin(list(ground_truth)), col("log_id") / 25 % 4
    ).otherwise(-1)
    truncated_id = lower(left("gtw_txn_id", lit(11)))
    corrupted_df = books.callbacks.withColumns(
        {
            "gtw_txn_id": when(corruption_type < 0, col("gtw_txn_id")).when(
                corruption_type == 0, truncated_id
            ),
            "gateway_id": when(corruption_type == 1, 99).otherwise(col("gateway_id")),
            "amount": when(corruption_type == 2, col("amount") + 7)
            .otherwise(col("amount"))
            .cast("decimal(15,2)"),
        }
    )
    matches_df = log_matching.match_orphan_callbacks(corrupted_df, books.headers)
    accepted = collect_by_key(
        matches_df.filter("accepted"), "log_id", "suggested_txn_id"
    )
    is_correct = [
        accepted[log_id] == txn_id
        for log_id, txn_id in ground_truth.items()
        if log_id in accepted
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and sum(is_correct) >= 0.95 * len(
        ground_truth
    )


def test_linkage_accepts_no_match_for_unrelated_callback(make_books):
    headers = [header(f"T{n}", amount=n + 1, created=1000 * n) for n in range(200)]
    callbacks = [
        callback(n, f"T{n}" if n % 20 else None, n + 1, 1000 * n + n % 3)
        for n in range(200)
    ]
    books = make_books(
        gateway_txn=headers,
        gateway_logs=[*callbacks, callback(999, "stray", 5555, 20_500)],
    )
    matches_df = log_matching.match_orphan_callbacks(books.callbacks, books.headers)
    assert collect_by_key(
        matches_df.filter("accepted"), "log_id", "suggested_txn_id"
    ) == {n: f"T{n}" for n in range(0, 200, 20)}


def test_linkage_splits_probability_and_rejects_ambiguous_matches(make_books):
    headers = [header(f"T{n}", amount=n + 1, created=1000 * n) for n in range(200)]
    callbacks = [callback(n, f"T{n}", n + 1, 1000 * n + n % 4) for n in range(200)]
    headers += [header(f"equal {n}", amount=777, created=500) for n in range(5)]
    headers += [header(f"near {n}", amount=888, created=1500 + n) for n in range(2)]
    callbacks += [
        *(callback(900 + n, None, 777, 501) for n in range(5)),
        callback(999, None, 888, 1502),
    ]
    books = make_books(gateway_txn=headers, gateway_logs=callbacks)
    matches = collect_by_key(
        log_matching.match_orphan_callbacks(books.callbacks, books.headers),
        "log_id",
        "probability",
        "accepted",
    )
    assert matches.pop(999) == (pytest.approx(0.5, abs=0.01), False)
    assert len(matches) == 5 and all(
        0.19 < probability <= 0.2 and not accepted
        for probability, accepted in matches.values()
    )


def test_tiny_weight_breaks_weighted_median_tie(spark):
    levels_df = spark.createDataFrame(
        [(1, 10.0, 1.0), (1, 20.0, 1.0), (1, 30.0, 0.9**200)],
        "key int, level double, weight double",
    )
    assert forecast.weighted_median(levels_df, ["key"]).collect() == [(1, 20)]


def test_fraud_score_increases_over_a_long_burst(spark, make_books):
    burst_headers = [header(f"T{n}", created=n) for n in range(1, 601)]
    books = make_books(accounts=[account(1, 5000)], gateway_txn=burst_headers)
    scores = collect_by_key(
        fraud.fraud_risk_scores(spark, books.folder.path), "gtw_txn_id", "score"
    )
    assert scores["T600"] > scores["T300"] > scores["T60"]


def test_synthetic_fraud_ranks_at_top_of_queue(spark, make_books):
    rng = random.Random(2)
    samples = [
        (rng.randint(80, 400), rng.randrange(30) * DAY + rng.randrange(20000))
        for _ in range(1500)
    ]
    normal_headers = [
        header(f"T{n}", n % 20, 20 + n % 3, amount * (1 + n % 2), created)
        for n, (amount, created) in enumerate(samples)
    ]
    fraud_headers = [
        header("takeover", 3, 30, 19500, 15 * 3600),
        header("mule in", 4, 31, 50000, 5 * DAY),
        header("mule out", 31, 32, 49000, 5 * DAY + 600),
        header("overpaid", 5, 21, 200, 9 * DAY),
        *(header(f"burst {n}", 6, 20, 300, 20 * DAY + 10 * n) for n in range(8)),
    ]
    books = make_books(
        accounts=[account(n, 5000) for n in range(33)],
        gateway_txn=normal_headers + fraud_headers,
        transaction_log=[make_leg(1, "overpaid", 21, "CREDIT", 2000)],
    )
    queue = (
        fraud.fraud_risk_scores(spark, books.folder.path)
        .orderBy("queue_position")
        .collect()
    )
    assert [row.queue_position for row in queue] == list(
        range(1, len(normal_headers + fraud_headers) + 1)
    )
    assert {row.gtw_txn_id for row in queue[:3]} == {"takeover", "mule in", "mule out"}
    top_decile_reasons = {row.gtw_txn_id: row.main_reason for row in queue[:150]}
    assert (top_decile_reasons["burst 7"], top_decile_reasons["overpaid"]) == (
        "BURST",
        "RECORDS_DISAGREE",
    )


def test_linkage_suggests_nearest_transfer_in_time_when_no_fields_match(make_books):
    headers = [header(f"T{n}", amount=n + 1, created=1000 * n) for n in range(200)]
    callbacks = [
        callback(n, f"T{n}" if n % 50 else None, n + 1, 1000 * n + n % 3)
        for n in range(200)
    ]
    books = make_books(gateway_txn=headers, gateway_logs=callbacks)
    masked_columns = {
        field: when(col("gtw_txn_id").isNotNull(), col(field))
        for field in log_matching.FIELDS
    }
    matches_df = log_matching.match_orphan_callbacks(
        books.callbacks.withColumns(masked_columns), books.headers
    )
    assert collect_by_key(matches_df, "log_id", "suggested_txn_id", "accepted") == {
        n: (f"T{n}", True) for n in range(0, 200, 50)
    }
