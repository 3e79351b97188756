"""Test that jobs updating only a few rows do not shuffle the full table history."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgermatch.operators.joins import KeyBloomFilter
from ledgermatch.plans.reconcile import reconcile_restart
from ledgermatch.sources.scratch import materialize
from tests.support import (
    account,
    assert_same_rows,
    collect_by_key,
    callback,
    header,
    make_balanced_legs,
    write_tables,
)

N_TRANSFERS = 400


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Return a function that lists the row count of each shuffle feeding a Parquet write during the test."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        writer._df.collect()
        writer._df.explain("formatted")
        original_parquet(writer, *args, **kwargs)

    def get_row_counts() -> list[float]:
        row_counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
                ),
            )
        )
        return row_counts

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return get_row_counts


def write_transfer_history(data_dir, receiver_balance=1000, **tables) -> str:
    headers = [header(f"T{n}", created=n) for n in range(N_TRANSFERS)]
    accounts = [account(1, 1000), account(2, receiver_balance)]
    return write_tables(
        data_dir,
        accounts=accounts,
        gateway_txn=headers,
        transaction_log=make_balanced_legs(headers),
        **tables,
    )


@pytest.mark.parametrize("n_words", [1, 1000])
def test_bloom_filter_loses_no_rows_even_when_saturated(cluster_like, n_words):
    batch_df = cluster_like.range(50).selectExpr("CAST(nullif(id, 0) AS int) AS key")
    history_df = cluster_like.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    bloom_filter = KeyBloomFilter(batch_df, ["key"], n_words)
    candidates = bloom_filter.candidates(history_df).collect()
    excluded = bloom_filter.ruled_out(history_df).collect()
    assert_same_rows(candidates + excluded, history_df.collect())
    assert excluded and not set(excluded) & set(batch_df.collect())


def test_rollback_avoids_full_shuffle_of_headers_and_legs(
    cluster_like, tmp_path, shuffles
):
    data_dir = write_transfer_history(
        tmp_path, gateway_logs=[callback(1, "T7", amount=99)]
    )
    assert collect_by_key(
        reconcile_restart(cluster_like, data_dir), "account_id", "new_balance"
    ) == {1: 1100, 2: 900}
    assert 0 < max(shuffles()) < N_TRANSFERS / 10
