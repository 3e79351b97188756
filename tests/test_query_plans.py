"""Test physical plan properties that affect performance on a cluster."""

import re

import pytest

from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.plans.judging import classify_backlog, build_unprocessed_batch
from ledgermatch.quality.integrity import find_duplicate_values
from ledgermatch.reports import accounts, dashboard
from ledgermatch.session import enable_skew_handling
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize
from tests.support import collect_by_key


@pytest.fixture
def final_plan(capsys):
    def explain(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skew_safe_join_splits_hot_key_when_joining_to_aggregate(spark, final_plan):
    session = enable_skew_handling(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    df = session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    df = materialize(df)
    assert "skew=true" in final_plan(
        skew_safe_join(df, df.groupBy("key").count(), "key")
    )


def test_classify_backlog_plan_is_parallel_and_jvm_only(
    cluster_like, sample_dir, final_plan
):
    plan = final_plan(classify_backlog(Books(cluster_like, sample_dir)))
    assert not [
        node
        for node in ("SinglePartition", "Window", "Python", "Cartesian", "NestedLoop")
        if node in plan
    ]


def test_unprocessed_batch_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, final_plan
):
    books = Books(spark, sample_dir)
    plan = final_plan(
        build_unprocessed_batch(books.callbacks, books.headers, books.accounts)
    )
    assert (
        "Not(EqualTo(processed_flag,true))" in plan
        and "idempotency_key" not in plan
        and "acc_no" not in plan
    )


def test_limits_are_applied_before_the_shuffle(spark, sample_dir, final_plan):
    assert "row_number(), 5, Partial" in final_plan(
        accounts.search_accounts(spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in final_plan(
        accounts.top_exposed_accounts(spark, sample_dir)
    )
    assert "TakeOrderedAndProject" in final_plan(
        dashboard.browse_results(spark, sample_dir)
    )


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(900_000, 2), (2_400_000, 5)])
def test_duplicate_check_scales_partitions_with_row_count(
    spark, final_plan, n_rows, n_tasks
):
    key_expr = f"CASE WHEN id % 3 = 0 THEN -1 WHEN id IN (1, {n_rows - 1}) THEN 1 WHEN id > 9 THEN id END AS key"
    duplicates_df = find_duplicate_values(
        spark.range(n_rows).selectExpr(key_expr), "key"
    )
    assert collect_by_key(duplicates_df, "key_value", "n_rows") == {
        "-1": n_rows // 3,
        "1": 2,
    }
    assert re.search(
        rf"hashpartitioning\(value#\w+, part#\w+, {n_tasks}\), REPARTITION_BY_NUM",
        final_plan(duplicates_df),
    )
