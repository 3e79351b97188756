"""The skew-safe operators against their obvious definitions, on rows that are spread over many slices."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id, zeroifnull

from ledgermatch.functions.clock import DAY
from ledgermatch.operators import ordering, timeline
from ledgermatch.operators.admission import unfunded_in_turn
from ledgermatch.operators.graphs import connected_components, find_directed_triangles
from ledgermatch.operators.inversions import expand_cells_by_level, count_inversions
from ledgermatch.operators.joins import prefilter_by_batch_keys
from ledgermatch.operators.quantiles import exact_percentiles
from ledgermatch.sources.scratch import AppendOnlyTable
from tests.support import assert_same_rows, at, collect_by_key, money

CHECKS_SCHEMA = """request_id bigint, sender_account_id bigint, receiver_account_id bigint, amount decimal(15,2),
            sender_balance decimal(25,2), moves boolean"""


@pytest.fixture(scope="module")
def skewed(cluster_like):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "a", "z"]
    rows = [
        (n, *map(rng.choice, ([*keys, f"k{n}"], [None, 5, 5, 5, n], [None, -n, n])))
        for n in range(500)
    ]
    return cluster_like.createDataFrame(
        rows, "id bigint, key string, time bigint, value bigint"
    )


def test_rank_equals_a_global_row_number(skewed):
    order = [desc("time"), "id"]
    expected = skewed.withColumn("rank", row_number().over(Window.orderBy(*order)) + 10)
    assert_same_rows(
        ordering.with_global_row_number(skewed, order, "rank", after=10).collect(),
        expected.collect(),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_equal_plain_windows(skewed, keys):
    group = Window.partitionBy(*keys)
    so_far, before = (
        group.orderBy("time", "id").rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1)
    )
    cases = {
        "n": (ordering.running_count(), F.count("*").over(so_far)),
        "sum": (
            ordering.running_sum("value", include_current=False),
            zeroifnull(F.sum("value").over(before)),
        ),
        "low": (ordering.running_min("value"), F.min("value").over(so_far)),
        "high": (
            ordering.running_max("value", include_current=False),
            F.max("value").over(before),
        ),
        "all": (ordering.group_sum("value"), zeroifnull(F.sum("value").over(group))),
    }
    found = ordering.with_running_aggregates(
        skewed, keys, ["time", "id"], **{name: case[0] for name, case in cases.items()}
    )
    expected = skewed.withColumns({name: case[1] for name, case in cases.items()})
    assert_same_rows(found.collect(), expected.collect())


def test_a_hot_group_is_spread_evenly_over_the_tasks(skewed):
    numbered = ordering.with_running_aggregates(
        skewed, ["key"], ["time", "id"], n=ordering.running_count()
    )
    sizes = Counter(
        row.task for row in numbered.withColumn("task", spark_partition_id()).collect()
    )
    assert len(sizes) == 7 and max(sizes.values()) < 100


def test_history_is_narrowed_only_for_a_batch_that_is_small_enough_to_broadcast(spark):
    batch, history = spark.range(3), spark.range(100)
    assert [
        prefilter_by_batch_keys(batch, "id", history, max_rows=limit)[0].count()
        for limit in (3, 2)
    ] == [3, 100]


def test_history_is_screened_for_a_batch_with_too_many_keys_to_broadcast(spark):
    batch = spark.range(1_100_000)
    history = spark.range(3_000_000)
    [narrowed] = prefilter_by_batch_keys(batch, "id", history)
    n_wanted, n_others = narrowed.selectExpr(
        "count_if(id < 1100000)", "count_if(id >= 1100000)"
    ).first()
    assert n_wanted == 1_100_000 and n_others < 19_000


def test_percentiles_are_exact(skewed):
    rows, expected = skewed.collect(), []
    for key, n_rows in Counter(row.key for row in rows).items():
        values = sorted(
            row.value for row in rows if row.key == key and row.value is not None
        )
        percentiles = (
            (values[(len(values) - 1) // 2], values[-1]) if values else (None, None)
        )
        expected.append((key, n_rows, len(values), *percentiles))
    found = exact_percentiles(skewed, ["key"], "value", {"median": 50, "top": 100})
    assert_same_rows(
        found.select("key", "n_rows", "n_values", "median", "top").collect(), expected
    )


@pytest.mark.parametrize("offsets", [(-DAY, 0), (-DAY, -1), (1, DAY), (-3600, 3600)])
def test_time_range_join_equals_comparing_all_pairs(cluster_like, offsets):
    rng = random.Random(2)

    def draw(count):
        times = [
            day * DAY + DAY // 2 + shift
            for day in range(9)
            for shift in (-3600, -1, 0, 1, 3600)
        ]
        return [
            (n, rng.choice(["a", "a", "b", None]), rng.choice([None, *times]))
            for n in range(count)
        ]

    def frame(rows):
        timed = [(n, key, at(t)) for n, key, t in rows]
        return cluster_like.createDataFrame(
            timed, "id int, key string, t timestamp_ntz"
        )

    rows, events, expected = draw(150), draw(120), []
    for n, key, time in rows:
        alike = [
            (t, event)
            for event, other, t in events
            if key and other == key and None not in (t, time)
        ]
        near = [
            (t, event) for t, event in alike if offsets[0] <= t - time <= offsets[1]
        ]
        last = min(((-t, event) for t, event in near), default=(0, None))
        expected.append(
            (
                n,
                sum(event for _, event in near),
                last[1],
                min(near, default=(0, None))[1],
            )
        )
    kinds = (timeline.sum_within, timeline.latest_within, timeline.earliest_within)
    measures = {kind.__name__: kind("id", *offsets) for kind in kinds}
    found = timeline.join_time_range(
        frame(rows), frame(events), ["key"], "t", "t", **measures
    )
    assert_same_rows(found.drop("key", "t").collect(), expected)


def test_a_session_ends_only_at_a_gap_beyond_the_limit(spark):
    times = [0, 60, 120, 120, 181, 182, 242, 303]
    rows = spark.createDataFrame(
        [(n, 1, at(t)) for n, t in enumerate(times)], "id int, key int, t timestamp_ntz"
    )
    placed = rows.select("id", timeline.session_bucket("t", 60))
    starts = collect_by_key(
        placed.join(timeline.sessionize(rows, ["key"], ["t", "id"], 60), "period"),
        "id",
        "opener.id",
    )
    assert [starts[n] for n in range(len(times))] == [0, 0, 0, 0, 4, 4, 4, 7]


@pytest.mark.parametrize("slice_pairs", [20, 1000])
def test_overtakers_equal_counting_all_pairs(cluster_like, slice_pairs):
    rng = random.Random(3)
    events = (
        [(rng.randrange(60), rng.randrange(60)) for _ in range(500)]
        + [(30, 30)] * 200
        + [(0, 99), (99, 0)]
    )
    overtakers = {
        event: [start for start, end in events if start > event[0] and end < event[1]]
        for event in events
    }
    found = count_inversions(
        cluster_like.createDataFrame(events, "started bigint, arrived bigint"),
        slice_pairs,
    )
    assert_same_rows(
        found.collect(),
        [(*event, len(by), max(by)) for event, by in overtakers.items() if by],
    )


def test_slices_of_overtakers_stay_small_whatever_the_shuffle_partitions(
    spark, monkeypatch
):
    largest = []

    def measured(*arguments):
        sliced = ordering.slice_by(*arguments)
        largest.append(
            sliced.groupBy(ordering.SLICE_COL).count().agg(F.max("count")).first()[0]
        )
        return sliced

    monkeypatch.setattr("ledgermatch.operators.inversions.slice_by", measured)
    count_inversions(
        spark.range(3000).selectExpr("id AS started", "id * 7 % 3000 AS arrived"),
        slice_pairs=100,
    )
    assert len(largest) == 2 and max(largest) <= 150


def test_a_journal_writes_each_row_once_and_earlier_readings_stand(spark):
    journal = AppendOnlyTable(spark.range(3))
    before = journal.so_far()
    journal.append(
        before.filter("id = 2").selectExpr("'extra' AS note", "id + 1 AS id")
    )
    assert_same_rows(journal.latest().collect(), [(3,)])
    assert_same_rows(journal.so_far().collect(), [(0,), (1,), (2,), (3,)])
    assert before.count() == 3 and set(before.inputFiles()) < set(
        journal.so_far().inputFiles()
    )


def test_the_grid_of_an_ordered_log_is_nearly_linear_in_its_slices(spark):
    diagonal = spark.range(2000).selectExpr(
        "int(id) AS _arrival_slice", f"int(id) AS {ordering.SLICE_COL}", "1 AS weight"
    )
    assert expand_cells_by_level(diagonal).count() == 2000 * 11


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    chain = random.Random(4).sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), *((99, n) for n in range(50)), (500, 500)]
    found = connected_components(
        spark.createDataFrame(edges, "x bigint, y bigint"), "x", "y"
    )
    expected = (
        dict.fromkeys(chain, 1000) | dict.fromkeys([99, *range(50)], 0) | {500: 500}
    )
    assert collect_by_key(found, "node", "component") == expected


def test_triangles_equal_trying_all_triples(cluster_like):
    rng = random.Random(5)
    links = {
        pair: rng.randrange(100)
        for pair in permutations(range(12), 2)
        if 0 in pair or rng.random() < 0.3
    }
    expected = [
        (1, a, b, c, links[b, c], links[c, a])
        for a, b, c in permutations(range(12), 3)
        if {(a, b), (b, c), (c, a)} <= set(links)
    ]
    rows = [(1, *pair, weight) for pair, weight in links.items()]
    found = find_directed_triangles(
        cluster_like.createDataFrame(
            rows, "g int, src bigint, dst bigint, weight bigint"
        ),
        "g",
    )
    assert_same_rows(found.collect(), expected)


@pytest.mark.parametrize(("n_requests", "n_slices"), [(120, 32), (30_000, 3)])
def test_live_funding_equals_a_serial_pass_when_a_hot_account_keeps_running_dry(
    spark, n_requests, n_slices
):
    rng = random.Random(6)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", n_slices)
    opening = {account: money(rng.randrange(150)) for account in range(12)}
    balances, checks, expected = dict(opening), [], []
    for request_id in range(n_requests):
        sender, receiver = rng.choice(
            [(0, rng.randint(1, 11)), (rng.randint(1, 11), 0), rng.sample(range(12), 2)]
        )
        amount = money(rng.randrange(1, 100))
        moves = rng.random() < 0.9
        checks.append((request_id, sender, receiver, amount, opening[sender], moves))
        if balances[sender] < amount:
            expected.append((request_id,))
        elif moves:
            balances[sender] -= amount
            balances[receiver] += amount
    assert len(expected) > 10
    assert_same_rows(
        unfunded_in_turn(session.createDataFrame(checks, CHECKS_SCHEMA)).collect(),
        expected,
    )


def test_one_missing_cent_brings_down_a_long_chain_of_payments(cluster_like):
    chain = random.Random(7).sample(range(1000), 500)
    payments = enumerate(zip(chain, chain[1:]))
    checks = [
        (n, *parties, money(10), money(0 if n else 9.99), True)
        for n, parties in payments
    ]
    assert unfunded_in_turn(
        cluster_like.createDataFrame(checks, CHECKS_SCHEMA)
    ).count() == len(checks)
