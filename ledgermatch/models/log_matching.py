"""Match callbacks with missing or malformed IDs to their transfers using probabilistic record linkage.

The model follows Fellegi and Sunter, "A Theory for Record Linkage" (1969). Callbacks with valid IDs provide the delay
distribution and the rates at which gateway, amount and status agree with the true header. Comparing these with chance
agreement gives a match weight for each comparison, and the weights sum to the log odds of a pair.

Candidates are neither fully enumerated nor capped. Agreement never lowers the odds and a longer delay never raises
them, so the best header is the nearest in time, before or after, among those that agree on some (possibly empty)
subset of the fields. Competing headers that agree on the same fields are counted per delay bucket, and their odds
reduce the probability of the best match.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    left,
    lit,
    lower,
    regexp_extract,
    signum,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from ledgermatch.functions.clock import seconds_since_year_one, seconds_between
from ledgermatch.functions.columns import is_true, or_zero
from ledgermatch.operators.joins import (
    skew_safe_join,
    prefilter_by_batch_keys,
    union_all,
)
from ledgermatch.operators.ledger import ARRIVAL_ORDER
from ledgermatch.operators.ordering import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ledgermatch.quality.callbacks import find_orphan_callbacks
from ledgermatch.sources.books import Books
from ledgermatch.sources.scratch import materialize

FIELDS = ("gateway_id", "amount", "status")
_FIELD_SETS = [
    fields for size in range(len(FIELDS) + 1) for fields in combinations(FIELDS, size)
]
_HEADER = ("gtw_txn_id", "created_at", *FIELDS)


@dataclass(frozen=True)
class LinkModel:
    """Match weights, expressed as natural log odds.

    ``delay`` is keyed by delay bucket. ``open_prior`` applies to an open header (one with no callback), and
    ``answered_prior`` to a header that another callback already references.
    """

    agree: dict[str, float]
    disagree: dict[str, float]
    delay: dict[int, float]
    same_id: float
    open_prior: float
    answered_prior: float


def delay_bucket(seconds: Column) -> Column:
    """Return a delay's signed log2 bucket: 0 for none, +/-1 for 1s, +/-2 for up to 3s, +/-3 for up to 7s, etc."""
    return (signum(seconds) * F.length(F.bin(F.abs(seconds)))).cast("int")


def join_first_callback(headers: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Left join each ``header`` struct to its first callback's fields and ``n_callbacks`` (null if it has none).

    Training on first callbacks weights every transfer equally, regardless of how many callbacks it received.
    """
    first_callback = F.min(struct(*ARRIVAL_ORDER, *FIELDS)).alias("first")
    summaries = callbacks.groupBy("gtw_txn_id").agg(
        first_callback, count("*").alias("n_callbacks")
    )
    joined = headers.select("gtw_txn_id", struct(*_HEADER).alias("header")).join(
        summaries, "gtw_txn_id", "left"
    )
    return joined.select("header", "first.*", "n_callbacks").drop("log_id")


def fit_link_model(transfers: DataFrame) -> LinkModel:
    """Estimate match weights from the output of ``join_first_callback``, using add-one smoothing."""
    bucket = delay_bucket(seconds_between("header.created_at", "log_timestamp")).alias(
        "band"
    )
    keys = [
        bucket,
        (col("n_callbacks") > 1).alias("repeated"),
        *(_field_matches(field).alias(field) for field in FIELDS),
    ]
    second = seconds_since_year_one("header.created_at")
    # Safe to collect: at most 3^4 combinations of true, false and null for each of a few dozen buckets.
    patterns = (
        transfers.groupBy(*keys)
        .agg(count("*").alias("count"), F.min(second), F.max(second))
        .collect()
    )

    def smoothed_count(column: str, value: bool | None) -> int:
        return 1 + sum(row["count"] for row in patterns if row[column] is value)

    agree = {}
    disagree = {}
    u_probs = _estimate_chance_agreement(transfers.select("header.*"))
    for field in FIELDS:
        u_prob = u_probs.get(field, 0.5)
        m_prob = max(
            smoothed_count(field, True)
            / (smoothed_count(field, True) + smoothed_count(field, False)),
            u_prob,
        )
        agree[field], disagree[field] = math.log(m_prob / u_prob), math.log(
            (1 - m_prob) / (1 - u_prob)
        )

    times = [time for row in patterns for time in row[-2:] if time is not None] or [0]
    n_open = smoothed_count("repeated", None)
    n_matched = smoothed_count("repeated", True) + smoothed_count("repeated", False)
    return LinkModel(
        agree,
        disagree,
        delay=_estimate_delay_weights(patterns, period=max(times) - min(times) + 1),
        same_id=math.log(n_open + n_matched),
        open_prior=-math.log(n_open),
        answered_prior=math.log(smoothed_count("repeated", True) / n_matched**2),
    )


def _estimate_chance_agreement(headers: DataFrame) -> dict[str, float]:
    """Estimate each field's u-probability: the chance that two different headers have the same value."""
    values = headers.select([col(field).cast("string") for field in FIELDS]).unpivot(
        [], None, "field", "value"
    )
    frequency = col("count").cast("double")
    collision_rate = (F.sum(frequency * (frequency - 1)) + 1) / (
        F.sum(frequency) * (F.sum(frequency) - 1) + 2
    )
    u_probs = (
        values.groupBy("field", "value")
        .count()
        .groupBy("field")
        .agg(least(collision_rate, lit(0.999)))
    )
    return dict(u_probs.collect())


def _estimate_delay_weights(patterns: list, period: int) -> dict[int, float]:
    """Return each bucket's log density ratio of true to random delays, forced to be non-increasing away from zero."""
    counts = Counter({0: 0})
    for row in patterns:
        if row["band"] is not None:
            counts[row["band"]] += row["count"]
    buckets = range(min(counts), max(counts) + 1)
    n_delays = counts.total() + len(buckets)
    density = {
        bucket: (counts[bucket] + 1) / n_delays / 2 ** max(abs(bucket) - 1, 0)
        for bucket in buckets
    }

    def max_tail_density(bucket: int) -> float:
        return max(
            value
            for other, value in density.items()
            if other <= bucket <= 0 or 0 <= bucket <= other
        )

    return {bucket: math.log(max_tail_density(bucket) * period) for bucket in buckets}


def link(orphans: DataFrame, transfers: DataFrame, model: LinkModel) -> DataFrame:
    """Return the most likely header for each orphan callback, with its ``probability`` and whether it matched by ID.

    A header that another callback already references is a candidate only if it matches by ID.
    """
    headers = transfers.select("header.*", isnull("n_callbacks").alias("is_open"))
    header_index = materialize(_aggregate_open_headers(headers.filter("is_open")))
    candidates = union_all(
        [
            _find_nearest_headers(orphans, header_index, model),
            _match_headers_by_fuzzy_id(orphans, headers),
        ]
    )
    candidates = candidates.groupBy("log_id", "log_timestamp", *FIELDS, "header")
    candidates = candidates.agg(is_true(F.max("by_id")).alias("by_id"))

    delay_weights = create_map(
        *(lit(item) for pair in model.delay.items() for item in pair)
    )
    bucket = delay_bucket(seconds_between("header.created_at", "log_timestamp"))
    field_weight = sum(
        when(_field_matches(field), model.agree[field])
        .when(~_field_matches(field), model.disagree[field])
        .otherwise(0)
        for field in FIELDS
    )
    other_weights = [
        when(col("header.is_open"), model.open_prior).otherwise(model.answered_prior),
        when(col("by_id"), model.same_id),
        when(
            bucket.isNotNull(),
            coalesce(
                try_element_at(delay_weights, bucket), lit(min(model.delay.values()))
            ),
        ),
    ]
    odds = exp(sum(map(or_zero, other_weights), field_weight))
    candidate = struct(
        -odds,
        "header.gtw_txn_id",
        "by_id",
        odds.alias("odds"),
        exp(field_weight + model.open_prior).alias("odds_by_fields"),
        sum(
            is_true(_field_matches(field)).cast("int") * 2**bit
            for bit, field in enumerate(FIELDS)
        ).alias("agreement"),
        _block([when(_field_matches(field), col(field)) for field in FIELDS]).alias(
            "block"
        ),
    )
    # The list is bounded: each callback has at most two candidates per field subset, plus one matched by ID.
    ranked = candidates.groupBy("log_id", "log_timestamp").agg(
        sort_array(collect_list(candidate)).alias("listed")
    )
    is_other = "c.by_id OR c.agreement & listed[0].agreement != listed[0].agreement"
    other_odds = expr(
        f"aggregate(listed, 0D, (sum, c) -> sum + IF({is_other}, c.odds, 0)) AS other_odds"
    )
    best_matches = materialize(
        ranked.select(
            "log_id", "log_timestamp", col("listed")[0].alias("best"), other_odds
        )
    )
    # The added 1 covers the case where the callback matches no transfer, assumed equally likely a priori.
    total_odds = (
        col("best.odds_by_fields") * or_zero("delay_odds") + col("other_odds") + 1
    )
    linked = best_matches.join(
        _sum_block_delay_odds(best_matches, header_index, model), "log_id", "left"
    ).select(
        "log_id",
        col("best.gtw_txn_id").alias("suggested_txn_id"),
        (col("best.odds") / greatest(total_odds, "best.odds")).alias("probability"),
        "best.by_id",
    )
    return (
        orphans.select("log_id")
        .join(linked, "log_id", "left")
        .fillna({"probability": 0.0, "by_id": False})
    )


def _field_matches(field: str) -> Column:
    return col(field) == col(f"header.{field}")


def _block(values: list[Column]) -> Column:
    """Hash field values into a blocking key. A null marks a field that is not used for blocking."""
    return xxhash64(*(part for value in values for part in (value.isNull(), value)))


def _blocking_keys() -> Column:
    blocks = [
        _block([when(lit(field in fields), col(field)) for field in FIELDS])
        for fields in _FIELD_SETS
    ]
    return explode(array(*blocks)).alias("block")


def _aggregate_open_headers(open_headers: DataFrame) -> DataFrame:
    """Return the count and the minimum of the open headers per ``block`` and ``second``.

    These rows are later partitioned by block and time range, so even the block of all open headers spans all tasks.
    """
    header = struct(*open_headers.columns).alias("header")
    second = seconds_since_year_one("created_at").alias("second")
    keyed_headers = open_headers.dropna(subset="created_at").select(
        _blocking_keys(), second, header
    )
    return keyed_headers.groupBy("block", "second").agg(
        F.min("header").alias("header"), count("*").alias("n")
    )


def _find_nearest_headers(
    orphans: DataFrame, header_index: DataFrame, model: LinkModel
) -> DataFrame:
    """For each callback and field subset, find the nearest earlier and later open headers that agree on it."""
    callback = struct(*orphans.columns).alias("callback")
    second = seconds_since_year_one("log_timestamp").alias("second")
    df = union_all(
        [
            header_index.drop("n"),
            orphans.dropna(subset="log_timestamp").select(
                _blocking_keys(), second, callback
            ),
        ]
    )
    timed_header = when(col("header").isNotNull(), struct("second", "header"))
    df = with_running_aggregates(
        df, ["block"], ["second", "callback.log_id"], before=running_max(timed_header)
    )
    df = with_running_aggregates(
        df,
        ["block"],
        [desc("second"), desc("callback.log_id")],
        after=running_min(timed_header),
    )
    nearest = explode(array("before.header", "after.header")).alias("header")
    bucket = delay_bucket(seconds_between("header.created_at", "log_timestamp"))
    return (
        df.dropna(subset="callback")
        .select("callback.*", nearest)
        .filter(bucket.isin(*model.delay))
    )


def _sum_block_delay_odds(
    best_matches: DataFrame, header_index: DataFrame, model: LinkModel
) -> DataFrame:
    """For each callback, sum ``delay_odds`` over all open headers in its best candidate's block."""
    buckets = range(min(model.delay) - 1, max(model.delay) + 1)
    max_delays = [
        2**bucket - 1 if bucket >= 0 else -(2 ** (-bucket - 1)) for bucket in buckets
    ]
    edges = best_matches.dropna(subset="log_timestamp").withColumn(
        "delay", explode(lit(max_delays))
    )
    edges = edges.select(
        "log_id",
        "best.block",
        (seconds_since_year_one("log_timestamp") - col("delay") - 1).alias("second"),
    )
    df = union_all([header_index.drop("header"), edges])
    cumulative = with_running_aggregates(
        df, ["block"], ["second", "log_id"], n_before=running_sum("n")
    ).dropna(subset="log_id")
    counts = cumulative.groupBy("log_id").agg(
        sort_array(collect_list("n_before"), asc=False).alias("n")
    )
    bucket_odds = lit([math.exp(model.delay[bucket]) for bucket in buckets[1:]])
    bucket_totals = transform(
        bucket_odds, lambda odds, i: odds * (col("n")[i] - col("n")[i + 1])
    )
    return counts.select(
        "log_id",
        aggregate(bucket_totals, lit(0.0), lambda acc, x: acc + x).alias("delay_odds"),
    )


def _match_headers_by_fuzzy_id(orphans: DataFrame, headers: DataFrame) -> DataFrame:
    """Match callbacks to headers by ID, allowing for case, padding and truncation. Drop ambiguous matches."""
    normalized_id = regexp_extract(lower(trim("gtw_txn_id")), r"^[\w-]+", 0)
    malformed = orphans.withColumn("stem", normalized_id).filter("stem != ''")
    # Safe to collect: IDs have at most 50 characters, so there are at most 50 distinct lengths.
    lengths = [
        row[0] for row in malformed.select(F.length("stem")).distinct().collect()
    ]
    prefixes = array_distinct(
        array(*(left("stem", lit(length)) for length in lengths or [0]))
    )
    candidates = headers.select(
        normalized_id.alias("stem"), struct(*headers.columns).alias("header")
    )
    [candidates] = prefilter_by_batch_keys(
        malformed, "stem", candidates.withColumn("stem", explode(prefixes))
    )
    unique_matches = (
        candidates.groupBy("stem")
        .agg(when(count("*") == 1, F.min("header")).alias("header"))
        .dropna()
    )
    return skew_safe_join(malformed, unique_matches, "stem", "inner").withColumn(
        "by_id", lit(True)
    )


def match_orphan_callbacks(
    callbacks: DataFrame, headers: DataFrame, min_probability: float = 2 / 3
) -> DataFrame:
    """Fit on callbacks with valid IDs and link the orphans. Near ties fall below the ``accepted`` threshold."""
    transfers = materialize(join_first_callback(headers, callbacks))
    linked = link(
        materialize(find_orphan_callbacks(callbacks, headers)),
        transfers,
        fit_link_model(transfers),
    )
    return linked.withColumn("accepted", col("probability") > min_probability)


def learned_log_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely transfer for each orphan callback, tolerating amount, gateway and time mismatches."""
    books = Books(spark, data_dir)
    return match_orphan_callbacks(books.callbacks, books.headers)
