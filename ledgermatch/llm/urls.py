"""URL filtering by rules and the likelihood ratio of two character n-gram models, using only built-in Spark functions.

One Markov model is trained on accepted URLs and another on rejected URLs. Each predicts a character from up to
``order - 1`` preceding characters, ignores rare contexts, and interpolates the orders with Witten-Bell smoothing. A
URL's score is its per-character log-likelihood ratio of rejected to accepted. Scores are calibrated to probabilities
on held-out URLs. Both models are stored as DataFrames, so they can scale to any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from ledgermatch.functions.columns import ColumnOrName
from ledgermatch.llm.calibration import Calibration, calibrate
from ledgermatch.llm.corpus import ascii_lower, join_summary, read_table
from ledgermatch.operators.joins import broadcast_if_small, skew_safe_join
from ledgermatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
ORDER = 5
MIN_CONTEXT = 3
THRESHOLD = 0.9

_CLASSES = ("accepted", "rejected")
_UNSEEN_CHAR_PROBABILITY = 1 / 256  # uniform base distribution for smoothing
_SCORE_STEP = 0.01


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL model. ``grams`` holds each n-gram's discounted probability and backoff weight per class."""

    grams: DataFrame
    n_grams: int
    order: int
    calibration: Calibration = Calibration(0.0, 0.0)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return coalesce(ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if absent."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_url() -> Column:
    """Normalize ``url`` into ``spelling``: lowercase it, strip the scheme and fragment, and replace digits with 0."""
    stripped = regexp_replace(
        ascii_lower(coalesce("url", lit(""))), "(?s)^[a-z]*://|#.*", ""
    )
    return translate(stripped, "123456789", "0" * 9).alias("spelling")


def _url_digest() -> Column:
    """Hash the normalized URL into a compact join key, so that n-gram rows do not each carry the full URL."""
    return md5("spelling").alias("digest")


def _char_ngrams(order: int) -> Column:
    """Explode the normalized URL, padded with start and end markers, into character n-grams."""
    padded = concat(lit("\x02" * (order - 1)), "spelling", lit("\x03"))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1)
    ).alias("gram")


def _ngram_suffixes(order: int) -> Column:
    return explode(
        array(*(right("gram", lit(size + 1)) for size in range(order)))
    ).alias("ending")


def _ngram_context() -> Column:
    return expr("left(ending, length(ending) - 1) AS context")


def fit_url_model(
    examples: DataFrame, order: int = ORDER, min_context: int = MIN_CONTEXT
) -> UrlModel:
    """Train on 80% of the ``url``, ``is_accepted`` examples and calibrate on the rest, ignoring null labels.

    Examples are deduplicated by URL and label. If the held-out set lacks either class, every probability is 0.5.
    """
    deduplicated = (
        examples.filter("is_accepted IS NOT NULL")
        .select("url", "is_accepted")
        .distinct()
    )
    sums = [F.sum(label).alias(label) for label in _CLASSES]
    url_counts = deduplicated.groupBy(
        _normalize_url(), (xxhash64("url") % 5 == 0).alias("held_out")
    ).agg(
        count_if("is_accepted").alias("accepted"),
        count_if(~col("is_accepted")).alias("rejected"),
    )
    labelled = materialize(url_counts.select("*", _url_digest()))
    ngrams = labelled.filter("NOT held_out").select(_char_ngrams(order), *_CLASSES)
    counts = (
        ngrams.select(_ngram_suffixes(order), *_CLASSES)
        .groupBy("ending")
        .agg(*sums)
        .select("*", _ngram_context())
    )
    context_window, weights = (
        Window.partitionBy("context"),
        {},
    )  # at most one row per alphabet character per context
    for label in _CLASSES:
        total = F.sum(label).over(context_window)
        n_distinct = count_if(col(label) > 0).over(context_window)
        weights[f"{label}_share"] = when(
            total >= min_context, col(label) / (total + n_distinct)
        )
        weights[f"{label}_escape"] = when(
            total >= min_context, n_distinct / (total + n_distinct)
        )
    weights["is_first"] = col("ending") == F.min("ending").over(context_window)
    ngram_weights = materialize(counts.withColumns(weights).drop(*_CLASSES))
    model = UrlModel(ngram_weights, ngram_weights.count(), order)

    scored = labelled.filter("held_out").join(
        _score_urls(labelled.filter("held_out"), model), "digest"
    )
    bins = (
        scored.groupBy(F.round(col("score") / _SCORE_STEP)).agg(*sums).collect()
    )  # a few thousand rows at most
    bin_indices, accepted, rejected = np.array(sorted(bins), float).reshape(-1, 3).T
    if not accepted.any() or not rejected.any():
        return model
    return replace(
        model, calibration=calibrate(bin_indices * _SCORE_STEP, rejected, accepted)
    )


def _score_urls(normalized_urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return the ``score`` of each normalized URL, keyed by ``digest``. Each distinct n-gram is scored only once."""
    ngrams = normalized_urls.select("digest", _char_ngrams(model.order))
    probs = model.grams.select("ending", *(f"{label}_share" for label in _CLASSES))
    backoffs = model.grams.filter("is_first").select(
        "context", *(f"{label}_escape" for label in _CLASSES)
    )
    suffixes = (
        ngrams.select("gram")
        .distinct()
        .select("gram", _ngram_suffixes(model.order))
        .select("*", _ngram_context())
    )
    for lookup in (probs, backoffs):
        suffixes = suffixes.join(
            broadcast_if_small(lookup, model.n_grams), lookup.columns[0], "left"
        )
    by_order = sort_array(
        collect_list(
            struct(length("ending"), *probs.columns[1:], *backoffs.columns[1:])
        )
    )
    accepted_prob, rejected_prob = (
        f"aggregate(orders, {_UNSEEN_CHAR_PROBABILITY}D, (lower, at) -> nvl(at.{label}_share, 0) + nvl(at.{label}_escape, 1) * lower)"
        for label in _CLASSES
    )
    log_ratios = (
        suffixes.groupBy("gram")
        .agg(by_order.alias("orders"))
        .selectExpr("gram", f"ln({rejected_prob} / {accepted_prob}) AS ratio")
    )
    return (
        join_summary(ngrams, log_ratios, "gram")
        .groupBy("digest")
        .agg(F.round(avg("ratio"), 9).alias("score"))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    model: UrlModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each ``page_id`` with ``host``, ``path``, ``rule``, ``verdict``, ``score`` and rejection ``probability``.

    A matching rule takes precedence. Otherwise a URL is blocked if its probability exceeds ``threshold``; null or empty
    URLs carry no signal and are allowed. If no ``model`` is given, one is fitted using the rule verdicts as labels.
    """
    urls = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        _normalize_url(),
    )
    with_rule = urls.withColumn(
        "rule", match_longest_rule(col("host"), col("path"), rules)
    )
    model = model or fit_url_model(
        with_rule.select("url", (col("rule.verdict") == ALLOW).alias("is_accepted"))
    )
    normalized_urls = materialize(
        urls.select("spelling").distinct().select("*", _url_digest())
    )
    scored = skew_safe_join(
        with_rule.select("*", _url_digest()),
        _score_urls(normalized_urls, model),
        "digest",
    )
    probability = model.calibration.probability(col("score"))
    model_verdict = when(
        (probability > threshold) & (col("spelling") != ""), BLOCK
    ).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "score",
        probability.alias("probability"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on the rule verdicts."""
    return classify_urls(read_table(spark, data_dir, "pages"))
