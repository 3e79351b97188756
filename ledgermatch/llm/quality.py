"""Quality filters with adaptive thresholds per language and source.

A fixed threshold tuned for English prose rejects German for its long words, or a price list for its symbols. Instead,
each metric is summarised in a quantile sketch per language and source, and a document is an outlier only if it lies
far outside its group's quartiles. A group with no low-quality documents therefore loses no rows.

The sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). Its quantiles are accurate to within
``SKETCH_RELATIVE_ACCURACY`` and independent of partitioning. Sketches merge by adding counts, so those from several
crawls can be stored and unioned, and a small group falls back to the merged sketch of its language or the whole corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgermatch.llm.batches import (
    sizes_to_offsets,
    flatten,
    get_utf8_buffers,
    split_words,
    make_text_udf,
)
from ledgermatch.llm.corpus import (
    document_join_key,
    drop_documents,
    join_summary,
    read_table,
)
from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SKETCH_RELATIVE_ACCURACY = 0.005
MIN_GROUP_SIZE = 100
IQR_MULTIPLIER = 3.0

_BUCKET_GROWTH_FACTOR = (1 + SKETCH_RELATIVE_ACCURACY) / (1 - SKETCH_RELATIVE_ACCURACY)
_ZERO_THRESHOLD = 1e-3  # Added before taking the logarithm so that 0 maps to a bucket
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTS = (*_BASE_COUNTS, "n_lines", "n_marks", "n_capitals")


@dataclass(frozen=True)
class Metric:
    """A ratio of counts. ``least_spread`` is a floor on the interquartile range for groups with little variation."""

    formula: str
    least_spread: float
    two_sided: bool = False


METRICS = {
    "word_length": Metric("word_chars / n_words", 0.25, two_sided=True),
    "symbols": Metric("n_symbols / n_words", 0.02),
    "punctuation": Metric("n_marks / n_words", 0.08),
    "capitals": Metric("n_capitals / word_chars", 0.04),
    "repeated_lines": Metric("n_dup_lines / n_lines", 0.12),
}


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the per-text counts used by the quality rules and metrics."""
    words, word_text_indices = split_words(texts)
    lines, line_text_indices = flatten(pc.split_pattern(texts, "\n"))
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_keys = pd.Series(
        line_text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    data, text_offsets = get_utf8_buffers(texts)
    candidate_offsets = np.flatnonzero(
        (data > ord(" ")) & ((data < ord("a")) | (data > ord("z")))
    )

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts)).astype(np.int64)

    def count_chars(charset: str) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                candidate_offsets[
                    np.isin(data[candidate_offsets], list(charset.encode()))
                ],
                text_offsets,
            )
        )

    counts = {
        "n_words": count_per_text(word_text_indices),
        "word_chars": count_per_text(
            word_text_indices, pc.utf8_length(words).to_numpy()
        ),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": count_per_text(
            line_text_indices[is_nonblank & line_keys.duplicated().to_numpy()]
        ),
        "n_repeat_words": count_per_text(
            word_text_indices[_repeated_ngram_mask(words, word_text_indices)]
        ),
        "n_lines": count_per_text(line_text_indices[is_nonblank]),
        "n_marks": count_chars(string.punctuation),
        "n_capitals": count_chars(string.ascii_uppercase),
    }
    return pa.StructArray.from_arrays([counts[name] for name in _COUNTS], _COUNTS)


def _repeated_ngram_mask(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any ``REPEAT_WORDS``-gram that occurs more than once in the same text.

    N-grams are extended one word at a time, keeping only those that still repeat.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(
        np.arange(len(words)) + REPEAT_WORDS
        <= sizes_to_offsets(np.bincount(text_indices))[text_indices + 1]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WORDS):
        ngram_ids = pd.factorize(ngram_ids * len(words) + word_ids[starts + offset])[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return mask


def compute_document_stats(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``text_hash``, ``extra_cols``, the text counts and ``base_failed``.

    ``base_failed`` is true if the document has too few words or too many words in repeated n-grams.
    """
    count_udf = make_text_udf(
        docs.sparkSession, count_texts, ", ".join(f"{name} bigint" for name in _COUNTS)
    )
    text_hash = xxhash64("text").alias("text_hash")
    counts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        text_hash,
        *extra_cols,
        count_udf("text").alias("counts"),
    )
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        counts_df.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", expr(base_failed_expr))
    )


def build_metric_sketches(stats_df: DataFrame) -> DataFrame:
    """Build sketches as counts by ``lang``, ``source``, ``metric`` and ``bucket``. Union the results to merge them.

    Texts are deduplicated within each group so that heavily duplicated documents do not skew the distribution.
    """
    distinct_stats = (
        stats_df.where("NOT base_failed")
        .select("lang", "source", "text_hash", *_COUNTS)
        .distinct()
    )
    metric_cols = [expr(metric.formula).alias(name) for name, metric in METRICS.items()]
    unpivoted_df = distinct_stats.unpivot(
        ["lang", "source"],
        [*metric_cols, expr("double(n_words) AS length")],
        "metric",
        "value",
    )
    bucket = ceil(
        log(col("value") + _ZERO_THRESHOLD) / math.log(_BUCKET_GROWTH_FACTOR)
    ).alias("bucket")
    return unpivoted_df.groupBy("lang", "source", "metric", bucket).count()


def _peer_group(level: Column) -> Column:
    """Build the group key for ``level``: 0 is language and source, 1 is language, 2 is the corpus.

    Null is treated as an ordinary key value.
    """
    lang = when(level < 2, col("lang"))
    source = when(level < 1, col("source"))
    return struct(level.alias("level"), lang.alias("lang"), source.alias("source"))


def compute_group_quartiles(
    sketches: DataFrame, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute each metric's ``quartiles`` for the corpus and each ``peers`` group of at least ``min_group`` texts."""
    with_levels = sketches.withColumn("level", explode(lit([0, 1, 2])))
    group_key = _peer_group(col("level")).alias("peers")
    merged_sketches = with_levels.groupBy(group_key, "metric", "bucket").agg(
        F.sum("count").alias("n")
    )
    sketch_window = Window.partitionBy(
        "peers", "metric"
    )  # At most a few thousand buckets per window partition
    count_cols = {
        "below": F.sum("n").over(sketch_window.orderBy("bucket")),
        "total": F.sum("n").over(sketch_window),
    }
    bucket_value = (
        F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + _BUCKET_GROWTH_FACTOR)
        - _ZERO_THRESHOLD
    )

    def estimate_quartile(name: str, quartile: int) -> Column:
        return F.min(
            when(
                expr(f"metric = '{name}' AND 4 * below >= {quartile} * total"),
                bucket_value,
            )
        )

    quartile_cols = [
        array(*(estimate_quartile(name, quartile) for quartile in (1, 2, 3))).alias(
            name
        )
        for name in (*METRICS, "length")
    ]
    eligible_sketches = (
        merged_sketches.repartition("peers")
        .withColumns(count_cols)
        .where(f"total >= {min_group} OR peers.level = 2")
    )
    return eligible_sketches.groupBy("peers").agg(
        struct(*quartile_cols).alias("quartiles")
    )


def flag_outliers(
    stats_df: DataFrame, quartiles: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``outliers`` (metrics more than ``iqr_multiplier`` interquartile ranges beyond the quartiles) and ``kept``.

    Each document is compared with the most specific peer group that has quartiles. Ratios are noisier in short texts,
    so the margin for a text below the group's median length is scaled by ``sqrt(median length / n_words)``.
    """
    groups = (
        stats_df.select("lang", "source")
        .distinct()
        .withColumn("level", explode(lit([0, 1, 2])))
    )
    group_key = _peer_group(lit(0)).alias("group")
    candidate_quartiles = skew_safe_join(
        groups.select(group_key, _peer_group(col("level")).alias("peers")),
        quartiles,
        "peers",
        "inner",
    )
    group_quartiles = candidate_quartiles.groupBy("group").agg(
        min_by("quartiles", "peers.level").alias("quartiles")
    )
    result_df = join_summary(stats_df.select("*", group_key), group_quartiles, "group")
    length_scale = sqrt(
        greatest(try_divide(col("quartiles.length")[1], col("n_words")), lit(1.0))
    )
    outlier_exprs = []
    for name, metric in METRICS.items():
        value = expr(metric.formula)
        q1 = col("quartiles")[name][0]
        q3 = col("quartiles")[name][2]
        margin = (
            iqr_multiplier * length_scale * greatest(q3 - q1, lit(metric.least_spread))
        )
        outlier_exprs.append(
            when(
                (value > q3 + margin) | (lit(metric.two_sided) & (value < q1 - margin)),
                name,
            )
        )
    outlier_names = when(~col("base_failed"), array_compact(array(*outlier_exprs)))
    result_df = result_df.select(
        *stats_df.columns, concat_ws(",", outlier_names).alias("outliers")
    )
    return result_df.withColumn("kept", expr("NOT base_failed AND outliers = ''"))


def _evaluate_stats(
    stats_df: DataFrame, min_group: int, iqr_multiplier: float
) -> DataFrame:
    stats_df = materialize(stats_df)
    return flag_outliers(
        stats_df,
        compute_group_quartiles(build_metric_sketches(stats_df), min_group),
        iqr_multiplier,
    )


def evaluate_quality(
    docs: DataFrame,
    min_group: int = MIN_GROUP_SIZE,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return each document's counts and quality flags.

    An empty text fails the base rules. A null language or source forms its own group.
    """
    evaluated_df = _evaluate_stats(
        compute_document_stats(docs), min_group, iqr_multiplier
    )
    return evaluated_df.select(
        "doc_id", *_BASE_COUNTS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame,
    min_group: int = MIN_GROUP_SIZE,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns. Rows sharing an id are evaluated separately."""
    evaluated_df = _evaluate_stats(
        compute_document_stats(docs, document_join_key("lang", "source")),
        min_group,
        iqr_multiplier,
    )
    return drop_documents(docs, evaluated_df.where("NOT kept"), "lang", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass the base rules and are not outliers for their language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))
