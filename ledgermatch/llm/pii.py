"""Detect and redact personally identifiable information (PII) using only Spark built-in functions.

Generators produce candidate spans, which may overlap. Well-formed email addresses, IPv4 addresses, card numbers and
international phone numbers are *base* spans and are always selected. Gradient-boosted trees score all other candidates
by format and context, and a candidate is selected if its calibrated probability exceeds the threshold for its kind.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    desc,
    expr,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgermatch.llm.boosting import GradientBoostedTrees, fit_trees
from ledgermatch.llm.calibration import (
    Calibration,
    calibrate,
    precision_threshold,
    sigmoid,
)
from ledgermatch.llm.corpus import document_join_key, read_table
from ledgermatch.llm.pii_candidates import (
    BASE_KINDS,
    GENERATORS,
    generate_candidate_spans,
)
from ledgermatch.llm.pii_examples import generate_synthetic_examples
from ledgermatch.operators.joins import broadcast_if_small, skew_safe_join
from ledgermatch.sources.scratch import materialize

KINDS = (*BASE_KINDS, *sorted({generator.kind for generator in GENERATORS.values()}))
SAMPLE_SPANS = 50_000
N_SYNTHETIC_EXAMPLES = 4000
PRECISION = 0.98

_BLOCK_CHARS = 512


@dataclass(frozen=True)
class SpanModel:
    trees: GradientBoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def fit_span_model(
    annotated_docs: DataFrame,
    sample_spans: int = SAMPLE_SPANS,
    precision: float = PRECISION,
) -> SpanModel:
    """Fit a model on at most ``sample_spans`` candidates from documents with annotated PII ``spans`` (start, end).

    A candidate is labelled positive if it exactly matches an annotated span. A third of the documents is held out to
    calibrate the scores and to find the lowest threshold that reaches ``precision`` for each kind.
    """
    annotated_docs = materialize(annotated_docs.select("doc_id", "text", "spans"))
    ground_truth = (
        annotated_docs.select(document_join_key(), inline("spans"))
        .select("document", "start", "end")
        .distinct()
    )
    candidates = generate_candidate_spans(annotated_docs).filter("NOT is_base")
    labelled_df = candidates.join(
        ground_truth.withColumn("label", lit(True)),
        ["document", "start", "end"],
        "left",
    ).select(
        xxhash64("document", "start", "features").alias("turn"),
        "kind",
        col("label").isNotNull(),
        xxhash64("document") % 3 == 0,
        "features",
    )
    sample = labelled_df.orderBy("turn").take(sample_spans)
    if len({row[3] for row in sample}) < 2:
        raise ValueError("too few annotated documents to fit and to calibrate")
    _, kinds, labels, held_out, features = map(np.array, zip(*sample))
    trees = fit_trees(features[~held_out], labels[~held_out])
    scores, kinds, labels = (
        trees.scores(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    calibration = calibrate(scores, labels.astype(float), (~labels).astype(float))
    probabilities = sigmoid(calibration.slope * scores + calibration.intercept)
    thresholds = {
        kind: precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on synthetic sentences. A model fitted on annotated text from the target corpus performs better."""
    return fit_span_model(generate_synthetic_examples(spark, N_SYNTHETIC_EXAMPLES))


def _select_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the selected ``spans``, sorted by start, for each ``document`` that has any.

    A span's ``covered`` field is the maximum end offset of the selected spans that precede it.
    """
    probability = model.calibration.probability(model.trees.score(col("features")))
    scored_df = generate_candidate_spans(docs).withColumn(
        "probability", when(col("is_base"), 1.0).otherwise(probability)
    )
    threshold = create_map(
        *(lit(value) for pair in model.thresholds.items() for value in pair)
    )[col("kind")]
    is_selected = col("is_base") | (col("probability") > threshold)
    span_window = Window.partitionBy("document").orderBy(
        "start", *map(desc, ("end", "is_base", "probability")), "kind"
    )
    covered_end = F.max(when(is_selected, col("end"))).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = scored_df.withColumn("covered", coalesce(covered_end, lit(0)))
    should_keep = col("is_base") | (is_selected & (col("end") > col("covered")))
    span = struct("start", "covered", "end", "kind", "probability")
    return (
        with_coverage.filter(should_keep)
        .groupBy("document")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``: ``start``, ``end``, ``kind`` and ``probability``.

    Offsets are zero-based code point indices, and the end is exclusive. A selected span contained in another is
    omitted unless it is a base span. An empty text has no spans.
    """
    joined_df = skew_safe_join(
        docs.select(document_join_key()), _select_spans(docs, model), "document"
    )
    spans = transform("spans", lambda span: span.dropFields("covered"))
    return joined_df.select("document.doc_id", coalesce(spans, array()).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[email]``, and update ``n_chars`` if present.

    Overlapping spans are merged into one placeholder. Documents without spans, including null texts, are unchanged.
    """
    spans = materialize(_select_spans(docs, model))
    n_spans = spans.agg(F.sum(size("spans"))).first()[0] or 0
    keyed_docs = docs.select(document_join_key(), struct("*").alias("row"))
    joined_df = keyed_docs.join(broadcast_if_small(spans, n_spans), "document", "left")
    has_spans = col("spans").isNotNull()
    blocks = when(
        has_spans, regexp_extract_all("row.text", lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    )

    def redact_segment(span: Column) -> Column:
        preceding_text = _substring_from_blocks(span["covered"], span["start"])
        return when(
            span["start"] >= span["covered"],
            concat(preceding_text, lit("["), span["kind"], lit("]")),
        )

    redacted_text = concat_ws(
        "",
        transform("spans", redact_segment),
        _substring_from_blocks(array_max("spans.end"), length("row.text")),
    )
    redacted_df = joined_df.withColumn("blocks", blocks).select(
        "row", when(has_spans, redacted_text).alias("redacted")
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(length("redacted"), "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")


def _substring_from_blocks(start: Column, end: Column) -> Column:
    """Extract a substring from text split into ``blocks``. A plain substring would rescan from the start every time."""
    first_block, last_block = (
        floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    block_text = concat_ws(
        "",
        transform(
            sequence(first_block, last_block), lambda index: get("blocks", index)
        ),
    )
    return substring(block_text, start % _BLOCK_CHARS + 1, end - start)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of its base spans."""
    detections = detect_pii(
        read_table(spark, data_dir, "documents"), default_span_model(spark)
    )

    def format_spans(kind: str) -> Column:
        return expr(
            f"transform(filter(spans, s -> s.kind = '{kind}'), s -> concat_ws(':', s.kind, s.start, s.end))"
        )

    return detections.select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(concat_ws(",", *map(format_spans, BASE_KINDS)), 256).alias("base_sha256"),
        concat_ws(",", *map(format_spans, KINDS)).alias("spans"),
    )
