"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgermatch.llm import pii
from ledgermatch.llm.boosting import fit_trees
from ledgermatch.llm.calibration import calibrate, precision_threshold, sigmoid
from tests.llm.support import documents, generate_text, run_sql
from tests.support import assert_same_rows


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_span_model(spark)


def test_base_spans_match_reference_rules(cluster_like, model):
    rng = random.Random(5)
    fragments = [
        *"@.+- ()_\n😀é",
        "a",
        "b.c",
        "1.2.",
        "255",
        "256",
        "007",
        "+49 30 ",
        "x@y.z",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (None, "a@b.c_d@e.f"),
        (302, "1.2.3.4"),
        (302, "1.2.3.4"),
        (302, " 1.2.3.4.5.6.7.8"),
    ]
    detections = pii.detect_pii(documents(cluster_like, rows), model).collect()
    base_spans = [
        (
            doc_id,
            *sorted(
                (s.kind, s.start, s.end) for s in spans if s.kind in REFERENCE_RULES
            ),
        )
        for doc_id, spans in detections
    ]
    assert_same_rows(
        base_spans, [(doc_id, *sorted(reference_spans(text))) for doc_id, text in rows]
    )
    assert {span[0] for row in base_spans for span in row[1:]} == set(REFERENCE_RULES)


def test_model_redacts_based_on_context(spark, model):
    cases = {
        "😀 write to ann@example.org or 10.0.0.1.": "😀 write to [email] or [ip].",
        "reach us on +1 (555) 010-2233 today": "reach us on [phone] today",
        "4111111111111111": "[card]",
        "her card number 5500123412341235 expired": "her card number [number] expired",
        "You can call 5550102233 at noon": "You can call [number] at noon",
        "front desk (555) 010-2233, ask for Bo": "front desk [telephone], ask for Bo",
        'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" first': 'set token = "[secret]" first',
        "my SSN: 078-05-1120": "my SSN: [identity]",
        "pay into DE44 5001 0517 5407 3249 31 soon": "pay into [account] soon",
        "ask maria [at] example [dot] net": "ask [mailbox]",
        "see peña.12@mail.example.com": "see [mailbox]",
    }
    non_pii_texts = [
        "your order 5500123412341235 has left",
        "words 9807915762804491 more words",
        "fixed in commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432",
        "from 2019-2024, on 2021-03-04 at 10:15:00, version 2.0 (of 3) had 12 500 users",
    ]
    cases |= {text: text for text in non_pii_texts}
    redacted = (
        pii.redact(documents(spark, enumerate(cases)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == list(cases.values())


def test_redaction_preserves_edge_case_rows_and_handles_long_repetitive_text(
    spark, model
):
    adversarial_text = (
        f"{'7' * 100_000} {'a' * 100_000} x@{'b' * 50_000} {'1 ' * 50_000}"
    )
    many_emails = f"{generate_text(1, 3)} a@b.c " * 10_000
    rows = [
        (1, None, None, None, None),
        (2, "", "aa", "s", 0),
        (3, adversarial_text, "aa", "s", 1),
        (4, many_emails, None, "s", 1),
    ]
    rows += [(None, "a@b.c", "aa", None, None)] * 2
    docs_df = documents(spark, rows)
    redacted_df = pii.redact(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    redacted_text = many_emails.replace("a@b.c", "[email]")
    expected = [
        *rows[:3],
        (4, redacted_text, None, "s", len(redacted_text)),
        *[(None, "[email]", "aa", None, 7)] * 2,
    ]
    assert_same_rows([row[:5] for row in redacted_df.collect()], expected)
    assert pii.redact(documents(spark, []), model).collect() == []


def test_sample_base_spans_match_reference_without_python_udfs(spark, sample_dir):
    result_df = pii.personal_data_spans(spark, sample_dir)
    rows_by_doc = {row.doc_id: row for row in result_df.collect()}
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    for doc_id, text in run_sql(sample_dir, "SELECT doc_id, text FROM documents"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert rows_by_doc[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        extra_spans = rows_by_doc[doc_id].spans.removeprefix(serialized_spans)
        assert set(re.findall("[a-z]+", extra_spans)) <= {"secret", "mailbox"}
        assert extra_spans.count("secret") >= text.count('token = "')


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (1500, 4)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = fit_trees(features[:1000], labels[:1000], n_trees=10, depth=3)
    assert ((trees.scores(features[1000:]) > 0) == labels[1000:]).all()
    features_df = spark.createDataFrame(
        [(row,) for row in features[1000:1050].tolist()], "features array<double>"
    )
    assert [
        row[0] for row in features_df.select(trees.score(col("features"))).collect()
    ] == pytest.approx(trees.scores(features[1000:1050]))


def test_calibration_recovers_sigmoid_and_thresholds_meet_target_precision():
    scores = np.linspace(-3, 3, 61)
    curve = calibrate(
        scores, 1000 * sigmoid(2 * scores - 1), 1000 * sigmoid(1 - 2 * scores)
    )
    assert (curve.slope, curve.intercept) == pytest.approx((2, -1), abs=0.01)
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([False, False, True, False, True])
    assert [
        precision_threshold(probabilities, labels, target) for target in (0.5, 0.6, 1)
    ] == [0.5, 0.6, 0.8]
