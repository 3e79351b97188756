import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermatch.llm import quality
from tests.llm.support import documents, generate_text, run_sql
from tests.support import assert_same_rows, collect_by_key

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"\n\r\x0b\x1c\u00a0é#<😀", "a ", "a a b a ", "b\n"])
        ).map("".join),
        max_size=5,
    )
)
def test_counts_match_reference_implementation(texts):
    actual = quality.count_texts(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert [tuple(row.values())[:5] for row in actual] == [
        reference_counts(text) for text in texts
    ]


def test_outliers_are_detected_per_group(cluster_like):
    def generate_price_list(seed):
        return generate_text(seed, 80).replace(" ", " $ ")

    rows = [
        (doc_id, generate_text(doc_id, 80 + doc_id), "aa", "essays")
        for doc_id in range(120)
    ]
    rows += [
        (doc_id, generate_price_list(doc_id), "aa", "prices")
        for doc_id in range(200, 235)
    ]
    rows += [
        (doc_id, generate_price_list(doc_id), None, None) for doc_id in range(300, 335)
    ]
    rows += [
        (doc_id, generate_price_list(1), "aa", "essays") for doc_id in range(1000, 1200)
    ]  # Duplicates must not skew the baseline
    rows += [
        (2000, generate_price_list(2), "aa", "tiny"),
        (2001, generate_text(3, 90), "aa", "tiny"),
        (2002, generate_text(4, 90).upper(), "zz", "tiny"),
    ]
    outliers = collect_by_key(
        quality.evaluate_quality(documents(cluster_like, rows), min_group=15),
        "doc_id",
        "outliers",
    )
    assert {doc_id for doc_id, metric_names in outliers.items() if metric_names} == {
        *range(1000, 1200),
        2000,
        2002,
    }
    assert "symbols" in outliers[2000] and outliers[2002] == "capitals"


def test_merged_sketches_approximate_quartiles_of_full_dataset(spark):
    stats_df = quality.compute_document_stats(
        documents(
            spark,
            [
                (doc_id, generate_text(doc_id, 10 + 7 * doc_id), "aa", "s")
                for doc_id in range(101)
            ],
        )
    )
    partial_sketches = [
        quality.build_metric_sketches(stats_df.filter(f"doc_id % 2 = {remainder}"))
        for remainder in (0, 1)
    ]
    length_quartiles = collect_by_key(
        quality.compute_group_quartiles(partial_sketches[0].union(partial_sketches[1])),
        "peers.level",
        "quartiles.length",
    )
    assert (
        length_quartiles[0]
        == length_quartiles[2]
        == pytest.approx(
            10 + 7 * np.array([25, 50, 75]), rel=quality.SKETCH_RELATIVE_ACCURACY
        )
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    ten_words = "a b c d e f g h i j"
    long_text = " ".join(f"w{number}" for number in range(300_000))
    at_limit = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    rows = [
        (1, None),
        (2, ""),
        (3, ten_words[:-2]),
        (4, ten_words),
        (4, ten_words),
        (None, long_text),
        (6, at_limit),
        (7, at_limit.replace(" 39", "")),
    ]
    actual = quality.evaluate_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [
            (doc_id, *reference_counts(text or ""), doc_id in (1, 2, 3, 7))
            for doc_id, text in rows
        ],
    )
    assert not any(row.kept and row.base_failed or row.kept is None for row in actual)
    assert quality.evaluate_quality(documents(spark, [])).collect() == []


def test_sample_quality_results_agree_with_labels(spark, sample_dir):
    results = collect_by_key(
        quality.quality_verdicts(spark, sample_dir), "doc_id", "kept", "base_failed"
    )
    labels = run_sql(sample_dir, "SELECT doc_id, quality FROM labels")
    kept_by_label = {
        target: [
            results[doc_id][0]
            for doc_id, label in labels
            if label == target and not results[doc_id][1]
        ]
        for target in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.1


def test_filter_preserves_columns_and_evaluates_same_text_per_source(spark):
    lowercase_rows = [
        (doc_id, generate_text(doc_id, 60), "aa", "quiet") for doc_id in range(30)
    ]
    uppercase_rows = [
        (doc_id, generate_text(doc_id, 60).upper(), "aa", None) for doc_id in range(30)
    ]
    valid_rows = [
        *lowercase_rows,
        *uppercase_rows,
        lowercase_rows[0],
        (None, generate_text("no id", 60), "aa", "quiet"),
    ]
    docs_df = documents(
        spark,
        [
            *valid_rows,
            (*uppercase_rows[0][:3], "quiet"),
            (1, None, None, None),
            (2, "", "aa", "quiet"),
        ],
    )
    filtered_df = quality.drop_low_quality(docs_df, min_group=10)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows([row[:4] for row in filtered_df.collect()], valid_rows)


def test_sketches_deduplicate_by_text_not_by_counts(spark):
    rows = [
        (doc_id, f"a b c d e f g h i {100 + min(doc_id, 29)}", "aa", "s")
        for doc_id in range(50)
    ]
    sketches_df = quality.build_metric_sketches(
        quality.compute_document_stats(documents(spark, rows))
    )
    assert collect_by_key(sketches_df, "metric", "count") == dict.fromkeys(
        [*quality.METRICS, "length"], 30
    )
