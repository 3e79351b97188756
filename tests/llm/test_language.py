import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from ledgermatch.llm import crf, language
from tests.llm.support import documents, generate_text, run_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("block", [2, 3, 96])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, block):
    monkeypatch.setattr(crf, "BLOCK", block)
    rng = np.random.default_rng(0)
    potentials = rng.uniform(0.5, 1, (3, 11))
    transitions = rng.uniform(0.1, 1, (3, 3)) + 50 * np.eye(3)
    marginals = np.zeros((3, 11))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, 1, 8, 11]):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = potentials[paths, positions].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[path, positions] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = crf.forward_backward(
        potentials, np.isin(np.arange(11), [0, 1, 8]), transitions
    )
    assert actual[0] == pytest.approx(marginals, abs=1e-4) and actual[
        1
    ] == pytest.approx(transition_counts, abs=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id in range(40)
        for lang in ("aa", "bb", "cc")
    ]
    return language.fit_language_model(
        documents(
            spark, [*rows, (1, None, "aa"), (2, "123", "digits"), (3, "text", None)]
        )
    )


def test_labels_words_in_mixed_language_text(spark, model):
    segments = [("aa", 7), ("cc", 3), ("bb", 200), ("aa", 4)]
    text = " 42 ".join(
        generate_text("new", n_words, lang) for lang, n_words in segments
    )
    words_by_doc = dict(
        language.label_words(documents(spark, [(1, text), (2, None)]), model).collect()
    )
    assert [word.lang for word in words_by_doc[1]] == [
        lang for lang, n_words in segments for _ in range(n_words)
    ]
    assert words_by_doc[2] == [] and model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_drops_low_confidence_texts_and_preserves_columns(spark, model):
    high_confidence = [
        (1, generate_text(1, 300_000, "bb")),
        (2, "KAMI!"),
        (2, "KAMI!"),
        (None, generate_text(2, 9, "cc")),
    ]
    docs_df = documents(
        spark,
        [
            *high_confidence,
            (3, None),
            (4, ""),
            (5, "12 !"),
            (6, f"{generate_text(3, 20)} {generate_text(3, 20, 'bb')}"),
        ],
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), high_confidence)
    predictions = dict(
        docs_df.select("doc_id", language.predict_language(spark, model)).collect()
    )
    assert predictions[3] == predictions[4] == predictions[5] == (
        "und",
        0,
    ) and predictions[6].score == pytest.approx(0.5, abs=0.01)


def test_untrained_model_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "3")])
    untrained_model = language.fit_language_model(docs_df)
    assert [
        row.doc_id
        for row in language.filter_by_language_score(docs_df, untrained_model).collect()
    ] == [1]
    assert {
        row[0]
        for row in docs_df.select(
            language.predict_language(spark, untrained_model)
        ).collect()
    } == {("und", 0)}


def test_empty_input_produces_no_rows(spark, model):
    assert (
        language.filter_by_language_score(documents(spark, []), model).collect() == []
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = language.language_predictions(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)
