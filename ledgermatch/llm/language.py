"""Word- and document-level language identification, with support for code-switched text.

The model is fitted once on a bounded sample. Each task then labels the words in its documents using forward-backward,
and assigns each document the language with the highest expected word count. No text is shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from ledgermatch.llm.batches import sizes_to_offsets, make_text_udf
from ledgermatch.llm.corpus import read_table
from ledgermatch.llm.language_model import LanguageModel, train

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 4000
EXCERPT_CHARS = 800
MAX_LANGUAGES = 256
MIN_SCORE = 0.6


def fit_language_model(
    labelled_docs: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from up to ``sample_size`` rows, using a random excerpt of each text.

    The sample is stratified equally by language and selected by text hash. Rows with a null language are ignored. If
    no remaining row contains a letter, the model has no languages and labels every text as undetermined.
    """
    labelled_docs = labelled_docs.select("text", "lang").filter("lang IS NOT NULL")
    lang_counts = (
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return train([], [])
    stratum_size = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    start = (
        pmod(F.hash("text"), greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    )
    ranked = labelled_docs.withColumn(
        "turn", pmod(xxhash64("text"), lit(1 << 50)) / (1 << 50) * stratum_size
    )
    excerpts = ranked.filter(f"text IS NOT NULL AND turn < {sample_size}").select(
        "turn", "lang", substring("text", start, lit(excerpt_chars)).alias("text")
    )
    sample = excerpts.distinct().orderBy("turn", "lang").take(sample_size)
    return train([row.text for row in sample], [row.lang for row in sample])


def _predict_document_languages(
    model: LanguageModel, texts: pa.Array
) -> pa.StructArray:
    _, text_indices, probs = model.label(texts)
    expected_counts = np.array(
        [
            np.zeros(len(texts)),
            *(np.bincount(text_indices, row, len(texts)) for row in probs),
        ]
    )
    scores = expected_counts.max(axis=0) / np.maximum(
        np.bincount(text_indices, minlength=len(texts)), 1
    )
    predictions = pa.array([UNDETERMINED, *model.languages]).take(
        expected_counts.argmax(axis=0)
    )
    return pa.StructArray.from_arrays(
        [predictions, np.minimum(scores.round(4), 1)], ["lang_pred", "score"]
    )


def _predict_word_languages(model: LanguageModel, texts: pa.Array) -> pa.ListArray:
    words, text_indices, probs = model.label(texts)
    scores = np.vstack([np.zeros(len(words)), probs])
    predictions = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=0))
    labels = pa.StructArray.from_arrays(
        [words.dictionary_decode(), predictions, scores.max(axis=0)],
        ["word", "lang", "score"],
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))).astype(
            np.int32
        ),
        labels,
    )


def predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Predict ``lang_pred`` for the ``text`` column, with ``score``, the expected fraction of words in that language.

    A text without letters is undetermined, with score 0. Ties go to the language that sorts first.
    """
    return make_text_udf(
        spark,
        partial(_predict_document_languages, model),
        "lang_pred string, score double",
    )("text")


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return, per ``doc_id``, the ``words`` that contain a letter, in order, with their language and probability."""
    return_type = "array<struct<word: string, lang: string, score: double>>"
    label_udf = make_text_udf(
        docs.sparkSession, partial(_predict_word_languages, model), return_type
    )
    return docs.select("doc_id", label_udf("text").alias("words"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose dominant language accounts for at least ``min_score`` of their words.

    A model with no languages cannot score text, so in that case only documents without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = docs.select(
        struct("*").alias("row"),
        predict_language(docs.sparkSession, model).alias("found"),
    )
    return scored.filter(
        (col("found.score") > 0) & (col("found.score") >= min_score)
    ).select("row.*")


def is_held_out() -> Column:
    """Flag the holdout set: a quarter of the documents, selected by id hash and excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    prediction = predict_language(
        spark, fit_language_model(docs.filter(~is_held_out()))
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", is_held_out().alias("held_out"), "found.*"
    )
