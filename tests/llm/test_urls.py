import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from ledgermatch.llm import urls
from tests.llm.support import PAGES_SCHEMA, generate_text, table
from tests.support import assert_same_rows, collect_by_key


def reference_log_likelihood(training_texts, text, order=urls.ORDER):
    def extract_ngrams(sequence):
        padded = "\x02" * (order - 1) + sequence + "\x03"
        return [
            (padded[i - size : i], padded[i])
            for i in range(order - 1, len(padded))
            for size in range(order)
        ]

    counts_by_context = defaultdict(Counter)
    probs = []
    for context, char in (
        ngram for sequence in training_texts for ngram in extract_ngrams(sequence)
    ):
        counts_by_context[context][char] += 1
    for context, char in extract_ngrams(text):
        if not context:
            probs.append(1 / 256)
        if (counts := counts_by_context[context]).total() >= urls.MIN_CONTEXT:
            probs[-1] = (counts[char] + len(counts) * probs[-1]) / (
                counts.total() + len(counts)
            )
    return np.mean([math.log(prob) for prob in probs])


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("x://org/fr/://net/", "org", "/fr/://net/", "org/fr/", "allow"),
        ("https://example.net?a=/", "example.net", "", None, "allow"),
        ("https://PLANÉT:80/a\nb", "planÉt:80", "/a\nb", None, "allow"),
        (
            "https://planet/" + "x" * 200_000,
            "planet",
            "/" + "x" * 200_000,
            None,
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    classified_df = urls.classify_urls(
        table(spark, PAGES_SCHEMA, [(None, url) for url, *_ in expected]), threshold=1
    )
    assert_same_rows(
        [row[1:5] for row in classified_df.collect()], [row[1:] for row in expected]
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_scores_match_reference_models_and_classify_unseen_urls(cluster_like):
    rng = random.Random(2)

    def generate_url(key):
        words = (
            generate_text(key, 3).split()
            if key % 2
            else rng.choices(["win", "cash", "free", "xxx", "kaki", "000"], k=4)
        )
        return f"{words[0]}.test/{'-'.join(words[1:])}"

    train_urls, test_urls = (
        {key: generate_url(key) for key in keys}
        for keys in (range(400), range(400, 440))
    )
    train_df, test_df = (
        table(
            cluster_like,
            PAGES_SCHEMA,
            [(key, f"http://{text}") for key, text in split.items()],
        )
        for split in (train_urls, test_urls)
    )
    model = urls.fit_url_model(
        train_df.withColumn("is_accepted", col("page_id") % 2 == 1)
    )
    actual = collect_by_key(
        urls.classify_urls(test_df, rules=(), model=model, threshold=0.5),
        "page_id",
        "score",
        "verdict",
    )
    fitted_ids = [
        row.page_id for row in train_df.where(xxhash64("url") % 5 != 0).collect()
    ]
    rejected, accepted = (
        {train_urls[key] for key in fitted_ids if key % 2 == label} for label in (0, 1)
    )
    for key, text in test_urls.items():
        score = reference_log_likelihood(rejected, text) - reference_log_likelihood(
            accepted, text
        )
        assert actual[key] == (pytest.approx(score), "allow" if key % 2 else "block")


def test_empty_input_returns_no_verdicts(spark):
    assert urls.classify_urls(table(spark, PAGES_SCHEMA, [])).collect() == []
