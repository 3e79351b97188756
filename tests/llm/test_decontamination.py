import random
import re

import pytest

from ledgermatch.llm import decontamination
from tests.llm.support import BENCHMARK_SCHEMA, documents, generate_text, run_sql, table
from tests.support import assert_same_rows


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_search(text, items, window_words):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items
    ):
        size = min(len(item_words), window_words or len(item_words))
        windows = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in windows
        ):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids - {None}))


@pytest.mark.parametrize("window_words", [10, None])
def test_search_matches_brute_force_sliding_window(cluster_like, window_words):
    rng = random.Random(3)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (item_id, random_text(n_words))
        for item_id, n_words in enumerate([7, 9, 10, 11, 25, 25])
    ]
    items += [(10, "Rare"), (11, "two words"), (12, "two words"), (12, "two words")]
    items += [(13, None), (14, "?!"), (None, "no id here")]
    rows = [(doc_id, random_text(rng.randint(0, 150))) for doc_id in range(40)]
    rows += [(50, None), (51, ""), (52, "RARE"), (52, "RARE"), (52, "two")]
    rows += [(None, "x two-words no id here"), (53, items[4][1].replace("É", "é"))]
    rows += [(54, f"{generate_text(1, 100_000)} {items[5][1]}")]
    result_df = decontamination.measure_contamination(
        documents(cluster_like, rows),
        table(cluster_like, BENCHMARK_SCHEMA, items),
        window_words,
    )
    expected = [
        (doc_id, *reference_search(text, items, window_words)) for doc_id, text in rows
    ]
    assert_same_rows(
        [(*row[:3], tuple(row.item_ids)) for row in result_df.collect()], expected
    )


def test_drops_only_rows_with_full_window_match(spark):
    item_words = generate_text(1, 14).split()
    clean = [
        (1, " ".join(item_words[:9])),
        (2, None),
        (3, "same id, other text"),
        (None, "no id"),
    ]
    docs_df = documents(spark, [*clean, (3, "So: " + " ".join(item_words[4:]))])
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(7, " ".join(item_words))])
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), clean)
    assert decontamination.find_window_matches(docs_df, benchmark_df).collect() == [
        (3, 7, 1, 10, " ".join(item_words[4:]))
    ]


def find_best_span(text, item):
    words, item = split_words(text), split_words(item)
    size = min(len(item), decontamination.SHINGLE_WORDS)

    def build_shingles(span):
        return {span[start : start + size] for start in range(len(span) - size + 1)}

    overlaps = [
        len(build_shingles(item) & build_shingles(words[start : start + len(item)]))
        for start in range(len(words) + 1)
    ]
    return overlaps.index(max(overlaps)), max(overlaps) / len(build_shingles(item))


@pytest.mark.parametrize("min_containment", [0.3, 0.8])
def test_fuzzy_search_matches_brute_force_span_comparison(
    cluster_like, min_containment
):
    rng = random.Random(4)
    items = [
        (item_id, " ".join(rng.choices("abc", k=n_words)))
        for item_id, n_words in enumerate([2, 4, 5, 8, 13, 13, 30])
    ]
    items += [items[3], (None, "a a a a a a"), (10, None), (11, "")]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 120))))
        for doc_id in range(40)
    ]
    rows += [rows[1], (50, None), (None, items[6][1][4:]), (51, "a " * 3000)]
    matches_df = decontamination.find_fuzzy_item_matches(
        documents(cluster_like, rows),
        table(cluster_like, BENCHMARK_SCHEMA, items),
        min_containment,
    )
    spans = {
        (doc_id, item_id, *find_best_span(text, item))
        for doc_id, text in rows
        for item_id, item in items
        if item
    }
    expected = [span for span in spans if span[3] >= min_containment]
    assert any(span[3] < 1 for span in expected) and len(expected) < len(spans)
    assert_same_rows(matches_df.collect(), expected)


def test_drops_fuzzy_matches_but_keeps_widely_separated_fragments(spark):
    first_half = generate_text(1, 20)
    second_half = generate_text(2, 20)
    clean = [(1, f"{first_half} {generate_text(3, 60)} {second_half}"), (2, None)]
    docs_df = documents(
        spark,
        [
            *clean,
            (3, f"Quiz: {first_half} namely {second_half}"),
            (4, f"{second_half}. {first_half}"),
        ],
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(7, f"{first_half} {second_half}")])
    filtered_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, window_words=None, min_containment=0.8
    )
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), clean)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_tables(spark, rows, items):
    result_df = decontamination.measure_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert result_df.collect() == [(1, 2, 0, [])] * len(rows)


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = decontamination.benchmark_contamination(spark, sample_dir).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(
        actual, run_sql(sample_dir, decontamination.BENCHMARK_CONTAMINATION_SQL)
    )
