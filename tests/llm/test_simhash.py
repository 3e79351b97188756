import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ledgermatch.llm import simhash
from ledgermatch.sources.scratch import materialize
from tests.llm.support import documents, generate_text, run_sql, table
from tests.support import assert_same_rows


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def hamming_distance(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


@pytest.fixture
def small_driver(spark):
    """Return a session with normal broadcast planning but a 4 MB limit on broadcast tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    return session


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_implementation(size):
    texts = [
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c",
        "É é\x0bİ\u00a0x y\r\nz",
        "x x x x y",
        generate_text(1, 3000),
        "last",
    ]
    actual = simhash.fingerprint_texts(pa.array(texts), size).to_pylist()
    assert [value % (1 << 64) for value in actual] == [
        reference_fingerprint(text, size) for text in texts
    ]
    assert simhash.fingerprint_texts(pa.array([""]), size).to_pylist() == [0]


@pytest.mark.parametrize("max_distance", range(4))
def test_fingerprints_within_max_distance_share_a_signature(max_distance):
    masks = simhash.signature_masks(max_distance)
    for bits in combinations(range(64), max_distance):
        difference = sum(1 << bit for bit in bits)
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize(("max_distance", "crowd"), [(2, 1000), (2, 3), (3, 3)])
def test_components_match_brute_force_regardless_of_bucket_size(
    cluster_like, max_distance, crowd
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    perturbed = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 5)))
        for _ in range(300)
    }
    fingerprints = sorted(value - (1 << 63) for value in perturbed)
    df = table(
        cluster_like,
        "fingerprint bigint",
        [(value,) for value in fingerprints],
        clashing=False,
    )
    edges = simhash.link_fingerprints(df, max_distance, crowd).distinct().collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert len(close_pairs) > 50 and all(
        hamming_distance(*edge) <= max_distance for edge in edges
    )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, close_pairs
    )


def test_signatures_are_not_broadcast(small_driver):
    near_duplicates_df = small_driver.range(10_000).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    assert (
        simhash.link_fingerprints(materialize(near_duplicates_df)).distinct().count()
        == 5_000
    )


def test_large_duplicate_groups_are_not_broadcast(small_driver):
    docs_df = small_driver.range(150_000).selectExpr(
        "id AS doc_id", "concat('text number ', id % 3) AS text"
    )
    sizes_df = (
        simhash.group_near_duplicates(docs_df)
        .groupBy("component_id")
        .agg({"doc_id": "count"})
    )
    assert_same_rows(sizes_df.collect(), [(0, 50_000), (1, 50_000), (2, 50_000)])


def test_sample_components_match_brute_force(spark, sample_dir):
    hashes = {
        key: reference_fingerprint(text)
        for key, text in run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    }
    roots = connected_components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if hamming_distance(hashes[a], hashes[b]) <= 2
        ],
    )
    expected = [(key, f"{value:016x}", roots[key]) for key, value in hashes.items()]
    assert_same_rows(simhash.simhash_components(spark, sample_dir).collect(), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 200_000)
    other_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, other_text),
        (7, other_text),
        (7, "same id"),
        (None, "no id"),
        (9, None),
        (8, " "),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [rows[1], rows[3], rows[5], rows[6], rows[8]],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
