"""Near-duplicate detection using SimHash fingerprints joined on deletion-variant signatures.

When split into ``k // 2 + 1`` segments, two fingerprints within Hamming distance ``k`` have a segment that differs by
at most one bit. They therefore share a *signature*: that segment with one bit replaced by a wildcard. An equi-join on
signatures generates candidate pairs, which are verified by Hamming distance (Zhang et al., "HmSearch", 2013).

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. Oversized buckets, where thousands
of distinct fingerprints share a signature, are linked without a pairwise join and without losing connectivity.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    lit,
    lower,
    lpad,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from ledgermatch.llm.batches import sizes_to_offsets, split_words, make_text_udf
from ledgermatch.llm.corpus import document_join_key, read_table
from ledgermatch.operators.graphs import connected_components
from ledgermatch.operators.joins import broadcast_if_small, skew_safe_join
from ledgermatch.sources.scratch import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bitwise majority of the XXH64 hashes of its ASCII-lowercased shingles."""
    words, text_idx = split_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary())
    offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    positions = np.arange(len(words))
    starts = np.flatnonzero(
        (positions + shingle_words <= offsets[text_idx + 1])
        | (positions == offsets[text_idx])
    )
    text_idx = text_idx[starts]
    remaining_words = offsets[text_idx + 1] - starts
    columns = [
        words.take(pa.array(starts + shift, mask=shift >= remaining_words))
        for shift in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *columns, b" ", null_handling="skip"
    ).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def signature_masks(max_distance: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    For an even distance the last segment needs no wildcard: if all others differ by two bits, it must match exactly.
    """
    n_segments = max_distance // 2 + 1
    masks = []
    for low, high in pairwise(BITS * i // n_segments for i in range(n_segments + 1)):
        segment = (1 << high) - (1 << low)
        is_exact = high == BITS and max_distance % 2 == 0
        masks += (
            [segment]
            if is_exact
            else [segment ^ (1 << bit) for bit in range(low, high)]
        )
    return masks


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all distinct pairs within ``max_distance`` bits.

    Signatures shared by more than ``max_bucket_size`` fingerprints skip the self-join; the components are unaffected.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    variants = fingerprints.select(
        "fingerprint",
        explode(_bigint_array_literal(signature_masks(max_distance))).alias("mask"),
    )
    signatures = variants.select(
        "fingerprint", expr("xxhash64(mask, fingerprint & mask)").alias("signature")
    )
    # Force a sort-merge join: Spark estimates exploded rows at the size of their source file and would broadcast them.
    bucket_sizes = (
        signatures.groupBy("signature").count().filter("count > 1").hint("merge")
    )
    collisions = materialize(
        skew_safe_join(signatures, bucket_sizes, "signature", "inner")
    )
    small_buckets = (
        collisions.filter(col("count") <= max_bucket_size)
        .select("signature", "fingerprint")
        .hint("merge")
    )
    candidates = small_buckets.toDF("signature", "a").join(
        small_buckets.toDF("signature", "b"), "signature"
    )
    verified_pairs = candidates.filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    ).select("a", "b")
    hot_bucket_fingerprints = (
        collisions.filter(col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return verified_pairs.unionByName(
        _link_through_midpoints(hot_bucket_fingerprints, max_distance)
    )


def _link_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group nearby fingerprints by their midpoints in Hamming space and link each group to one representative."""
    inner_radius = max_distance // 2
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(BITS), n)
    ]
    variants = fingerprints.select(
        "fingerprint", explode(_bigint_array_literal(flip_masks)).alias("flip")
    )
    # collect_list is bounded: a midpoint has at most one fingerprint per flip mask.
    midpoints = variants.groupBy(expr("fingerprint ^ flip")).agg(
        F.min(when(bit_count("flip") <= inner_radius, col("fingerprint"))).alias("a"),
        collect_list("fingerprint").alias("visitors"),
    )
    return (
        midpoints.filter("size(visitors) > 1")
        .select("a", explode("visitors").alias("b"))
        .filter("a != b")
    )


def _bigint_array_literal(masks: Sequence[int]) -> Column:
    return from_json(
        lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )


def _group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with the lowest key in its component as ``leader``."""
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: fingerprint_texts(texts, shingle_words),
        "bigint",
    )
    hashed_docs = materialize(
        docs.select(document_join_key(), simhash_udf("text").alias("fingerprint"))
    )
    nulls_last_key = struct(
        col("document.doc_id").isNull().alias("unnamed"), "document"
    )
    vertices = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(vertices, max_distance), "a", "b"
    ).toDF("fingerprint", "root")
    members = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders = skew_safe_join(
        members,
        members.groupBy("root").agg(F.min("first")["document"].alias("leader")),
        "root",
    )
    # Force a sort-merge join: duplicates compress so well that millions of rows can fall under the broadcast threshold.
    return skew_safe_join(
        hashed_docs,
        leaders.select("fingerprint", "leader").hint("merge"),
        "fingerprint",
        "inner",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    A text shorter than ``shingle_words`` is treated as one shingle. A text with no words gets fingerprint 0, which is
    matched like any other. ``component_id`` is null only if every ``doc_id`` in the component is null.
    """
    groups = _group(docs, shingle_words, max_distance)
    return groups.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, exactly once even if that row is repeated."""
    groups = _group(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        "document", expr("document = leader").alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1").select("document", "leads")
    )
    keyed_docs = docs.select(document_join_key(), struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys, duplicate_keys.count()),
        "document",
        "left_anti",
    )
    repeated_leaders = duplicate_keys.filter("leads")
    if n_repeated := repeated_leaders.count():
        repeated_rows = keyed_docs.join(
            broadcast_if_small(repeated_leaders, n_repeated), "document", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking fingerprints within a Hamming distance of two."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), BITS // 4, "0")
    )
