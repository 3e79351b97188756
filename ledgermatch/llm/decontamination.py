"""Benchmark decontamination using a prefix-filtered set similarity join, built only on native Spark functions.

A *window* is a sequence of consecutive words from a benchmark item, or the whole item if it is shorter. It is treated
as a set of word shingles, ordered by ascending corpus frequency. A text span containing ``t`` of a window's ``n``
shingles must contain one of the first ``n - t + 1``, so only that *prefix* is joined (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Length and positional filters prune the candidates. The rest
are verified against the actual words, so hash collisions do not affect the result.

An exact match contains every shingle. Its prefix is the rarest one, whose position determines the window's alignment.
A fuzzy match contains a fraction of the shingles, in any order, and is verified by sliding a span of the window's size.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    min_by,
    posexplode_outer,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    xxhash64,
)

from ledgermatch.functions.columns import or_zero
from ledgermatch.llm.corpus import (
    ascii_lower,
    document_join_key,
    drop_documents,
    join_summary,
    read_table,
)
from ledgermatch.operators.joins import broadcast_if_small, skew_safe_join
from ledgermatch.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A set of bare 8-byte hashes is worth broadcasting up to this size, since the alternative shuffles every shingle.
MAX_BROADCAST_SHINGLES = 10_000_000


@dataclass(frozen=True)
class _ShingleIndex:
    """Both sides of the similarity join. ``counts`` holds the corpus-wide number of ``postings`` per shingle."""

    windows: DataFrame
    shingles: DataFrame
    postings: DataFrame
    counts: DataFrame
    lengths: DataFrame


def _words() -> Column:
    tokens = split(ascii_lower(coalesce("text", lit(""))), SEPARATORS)
    return F.filter(tokens, lambda word: word != "").alias("words")


def _shingle_hash(size: int) -> Column:
    """Hash ``size`` consecutive elements of ``words``, starting at ``position``."""
    return xxhash64(
        lit(size), *(get("words", col("position") + offset) for offset in range(size))
    )


def _extract_phrase(start: str = "start", length: str = "length") -> Column:
    """Concatenate ``length`` ``words`` from ``start``. Unlike ``slice``, this avoids copying the document each time."""
    return expr(
        f"concat_ws(' ', transform(sequence({start}, {start} + {length} - 1), at -> words[at])) AS phrase"
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int | None = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct windows per ``item_id``, each as a ``phrase`` of ``length`` words.

    If ``window_words`` is ``None``, each item is a single window.
    """
    items = benchmark.select("item_id", _words()).filter("size(words) > 0")
    with_length = items.withColumn("length", least(F.size("words"), lit(window_words)))
    with_start = with_length.withColumn(
        "start", explode(expr("sequence(0, size(words) - length)"))
    )
    return with_start.select("item_id", _extract_phrase(), "length").distinct()


def _window_key() -> Column:
    """Hash ``phrase`` into a compact join key, so shingle rows do not each carry the full window text."""
    return unhex(sha2("phrase", 256)).alias("window")


def _extract_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return each window's distinct shingles with their text (``gram``), hash (``shingle``) and first ``offset``."""
    size = least("length", lit(shingle_words)).alias("size")
    tokenized = windows.select(
        _window_key(), "length", size, split("phrase", " ").alias("words")
    )
    exploded = tokenized.withColumn(
        "position", explode(expr("sequence(0, length - size)"))
    )
    shingle = get(
        array(*(_shingle_hash(i + 1) for i in range(shingle_words))), col("size") - 1
    )
    shingles = exploded.withColumns(
        {"gram": _extract_phrase("position", "size"), "shingle": shingle}
    )
    return shingles.groupBy("window", "length", "size", "gram", "shingle").agg(
        F.min("position").alias("offset")
    )


def _build_postings(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return benchmark shingle occurrences. Each document also has a row for its start, whose shingle may be null."""
    n_shingles, sizes = shingles.agg(
        count_distinct("shingle"), collect_set("size")
    ).first()
    benchmark_hashes = shingles.select("shingle").distinct()
    tokenized = docs.select(document_join_key(), _words())
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    hashes = [_shingle_hash(size) for size in sorted(sizes) or [1]]
    probe = explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    probes = exploded.select(
        "document", F.size("words").alias("n_words"), "position", probe.alias("probe")
    )
    benchmark_hashes = broadcast_if_small(
        materialize(benchmark_hashes), n_shingles, MAX_BROADCAST_SHINGLES
    )
    joined = probes.join(benchmark_hashes, col("probe") == col("shingle"), "left")
    return joined.filter("shingle IS NOT NULL OR coalesce(position, 0) = 0").drop(
        "probe"
    )


def _build_index(
    docs: DataFrame, benchmark: DataFrame, window_words: int | None, shingle_words: int
) -> _ShingleIndex:
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    shingles = materialize(_extract_window_shingles(windows, shingle_words))
    scanned = materialize(_build_postings(docs, shingles))
    postings = scanned.filter("shingle IS NOT NULL")
    lengths = scanned.select("document", "n_words").distinct()
    return _ShingleIndex(
        windows, shingles, postings, postings.groupBy("shingle").count(), lengths
    )


def _select_prefix_shingles(index: _ShingleIndex, min_containment: float) -> DataFrame:
    """Select just enough of each window's rarest shingles that any span with ``needed`` matches must contain one."""
    entry = struct(or_zero("count").alias("count"), "shingle", "offset")
    grouped = skew_safe_join(index.shingles, index.counts, "shingle").groupBy(
        "window", "length", "size"
    )
    ordered = grouped.agg(
        sort_array(collect_list(entry)).alias("by_rarity"),
        count("*").alias("n_shingles"),
    )
    with_threshold = ordered.withColumn(
        "needed", ceil(col("n_shingles") * lit(Decimal(str(min_containment))))
    )
    prefix = expr("slice(by_rarity, 1, int(n_shingles - needed) + 1)")
    return with_threshold.select("*", inline(prefix)).drop("by_rarity", "count")


def _extract_span_phrases(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract the ``phrase`` for each distinct ``document``, ``start`` and ``length``, tokenizing each text once."""
    doc_spans = materialize(
        spans.groupBy("document").agg(
            collect_set(struct("start", "length")).alias("spans")
        )
    )
    n_spans = doc_spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    candidates = docs.select(document_join_key(), "text").join(
        broadcast_if_small(doc_spans, n_spans), "document"
    )
    exploded = candidates.select("document", "spans", _words()).select(
        "document", "words", inline("spans")
    )
    return exploded.select("document", "start", "length", _extract_phrase())


def _find_exact_matches(docs: DataFrame, index: _ShingleIndex) -> DataFrame:
    """Return every ``document`` and ``start`` where a window matches word for word."""
    # Deduplicate windows with the same prefix and alignment to limit the join fan-out per posting.
    prefixes = (
        _select_prefix_shingles(index, 1)
        .select("shingle", "offset", "length")
        .distinct()
    )
    aligned = join_summary(index.postings, prefixes, "shingle", "inner")
    aligned = aligned.withColumn("start", expr("position - offset"))
    phrases = _extract_span_phrases(
        docs, aligned.filter("start >= 0 AND start + length <= n_words")
    )
    return phrases.join(
        broadcast_if_small(index.windows.drop("length"), index.windows.count()),
        "phrase",
    )


def _find_fuzzy_matches(
    docs: DataFrame, index: _ShingleIndex, min_containment: float
) -> DataFrame:
    """Return the ``document`` and ``window`` pairs that meet ``min_containment``, with the best span's ``start``."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    postings = index.postings.distinct()
    by_count_desc = Window.partitionBy("document").orderBy(
        desc("count"), desc("shingle")
    )
    ranked = skew_safe_join(postings, index.counts, "shingle").withColumn(
        "remaining", count("*").over(by_count_desc)
    )
    probes = join_summary(
        ranked, _select_prefix_shingles(index, min_containment), "shingle", "inner"
    )
    # Positional filter: in the document's rarest-first order, all shared shingles follow the rarest shared one,
    # so at least ``needed`` postings must remain from that point.
    candidates = probes.filter("n_words - size + 1 >= needed AND remaining >= needed")
    pairs = candidates.select("document", "window", "n_shingles", "needed").distinct()
    pair_shingles = pairs.join(
        broadcast_if_small(index.shingles, index.shingles.count()), "window"
    )
    hash_matches = materialize(pair_shingles.join(postings, ["document", "shingle"]))
    ngrams = _extract_span_phrases(
        docs, hash_matches.selectExpr("document", "position AS start", "size AS length")
    )
    join_keys = ["document", "position", "size", "gram"]
    best = _select_best_spans(
        hash_matches.join(ngrams.toDF(*join_keys).distinct(), join_keys)
    ).filter("overlap >= needed")
    return best.selectExpr(
        "document", "window", "start", "overlap / n_shingles AS containment"
    )


def _select_best_spans(matches: DataFrame) -> DataFrame:
    """Return the earliest span ``start`` with the highest ``overlap`` in distinct shingles, per document and window.

    An occurrence counts towards the spans that contain it but not the previous occurrence of the same shingle. Their
    starts form an interval, so a running sum over the interval endpoints (a sweep line) gives every span's overlap.
    """
    pair_cols = ["document", "window", "n_shingles", "needed"]
    prev_position = lag("position", default=-1).over(
        Window.partitionBy(*pair_cols, "gram").orderBy("position")
    )
    intervals = matches.withColumn(
        "opens", greatest(prev_position + 1, expr("position + size - length"))
    )
    endpoints = intervals.selectExpr(
        *pair_cols, "stack(2, opens, 1, position + 1, -1) AS (start, change)"
    )
    overlaps = endpoints.withColumn(
        "overlap", F.sum("change").over(Window.partitionBy(*pair_cols).orderBy("start"))
    )
    best_start = min_by("start", struct(-col("overlap"), "start"))
    return overlaps.groupBy(*pair_cols).agg(
        F.max("overlap").alias("overlap"), best_start.alias("start")
    )


def find_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return every exact window match: ``doc_id``, ``item_id``, ``start`` and ``length`` in words, and ``phrase``."""
    matches = _find_exact_matches(
        docs, _build_index(docs, benchmark, window_words, shingle_words)
    )
    return matches.select("document.doc_id", "item_id", "start", "length", "phrase")


def find_fuzzy_item_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs where an item-length span meets ``min_containment``.

    ``containment`` is the highest fraction of the item's shingles in any such span, and ``start`` is the word offset
    of the earliest span that reaches it. A span may extend past the end of the text. Duplicate rows count once, and
    texts without words never match.
    """
    index = _build_index(docs, benchmark, None, shingle_words)
    items = index.windows.select("item_id", _window_key())
    matches = join_summary(
        _find_fuzzy_matches(docs, index, min_containment), items, "window", "inner"
    )
    return matches.select("document.doc_id", "item_id", "start", "containment")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_words``, ``n_hit`` (words covered by a match) and sorted matching ``item_ids``.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. An item without words has no window.
    An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``.
    """
    index = _build_index(docs, benchmark, window_words, shingle_words)
    positions = flatten(collect_set(expr("sequence(start, start + length - 1)")))
    hits = (
        _find_exact_matches(docs, index)
        .groupBy("document")
        .agg(
            F.size(array_distinct(positions)).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return skew_safe_join(
        docs.select(document_join_key()),
        index.lengths.join(hits, "document", "left"),
        "document",
    ).select(
        "document.doc_id",
        col("n_words").cast("bigint"),
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float | None = None,
) -> DataFrame:
    """Drop documents that match a benchmark window. Matching is exact, or fuzzy if ``min_containment`` is given."""
    index = _build_index(docs, benchmark, window_words, shingle_words)
    if min_containment is None:
        return drop_documents(docs, _find_exact_matches(docs, index))
    return drop_documents(docs, _find_fuzzy_matches(docs, index, min_containment))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by ten-word benchmark windows and the items matched."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(
            concat_ws(",", sort_array(col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, sizes WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS word
    FROM runs d JOIN runs i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           array_to_string(list_sort(list(DISTINCT item)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""
