"""Main-text extraction from web pages by inferring each host's template.

A token's *occurrence vector* is its count on every page of a host. Tokens that a template renders together have equal
vectors, which content tokens almost never do, so they form an *equivalence class* (Arasu and Garcia-Molina, "Extracting
Structured Data from Web Pages", 2003). A frequent class is valid if it includes markup and has the same token order
and parent class on most pages. The nested valid classes make up the template, and the gaps between them are *slots*.
The main slot is the one with the most text across the host, and the article consists of all slots under the element
containing the main slot and the title. A *rotating* element, such as an ad box, draws from a pool of recurring texts
and is treated as boilerplate whichever one it shows.

Vectors are stored only as order-independent hashes, so hosts of any size are aggregated in parallel. A host may have
any number of layouts: each page is joined only to the template tokens it contains, so row size is bounded by page size.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    every,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    map_values,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgermatch.functions.columns import is_true, or_zero
from ledgermatch.llm.batches import make_text_udf
from ledgermatch.llm.corpus import join_summary, read_table
from ledgermatch.llm.html_outline import SCHEMA, outline
from ledgermatch.llm.urls import extract_host
from ledgermatch.operators.joins import (
    broadcast_if_small,
    semi_join_on_key,
    skew_safe_join,
)
from ledgermatch.sources.scratch import materialize

MIN_PAGES = 3
# Minimum support for a plain article paragraph to count as boilerplate, since different articles can share lines too.
MIN_PAGES_FOR_PROSE = 8
MIN_BOILERPLATE_OCCURRENCES = 6


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once and materialize its ``page_id``, ``url``, ``host``, surrogate key ``page`` and outline.

    Pages with the same host and set of roles share a ``skeleton`` hash.
    """
    dtype = to_arrow_type(StructType.fromDDL(SCHEMA))
    parse = make_text_udf(
        pages.sparkSession,
        lambda htmls: pa.array(map(outline, htmls.to_pylist()), dtype),
        SCHEMA,
    )
    parsed = pages.select("page_id", "url", parse("html").alias("outline"))
    key_columns = extract_host("url").alias(
        "host"
    ), monotonically_increasing_id().alias("page")
    skeleton = xxhash64(
        "host", expr("sort_array(filter(tokens, t -> NOT t.is_text).token)")
    )
    outlines = parsed.select("page_id", "url", *key_columns, "outline.*").withColumn(
        "skeleton", skeleton
    )
    return materialize(outlines, compression="zstd")


def _mark_rotating(tokens: DataFrame) -> DataFrame:
    """Add a ``rotates`` flag for elements that mostly contain independently recurring texts.

    The texts of a republished article also recur, but they co-occur and so share a class, which excludes them.
    """
    classes = (
        tokens.where("is_text AND support > 1")
        .groupBy("host", "class_id")
        .agg(
            count("*").alias("n_texts"),
            F.min("parent").alias("token"),
            F.sum("showings").alias("showings"),
        )
    )
    counts = (
        classes.where("n_texts = 1")
        .groupBy("host", "token")
        .agg(F.sum("showings").alias("from_stock"))
    )
    rotates = is_true(
        expr(
            f"from_stock >= {MIN_BOILERPLATE_OCCURRENCES} AND 2 * from_stock > showings"
        )
    )
    return (
        tokens.join(counts, ["host", "token"], "left")
        .withColumn("rotates", rotates)
        .drop("from_stock", "showings")
    )


def infer_templates(outlines: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return the tokens of each host's valid classes, with ``class_id``, ``parent_class``, ``support`` and ``rotates``.

    A class is frequent if it occurs on at least ``min_pages`` pages, unless they all have identical text. Pages
    without a host are ignored.
    """
    text_hash = xxhash64(
        expr("filter(tokens, t -> t.is_text AND t.chars > 0).token")
    ).alias("wording")
    pages_with_host = outlines.where("host != ''").select(
        "host", "page", "tokens", text_hash
    )
    occurrences = pages_with_host.select("*", posexplode("tokens")).select(
        "host", "page", "wording", "pos", "col.*"
    )
    token_stats = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        bit_xor(xxhash64("page", "count")).alias("class_id"),
        count("*").alias("support"),
        F.min("slot").alias("slot"),
        F.sum("chars").alias("chars"),
        F.sum("count").alias("showings"),
        F.max("item_depth").alias("item_depth"),
        (F.min("wording") < F.max("wording")).alias("pages_differ"),
    )
    flagged = _mark_rotating(
        materialize(token_stats.where(col("support") >= min(min_pages, 2)))
    )
    frequent = materialize(
        flagged.where((col("support") >= min_pages) & col("pages_differ")).drop(
            "pages_differ"
        )
    )
    classes = broadcast_if_small(
        frequent.select("host", "token", "class_id"), frequent.count()
    )

    members = occurrences.join(classes, ["host", "token"])
    members = members.join(classes.toDF("host", "parent", "outer"), ["host", "parent"])
    page_classes = members.groupBy("class_id", "page").agg(
        xxhash64(sort_array(collect_list(struct("pos", "token")))["token"]).alias(
            "order"
        ),
        nullif(min_by("outer", "pos"), col("class_id")).alias("parent_class"),
        (~every("is_text")).alias(
            "has_markup"
        ),  # One element is enough, as it may be all that layouts share.
    )
    order_counts = (
        page_classes.where("has_markup")
        .groupBy("class_id", "parent_class", "order")
        .count()
    )
    max_order_counts = order_counts.groupBy("class_id", "parent_class").agg(
        F.max("count").alias("in_order")
    )
    return (
        frequent.join(max_order_counts, "class_id")
        .where("2 * in_order > support")
        .drop("in_order", "parent")
    )


def _summarize_skeletons(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Build the ``fixed`` and ``slots`` lookup maps for each skeleton.

    ``fixed`` maps boilerplate texts and rotating elements to their support. ``slots`` maps each slot to its statistics,
    including ``load``, the mean length of its non-template text. Every valid class includes a role, so pages with the
    same skeleton have the same template tokens and one sample page is enough.
    """
    templates = materialize(templates)
    is_text = col("is_text")
    loads = templates.groupBy("host", col("slot").alias("token")).agg(
        (
            F.sum(expr("IF(is_text, -chars, chars)"))
            / F.max(when(~is_text, col("support")))
        ).alias("load")
    )
    # Skip hosts with no variable content: their pages are just duplicates.
    varying = semi_join_on_key(
        skew_safe_join(templates, loads, ["host", "token"]),
        loads.where("load > 0"),
        "host",
    )
    sample_pages = outlines.select("host", "skeleton", "tokens.token").dropDuplicates(
        ["skeleton"]
    )
    matched = join_summary(
        sample_pages.withColumn("token", explode("token")),
        varying,
        ["host", "token"],
        "inner",
    )
    fixed_entry = when(is_text | col("rotates"), struct("token", "support"))
    is_boilerplate = expr(
        "2 * load * support < chars AS is_printed"
    )  # Most of the slot's text is template text.
    slot_entry = when(
        ~is_text,
        struct("token", struct("load", "support", "item_depth", is_boilerplate)),
    )
    return matched.groupBy("skeleton").agg(
        map_from_entries(collect_list(fixed_entry)).alias("fixed"),
        map_from_entries(collect_list(slot_entry)).alias("slots"),
    )


def _lookup_slot(region_or_block: Column) -> Column:
    """Look up the slot statistics for a region or block, or null if its slot is not in the template."""
    return try_element_at("slots", region_or_block["slot"])


def _reprint_support_threshold() -> Column:
    """Return the support below which a static, titled region counts as a republished article with its own markup.

    The region must have lower support than the surrounding template and every variable slot on the page, and none of
    those slots may look like an article itself.
    """
    varying = F.filter(
        "regions",
        lambda region: coalesce(_lookup_slot(region)["load"], region["chars"]) > 0,
    )
    supports = transform(
        varying,
        lambda r: when(r["prior"] == 1, _lookup_slot(r)["support"]).otherwise(0),
    )
    return least(array_min(supports), array_max(map_values("slots")["support"]))


def _article_container() -> Column:
    """Return the element containing the whole article, treating a fixed title over a variable slot as the site name."""
    is_fixed = try_element_at(
        "fixed", get("blocks", col("main.title"))["token"]
    ).isNotNull()
    is_site_name = is_fixed & ~is_true(col("main_slot.load") <= 0)
    return when(is_site_name, col("main.inner")).otherwise(col("main.frame"))


def _is_article_block(block: Column, number: Column) -> Column:
    """Check whether a block is in the main region, is its title, or is elsewhere in the container and not excluded.

    Slots that are mostly boilerplate are excluded, as are comments: repeated items that follow the main slot on only
    some of its pages. Blocks between the title and the main slot are never excluded.
    """
    main = col("main")
    main_slot = col("main_slot")
    container = col("frame")
    slot = _lookup_slot(block)

    def is_within(span: Column) -> Column:
        return (number >= span["first"]) & (number < span["end"])

    is_lead = (
        (number > main["title"])
        & (number < main["first"])
        & (main["title"] >= container["first"])
    )
    is_reprint = is_true(
        (main_slot["load"] <= 0) & (slot["support"] <= main_slot["support"])
    )
    is_boilerplate = (
        slot["is_printed"] & ~is_reprint & (block["slot"] != container["slot"])
    )
    is_item = greatest(slot["item_depth"], block["item_depth"]) > container["depth"]
    is_comment = (
        is_item
        & (number >= main["end"])
        & (or_zero(slot["support"]) < main_slot["support"])
    )
    is_excluded = ~is_lead & is_true(is_boilerplate | is_comment)
    return (
        is_within(main)
        | (number == main["title"])
        | (is_within(container) & ~is_excluded)
    )


def extract_slot_text(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each ``page_id`` and ``url`` with the ``text`` of its article slots in page order, without boilerplate."""
    skeletons = materialize(_summarize_skeletons(outlines, templates))
    n_entries = skeletons.agg(F.sum(size("fixed") + size("slots"))).first()[0] or 0
    pages = outlines.join(broadcast_if_small(skeletons, n_entries), "skeleton", "left")
    pages = pages.withColumn("reprint_support", _reprint_support_threshold())

    def score_region(region: Column) -> Column:
        slot = _lookup_slot(region)
        is_reprint = is_true(
            (region["prior"] > 1) & (slot["support"] < col("reprint_support"))
        )
        content_length = coalesce(when(~is_reprint, slot["load"]), region["chars"])
        score = region["prior"] * (content_length + 1) - 1
        return when(
            score > 0,
            struct(score.alias("score"), -region["first"], region.alias("region")),
        )

    def annotate_block(block: Column) -> Column:
        is_prose = (block["slot"] == col("main.slot")) & ~block["is_styled"]
        element_support = when(~is_prose, try_element_at("fixed", block["role"]))
        support = coalesce(
            try_element_at("fixed", block["token"]), element_support, lit(0)
        )
        return struct(
            block["text"].alias("text"),
            support.alias("support"),
            is_prose.alias("is_prose"),
        )

    with_main = pages.withColumn(
        "main", array_max(transform("regions", score_region))["region"]
    )
    located = with_main.withColumn("main_slot", _lookup_slot(col("main"))).withColumn(
        "frame", _article_container()
    )
    articles = located.withColumn(
        "blocks", transform(F.filter("blocks", _is_article_block), annotate_block)
    )
    # An article that appears to be mostly boilerplate is one that the host has republished many times.
    signed_length = "IF(b.support > 0, 1, -1) * length(b.text)"
    net_boilerplate = (
        f"aggregate(blocks, 0L, (sum, b) -> sum + IF(b.is_prose, {signed_length}, 0))"
    )
    flagged = articles.withColumn(
        "is_reprint",
        expr(f"forall(blocks, b -> b.support > 0) OR {net_boilerplate} > 0"),
    )
    content_blocks = (
        f"filter(blocks, b -> b.support < IF(b.is_prose, {MIN_PAGES_FOR_PROSE}, 1))"
    )
    return flagged.select(
        "page_id",
        "url",
        concat_ws("\n", expr(f"IF(is_reprint, blocks, {content_blocks}).text")).alias(
            "text"
        ),
    )


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its article ``text``, one block per line, and its length ``n_chars``.

    If a host has no template, extraction falls back to the page's own markup and text lengths. Null or empty pages and
    pages without an article yield an empty string. Ties between slots go to the first one.
    """
    outlines = parse_page_outlines(pages)
    return extract_slot_text(outlines, infer_templates(outlines, min_pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, excluding menus, notices, ads and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
