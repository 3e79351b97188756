"""Archive pages as WARC records with deduplicated payloads, and restore them."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from ledgermatch.llm.corpus import join_summary, read_table
from ledgermatch.llm.warc_source import register_warc
from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.sources import scratch
from ledgermatch.sources.folders import Location

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_NO_URL = "about:blank"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per page, with the UTF-8 HTML as its payload. Null URLs become ``about:blank``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` (nulls last) is the
    response, and the rest are revisits. Record ids are content hashes, so duplicate rows produce identical records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = hashed.withColumn("record_id", record_id)
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ].alias("original")
    digests = (
        records.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id, count("*").alias("n"))
    )
    is_revisit = col("original") != col("record_id")
    return join_summary(records, digests.filter("n > 1").drop("n"), "digest").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        coalesce("url", lit(_NO_URL)).alias("target_uri"),
        when(is_revisit, col("original")).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        lit("application/http;msgtype=response").alias("content_type"),
        "page_id",
        concat(lit(_HTTP_HEADERS), length("payload")).alias("http_headers"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime | None = None
) -> None:
    """Append pages to the WARC archive directory at ``path``. ``captured_at`` defaults to the current time."""
    register_warc(pages.sparkSession)
    records = build_page_records(pages, captured_at or datetime.now(UTC))
    records.write.format("warc").mode("append").save(
        Location(pages.sparkSession, str(path)).absolute().path
    )


def read_archives(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payload: bool = True,
) -> DataFrame:
    """Read WARC records matching ``condition`` from a directory or file, pushing down predicates on header columns.

    Spark 4.1 reuses the predicates last pushed down to a loaded Python data source for all later uses of that
    DataFrame. A final nondeterministic filter acts as a pushdown barrier, making the result safe to reuse.
    """
    register_warc(spark)
    records = (
        spark.read.format("warc")
        .option("payload", payload)
        .load(Location(spark, str(path)).absolute().path)
    )
    return records.filter(condition).filter(spark_partition_id() >= 0)


def resolve_revisits(spark: SparkSession, path: str, content: Column) -> DataFrame:
    """Return all response and revisit records, with ``content`` evaluated on the original response's ``payload``.

    ``refers_to`` becomes the response's ``page_id``. Revisits whose response is missing from ``path`` get null content.
    """
    common_cols = [
        "page_id",
        nullif("target_uri", lit(_NO_URL)).alias("url"),
        "record_type",
    ]
    responses = read_archives(spark, path, "record_type = 'response'")
    responses = scratch.materialize(
        responses.select(*common_cols, "record_id", content.alias("content"))
    )
    revisits = read_archives(spark, path, "record_type = 'revisit'", payload=False)
    originals = responses.selectExpr(
        "record_id", "content", "page_id AS refers_to"
    ).dropDuplicates(["record_id"])
    resolved = skew_safe_join(
        revisits.select(*common_cols, col("refers_to").alias("record_id")),
        originals,
        "record_id",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages, resolving revisit records to their original HTML."""
    records = resolve_revisits(spark, path, col("payload").cast("string"))
    return records.selectExpr("page_id", "url", "content AS html")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return the size and digest of each page's full payload."""
    archive_dir = scratch.create_scoped_dir(spark, "archives").path
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_stats = expr(
        "struct(bigint(length(payload)) AS payload_bytes, sha2(payload, 256) AS payload_digest)"
    )
    return resolve_revisits(spark, archive_dir, payload_stats).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type, original AS refers_to
FROM linked
"""
