import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource

from ledgermatch.llm import archives
from ledgermatch.llm.warc_records import encode_record, read_records
from ledgermatch.llm.warc_source import WarcReader, register_warc
from tests.llm.support import PAGES_SCHEMA, generate_text, run_sql, table
from tests.support import assert_same_rows

NOON = datetime(2025, 10, 15, 12, tzinfo=UTC)
RECORDS = [
    ({"WARC-Type": "warcinfo"}, b""),
    (
        {"WARC-Type": "request", "WARC-Target-URI": "http://a.test/"},
        generate_text(1, 50_000).encode(),
    ),
    (
        {"WARC-Type": "resource", "WARC-Target-URI": "http://b.test/" + "x" * 9000},
        b"\r\n\r\nWARC/1.1\r\n\x00\xff",
    ),
]
NATIVE_ARCHIVE = b"".join(encode_record(*record) for record in RECORDS)
THIRD_PARTY_ARCHIVE = b"".join(
    gzip.compress(gzip.decompress(encode_record(*record))) for record in RECORDS
)


def read_blocks(content, predicate=lambda headers: True):
    return [
        block
        for _, block in read_records(io.BytesIO(content), 0, len(content), predicate)
    ]


def is_resource(headers):
    return headers["warc-type"] == "resource"


@pytest.mark.parametrize(
    "content",
    [NATIVE_ARCHIVE, THIRD_PARTY_ARCHIVE, gzip.decompress(NATIVE_ARCHIVE)],
    ids=["own", "foreign", "plain"],
)
def test_reads_and_filters_records_in_every_encoding(content):
    assert read_blocks(content) == [block for _, block in RECORDS]
    assert read_blocks(content, is_resource) == [RECORDS[2][1]]
    with pytest.raises(ValueError, match="cut short"):
        read_blocks(content[: len(content) // 2])


def test_filtered_out_block_is_not_decoded():
    corrupted = (
        NATIVE_ARCHIVE[:20_000] + b"\xff" * 1000 + NATIVE_ARCHIVE[21_000:]
    )  # Deliberately corrupt the request record
    assert read_blocks(corrupted, is_resource) == [RECORDS[2][1]]


@pytest.mark.parametrize(
    ("condition", "types"),
    [
        (
            datasource.In(("record_type",), ("warcinfo", "request")),
            ["warcinfo", "request"],
        ),
        (
            datasource.Not(datasource.StringStartsWith(("target_uri",), "http://a")),
            ["resource"],
        ),
        (datasource.IsNull(("target_uri",)), ["warcinfo"]),
        (datasource.GreaterThan(("content_length",), 100), ["request"]),
    ],
)
def test_header_predicates_are_pushed_down_with_sql_null_semantics(
    tmp_path, condition, types
):
    (tmp_path / "crawl.warc.gz").write_bytes(THIRD_PARTY_ARCHIVE)
    reader = WarcReader(str(tmp_path))
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters([condition, payload_filter]) == [payload_filter]
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert [
        record_type
        for batch in batches
        for record_type in batch["record_type"].to_pylist()
    ] == types


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    at_limit, below_limit = "é" * 50, "x" * 99
    rows = [
        (9, "http://a.test/9", at_limit),
        (4, "http://a.test/4", at_limit),
        (4, "http://a.test/4", at_limit),
    ]
    rows += [
        (None, None, at_limit),
        (5, "", below_limit),
        (6, "http://é.test/", below_limit),
    ]
    rows += [(7, "u", None), (-8, "u", generate_text(1, 500_000))]
    archives.write_archives(
        table(spark, PAGES_SCHEMA, rows), tmp_path / "web archives", NOON
    )
    restored = archives.restore_pages(spark, tmp_path / "web archives").collect()
    assert_same_rows(
        restored, [(page_id, url, html or "") for page_id, url, html in rows]
    )
    revisits_df = archives.read_archives(
        spark, tmp_path / "web archives", "record_type = 'revisit'"
    )
    digest = "sha256:" + hashlib.sha256(at_limit.encode()).hexdigest()
    actual = revisits_df.select(
        "page_id", "payload", "payload_digest", "date"
    ).collect()
    assert_same_rows(
        actual,
        [(page_id, b"", digest, "2025-10-15T12:00:00Z") for page_id in (9, None)],
    )
    assert (
        "= revisit" not in revisits_df._jdf.queryExecution().executedPlan().toString()
    ), "Spark had to filter"


def test_splits_large_file_and_ignores_files_from_failed_attempts(spark, tmp_path):
    register_warc(spark)
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a.test/\r\nPage-ID: 0", generate_text(page_id, 200))
            for page_id in range(20)
        ],
    )
    writer = (
        archives.build_page_records(pages_df, NOON).coalesce(1).write.format("warc")
    )
    writer.mode("append").option("splitBytes", 5000).save(str(tmp_path))
    (tmp_path / "pages-lost.warc.gz").write_bytes(NATIVE_ARCHIVE[:99])
    assert len(WarcReader(str(tmp_path)).partitions()) > 2
    records_df = archives.read_archives(spark, tmp_path)
    assert (
        records_df.filter("page_id < 3")
        .union(records_df.filter("page_id > 14"))
        .count()
        == 8
    )
    actual = records_df.select("page_id", "target_uri").collect()
    assert_same_rows(
        actual, [(page_id, "http://a.test/%0D%0APage-ID: 0") for page_id in range(20)]
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archives.write_archives(table(spark, PAGES_SCHEMA, []), tmp_path)
    assert archives.restore_pages(spark, tmp_path).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, archives.ARCHIVE_ROUND_TRIP_SQL)
    assert_same_rows(archives.archive_round_trip(spark, sample_dir).collect(), expected)
