import io
import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from ledgermatch.llm import token_files, tokens
from tests.llm.support import documents, generate_text, run_sql, table
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r,.!?'|1aZéΣ\u00a0\u2003\u0085\u0301😀",
    "  ",
    "'s",
    "the",
    " of",
    "<|endoftext|>",
    "&&",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer(request.param))
    return tokenizer, tokens.Encoder(tokenizer)


def reference_encode(tokenizer, text, end_id=1) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_cached_fragment_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    actual = encoder.encode(pa.array(["skipped", *texts])[1:], 1)
    assert actual.to_pylist() == [reference_encode(tokenizer, text) for text in texts]


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 3000)
    tokenizer, encoder = encoders
    for text in (generate_text(seed, 60) for seed in range(8)):
        assert encoder.encode(pa.array([text]), 1).to_pylist() == [
            reference_encode(tokenizer, text)
        ]


def test_text_is_not_split_when_tokenizer_adds_prefix():
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert tokens.Encoder(tokenizer).encode(pa.array(["one, two"]), 1).to_pylist() == [
        reference_encode(tokenizer, "one, two")
    ]


@pytest.fixture(scope="module")
def stored(cluster_like, tmp_path_factory):
    rows = [(key * 7 % 41, generate_text(key, key)) for key in range(41)]
    rows += [
        (None, "no id"),
        (-3, None),
        (50, "twice"),
        (50, "twice"),
        (2**40, generate_text(0, 100_000)),
    ]
    tokenizer_json = tokens.read_tokenizer(token_files.TOKENIZER)
    folder = tmp_path_factory.mktemp("token files")
    token_files.write_token_files(
        documents(cluster_like, rows), folder, tokenizer_json, end_id=1
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = []
    offset = 0
    for key, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        expected.append((key, offset, reference_encode(tokenizer, text)))
        offset += len(expected[-1][2]) // 4
    return folder, expected


def test_reads_all_documents_in_order_and_ignores_uncommitted_shards(
    cluster_like, stored
):
    folder, expected = stored
    (folder / "tokens-000001-lost.zst").write_bytes(b"half written")
    assert_same_rows(
        token_files.read_token_files(cluster_like, folder).collect(), expected
    )


def test_reads_requested_documents_from_shards(cluster_like, stored):
    folder, expected = stored
    requested_ids_df = table(
        cluster_like, "doc_id bigint", [(40,), (-3,), (-3,), (50,), (45,), (None,)]
    )
    actual = token_files.read_token_files(
        cluster_like, folder, requested_ids_df
    ).collect()
    assert_same_rows(actual, [row for row in expected if row[0] in (40, -3, 50)])


def test_shards_are_readable_by_standard_zstd_decompressor(stored):
    folder, expected = stored
    shards = json.loads((folder / token_files.MANIFEST).read_text())
    content = b"".join((folder / shard["file"]).read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert len(shards) > 3
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        ids for _, _, ids in expected
    )


def test_corrupt_frame_raises_only_when_read(stored):
    folder, _ = stored
    content = bytearray(
        (
            folder / json.loads((folder / token_files.MANIFEST).read_text())[1]["file"]
        ).read_bytes()
    )
    content[14] ^= 1  # Deliberately corrupt the first frame
    reader = token_files.ShardReader(pa.BufferReader(content))
    assert sum(map(len, reader.read(np.array([1, 2])))) == 2
    with pytest.raises(ValueError, match="damaged"):
        list(reader.read(np.array([0])))


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    tokenizer_json = tokens.read_tokenizer(token_files.TOKENIZER)
    token_files.write_token_files(
        documents(spark, []), tmp_path, tokenizer_json, end_id=1
    )
    assert token_files.read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, []), tmp_path, tokenizer_json, end_id=1
        )


def test_sample_round_trips(spark, sample_dir):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer(token_files.TOKENIZER))
    expected = []
    offset = 0
    for key, text in run_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = reference_encode(tokenizer, text)
        expected.append((key, offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert_same_rows(
        token_files.token_file_round_trip(spark, sample_dir).collect(), expected
    )
