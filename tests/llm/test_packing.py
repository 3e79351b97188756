import bisect
import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from ledgermatch.llm import packing
from ledgermatch.llm.tokens import read_tokenizer
from tests.llm.support import documents, generate_text, run_sql, table
from tests.llm.test_tokens import reference_encode
from tests.support import assert_same_rows


def best_fit_decreasing(lengths, capacity) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def count_full_sequences(rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def place(spark, lengths, capacity):
    return packing.assign_pieces_to_sequences(
        table(spark, "doc_id bigint, length bigint", enumerate(lengths)), capacity
    ).collect()


@pytest.mark.parametrize(
    ("lengths", "n_sequences"),
    [
        ([60, 40, 70, 30, 100, 55, 45], 4),
        ([34] * 41, 21),
        ([1] * 1000, 10),
        ([51] * 30 + [7] * 210, 30),
    ],
)
def test_packs_known_cases_optimally(spark, lengths, n_sequences):
    rows = place(spark, lengths, 100)
    assert_same_rows([(row.doc_id, row.length) for row in rows], enumerate(lengths))
    assert count_full_sequences(rows, 100) == n_sequences


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, cluster_like):
    rng = random.Random(1)
    lengths = [
        rng.choice([90, rng.randint(1, 256), rng.randint(1, 256)]) for _ in range(3000)
    ]
    rows = place(cluster_like, lengths, 256)
    assert count_full_sequences(rows, 256) <= 1.01 * best_fit_decreasing(lengths, 256)
    assert_same_rows(rows, place(spark, lengths, 256))


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="does not fit"):
        place(spark, [5, 101], 100)


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "again"),
        (3, "again"),
        (None, "no id"),
        (4, generate_text(1, 20_000)),
        (5, " a" * 63),
    ]
    tokenizer_json = read_tokenizer(packing.TOKENIZER)
    pieces_by_doc = defaultdict(list)
    for sequence in packing.pack_sequences(
        documents(spark, rows), tokenizer_json, capacity=64
    ).collect():
        assert (
            len(sequence.token_ids)
            == 4 * sum(piece.length for piece in sequence.pieces)
            <= 4 * 64
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append(
                (
                    piece.piece,
                    sequence.token_ids[4 * piece.offset :][: 4 * piece.length],
                )
            )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = {
        doc_id: reference_encode(tokenizer, text, 0) * rows.count((doc_id, text))
        for doc_id, text in rows
    }
    assert {
        doc_id: b"".join(token_bytes for _, token_bytes in sorted(pieces))
        for doc_id, pieces in pieces_by_doc.items()
    } == expected
    assert len(pieces_by_doc[5]) == 1


def test_empty_input_produces_no_pieces(spark):
    assert (
        packing.build_packing_layout(
            documents(spark, []), read_tokenizer(packing.TOKENIZER)
        ).collect()
        == []
    )


def test_sample_is_split_correctly_and_packed_close_to_best_fit_decreasing(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_str(read_tokenizer(packing.TOKENIZER))
    expected = []
    for doc_id, text in run_sql(sample_dir, "SELECT doc_id, text FROM documents"):
        token_bytes = reference_encode(tokenizer, text, 0)
        for piece_index, end in enumerate(
            reversed(range(len(token_bytes) // 4, 0, -2048))
        ):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_bytes[4 * start : 4 * end]),
                )
            )
    rows = packing.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert count_full_sequences(rows, 2048) <= 1.005 * best_fit_decreasing(
        [row.length for row in rows], 2048
    )
