"""Test that sequence packing emits each token exactly once, needs little padding and balances training steps."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stopflow.llm.documents import read_table
from stopflow.llm.packing import pack_documents
from stopflow.llm.queries import packed_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_text


def group_and_sort(pieces, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def assert_contiguous(pieces, position_col: str) -> int:
    total_length = 0
    for piece in pieces:
        assert piece[position_col] == total_length and piece.length > 0
        total_length += piece.length
    return total_length


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    lengths = [int(rng.lognormvariate(2.5, 1.1)) for _ in range(1500)]
    return dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 20_000),
                *[random_text(rng, length) for length in lengths],
            ]
        )
    )


@pytest.fixture(scope="module")
def pieces(spark, tokenizer_path, texts):
    docs_df = create_documents_df(
        spark, [*texts.items(), (None, "no id")], partitions=2
    )
    return pack_documents(
        docs_df,
        tokenizer_path,
        1,
        (64, 128, 256),
        sequences_per_step=4,
        pool_tokens=10_000,
    ).collect()


def test_documents_can_be_reconstructed_from_pieces(pieces, texts, library_ids):
    pieces_by_doc = group_and_sort(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        token_ids = np.frombuffer(
            b"".join(piece.token_ids for piece in doc_pieces), "<u4"
        ).tolist()
        assert token_ids == [*library_ids(texts[doc_id]), 1]
        assert (
            {assert_contiguous(doc_pieces, "start")}
            == {piece.doc_tokens for piece in doc_pieces}
            == {len(token_ids)}
        )


def test_only_last_sequence_per_partition_needs_padding(pieces):
    padding = [
        sequence[0].window - assert_contiguous(sequence, "offset")
        for sequence in group_and_sort(pieces, "sequence_id", "offset").values()
    ]
    assert min(padding) == 0 and np.count_nonzero(padding) <= 2


def test_uses_all_window_sizes_and_rarely_splits_short_documents(pieces):
    assert {piece.window for piece in pieces} == {64, 128, 256}
    assert any(piece.window == 256 and piece.doc_tokens <= 64 for piece in pieces)
    short_doc_pieces = [
        piece for piece in pieces if piece.start == 0 and piece.doc_tokens <= 256
    ]
    assert (
        np.mean([piece.length == piece.doc_tokens for piece in short_doc_pieces]) > 0.85
    )


def test_steps_have_one_window_size_and_balanced_sequence_costs(pieces):
    total_cost = cost_with_idle_time = partial_steps = 0
    for step in group_and_sort(pieces, "step_id", "offset").values():
        costs = [
            sum(piece.length**2 for piece in sequence)
            for sequence in group_and_sort(step, "sequence_id", "offset").values()
        ]
        assert len(costs) <= 4 and len({piece.window for piece in step}) == 1
        total_cost = total_cost + sum(costs)
        cost_with_idle_time = cost_with_idle_time + max(costs) * len(costs)
        partial_steps += len(costs) < 4
    assert total_cost > 0.97 * cost_with_idle_time and partial_steps <= 2 * 3


def test_preserves_duplicate_rows_and_handles_empty_input(spark, tokenizer_path):
    packed_df = pack_documents(
        create_documents_df(spark, [(7, "hello")] * 2, partitions=1), tokenizer_path, 1
    )
    assert sorted(packed_df.select("doc_id", "length", "offset").collect()) == [
        (7, 2, 0),
        (7, 2, 2),
    ]
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_path, 1).collect()
        == []
    )


def test_query_checksums_every_piece(spark, corpus_folder, library_ids):
    rows = read_table(spark, corpus_folder, "documents").collect()
    token_ids = {
        row.doc_id: np.array([*library_ids(row.text), 1], "<u4") for row in rows
    }
    packed_rows = packed_pieces(spark, corpus_folder).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in packed_rows
    )
    sizes = [
        assert_contiguous(sequence, "offset")
        for sequence in group_and_sort(packed_rows, "sequence_id", "offset").values()
    ]
    assert max(sizes) <= 2048 and sum(sizes) == sum(map(len, token_ids.values()))
    assert sum(size if size.bit_count() == 1 else 2048 for size in sizes) < 1.005 * sum(
        sizes
    )
