"""Tests for token ids against the tokenizers library, and for packing by round trip and against best-fit decreasing."""

import bisect
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardlens.llm import queries
from cardlens.llm.packing import assemble_sequences, pack
from cardlens.llm.packing_plan import linear_groups, plan_packing
from cardlens.llm.tokens import load_byte_level_bpe, token_pieces
from cardlens.runtime import create_local_dataframe
from tests.llm.support import documents, read_table_rows, with_conflicting_columns

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "'s",
        "'LL",
        "a",
        "1",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def encoding():
    return load_byte_level_bpe(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def count_gapless_sequences(placements, capacity):
    """Assert that (sequence_id, offset, length) placements are contiguous and fit, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, **options):
    placements = [
        (
            entry.first_sequence + sequence_idx,
            entry.offset + copy_idx * entry.length,
            entry.length,
        )
        for entry in plan_packing(Counter(lengths), capacity, **options)
        for sequence_idx in range(entry.n_sequences)
        for copy_idx in range(entry.copies)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    return count_gapless_sequences(placements, capacity)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@given(parts=st.lists(FRAGMENTS | st.text(max_size=5), max_size=20))
@settings(deadline=None, max_examples=500)
def test_token_ids_match_tokenizers_library(tokenizer, encoding, parts):
    text = "".join(parts)
    assert (
        encoding.encode(text, allowed_special="all")
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encodes_long_whitespace_runs_and_rejects_unsupported_tokenizers(encoding):
    text = "a" + " " * 1_200_000 + "b"
    assert encoding.decode(encoding.encode(text)) == text
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_byte_level_bpe(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_groups_have_equal_cardinality():
    groups = linear_groups({9: 1, 7: 4, 5: 3}, 3)
    assert list(map(list, groups)) == [[(9, 1), (7, 2)], [(7, 2), (5, 1)], [(5, 2)]]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 60)), st.integers(1, 40))
@settings(deadline=None)
def test_plan_assigns_each_piece_exactly_once(histogram, n_groups):
    count_planned_sequences(list(Counter(histogram).elements()), 64, n_groups=n_groups)


def test_configuration_packing_outperforms_best_fit_decreasing():
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    assert best_fit_decreasing(lengths, 1000) == 1100
    assert count_planned_sequences(lengths, 1000, small_share=0.2) <= 905


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    histogram = {length: 2 * 10**9 - 10**6 * length for length in range(1, 1025)}
    plan = plan_packing(histogram, 1024)
    assert len(plan) < 20_000 and sum(
        entry.copies * entry.n_sequences for entry in plan
    ) == sum(histogram.values())
    n_sequences = max(entry.first_sequence + entry.n_sequences for entry in plan)
    assert (
        n_sequences
        < 1.002 * sum(length * count for length, count in histogram.items()) / 1024
    )


def test_query_packs_all_tokens_with_sequence_count_near_best_fit(
    spark, data_dir, tokenizer
):
    rows = read_table_rows(data_dir, "documents")
    encoded_docs = tokenizer.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    token_ids = {
        row["doc_id"]: np.array([*encoded.ids, 2], "<u4")
        for row, encoded in zip(rows, encoded_docs)
    }
    pieces = sorted(queries.packed_pieces(spark, data_dir).collect())
    token_counts = Counter()
    for piece in pieces:
        assert piece.start == token_counts[piece.doc_id] and (
            piece.piece == 0 or piece.length == 1024
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    n_sequences = count_gapless_sequences(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 1024
    )
    assert n_sequences <= 1.002 * best_fit_decreasing(
        [piece.length for piece in pieces], 1024
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, encoding):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *2 * [(3, "twice")],
        (4, " a" * 15),
        (5, " a" * 16),
        (6, "é😀 " * 9000),
    ]
    pieces_df = token_pieces(
        with_conflicting_columns(documents(spark, rows)),
        encoding,
        capacity=16,
        end_id=2,
    )
    pieces_by_doc = defaultdict(list)
    for sequence in assemble_sequences(
        pack(with_conflicting_columns(pieces_df), 16)
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= 16
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.piece, token_ids[piece.offset : piece.offset + piece.length])
            )
    assert [len(pieces_by_doc[doc_id]) for doc_id in (4, 5)] == [1, 2]
    for (doc_id, text), n_copies in Counter(rows).items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [
            token
            for _, token_ids in sorted(pieces_by_doc[doc_id])
            for token in token_ids
        ] == n_copies * expected


def test_pack_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(spark):
    pieces_df = create_local_dataframe(
        spark,
        [(1, 0, None), (2, 0, 0), (3, None, 5)],
        "doc_id long, piece int, length long",
    )
    assert [row[3:] for row in sorted(pack(pieces_df, 8).collect())] == [
        (None, None),
        (None, None),
        (0, 0),
    ]
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack(pieces_df, 4)
