import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm import packing, packing_plan, queries, tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, make_edge_case_documents, stored


def expected_chunks(rows, vocabulary, max_length):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(vocabulary))
    for doc_id, text, *_ in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for start in range(0, len(token_ids), max_length):
            chunk = np.array(token_ids[start : start + max_length], "<u4")
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def sequence_lengths(chunks):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned = Counter()
    for pattern, repeat_count in packing_plan.plan_packing(np.array([0, *counts])):
        assert sum(pattern) <= len(counts) and repeat_count > 0
        for length in pattern:
            assigned[length] += repeat_count
    assert [assigned[length + 1] for length in range(len(counts))] == counts


def test_least_squares_finds_perfect_packing_missed_by_greedy_algorithm():
    histogram = np.array([0, 0, 0, 2000, 1000, 0, 0, 0, 0, 0, 0])
    assert packing_plan.plan_packing(histogram) == [((4, 3, 3), 1000)]


def test_repeat_counts_are_optimal():
    patterns = np.array([(a, b, 20 - a - b) for a in range(21) for b in range(21 - a)])
    histogram = np.r_[0, np.random.default_rng(0).integers(0, 900, 20)]
    repeat_counts = packing_plan.solve_repeat_counts(patterns, histogram)
    planned_counts = np.bincount(patterns.ravel(), np.repeat(repeat_counts, 3))
    negative_gradient = (np.arange(21) * (histogram - planned_counts))[patterns].sum(
        axis=1
    )
    assert (repeat_counts >= 0).all() and (negative_gradient < 1e-3).all()
    assert negative_gradient[repeat_counts > 0] == pytest.approx(0, abs=1e-3)


@pytest.mark.parametrize(
    ("vocabulary", "by_words"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, vocabulary, by_words
):
    docs = create_df(spark, make_edge_case_documents())
    max_length = 1000
    chunks_df = tokens.tokenize_into_pieces(
        docs, tokens.resolve_tokenizer_path(vocabulary), 2, max_length, by_words
    )
    packed_df = packing.pack_pieces(chunks_df, max_length, classes=64)
    placements = packed_df.drop("ids").collect()
    ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df, max_length, 7).collect()
    }
    for sequence_id, length in sequence_lengths(placements).items():
        padding = 0 if length.bit_count() == 1 else max_length - length
        assert (
            length <= max_length
            and ids_by_sequence[sequence_id][4 * length :] == b"\7\0\0\0" * padding
        )
    actual = [
        (*p[:4], bytes(ids_by_sequence[p.sequence_id][4 * p.offset :][: 4 * p.length]))
        for p in placements
    ]
    assert_same_rows(
        actual, expected_chunks(make_edge_case_documents(), vocabulary, max_length)
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    chunks_df = spark.createDataFrame(
        [(4, b"\1\0\0\0" * 4, "x")], "length int, ids binary, offset string"
    )
    [sequence] = packing.assemble_sequences(
        packing.pack_pieces(chunks_df, 16), 16
    ).collect()
    assert (sequence.offsets, sequence.ids) == ([0], b"\1\0\0\0" * 4)


def test_query_matches_reference_on_sample_tables(spark, typical):
    placements = queries.packed_sequences(spark, typical).collect()
    expected = expected_chunks(
        stored(typical, "documents", "doc_id", "text"), queries.VOCABULARY, 4096
    )
    expected = [(*chunk[:3], zlib.crc32(chunk[4]), chunk[3]) for chunk in expected]
    assert_same_rows([chunk[:5] for chunk in placements], expected)
    lengths = sequence_lengths(placements).values()
    assert max(lengths) <= 4096 and sum(lengths) > 0.98 * 4096 * len(lengths)
