from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebell.llm import queries
from closebell.llm.chunk_cache import resolve_tokenizer_path
from closebell.llm.cutting_stock import find_best_patterns, plan_bins, solve_relaxation
from closebell.llm.packing import assemble_sequences, pack_documents
from closebell.llm.token_ids import DocumentEncoder
from tests.llm.samples import documents, make_edge_case_documents, prose
from tests.support import collect_sorted_rows, sort_rows


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(resolve_tokenizer_path(queries.WORD_TOKENIZER), 1)


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting contiguous IDs and offsets and that none exceeds ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**10) | st.integers(1, 4)))
def test_plan_assigns_every_item_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, num_bins in plan_bins(histogram, 30).items():
        assert 0 < sum(pattern) <= 30 and num_bins > 0
        for size in pattern:
            assigned_counts[size] += num_bins
    assert assigned_counts == histogram


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_plan_is_within_one_bin_of_brute_force_optimum(items):
    def find_min_bins(remaining: list[int], loads: tuple[int, ...]) -> int:
        if not remaining:
            return len(loads)
        feasible_bins = [
            index for index, load in enumerate(loads) if load + remaining[0] <= 20
        ]
        choices = {
            tuple(sorted((*loads[:n], loads[n] + remaining[0], *loads[n + 1 :])))
            for n in feasible_bins
        }
        return min(
            find_min_bins(remaining[1:], choice)
            for choice in {*choices, (*loads, remaining[0])}
        )

    optimum = find_min_bins(items, ())
    histogram = Counter(sorted(items, reverse=True))
    _, pattern_counts = solve_relaxation(
        np.array(list(histogram)), np.array(list(histogram.values())), 20
    )
    assert optimum - 1 <= pattern_counts.sum() <= optimum + 0.01
    assert optimum <= plan_bins(histogram, 20).total() <= optimum + 1


@given(st.lists(st.floats(0, 1), min_size=3, max_size=3))
def test_knapsack_finds_highest_value_pattern(prices):
    sizes = np.array([7, 5, 3])
    max_value = max(
        np.dot(counts, prices)
        for counts in product(range(6), repeat=3)
        if sizes @ counts <= 17
    )
    patterns = find_best_patterns(sizes, np.array(prices), 17)
    assert (patterns @ sizes <= 17).all() and (
        patterns @ prices
    ).max() == pytest.approx(max_value)


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert solve_relaxation(*map(np.array, zip(*histogram.items())), 100)[
        1
    ].sum() == pytest.approx(9000)
    assert plan_bins(histogram, 100) == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}


def test_edge_case_tokens_are_packed_exactly_once(
    spark, as_if_large, encoder, word_ids
):
    rows = [
        *make_edge_case_documents(2000),
        *((100 + seed, prose(seed, seed)) for seed in range(40)),
    ]
    packed_df = pack_documents(documents(spark, rows), encoder, capacity=100)
    pieces = packed_df.collect()
    expected = [
        (doc_id, start, len(ids), ids[start : start + 100])
        for doc_id, text in rows
        for ids in [[*word_ids(text), 1]]
        for start in range(0, len(ids), 100)
    ]
    actual = [
        (row.doc_id, row.start, row.doc_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    sequence_lengths(pieces, 100)

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 0, capacity=100).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: len(row.ids)] == row.ids
        for row in pieces
    )


@pytest.mark.parametrize("words, padded", [(2, 16), (3, 4)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, encoder, word_ids, words, padded
):
    packed_df = pack_documents(
        documents(spark, [(1, "a " * words)]), encoder, capacity=16
    )
    ids = np.frombuffer(
        assemble_sequences(packed_df, 7, capacity=16).first().ids, "<u4"
    ).tolist()
    assert ids == [*word_ids("a " * words), 1, *[7] * 16][:padded]


def test_packing_is_independent_of_partitioning_with_tied_lengths(
    spark, as_if_large, encoder
):
    docs = documents(
        spark,
        [
            (doc_id, "a " * (700 if doc_id % 2 else doc_id * 37 % 1000))
            for doc_id in range(60)
        ],
    )
    packed_df = pack_documents(docs, encoder, capacity=1001)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_documents(docs.repartition(7), encoder, capacity=1001)
    )
    sequence_lengths(packed_df.collect(), 1001)


@pytest.mark.parametrize(
    "words, count", [(0, 4000), (699, 200), (1099, 200), (1599, 200)]
)
def test_uniform_length_documents_pack_with_little_padding(
    spark, encoder, words, count
):
    docs = documents(spark, [(doc_id, "a " * words) for doc_id in range(count)])
    lengths = sequence_lengths(pack_documents(docs, encoder).collect(), 2048)
    assert sum(lengths) == count * (words + 1) > 0.97 * 2048 * len(lengths)


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_sample_packs_with_little_padding(spark, sample, sample_sql, word_ids):
    ids = {
        doc_id: [*word_ids(text), 1]
        for doc_id, text in sample_sql("select doc_id, text from documents")
    }
    pieces = queries.pack_sequences(spark, sample).collect()
    lengths = sequence_lengths(pieces, 2048)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.98 * 2048 * len(lengths)
    assert all(row.start % 2048 == 0 for row in pieces)
    assert all(
        crc32(np.array(ids[row.doc_id][row.start :][: row.length], "<u4"))
        == row.ids_crc32
        for row in pieces
    )
