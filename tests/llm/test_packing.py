"""Tests for sequence packing: plan quality against known optima, and token id round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, to_multiset
from tests.llm.samples import documents, generate_text, with_clashing_columns
from viewledger.llm import configurations, packing, queries
from viewledger.llm.tokens import get_vocabulary_path
from viewledger.sources.frames import create_small_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_pieces(
    token_ids: list[int], capacity: int
) -> list[tuple[int, int, int, bytes]]:
    boundaries = [
        0,
        *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
    ]
    return [
        (piece, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 24), st.sampled_from([1, 2, 3, 7, 50, 10**12]), max_size=6
    )
)
def test_plan_covers_histogram_exactly(histogram):
    planned_counts = Counter()
    for configuration, count in configurations.plan_sequences(histogram, 24).items():
        assert count > 0 and 0 < sum(configuration) <= 24
        for length in configuration:
            planned_counts[length] += count
    assert planned_counts == histogram


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=30))
def test_knapsack_matches_textbook_recurrence(prices):
    best = [0]
    for capacity in range(1, len(prices) + 1):
        best.append(
            max(
                best[capacity - size] + prices[size - 1]
                for size in range(1, capacity + 1)
            )
        )
    assert (
        configurations.solve_unbounded_knapsack(np.array([0.0, *prices])).tolist()
        == best
    )


def test_planner_finds_optimum_missed_by_best_fit_decreasing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(configurations.best_fit_decreasing({}, histogram, 100).values()) == 1100
    assert sum(configurations.plan_sequences(histogram, 100).values()) == 900


def test_medium_lengths_pack_within_one_percent_of_lower_bound():
    histogram = Counter(random.Random(0).choices(range(50, 140), k=50_000))
    lower_bound = sum(length * count for length, count in histogram.items()) / 256
    assert (
        sum(configurations.plan_sequences(histogram, 256).values()) < 1.01 * lower_bound
    )


def test_token_ids_round_trip_for_edge_case_rows(spark, ids_of):
    exact_fit = " a" * 31
    rows = [
        (1, None),
        (2, ""),
        (3, exact_fit),
        (4, f"{exact_fit} a"),
        (None, generate_text(1, 3000)),
    ]
    rows += [(5, "twice")] * 2 + [(6, generate_text(i, i)) for i in range(12)]
    vocabulary_path = get_vocabulary_path(queries.VOCABULARY)
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, rows), vocabulary_path, 32, 0), 32
    )
    packed_rows = packed_df.collect()
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_pieces(ids_of(text), 32)
    ]
    assert Counter(tuple(row[:5]) for row in packed_rows) == Counter(expected)

    ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(ids_by_sequence) == count_gapless_sequences(packed_rows, 32)
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_packing_is_independent_of_partitioning_and_column_names(spark):
    lengths = [(i, 5 if i % 3 else i % 16 + 1) for i in range(600)]
    pieces_df = with_clashing_columns(
        create_small_df(spark, lengths, "id long, length int")
    )
    packed_df = packing.pack_pieces(pieces_df, 16)
    count_gapless_sequences(packed_df.collect(), 16)
    assert to_multiset(packed_df) == to_multiset(
        packing.pack_pieces(pieces_df.repartition(3), 16)
    )


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(create_small_df(spark, [(3,), (length,)], "length int"), 16)


def test_query_packs_sample_data_near_lower_bound(spark, data_dirs, ids_of):
    docs = queries.read_table(spark, data_dirs["sample"], "documents").collect()
    expected = [
        (doc.doc_id, *piece[:3], zlib.crc32(piece[3]))
        for doc in docs
        for piece in reference_pieces(ids_of(doc.text), 2048)
    ]
    packed_df = queries.sequence_packing(spark, data_dirs["sample"])
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lower_bound = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert count_gapless_sequences(packed_df.collect(), 2048) <= lower_bound + 2
