"""Tests for source mixing: targets, permutations, shard counts and exact block contents."""

from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, to_multiset
from tests.llm.samples import documents, count_full_row_shuffles
from tests.plan_shapes import get_plan_operators
from viewledger.llm import mixing, queries

WEIGHTS = {"hot": 1, "small": 5, None: 2, "wordless": 3}


def numbered_words(prefix: str, count: int) -> str:
    return " \t".join(f"{prefix}.{i}" for i in range(count))


DOCUMENT_ROWS = [
    *[
        (doc_id, numbered_words(f"h{doc_id}", doc_id % 23), None, "hot")
        for doc_id in range(90)
    ],
    (90, numbered_words("long", 3000), None, "hot"),
    *[(91, numbered_words("twice", 9), None, "small")] * 2,
    (91, f"\n{numbered_words('same-id', 4)} ", None, "small"),
    (None, numbered_words("unnamed", 700), None, None),
    *[
        (92, None, None, "wordless"),
        (93, " ", None, "wordless"),
        (94, "a b", None, "unweighted"),
    ],
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, DOCUMENT_ROWS)


def plan_test_mix(docs) -> mixing.MixPlan:
    return mixing.plan_mix(docs, WEIGHTS, volume=0.375, block_words=8, shard_blocks=16)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_test_mix(docs)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0}
    weights = {"a": 5, "b": 1, "c": 2, "empty": 9}
    targets = mixing.compute_source_targets(sizes, weights, 1.5, 2)
    assert targets == {"a": 20, "b": 200, "c": 1280, "empty": 0}
    assert mixing.compute_source_targets(sizes, weights, 0.125, 2)["b"] == 35


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_each_key_yields_a_valid_permutation(count):
    permutations = [
        mixing.permute(
            np.arange(count), np.full(count, count), np.full(count, key)
        ).tolist()
        for key in (1, -2)
    ]
    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 16 or list(range(count)) != permutations[0] != permutations[1]


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([60_000, 30_000, 10_000, 3, 0])
    schedule = mixing.BlockSchedule(
        quotas, quotas, block_words=1, shard_blocks=200, seed=1
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)))
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert set(counts[:-1].sum(axis=1)) == {200}
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:-1, 0].var() == pytest.approx(200 * 0.6 * 0.4, rel=0.2)


def test_sources_meet_targets_and_no_row_exceeds_two_epochs(usage):
    sizes = [
        (doc_id, len((text or "").split()), source)
        for doc_id, text, _, source in DOCUMENT_ROWS
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        sizes
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    remaining = 0.375 * sum(size for _, size, _ in sizes) - 44
    targets = {
        "hot": remaining / 3,
        None: 2 * remaining / 3,
        "small": 44,
        "wordless": 0,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)


def test_blocks_and_sampled_documents_contain_the_same_planned_words(docs, mix, usage):
    blocks = mix.blocks(docs).collect()
    sampled_df = mix.taken_documents(docs)
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts.total() == sum(row.taken for row in usage)
    assert sorted(16 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.text.split()) != 8 for block in blocks) <= 5
    assert {word_counts[f"unnamed.{i}"] for i in range(700)} == {1, 2}

    texts = [row.text for row in sampled_df.collect()]
    assert sampled_df.columns == docs.columns
    assert Counter(word for text in texts for word in text.split()) == word_counts
    assert [
        texts.count(text) for _, text, _, source in DOCUMENT_ROWS if source == "small"
    ] == [4, 4, 2]


def test_slots_are_never_broadcast_and_texts_are_shuffled_once(docs, mix):
    assert "BroadcastExchange" not in get_plan_operators(mix.spans)
    assert count_full_row_shuffles(mix.taken_documents(docs)) == 1


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    assert to_multiset(
        plan_test_mix(documents(spark, DOCUMENT_ROWS[::-1]).repartition(5)).spans
    ) == to_multiset(mix.spans)


def test_empty_input_yields_empty_mix(spark):
    assert_rows_equal(plan_test_mix(documents(spark, [])).usage(), [])


def test_query_matches_standard_weights_on_sample_data(spark, data_dirs):
    rows = queries.source_mix(spark, data_dirs["sample"]).collect()
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for *_, target in sources) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    target_weight_ratios = {
        round(target / (5, 2, 1)[i % 3], 6)
        for i, (_, size, target) in enumerate(sources)
        if target < 2 * size
    }
    assert len(target_weight_ratios) == 1
    for source, _, target in sources:
        assert sum(row.taken for row in rows if row.source == source) == round(target)
