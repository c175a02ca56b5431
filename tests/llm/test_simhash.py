"""Test SimHash fingerprints, pigeonring candidates and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.builders import session_setting
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    documents,
    generate_text,
    count_full_row_shuffles,
    reference_component_labels,
)
from viewledger.llm import queries, simhash
from viewledger.llm.components import connected_components
from viewledger.sources.frames import create_small_df


def reference_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]
    return reference_component_labels(len(fingerprints), edges)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_are_independent_of_chunking(size, monkeypatch):
    monkeypatch.setattr(simhash, "_CHUNK_BYTES", 9)
    texts = ["", " \t\n", "One", "a B", "É é\xa0x\x1cy\vz\fw", "a a a a a b"]
    for text in [*texts, generate_text(1, 400), "x" * 99]:
        assert simhash.text_fingerprint(text.encode(), size) == reference_fingerprint(
            text, size
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives(distance):
    ring = simhash.SegmentRing(distance)
    keys = ring.keys()
    chains = [(masks.tolist(), budget) for masks, budget in ring.chains()]
    for positions in combinations(range(64), distance):
        diff_bits = sum(1 << position for position in positions)
        assert any(
            all(
                (diff_bits & masks[start]).bit_count() <= budget
                for masks, budget in chains
            )
            for start, mask in keys
            if not diff_bits & mask
        )


@pytest.mark.parametrize(("distance", "block_size"), [(3, 8), (6, 512)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(6):
        centre, flippable_bits = rng.getrandbits(64) - 2**63, rng.sample(range(63), 20)
        for _ in range(60):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 7)))
            )
    fingerprints = sorted(fingerprints)
    nodes_df = create_small_df(spark, zip(fingerprints), "node long")
    edges = simhash.find_fingerprint_links(
        nodes_df, simhash.SegmentRing(distance), block_size
    ).collect()
    actual = reference_component_labels(
        len(fingerprints), [map(fingerprints.index, edge) for edge in edges]
    )
    assert actual == reference_components(fingerprints, distance)


def test_connected_components_of_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(-10, 14), 24)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 140)] * 2,
        (300, 300),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long")
    )
    expected = [(node, -10) for node in range(-9, 14)] + [
        (n, 100) for n in [*range(101, 140), 200]
    ]
    assert_rows_equal(components_df, expected)


LONG_TEXT = generate_text(5, 60_000)
EDGE_CASE_ROWS = [
    *[(9, LONG_TEXT), (4, f"{LONG_TEXT} more"), (None, LONG_TEXT.upper())],
    *[(3, None), (5, ""), (6, " \n")],
    *[
        (7, "twice the same"),
        (7, "twice the same"),
        (7, generate_text(6, 40)),
        (None, generate_text(7, 40)),
    ],
]


def test_every_edge_case_row_is_assigned_to_a_cluster(spark):
    clusters_df = simhash.find_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    expected = zip(
        [doc_id for doc_id, _ in EDGE_CASE_ROWS], [4, 4, 4, 3, 3, 3, 7, 7, 7, None]
    )
    assert_rows_equal(clusters_df.drop("fingerprint"), list(expected))


def test_dedup_keeps_exactly_one_row_per_cluster(spark):
    expected_rows = [EDGE_CASE_ROWS[i] for i in (1, 3, 6, 8, 9)]
    deduped_df = simhash.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert count_full_row_shuffles(deduped_df) == 1
    assert_rows_equal(deduped_df, documents(spark, expected_rows).collect())


def test_empty_input_yields_no_clusters(spark):
    assert_rows_equal(simhash.find_near_duplicates(documents(spark, [])), [])


def test_query_matches_brute_force_on_sample_data(spark, data_dirs):
    docs = sorted(queries.read_table(spark, data_dirs["sample"], "documents").collect())
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[root_index].doc_id)
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, reference_components(fingerprints)
        )
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, data_dirs["sample"]), expected)
