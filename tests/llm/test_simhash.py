"""Test SimHash fingerprints, threshold allocation and grouping against reference implementations."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tablecontext.llm import jobs
from tablecontext.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    bit_matrix,
    group_bits,
    choose_partition_count,
    project,
)
from tablecontext.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_as_dict, get_physical_plan, collect_sorted_rows

BIT_BLOCKS = [list(range(first, first + 16)) for first in range(0, 64, 16)]


def simhash(text):
    words = words_of(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "four words tie votes", generate_prose(0, 20_000)]
    actual = collect_as_dict(
        compute_fingerprints(documents(spark, texts)), "doc_id", "fingerprint"
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(simhash, texts)
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(axis=1)
    candidates = [
        candidate for candidate in product(range(5), repeat=4) if sum(candidate) == 4
    ]
    for query, allocation in enumerate(allocate_thresholds(costs).T):
        assert tuple(allocation) == min(
            candidates, key=lambda candidate: costs[range(4), candidate, query].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    correlated_bits = list(range(1, 64, 4))
    bits = bit_matrix(rng.integers(-(2**63), 2**63, 2000)).astype(float)
    bits[:, correlated_bits] = np.where(
        rng.random((2000, 16)) < 0.8, bits[:, [1]], bits[:, correlated_bits]
    )
    partitions = group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(partitions[0]) == correlated_bits and sorted(
        sum(partitions, [])
    ) == list(range(64))


def test_planner_skips_skewed_partition_and_raises_another_threshold():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    values[:2000] &= ~0xFFFF
    histograms = [
        np.bincount(project(values, bits), minlength=1 << 16) for bits in BIT_BLOCKS
    ]
    planner = ProbePlanner(BIT_BLOCKS, histograms, 3)
    hot_key_thresholds, rare_key_thresholds = planner.thresholds(values[[0, -1]]).T
    assert (
        hot_key_thresholds[0] == -1
        and sorted(hot_key_thresholds) == [-1, 0, 0, 1]
        and rare_key_thresholds.tolist() == [0] * 4
    )
    distances = np.bitwise_count(project(values ^ values[0], BIT_BLOCKS[1]))
    assert np.allclose(
        planner.candidates(values[:1])[1, :, 0], np.bincount(distances).cumsum()[:4]
    )


def test_larger_corpus_uses_wider_partitions():
    assert [choose_partition_count(10**power, 3) for power in (5, 10)] == [4, 2]


@pytest.mark.parametrize("parts, limit", [(4, 3), (2, 3), (3, 4)])
def test_hamming_edges_match_brute_force_components(
    spark, as_on_a_cluster, parts, limit
):
    rng = random.Random(parts)
    values = [rng.getrandbits(64) for _ in range(60)] + [
        rng.getrandbits(22) for _ in range(900)
    ]
    for _ in range(240):
        flipped_bits = rng.sample(range(64), rng.randint(limit - 1, limit + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = [value - 2**63 for value in set(values)]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, limit, parts, slice_size=100).collect()
    pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= limit
    ]
    assert connected_components(values, edges) == connected_components(values, pairs)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, as_on_a_cluster
):
    text = generate_prose(0, 3000)
    texts = [
        text,
        text.upper(),
        f"{text} more",
        generate_prose(1),
        generate_prose(1),
        generate_prose(2),
        generate_prose(3),
        None,
        " ",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [None, 9, 8, 4, 4, 4, None, 6, 7])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "facts") == [
        (doc_id, "mine") for doc_id in (4, 4, 6, 8, None)
    ]
    assert get_physical_plan(deduped_df).count("Exchange") == 2


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_all_pairs_comparison(spark, tiny_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_table_rows(tiny_dir, "documents")
    }
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    group_ids = connected_components(fingerprints, pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        pairs and collect_sorted_rows(jobs.simhash_groups(spark, tiny_dir)) == expected
    )
