"""Tests that SimHash fingerprints match brute force and the pigeonhole search finds every pair."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from askledger.llm import pigeonhole, queries, simhash
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    stored,
    words,
)
from tests.support import collect_multiset, create_df, collect_tuples


def make_near_duplicate_chain(seed: int, size: int) -> list[str]:
    """Generate texts that each differ from the previous text by one word."""
    rng = random.Random(seed)
    tokens = words(seed, 600)
    texts = []
    for i in range(size):
        tokens[rng.randrange(len(tokens))] = f"edit{i}"
        texts.append(" ".join(tokens))
    return texts


def test_clusters_match_brute_force_on_edge_cases(spark):
    texts = [
        *make_near_duplicate_chain(1, 40),
        generate_text(2, 70_000),
        "SAME words\tHere",
        "same WORDS here",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_tuples(
        simhash.cluster_near_duplicates(create_documents_df(spark, rows))
    )
    expected = brute_force.simhash_clusters(rows)
    assert Counter(
        (i, fingerprint % 2**64, cluster_id) for i, fingerprint, cluster_id in actual
    ) == Counter(expected)
    assert len({cluster_id for _, _, cluster_id in expected[:40]}) < len(
        {fingerprint for _, fingerprint, _ in expected[:40]}
    )


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force.simhash_clusters(
        stored(small_tables, "documents", "doc_id", "text")
    )
    actual = collect_multiset(queries.simhash_near_duplicates(spark, small_tables))
    assert actual == Counter(
        (i, f"{fingerprint:016x}", cluster_id)
        for i, fingerprint, cluster_id in expected
    )


@pytest.mark.parametrize("distance, probe_cost", [(2, 20), (4, 1), (2, 0.05)])
def test_finds_all_pairs_with_skewed_bits_and_oversized_buckets(
    spark, distance, probe_cost
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) & 0xFFFF_0000_00FF_FFFF for _ in range(40)] + [
        2**63
    ] * 20
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(900)
    }
    signed_fingerprints = sorted(value - (value >> 63 << 64) for value in fingerprints)
    pairs = itertools.combinations(signed_fingerprints, 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    nodes_df = create_df(
        spark, "node long", [(value,) for value in signed_fingerprints]
    )
    pairs_df = pigeonhole.find_hamming_pairs(
        nodes_df, distance, bucket_limit=16, probe_cost=probe_cost
    )
    assert set(collect_tuples(pairs_df)) == expected


def test_allocated_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 200, 3)).cumsum(axis=2)
    thresholds, total_costs = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 3), repeat=3)
        if sum(allocation) == 0
    ]
    for row, chosen in enumerate(map(tuple, thresholds.T)):
        allocation_costs = {
            allocation: sum(
                costs[p, row, t] for p, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert (
            allocation_costs[chosen]
            == pytest.approx(min(allocation_costs.values()))
            == total_costs[row]
        )
    assert len(np.unique(thresholds, axis=1).T) == len(valid_allocations)


def test_correlated_bits_are_grouped_together():
    group_ids = np.arange(64) % 2
    groups = pigeonhole.group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.1), 2
    )
    assert {frozenset(group_ids[group]) for group in groups} == {
        frozenset([0]),
        frozenset([1]),
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (7, generate_text(1, 50)),
        (3, generate_text(1, 50).upper().replace("É", "é")),
        (None, generate_text(1, 50)),
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (3, 9001, 9004, 9005, 9006, 9007, 9007, None, -5)
    )
