import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, generate_long_text, table
from tests.support import frame, to_sorted_tuples
from venuedex.llm.pigeonhole import (
    CandidateEstimator,
    allocate_thresholds,
    to_bit_matrix,
    group_correlated_bits,
    find_spanning_edges,
)
from venuedex.llm.queries import simhash_groups
from venuedex.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprint,
)


def generate_clustered_fingerprints(seed: int) -> set[int]:
    """Generate signed fingerprints: a dense cluster varying in a few bits, several sparse clusters, and a long chain."""
    rng, fingerprints = random.Random(seed), set()
    for cluster_size, num_bits in [(900, 18), *[(25, 64)] * 12]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), num_bits)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(7)))
            for _ in range(cluster_size)
        }
    return {
        value - (1 << 63)
        for value in fingerprints | {(1 << length) - 1 for length in range(0, 65, 2)}
    }


def make_fingerprint_df(spark, fingerprints):
    return frame(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    ).coalesce(3)


def test_query_matches_brute_force(spark, corpus):
    fingerprints = {
        row["doc_id"]: brute_force.fingerprint(row["text"])
        for row in table(corpus, "documents")
    }
    expected = []
    for group in brute_force.hamming_groups(set(fingerprints.values()), 2):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert to_sorted_tuples(simhash_groups(spark, corpus)) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 1024), (1, 1024), (2, 1024), (2, 40), (4, 1024)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, max_bucket
):
    fingerprints = generate_clustered_fingerprints(distance)
    components = {value: {value} for value in fingerprints}
    for a, b in to_sorted_tuples(
        find_spanning_edges(
            make_fingerprint_df(spark, fingerprints), distance, max_bucket
        )
    ):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    assert set(map(frozenset, components.values())) == brute_force.hamming_groups(
        fingerprints, distance
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    expected = [
        min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, query].sum(),
        )
        for query in range(40)
    ]
    assert (allocate_thresholds(costs).T + 1).tolist() == list(map(list, expected))


def test_correlated_bits_share_a_partition_skipped_by_threshold_allocation(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    unsigned = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * (i % 2)
        for i in range(20_000)
    ]
    fingerprints = np.array(unsigned, np.uint64).view(np.int64)
    bit_matrix = np.column_stack(
        [to_bit_matrix(fingerprints), np.ones(len(fingerprints))]
    )
    partitions = group_correlated_bits(bit_matrix.T @ bit_matrix, 3)
    assert sorted(partitions[0]) == list(range(0, 64, 3))
    estimator = CandidateEstimator.fit(
        make_fingerprint_df(spark, fingerprints.tolist()), partitions, 2
    )
    assert set(allocate_thresholds(estimator.costs(fingerprints))[0]) == {-1}


def test_very_long_text(spark):
    text = generate_long_text(1, 70_000)
    signed_fingerprint = (
        with_fingerprint(documents(spark, [(1, text)])).first().fingerprint
    )
    assert signed_fingerprint % (1 << 64) == brute_force.fingerprint(text)


def test_handles_nulls_duplicates_and_skewed_group(small_batches):
    rows = [
        (1, None),
        (2, " "),
        (3, "A b c d"),
        (3, "A b c d"),
        (None, "a\nb  C d"),
        (None, "alone"),
        (4, "other"),
    ]
    docs = documents(
        small_batches,
        [*rows, *((n, "the hot text") for n in range(10, 300))],
        "fingerprint",
    ).coalesce(2)
    groups = defaultdict(list)
    for doc_id, _, component_id in to_sorted_tuples(near_duplicate_groups(docs)):
        groups[component_id].append(doc_id)
    assert groups == {
        1: [1, 2],
        3: [3, 3, None],
        None: [None],
        4: [4],
        10: list(range(10, 300)),
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, None),
        (3, "A b c d"),
        (4, "other"),
        (10, "the hot text"),
    ]


def test_empty_table(spark):
    assert to_sorted_tuples(near_duplicate_groups(documents(spark, []))) == []
