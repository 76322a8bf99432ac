import random
import re
from itertools import combinations

import pytest

from tests.event_log import task_metrics
from tests.llm.brute_force import lower_ascii
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_overlapping_texts,
    run_sql,
)
from tests.support import to_multiset, records, to_sorted_tuples
from venuedex.llm import queries_sql
from venuedex.llm.jaccard_join import find_jaccard_groups, find_jaccard_pairs
from venuedex.llm.prefix_tree import OrderedSet, PrefixTree
from venuedex.llm.queries import similar_documents


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    return frozenset(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def brute_force_jaccard(
    rows: list[tuple], width: int, percent: int
) -> tuple[list, list]:
    """Return the expected Jaccard groups and similar pairs. Every row must have a non-null ID."""
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    min_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets, key=lambda row: -row[0])
        if shingle_set
    }
    pairs = [
        (*sorted([min_ids[x], min_ids[y]]), len(x & y), len(x | y))
        for x, y in combinations(min_ids, 2)
        if 100 * len(x & y) >= percent * (len(x) + len(y) - len(x & y))
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    while unmerged_edges := [
        (a, b) for a, b, *_ in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    groups = [
        (
            doc_id,
            len(shingle_set),
            component_ids[min_ids.get(shingle_set, doc_id)],
            min_ids.get(shingle_set, doc_id),
        )
        for doc_id, shingle_set in shingle_sets
    ]
    return sorted(groups), sorted(pairs)


def generate_near_duplicates(seed: int, count: int, num_words: int) -> list[str]:
    """Generate texts by replacing, deleting or inserting a few words in earlier ones, so similar pairs form chains."""
    rng = random.Random(seed)
    texts = [[f"w{rng.randrange(500)}" for _ in range(num_words)]]
    while len(texts) < count:
        text = list(rng.choice(texts))
        position = rng.randrange(len(text))
        text[position : position + rng.randrange(4)] = [
            f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 3))
        ]
        texts.append(text)
    return [" ".join(text) for text in texts]


def test_query_matches_sql(spark, corpus):
    assert to_multiset(records(similar_documents(spark, corpus))) == to_multiset(
        run_sql(corpus, queries_sql.SIMILAR_DOCUMENTS)
    )


@pytest.mark.parametrize("percent", [1, 50, 85, 100])
def test_prefix_tree_matches_brute_force(percent):
    rng = random.Random(percent)
    tree = PrefixTree(percent)
    indexed_sets = []
    for node in range(300):
        tokens = sorted(rng.sample(range(12), rng.randrange(1, 13)))
        probe = OrderedSet(node, node, len(tokens) + rng.choice([0, 0, 1, 3]), tokens)
        overlaps = ((other, len({*tokens} & {*other.tokens})) for other in indexed_sets)
        expected = [
            (other, n)
            for other, n in overlaps
            if 100 * n >= percent * (probe.size + other.size - n)
        ]
        assert sorted(tree.matches(probe)) == expected
        tree.insert(probe)
        indexed_sets.append(probe)


@pytest.mark.parametrize(
    ("width", "percent", "slice_shingles"), [(4, 85, 2500), (1, 60, 1 << 19)]
)
def test_groups_and_pairs_match_brute_force_across_slice_sizes(
    small_batches, width, percent, slice_shingles
):
    texts = [
        *generate_near_duplicates(1, 150, 60),
        *generate_near_duplicates(2, 40, 8),
        *generate_overlapping_texts(3, 60, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(random.Random(4).sample(texts, len(texts))))
    docs = documents(
        small_batches,
        rows + rows[:5],
        "size",
        "digest",
        "node",
        "row_key",
        "n_shingles",
    )
    expected_groups, expected_pairs = brute_force_jaccard(
        rows + rows[:5], width, percent
    )
    assert len(expected_pairs) > 100
    assert (
        to_sorted_tuples(
            find_jaccard_groups(docs, width, percent, slice_shingles=slice_shingles)
        )
        == expected_groups
    )
    assert (
        to_sorted_tuples(
            find_jaccard_pairs(docs, width, percent, slice_shingles=slice_shingles)
        )
        == expected_pairs
    )


def test_handles_threshold_boundary_null_ids_and_long_texts(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = generate_long_text(1)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20]).upper()),
        (3, " ".join(words[4:])),
        (4, long_text),
        (5, long_text[9:]),
    ]
    rows += [(None, " ".join(words[:21])), (None, "by itself"), (None, None)]
    actual = to_sorted_tuples(
        find_jaccard_groups(documents(spark, rows), 4, 85).select(
            "doc_id", "component_id"
        )
    )
    assert actual == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (None, 1),
        (None, None),
        (None, None),
    ]


def test_large_near_duplicate_group_avoids_skew_and_quadratic_shuffle(many_tasks):
    count = 3000
    text = generate_long_text(2, 40)
    actual = []
    docs = documents(
        many_tasks, [(doc_id, f"{text} copy{doc_id}") for doc_id in range(count)]
    )
    stages = task_metrics(
        many_tasks,
        lambda: actual.extend(
            to_sorted_tuples(find_jaccard_groups(docs, 4, 85, slice_shingles=30_000))
        ),
    )
    assert actual == [(doc_id, 38, 0, doc_id) for doc_id in range(count)]
    shuffle_reads = [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in stage]
        for stage in stages
    ]
    assert max(map(sum, shuffle_reads)) < 50 * count
    assert (
        max(
            max(stage) / sum(stage)
            for stage in shuffle_reads
            if sum(stage) >= 2 * count
        )
        < 0.25
    )


def test_empty_table(spark):
    assert (
        to_sorted_tuples(find_jaccard_groups(documents(spark, [])))
        == to_sorted_tuples(find_jaccard_pairs(documents(spark, [])))
        == []
    )
