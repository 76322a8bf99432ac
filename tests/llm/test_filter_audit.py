import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_long_text, run_sql
from tests.support import to_multiset, frame, records, to_sorted_tuples
from venuedex.llm import queries_sql
from venuedex.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    count_coalition_removals,
    shapley_weights,
)
from venuedex.llm.queries import filter_interactions

DOCS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, quality int, toxic int"


def brute_force_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    def get_failed_filters(doc_id, text) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier_texts = [
            other or ""
            for other_id, other, _ in docs
            if None not in (doc_id, other_id) and other_id < doc_id
        ]
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text),
            text in earlier_texts,
        )
        return {
            filter_id
            for filter_id, fails in zip("ABCDE", failure_flags, strict=True)
            if fails
        }

    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    rows, shapley = [], Counter()
    for partition in {source or "" for *_, source in docs}:
        partition_docs = [
            (doc_id, get_failed_filters(doc_id, text or ""))
            for doc_id, text, source in docs
            if (source or "") == partition
        ]
        for order in permutations("ABCDE"):
            remaining = partition_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                redundant = sum(
                    filter_id in failed for _, failed in partition_docs
                ) - len(removed_ids)
                unique = sum(failed == {filter_id} for _, failed in partition_docs)
                removed_per_class = [
                    sum(doc_id in class_ids for doc_id in removed_ids)
                    for class_ids in (quality_ids, toxic_ids)
                ]
                rows.append(
                    (
                        partition,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique,
                        *removed_per_class,
                        filter_id,
                    )
                )
                shapley[partition, filter_id] += len(removed_ids)
    return sorted(
        (*row, shapley[row[0], filter_id], filter_id) for *row, filter_id in rows
    )


def test_query_matches_sql(spark, corpus):
    assert to_multiset(records(filter_interactions(spark, corpus))) == to_multiset(
        run_sql(corpus, queries_sql.FILTER_INTERACTIONS)
    )


def test_edge_cases_and_threshold_boundaries(small_batches):
    rng = random.Random(1)
    boundary_texts = [
        " ".join(f"w{n % distinct}" for n in range(size))
        for size in (199, 200)
        for distinct in (99, 100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "A" + "é" * 49,
        "A" + "é" * 48,
        f"{boundary_texts[-1]} #",
        generate_long_text(1),
    ]
    docs = [
        (n, text, rng.choice(["web", "", None, "books"]))
        for n, text in enumerate(texts + texts[::2])
    ]
    docs += [
        docs[3],
        docs[-1],
        (None, texts[3], "web"),
        (None, texts[3], "web"),
        (-1, "one", "alone"),
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in [None, 999, *range(25), 3, 4]
    ]
    conflicting_columns = [
        "*",
        "1 AS part",
        "2 AS words",
        "3 AS failures",
        "4 AS documents",
    ]
    audit_df = audit_filters(
        frame(small_batches, DOCS, docs).selectExpr(*conflicting_columns, "5 AS toxic"),
        frame(small_batches, LABELS, labels).selectExpr(
            *conflicting_columns, "5 AS text"
        ),
    )
    assert to_sorted_tuples(audit_df) == brute_force_audit(docs, labels)


@pytest.mark.parametrize("players", range(1, 7))
def test_shapley_weights_yield_mean_marginal_contributions(players):
    rng = random.Random(players)
    coalition_values = [0, *(rng.randrange(10**20) for _ in range(2**players - 1))]
    marginals = [0] * players
    for order in permutations(range(players)):
        for step, player in enumerate(order):
            coalition_mask = sum(1 << other for other in order[:step])
            marginals[player] += (
                coalition_values[coalition_mask | 1 << player]
                - coalition_values[coalition_mask]
            )
    shapley_values = [
        sum(weight * value for weight, value in zip(row, coalition_values, strict=True))
        for row in shapley_weights(players)
    ]
    assert shapley_values == [
        Fraction(total, factorial(players)) for total in marginals
    ]


def test_custom_filters_and_partitioning(spark):
    docs = frame(
        spark,
        DOCS,
        [(1, "Tea", "x"), (2, "tea", "y"), (3, "tea time", None), (4, "TEA TIME", "y")],
    )
    filters = {"s": "size(words) < 2", "c": DuplicateFilter("lower(text)")}
    removals_df = count_coalition_removals(
        docs, frame(spark, LABELS, []), filters, part="'all'", classes={}
    )
    assert to_sorted_tuples(removals_df) == [
        ("all", 0, 4, 0),
        ("all", 1, 4, 2),
        ("all", 2, 4, 2),
        ("all", 3, 4, 3),
    ]
    with pytest.raises(ValueError, match="one character"):
        audit_filters(docs, frame(spark, LABELS, []), {"short": "true"})


def test_empty_tables(spark):
    assert (
        to_sorted_tuples(
            audit_filters(frame(spark, DOCS, []), frame(spark, LABELS, [(1, 1, 1)]))
        )
        == []
    )
    unlabelled_audit_df = audit_filters(
        frame(spark, DOCS, [(1, None, None)]), frame(spark, LABELS, [])
    )
    assert to_sorted_tuples(unlabelled_audit_df) == brute_force_audit(
        [(1, None, None)], []
    )
