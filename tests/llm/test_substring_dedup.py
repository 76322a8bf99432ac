import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_overlapping_texts,
    run_sql,
)
from tests.support import to_multiset, records, to_sorted_tuples
from venuedex.llm.queries import repeated_passages
from venuedex.llm.queries_sql import REPEATED_PASSAGES
from venuedex.llm.substring_dedup import remove_repeated_passages


def assert_matches_brute_force(spark, rows, size, **options):
    expected = []
    for (doc_id, text), removed_positions in zip(
        rows, brute_force.duplicate_word_positions(rows, size), strict=True
    ):
        remaining_words = [
            word
            for position, word in enumerate(brute_force.words(text))
            if position not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                brute_force.spans(removed_positions),
                remaining_words,
            )
        )
    actual = records(
        remove_repeated_passages(documents(spark, rows, "n_words"), size, **options)
    )
    assert all(
        row[name] == "extra" for row in actual for name in CONFLICTING_COLUMN_NAMES
    )
    actual = [
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            r["repeats"],
            brute_force.words(r["text"]),
        )
        for r in actual
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_query_matches_sql(spark, corpus):
    assert to_multiset(records(repeated_passages(spark, corpus))) == to_multiset(
        run_sql(corpus, REPEATED_PASSAGES)
    )


@pytest.mark.parametrize(
    ("size", "vocabulary", "max_contexts"),
    [(1, 5000, 1024), (8, 2, 1024), (8, 3, 12), (35, 50, 1024), (35, 50, 1)],
)
def test_overlapping_duplicate_passages(small_batches, size, vocabulary, max_contexts):
    rows = list(
        enumerate(
            [
                *generate_overlapping_texts(size, 150, vocabulary, longest=90),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    assert_matches_brute_force(small_batches, rows, size, max_contexts=max_contexts)


def test_frequent_passage_below_min_length_is_removed_only_when_context_also_matches(
    spark,
):
    passage = " ".join(f"p{i}" for i in range(34))
    rows = [(n, f"left{n % 290} {passage} right{n % 295} tail{n}") for n in range(300)]
    assert_matches_brute_force(spark, rows, 35, max_contexts=50)


def test_very_long_texts(spark):
    text = generate_long_text(1, 60_000)
    assert_matches_brute_force(
        spark, [(1, f"{text} {text[:900]}"), (2, text[-5000:])], 35
    )


def test_preserves_whitespace_and_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "Title\n\na b c\nend."),
        (1, " x a\tb c "),
        (None, "a b c"),
        (2, None),
        *[(3, "d e f")] * 2,
    ]
    assert to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), 3).select("doc_id", "text")
    ) == [
        (1, " x "),
        (1, "Title\n\nend."),
        (2, None),
        (3, ""),
        (3, ""),
        (None, "a b c"),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_input_with_no_windows(spark, rows):
    assert_matches_brute_force(spark, rows, 35)
