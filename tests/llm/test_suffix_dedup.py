from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_overlapping_texts,
    table,
)
from tests.support import records, to_sorted_tuples
from venuedex.llm.queries import repeated_bytes
from venuedex.llm.suffix_dedup import remove_duplicate_substrings


def expected_rows(rows, size):
    for (doc_id, text), removed_positions in zip(
        rows, brute_force.duplicate_byte_positions(rows, size), strict=True
    ):
        remaining_bytes = bytes(
            value
            for position, value in enumerate((text or "").encode())
            if position not in removed_positions
        )
        yield doc_id, len(remaining_bytes) + len(removed_positions), len(
            removed_positions
        ), brute_force.spans(removed_positions), remaining_bytes


def assert_matches_brute_force(spark, rows, size, **options):
    actual = records(
        remove_duplicate_substrings(documents(spark, rows, "kept"), size, **options)
    )
    assert all(
        row[name] == "extra" for row in actual for name in CONFLICTING_COLUMN_NAMES
    )
    actual = [
        (row["doc_id"], row["n_bytes"], row["n_removed"], row["spans"], row["kept"])
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(expected_rows(rows, size), key=repr)


def test_query_matches_brute_force(spark, corpus):
    rows = expected_rows(
        [(row["doc_id"], row["text"]) for row in table(corpus, "documents")], 50
    )
    expected = [
        (*id_and_counts, len(spans), sha256(remaining_bytes).hexdigest())
        for *id_and_counts, spans, remaining_bytes in rows
    ]
    assert to_sorted_tuples(repeated_bytes(spark, corpus)) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "vocabulary", "hot_windows", "fan_out"),
    [
        (2, 900, 4096, 1024),
        (7, 900, 3, 1024),
        (25, 2, 4096, 1024),
        (50, 40, 4096, 1024),
        (50, 40, 40, 1024),
        (2, 900, 4096, 4),
        (7, 900, 3, 3),
        (50, 40, 40, 2),
    ],
)
def test_removes_duplicates_within_and_across_shards(
    small_batches, size, vocabulary, hot_windows, fan_out
):
    near_duplicates = [f"{text}!" for text in EDGE_CASE_TEXTS[1:]]
    texts = [
        *generate_overlapping_texts(size, 120, vocabulary),
        *EDGE_CASE_TEXTS * 2,
        *near_duplicates,
        "\0" * 60,
        "\0" * 49 + "a",
        "\0" * 70,
    ]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)]
    assert_matches_brute_force(
        small_batches,
        rows,
        size,
        shard_bytes=1500,
        hot_windows=hot_windows,
        fan_out=fan_out,
    )


def test_texts_longer_than_a_shard(spark):
    text = generate_long_text(1, 40_000)
    rows = [(2, text + text[:5000]), (1, text[1000:3000]), (3, text[::-1] + text)]
    assert_matches_brute_force(spark, rows, 50, shard_bytes=30_000)


def test_handles_duplicate_and_null_ids_and_split_multibyte_characters(spark):
    rows = [
        (1, "abcé abcé"),
        (1, "abcé"),
        (2, "abcè"),
        (None, "abcé"),
        (3, None),
        (4, "ab"),
        (5, "cé a"),
    ]
    assert to_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), 4).select("doc_id", "text")
    ) == [
        (1, "abcé"),
        (1, "abcé abcé"),
        (2, "\ufffd"),
        (3, ""),
        (4, "ab"),
        (5, ""),
        (None, "abcé"),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, "x" * 99)], [(1, "too short"), (2, "too short")]]
)
def test_input_with_no_windows(spark, rows):
    assert_matches_brute_force(spark, rows, 50)
