import random
import re
from collections import Counter

import pytest

from tests.event_log import task_metrics, total
from tests.llm.brute_force import lower_ascii
from tests.llm.corpora import EDGE_CASE_TEXTS, run_sql
from tests.support import to_multiset, frame, records, to_sorted_tuples
from venuedex.llm import collocations, queries_sql
from venuedex.llm.collocations import mine_collocations, top_collocations
from venuedex.llm.queries import frequent_collocations

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def brute_force_collocations(
    docs: list[tuple], min_count: int, max_words: int, absorb_percent: int = 100
) -> list[tuple]:
    counts, word_totals = Counter(), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^\x20\x09]+", segment)
            word_totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[start : start + size]))
                    for start in range(len(words) - size + 1)
                )
    candidates = [
        (lang, phrase, freq)
        for (lang, phrase), freq in counts.items()
        if freq >= min_count and " " in phrase
    ]
    rows = []
    for lang, phrase, freq in candidates:
        superphrases = [
            (other, f)
            for other_lang, other, f in candidates
            if other_lang == lang and f" {phrase} " in f" {other} "
        ]
        if all(
            other == phrase or 100 * f < absorb_percent * freq
            for other, f in superphrases
        ):
            words, n = phrase.split(" "), word_totals[lang]
            splits = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            score, _, split = min(
                (1000 * freq * n // (split[0] * split[1]), k, split)
                for k, split in enumerate(splits)
            )
            rows.append((lang, phrase, freq, *split, n, score))
    return sorted(rows)


def generate_documents() -> list[tuple]:
    rng = random.Random(1)
    phrases = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "New York",
        "as well as",
        "x y",
        "one two three four five six",
        "\U0001f642",
    ]
    separators = [" "] * 12 + ["\t", "  ", ".", " , ", "\n", "\x0b", "?!"]
    texts = [
        "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(40))
        for _ in range(40)
    ]
    docs = [
        (n, text, rng.choice(["en", "en", "", "und", None]))
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    return [
        *docs,
        *docs[:3],
        (None, texts[0], "en"),
        *[(77, "nul\x00 inside", "en")] * 4,
    ]


def test_query_matches_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = run_sql(sf_dir, queries_sql.FREQUENT_COLLOCATIONS)
    assert expected and to_multiset(
        records(frequent_collocations(spark, sf_dir))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("max_words", "percent", "broadcast_bytes"), [(5, 100, 1 << 20), (3, 60, 700)]
)
def test_edge_cases_below_and_above_broadcast_threshold(
    small_batches, max_words, percent, broadcast_bytes
):
    rows = generate_documents()
    docs = frame(small_batches, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS word", "2 AS piece", "3 AS a", "4 AS shard"
    )
    collocations_df = mine_collocations(
        docs,
        min_count=4,
        max_words=max_words,
        absorb_percent=percent,
        broadcast_bytes=broadcast_bytes,
    )
    expected = brute_force_collocations(rows, 4, max_words, percent)
    assert to_sorted_tuples(collocations_df) == expected

    expected_ranking = sorted(
        (row for row in expected if row[0] == "en"),
        key=lambda row: (-row[-1], -row[2], row[1].encode()),
    )
    ranked_df = (
        top_collocations(collocations_df, 50)
        .filter("lang = 'en'")
        .select("rank", "phrase")
    )
    assert to_sorted_tuples(ranked_df) == [
        (rank, row[1]) for rank, row in enumerate(expected_ranking[:50], 1)
    ]


def test_very_long_segment_is_joined_without_shuffling_occurrences(small_batches):
    rows = [(1, "tick tock " * 100_000, "en")]
    actual = []
    docs = frame(small_batches, DOCS_SCHEMA, rows)
    stages = task_metrics(
        small_batches,
        lambda: actual.extend(to_sorted_tuples(mine_collocations(docs, max_words=3))),
    )
    assert actual == brute_force_collocations(rows, 100, 3)
    assert total(stages, "Shuffle Write Metrics", "Shuffle Records Written") < 1000
    assert not small_batches.catalog.listTables()


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**12 + 1
    left = 9 * 10**12 + 3
    right = 10**13 + 1
    n = 3 * 10**16 + 2999
    phrase_df = spark.sql(
        f"SELECT 'en' lang, array('x', 'y') words, {freq} a, {n} n, array({left}, {freq}) starts, array({right}, {freq}) ends"
    )
    assert (
        collocations._score_phrases(phrase_df).first().score
        == 1000 * freq * n // (left * right)
        == 999_999
    )


def test_empty_table(spark):
    assert (
        to_sorted_tuples(
            top_collocations(mine_collocations(frame(spark, DOCS_SCHEMA, [])), 10)
        )
        == []
    )
