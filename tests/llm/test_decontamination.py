import pytest

from tests.event_log import task_metrics, total
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_overlapping_texts,
    run_sql,
)
from tests.support import to_multiset, frame, records, to_sorted_tuples
from venuedex.llm.decontamination import find_contamination
from venuedex.llm.queries import benchmark_contamination, read_table
from venuedex.llm.queries_sql import BENCHMARK_CONTAMINATION


def search(spark, texts, items, size, **options):
    docs = documents(
        spark, [(None, text) for text in texts], "hits", "item_ids", "contaminated"
    )
    benchmark = frame(spark, "item_id bigint, text string", items).selectExpr(
        "*", "1 AS doc_id"
    )
    return find_contamination(docs, benchmark, size, **options)


def assert_matches_brute_force(spark, texts, items, size, **options):
    rows = records(search(spark, texts, items, size, **options))
    assert len(rows) == len(texts)
    expected = brute_force.contamination([row["text"] for row in rows], items, size)
    assert [
        (row["n_words"], row["n_hit"], row["hits"], row["item_ids"]) for row in rows
    ] == [
        (n_words, len(hit_positions), brute_force.spans(hit_positions), item_ids)
        for n_words, hit_positions, item_ids in expected
    ]


def test_query_matches_sql(spark, corpus):
    rows = records(benchmark_contamination(spark, corpus))
    assert any(row["contaminated"] for row in rows)
    assert to_multiset(rows) == to_multiset(run_sql(corpus, BENCHMARK_CONTAMINATION))


@pytest.mark.parametrize(
    ("size", "vocabulary", "blocks_per_pass"), [(6, 2, 1), (13, 300, 2)]
)
def test_many_shards_and_benchmark_blocks(
    small_batches, size, vocabulary, blocks_per_pass
):
    texts = [
        *generate_overlapping_texts(size, 120, vocabulary),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    items = [
        *enumerate(texts[::5]),
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (None, texts[11]),
        *[(99, "AGAIN, again")] * 2,
    ]
    options = {
        "shard_bytes": 3000,
        "block_bytes": 8000,
        "blocks_per_pass": blocks_per_pass,
    }
    assert_matches_brute_force(small_batches, texts, items, size, **options)


def test_multiple_blocks_share_one_scan_without_materializing_corpus(spark, corpus):
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    actual = []
    stages = task_metrics(
        spark,
        lambda: actual.extend(
            records(find_contamination(docs, benchmark, block_bytes=10_000))
        ),
    )
    assert actual == records(find_contamination(docs, benchmark))
    assert total(stages, "Output Metrics", "Bytes Written") == 0
    assert (
        sum(
            total([stage], "Input Metrics", "Records Read") == len(actual)
            for stage in stages
        )
        == 1
    )


def test_very_long_text(spark):
    text = generate_long_text(1)
    assert_matches_brute_force(
        spark, [text], [(1, text[-200:]), (2, text[:40])], 13, shard_bytes=1000
    )


def test_threshold_span_removal_and_document_boundaries(spark):
    texts = [
        "ends with secret",
        "answer begins",
        "A: Secret-answer!" + " x" * 37,
        "secret answer" + " x" * 39,
    ]
    result_df = search(spark, texts, [(1, "secret answer")], 13).select(
        "clean_text", "contaminated"
    )
    assert to_sorted_tuples(result_df) == [
        (" x" * 39, False),
        ("A: !" + " x" * 37, True),
        (texts[1], False),
        (texts[0], False),
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")]), (["a"], [(1, "!")])],
)
def test_corpus_or_benchmark_without_words(spark, texts, items):
    assert_matches_brute_force(spark, texts, items, 13)
