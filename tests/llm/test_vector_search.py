import random

import pytest

from tests.llm.corpora import run_sql
from tests.support import to_multiset, records, to_sorted_tuples
from venuedex.llm.queries import nearest_embeddings
from venuedex.llm.queries_sql import NEAREST_EMBEDDINGS
from venuedex.llm.vector_search import quantize_embedding, top_k_search


def make_vector_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "1 AS cell", "2 AS score")


def brute_force_top_k(queries, corpus, k):
    expected = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(expected)


def test_query_matches_sql(spark, corpus):
    assert to_multiset(records(nearest_embeddings(spark, corpus))) == to_multiset(
        run_sql(corpus, NEAREST_EMBEDDINGS)
    )


def test_tie_order_is_preserved_across_blocks_shards_and_merge_levels(small_batches):
    rng = random.Random(1)
    rows = [(vec_id, [rng.randint(-2, 2) for _ in range(3)]) for vec_id in range(300)]
    queries_df = make_vector_df(small_batches, rows[:60])
    corpus_df = make_vector_df(small_batches, rows[::-1]).repartition(5)
    result_df = top_k_search(queries_df, corpus_df, 7, block_values=400, fan_in=2)
    assert to_sorted_tuples(result_df) == brute_force_top_k(rows[:60], rows, 7)


def test_multi_tile_shards_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.randint(-30, 30), rng.randint(-3, 3)]) for vec_id in range(40_000)
    ]
    assert to_sorted_tuples(
        top_k_search(make_vector_df(spark, rows[:4]), make_vector_df(spark, rows), 200)
    ) == brute_force_top_k(rows[:4], rows, 200)


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    big = 1 << 30
    rows = [
        (1, [big, 1]),
        (2, [big, 1]),
        (3, [big, 2]),
        (4, [1 << 62, 0]),
        (5, [-(1 << 62), 0]),
    ]
    assert to_sorted_tuples(
        top_k_search(make_vector_df(spark, rows[:1]), make_vector_df(spark, rows))
    ) == [
        (1, 1, 4, (1 << 63) - 1),
        (1, 2, 3, big * big + 2),
        (1, 3, 2, big * big + 1),
        (1, 4, 5, 1 - (1 << 63)),
    ]


def test_quantization_rounds_down_and_saturates(spark):
    df = spark.sql(
        "SELECT array(float(-0.0001), float(0.9999), float(1e30), float(-1e30)) AS embedding"
    )
    assert df.select(quantize_embedding("embedding", 1024)).first()[0] == [
        -1,
        1023,
        (1 << 63) - 1,
        -(1 << 63),
    ]


def test_handles_nulls_duplicates_and_mismatched_dimensions(spark):
    rows = [
        (1, [2]),
        (1, [2]),
        (2, [3]),
        (None, [9]),
        (3, None),
        (4, [None]),
        (5, []),
        (6, []),
        (7, [1] * 50_000),
    ]
    result_df = top_k_search(make_vector_df(spark, rows), make_vector_df(spark, rows))
    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
        (2, 2, 1, 6),
        (5, 1, 6, 0),
        (6, 1, 5, 0),
    ]


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    assert (
        to_sorted_tuples(
            top_k_search(
                make_vector_df(spark, queries), make_vector_df(spark, candidates)
            )
        )
        == []
    )
