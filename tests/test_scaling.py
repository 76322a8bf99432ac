"""End-to-end query tests on synthetic tables with skewed keys, large lookup lists and very long values."""

import random

import pytest

from tests import brute_force
from tests.event_log import task_metrics, total
from tests.odd_rows import make_listing, term, make_venue, make_visit
from tests.support import (
    at,
    to_multiset,
    frame,
    read_parquet_records,
    records,
    run_sql,
    sql_of,
    to_sorted_tuples,
    write_warehouse,
)
from venuedex.catalog import QUERIES
from venuedex.functions import edits
from venuedex.operators.graphs import page_rank
from venuedex.operators.patterns import INLINE_LIMIT
from venuedex.schemas import TABLE_SCHEMAS

ROWS = 6000
SITES = [f"http://site{number}.example/" for number in range(ROWS)]

LIST_READERS = (
    "stream_master_upsert",
    "stream_web_ingest",
    "supermarket_directory_build",
    "master_directory_build",
    "domain_rule_audit",
    "aggregator_candidates",
    "social_profiles",
    "enrichment_backlog",
)


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins, partition coalescing and skew join handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    return session


def max_shuffle_read_share(stages: list[list[dict]]) -> float:
    """Return the highest fraction of a large stage's shuffle records read by a single task."""
    records_read = [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in stage]
        for stage in stages
    ]
    return max(
        max(stage) / sum(stage) for stage in records_read if sum(stage) >= ROWS / 2
    )


def test_page_rank_avoids_shuffle_skew_on_hub_node(unaided):
    edges_df = frame(
        unaided,
        "a bigint, b bigint",
        [edge for node in range(1, ROWS) for edge in ((0, node), (node, 0))],
    )
    assert (
        max_shuffle_read_share(
            task_metrics(
                unaided,
                lambda: records(page_rank(edges_df, iterations=2, damping=0.85)),
            )
        )
        <= 0.2
    )


@pytest.mark.parametrize(
    "name", ["restaurants_without_menu", "link_enrichment_merge", "site_link_changes"]
)
def test_unused_html_is_not_shuffled(unaided, tmp_path, name):
    pages = [
        make_visit(i, SITES[i], random.Random(i).randbytes(5000).hex())
        for i in range(1000)
    ]
    tables = {"site_pages": [*pages, make_visit(-1, SITES[0], "<a href=/old>")]}
    data_dir = write_warehouse(
        tmp_path, map_listings=[make_listing(1, "A", website=SITES[0])], **tables
    )
    stages = task_metrics(unaided, lambda: records(QUERIES[name](unaided, data_dir)))
    assert (
        0
        < total(stages, "Shuffle Write Metrics", "Shuffle Bytes Written")
        < 0.02 * 10_000 * len(pages)
    )


@pytest.fixture(scope="module")
def long_lists(data_root, tmp_path_factory) -> str:
    """Write the smallest sample tables, padded with non-matching rules so the lists are joined instead of inlined."""
    tables = {
        name: read_parquet_records(data_root / f"sf0.001/{name}.parquet")
        for name in TABLE_SCHEMAS
    }
    tables["domain_rules"] += [
        ("bad", f"idle{i}.invalid") for i in range(INLINE_LIMIT + 1)
    ]
    return write_warehouse(tmp_path_factory.mktemp("long_lists"), **tables)


@pytest.mark.parametrize("name", LIST_READERS)
def test_results_match_reference_sql_above_inline_limit(spark, long_lists, name):
    assert to_multiset(records(QUERIES[name](spark, long_lists))) == to_multiset(
        run_sql(long_lists, sql_of(name))
    )


def test_search_queries_scale_to_many_districts(spark, tmp_path):
    areas = [(i * 2, f"D{i}", True) for i in range(10_001)]
    data_dir = write_warehouse(
        tmp_path, areas=areas[::-1], search_runs=[(1, "map", "cafes", False, at(0))]
    )
    first_pages_df = (
        QUERIES["search_request_plan"](spark, data_dir)
        .filter("page = 0")
        .select("request_no", "neighborhood")
    )
    assert to_sorted_tuples(first_pages_df) == [
        (i * 10 + 1, f"D{i}") for i in range(len(areas))
    ]
    for name in ("run_restart_points", "open_search_requests"):
        assert to_sorted_tuples(
            QUERIES[name](spark, data_dir).select("neighborhood")
        ) == sorted((name,) for _, name, _ in areas)


def test_venue_type_model_scales_to_many_classes(spark, tmp_path):
    words = [
        "".join(random.Random(seed).choices("abcdefgh", k=12)) for seed in range(201)
    ]
    rows = [
        make_venue(
            n, words[n // 3], "x", description=words[n // 3], dataset=words[n // 3]
        )
        for n in range(603)
    ]
    predictions_df = QUERIES["venue_type_model"](
        spark, write_warehouse(tmp_path, web_venues=rows)
    )
    assert to_sorted_tuples(predictions_df.select("row_id", "predicted")) == [
        (row["row_id"], row["dataset"]) for row in rows
    ]


def test_edit_distance_is_exact_for_very_long_terms(spark, tmp_path):
    middle = "".join(random.Random(1).choices("abcé🌿", k=300_000))
    requests = [
        term(1, "x", {"label": f"p{middle}q", "slug": "x"}),
        term(2, f"{middle}r"),
        term(3, f"st{middle}u"),
    ]
    suggestions_df = QUERIES["term_spelling_suggestions"](
        spark, write_warehouse(tmp_path, term_requests=requests)
    )
    assert to_sorted_tuples(
        suggestions_df.selectExpr("right(term, 1)", "distance")
    ) == [("r", 2), ("u", None)]


def test_ukkonen_distance_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(edits, "_LONG_PER_EDIT", -1)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab🌿", k=rng.randrange(8))) for _ in range(2000)]
    rows = [
        (a, b, rng.randrange(5)) for a, b in zip(texts[::2], texts[1::2], strict=True)
    ]
    distance_expr = (
        f"nullif({edits.bounded_levenshtein('a', 'b', 'most')}, -1) AS distance"
    )
    actual = to_sorted_tuples(
        frame(spark, "a string, b string, most int", rows).selectExpr(
            "*", distance_expr
        )
    )
    assert [row[3] for row in actual] == [
        brute_force.edit_distance(*row[:3]) for row in actual
    ]
