"""Broadcast and shuffle sizes for synthetic tables with high-cardinality keys."""

import random

import pytest

from tests.event_log import (
    broadcast_row_counts,
    max_broadcast_rows,
    task_metrics,
    total,
)
from tests.odd_rows import make_listing, term, make_venue, make_visit, make_web_response
from tests.support import (
    to_multiset,
    frame,
    records,
    run_sql,
    sql_of,
    to_sorted_tuples,
    write_warehouse,
)
from venuedex.catalog import QUERIES
from venuedex.operators import joins, links
from venuedex.schemas import TABLE_SCHEMAS
from venuedex.sources.row_table import MergeOnReadTable

SMALL_ROW_COUNT = 20_000


def test_large_compressible_delete_set_is_not_broadcast(spark, tmp_path):
    table = MergeOnReadTable(
        str(tmp_path),
        spark.range(300_000).selectExpr("concat('base/', id) AS key", "id"),
        "key",
    )
    table.write(deleted=table.read().filter("id >= 3"))
    assert max_broadcast_rows(spark, lambda: table.read().collect()) < SMALL_ROW_COUNT
    assert to_sorted_tuples(table.read()) == [(f"base/{i}", i) for i in range(3)]


@pytest.fixture(scope="module")
def idle_terms(tmp_path_factory) -> str:
    """Write a warehouse with many free-text term requests, only two of which have search responses."""
    pages = [
        make_web_response(
            i,
            [f"http://site{i}.example/"],
            source="free",
            run=i % 2,
            neighborhood=f"D{i}",
        )
        for i in range(6)
    ]
    requests = [term(i, f"trade {i}") for i in range(SMALL_ROW_COUNT + 1)]
    return write_warehouse(
        tmp_path_factory.mktemp("idle_terms"),
        term_requests=requests,
        web_responses=pages,
    )


def test_prefilter_with_many_keys_is_small_and_selective(spark):
    filtered_df = joins.prefilter(spark.range(600_000), spark.range(300_000), ["id"])
    counts = []
    counts_df = filtered_df.selectExpr(
        "count_if(id < 300000)", "count_if(id >= 300000)"
    )
    assert (
        max_broadcast_rows(spark, lambda: counts.extend(counts_df.first()))
        < SMALL_ROW_COUNT
    )
    assert counts[0] == 300_000 and counts[1] < 3000


def test_link_lists_are_not_broadcast(spark):
    urls = [f"http://site{i}.example/" for i in range(SMALL_ROW_COUNT)]
    listings_df = frame(
        spark,
        TABLE_SCHEMAS["map_listings"],
        [make_listing(i, "A", website=url) for i, url in enumerate(urls)],
    )
    visits_df = frame(
        spark,
        TABLE_SCHEMAS["site_pages"],
        [make_visit(i, url, "<a href=/menu>") for i, url in enumerate(urls)],
    )
    enriched_df = links.fill_map_links(listings_df, visits_df)
    counts = []
    counts_df = enriched_df.selectExpr(
        "count_if(links_on_site = concat(website, 'menu'))"
    )
    assert (
        max_broadcast_rows(spark, lambda: counts.extend(counts_df.first()))
        < SMALL_ROW_COUNT
    )
    assert counts == [len(urls)]


def test_refresh_does_not_broadcast_replaced_rows(spark, tmp_path):
    existing_rows = [make_venue(i, "Old", "old") for i in range(150_000)] + [
        make_venue(-1, "Kept", "x", dataset="cafes")
    ]
    pages = [make_web_response(1, ["http://new.example/"], query_type="bars")]
    data_dir = write_warehouse(tmp_path, web_venues=existing_rows, web_responses=pages)
    actual = []
    refresh = QUERIES["web_directory_refresh"]
    assert (
        max_broadcast_rows(
            spark,
            lambda: actual.extend(
                to_sorted_tuples(refresh(spark, data_dir).select("name"))
            ),
        )
        < SMALL_ROW_COUNT
    )
    assert actual == [("Kept",), ("Venue",)]


def test_total_broadcast_rows_stay_small_when_refresh_replaces_many_rows(
    spark, tmp_path
):
    retained_rows = [
        make_venue(-1, "Kept", "x", dataset="cafes"),
        make_venue(-2, "Unfiled", "y", dataset=None),
    ]
    existing_rows = [make_venue(i, "Old", "old") for i in range(5000)] + retained_rows
    pages = [make_web_response(1, ["http://new.example/"], query_type="bars")]
    data_dir = write_warehouse(tmp_path, web_venues=existing_rows, web_responses=pages)
    actual = []
    refresh = QUERIES["web_directory_refresh"]
    assert (
        sum(
            broadcast_row_counts(
                spark,
                lambda: actual.extend(
                    to_sorted_tuples(refresh(spark, data_dir).select("name"))
                ),
            )
        )
        < 100
    )
    assert actual == [("Kept",), ("Unfiled",), ("Venue",)]


@pytest.mark.parametrize("filter_words", [joins._FILTER_WORDS, 4])
def test_merge_on_read_applies_many_changes_without_shuffle(
    spark, tmp_path, monkeypatch, filter_words
):
    def make_df(start: int, end: int, value: int):
        return spark.range(start, end, numPartitions=2).selectExpr(
            "nullif(id, 0) AS id", f"{value} AS value"
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    table = MergeOnReadTable(
        str(tmp_path), make_df(0, 300, 0).union(make_df(0, 300, 0)), "id"
    )
    table.write(updated=make_df(100, 200, 1))
    table.write(deleted=make_df(150, 250, 2))
    before_df = table.read()
    table.write(inserted=make_df(150, 160, 3))
    after_df, actual = table.read(), []
    stages = task_metrics(
        spark,
        lambda: actual.extend(
            [to_sorted_tuples(before_df), to_sorted_tuples(after_df)]
        ),
    )
    assert total(stages, "Shuffle Write Metrics", "Shuffle Bytes Written") == 0
    retained_rows = 2 * [(key, 0) for key in (*range(1, 100), *range(250, 300))] + [
        (key, 1) for key in range(100, 150)
    ]
    reinserted_rows = [(key, 3) for key in range(150, 160)]
    null_key_rows = 2 * [(None, 0)]
    assert actual == [
        sorted(retained_rows) + null_key_rows,
        sorted(retained_rows + reinserted_rows) + null_key_rows,
    ]


def test_build_shuffles_link_enriched_rows_only_once(many_tasks, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    descriptions = [random.Random(seed).randbytes(5000).hex() for seed in range(500)]
    existing_rows = [
        make_venue(i, "A", f"http://site{i}.example/", description=text)
        for i, text in enumerate(descriptions)
    ]
    data_dir = write_warehouse(tmp_path, web_venues=existing_rows)
    actual = []
    build = QUERIES["web_directory_build"]
    stages = task_metrics(
        many_tasks, lambda: actual.extend(records(build(many_tasks, data_dir)))
    )
    assert total(stages, "Shuffle Write Metrics", "Shuffle Bytes Written") < 1.5 * sum(
        map(len, descriptions)
    )
    assert to_multiset(actual) == to_multiset(
        run_sql(data_dir, sql_of("web_directory_build"))
    )
