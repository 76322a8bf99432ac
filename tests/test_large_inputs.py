"""The fallback paths that operators use for large inputs must return the same rows as the default paths."""

import pytest

from tests.odd_rows import make_map_response
from tests.support import to_multiset, frame, records, run_sql, to_sorted_tuples
from venuedex import Warehouse
from venuedex.jobs.master import load_combined_listings
from venuedex.operators import links, master, responses
from venuedex.operators.patterns import PatternLists, flag_aggregators
from venuedex.operators.responses import MAP_API
from venuedex.plans import links_sql, listings_sql, master_sql
from venuedex.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def warehouse(spark, sample):
    return Warehouse(spark, sample)


@pytest.fixture(scope="module")
def joined_lists(warehouse):
    return PatternLists.of(
        warehouse["domain_rules"], warehouse["areas"], inline_limit=5
    )


def test_domain_filter_and_gazetteer_join_fallback_matches_sql(
    warehouse, joined_lists, sample
):
    cleaned_df = master.clean_listings(load_combined_listings(warehouse), joined_lists)
    resolved_df = master.resolve_neighborhoods(cleaned_df, joined_lists, warehouse.city)
    assert to_multiset(records(resolved_df)) == to_multiset(
        run_sql(sample, master_sql.RESOLVED_LISTINGS)
    )


def test_aggregator_join_fallback_matches_sql(warehouse, joined_lists, sample):
    urls_df = warehouse["web_venues"].select("url").distinct()
    flagged_df = (
        flag_aggregators(urls_df, joined_lists, "flag", "url", "'market'")
        .filter("flag")
        .drop("flag")
    )
    expected_sql = f"SELECT url FROM ({listings_sql.AGGREGATOR_FLAGS}) SEMI JOIN web_venues USING (url) WHERE for_market"
    assert to_multiset(records(flagged_df)) == to_multiset(
        run_sql(sample, expected_sql)
    )


def test_social_link_join_fallback_matches_sql(warehouse, joined_lists, sample):
    pages_df = links.with_links(links.get_latest_pages(warehouse["site_pages"]))
    link_lists_df = links.with_link_lists(pages_df, ["free"], joined_lists).select(
        "url", "free_links"
    )
    expected_sql = f"SELECT url, free_links FROM ({links_sql.SITE_LINK_SELECTION})"
    assert to_multiset(records(link_lists_df)) == to_multiset(
        run_sql(sample, expected_sql)
    )


def test_resolves_deep_pagination(spark):
    with_gap = [
        make_map_response(page, ["A"], run=1, page=page, more=True)
        for page in [-1, *range(30), 31, 32]
    ]
    without_first_page = [
        make_map_response(100 + page, ["A"], run=2, page=page, more=True)
        for page in range(1, 9)
    ]
    with_last_page = [
        make_map_response(200 + page, ["A"], run=3, page=page, more=page != 6)
        for page in range(9)
    ]
    with_empty_page = [
        make_map_response(300 + page, ["A"] * (page != 5), run=4, page=page, more=True)
        for page in range(9)
    ]
    deep_search = [
        make_map_response(1000 + page, ["A"], run=5, page=page, more=True)
        for page in [*range(1500), 2**31 - 1]
    ]
    raw_df = frame(
        spark,
        TABLE_SCHEMAS["map_responses"],
        with_gap + without_first_page + with_last_page + with_empty_page + deep_search,
    )
    resolved_df = responses.resolve_pagination(responses.parse_pages(raw_df, MAP_API))
    reached_statuses = dict(
        to_sorted_tuples(
            resolved_df.filter("status != 'unreached'").select("response_id", "status")
        )
    )
    accepted_ids = [*range(30), *range(200, 207), *range(300, 305), *range(1000, 2500)]
    assert reached_statuses == dict.fromkeys(accepted_ids, "accepted") | {305: "empty"}
