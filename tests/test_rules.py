"""The directory's business rules, each tested on a few rows with hand-computed results. Names and numbers are synthetic."""

import pytest

from tests.odd_rows import (
    make_listing,
    make_map_response,
    make_venue,
    make_visit,
    make_web_response,
)
from tests.support import at, to_sorted_tuples, write_warehouse
from venuedex.plans import (
    contacts,
    links,
    master,
    master_reports,
    reach,
    responses,
    runs,
)

AREAS = [
    (1, "Doru", True),
    (2, "Pelvo Tarenio", True),
    (3, "Pelvo", False),
    (4, "Zar Mel", False),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and returns the selected columns as sorted tuples."""
    return lambda query, columns, **tables: to_sorted_tuples(
        query(spark, write_warehouse(tmp_path, **tables)).select(*columns)
    )


def test_partial_page_ends_web_search_pagination(answer):
    pages = [
        make_web_response(page, ["http://a"] * size, page=page)
        for page, size in enumerate([20, 20, 7, 20])
    ]
    statuses = answer(
        responses.web_page_acceptance,
        ["response_id", "status"],
        web_responses=[*pages, make_web_response(9, [])],
    )
    assert dict(statuses) == {
        0: "accepted",
        1: "accepted",
        2: "accepted",
        3: "unreached",
        9: "repeat",
    }


def test_areas_resolve_by_priority_not_match_position_or_length(answer):
    rows = [
        make_listing(1, "A", neighborhood="PELVO", full_address="Doru"),
        make_listing(2, "Pandorum", full_address="Pelvo Tarenio"),
        make_listing(3, "Mel Diner", full_address="1 Zar"),
        make_listing(4, "B", neighborhood="Quenda Maru 1000"),
        make_listing(5, "C", neighborhood="o'rell 2nd"),
    ]
    columns = ["row_id", "neighborhood", "method"]
    assert answer(
        master.neighborhood_resolve, columns, map_listings=rows, areas=AREAS
    ) == [
        (1, "Pelvo", "known"),
        (2, "Doru", "found"),
        (3, "Zar Mel", "found"),
        (4, "Unknown/Other", "unknown"),
        (5, "O'Rell 2Nd", "own"),
    ]


def test_deduplication_keeps_latest_row_and_sorts_nulls_last(answer):
    map_rows = [
        make_listing(1, "timed", rating=5.0),
        make_listing(2, "TIMED", scraped_at=at(1), rating=3.0, category="Bar"),
        make_listing(4, "Untimed", category="Bar"),
        make_listing(3, "untimed", category="Bar"),
        make_listing(5, "Tímed"),
    ]
    web_rows = [make_venue(0, "Timed", None, scraped_at=at(1))]
    master_rows = answer(
        master.master_directory_build,
        ["position", "name"],
        map_listings=map_rows,
        web_venues=web_rows,
    )
    assert master_rows == [(1, "TIMED"), (2, "untimed"), (3, "Tímed")]


def test_social_links_are_prioritized_and_uncapped(answer):
    regular_links = [f"http://a/{letter}" for letter in "abcdefghijkl"]
    social_links = [f"http://M.test/{i}" for i in range(9)]
    page = "".join(f"<a href={link}>" for link in regular_links + social_links)
    selected_links = answer(
        links.site_link_selection,
        ["market_links", "free_links"],
        site_pages=[make_visit(1, "http://a", page)],
        domain_rules=[("social_free", "m.test")],
    )
    assert selected_links == [
        (" | ".join(social_links + regular_links[:1]), " | ".join(social_links))
    ]


def test_contacts_are_screened_per_dataset_without_normalizing_sent_log(answer):
    phones = [
        "0900000001",
        "+259 900000001",
        "0900000002",
        "0900000002",
        "259900000003",
    ]
    rows = [
        make_listing(row_id, "A", phone=phone) for row_id, phone in enumerate(phones)
    ]
    rows.append(make_listing(5, "A", phone=phones[0], dataset="cafes"))
    sent_log = [("0900000001",), (" +259900000002",)]
    statuses = answer(
        contacts.contact_screening,
        ["row_id", "status"],
        map_listings=rows,
        sent_log=sent_log,
    )
    assert [status for _, status in statuses] == [
        "due",
        "repeat",
        "suppressed",
        "suppressed",
        "invalid",
        "due",
    ]


def test_quota_is_exceeded_at_first_request_over_limit(answer):
    requests = [make_web_response(i, [], minute=3000 - i) for i in range(2500)]
    usage = answer(
        runs.api_quota_usage,
        ["over_quota", "exceeded_at", "cost_usd"],
        web_responses=requests * 2,
    )
    assert usage == [(500, at(2501), 1.5)]


def test_search_resumes_from_first_missing_or_failed_page(answer):
    tables = {
        "areas": AREAS,
        "search_runs": [
            (run_id, "map", query_type, False, at(0))
            for run_id, query_type in enumerate(["cafe", "cafes", "bars"])
        ],
        "map_responses": [
            make_map_response(1, ["A"], more=True),
            make_map_response(2, [], page=1, error="HTTP 429"),
            make_map_response(3, ["A"], neighborhood="Pelvo Tarenio"),
            make_map_response(4, ["A"], run=2, page=1),
            make_map_response(5, [], run=2, neighborhood="Pelvo Tarenio"),
        ],
    }
    assert answer(
        runs.run_restart_points,
        ["run_id", "neighborhood", "state", "next_page"],
        **tables,
    ) == [
        (1, "Doru", "failed", 1),
        (1, "Pelvo Tarenio", "complete", None),
        (2, "Doru", "missing", 0),
        (2, "Pelvo Tarenio", "complete", None),
    ]
    assert answer(
        runs.open_search_requests, ["query", "request_offset", "has_failed"], **tables
    ) == [
        ("bars in Doru, Quenda Maru, Zelmaria", 0, False),
        ("cafes in Doru, Quenda Maru, Zelmaria", 20, True),
    ]


def test_duplicates_fill_golden_record_gaps_and_appear_in_lineage(answer):
    rows = [
        make_listing(
            1, "Old name", scraped_at=at(1), phone="1", rating=4.0, review_count=7
        ),
        make_listing(
            2,
            "OLD NAME",
            scraped_at=at(5),
            phone="",
            review_count=99,
            website="http://a",
        ),
        make_listing(3, "old name", scraped_at=at(5), phone="3", website="http://b"),
        make_listing(4, "old name", rating=1.0),
    ]
    columns = [
        "name",
        "phone",
        "website_url",
        "rating",
        "review_count",
        "merged_rows",
        "first_scraped_at",
    ]
    golden_records = answer(
        master_reports.master_golden_record, columns, map_listings=rows
    )
    assert golden_records == [("OLD NAME", "3", "http://a", 4.0, 7, 4, at(1))]
    columns = ["row_id", "kept_row_id", "reason", "phone_differs", "website_differs"]
    assert answer(master_reports.duplicate_lineage, columns, map_listings=rows) == [
        (1, 2, "older", False, False),
        (3, 2, "tie", False, True),
        (4, 2, "older", False, False),
    ]


def test_reports_crawl_failure_streaks_and_pending_visits(answer):
    outcomes = [
        ("a", "", None),
        ("a", "", "HTTP 500"),
        ("a", None, None),
        ("b", None, "timeout"),
        ("c", "", None),
    ]
    visits = [
        make_visit(i, f"http://{host}", html, minute=i, error=error)
        for i, (host, html, error) in enumerate(outcomes)
    ]
    columns = [
        "url",
        "fetches",
        "streak",
        "failing_since",
        "last_good_at",
        "last_error",
    ]
    assert answer(links.crawl_failure_streaks, columns, site_pages=visits * 2) == [
        ("http://a", 3, 2, at(1), at(0), "no body"),
        ("http://b", 1, 1, at(3), None, "timeout"),
    ]
    rows = [
        make_listing(i, "A", website=f"http://{host}") for i, host in enumerate("abbd")
    ]
    rows.append(make_listing(9, "A", website="http://e", links_on_site="http://e/menu"))
    columns = ["url", "waiting_rows", "failed_visits"]
    pending_visits = answer(
        links.open_site_visits, columns, site_pages=visits * 2, map_listings=rows
    )
    assert pending_visits == [("http://b", 2, 1), ("http://d", 1, 0)]


def test_domain_rule_audit_reports_false_positives_and_false_negatives(answer):
    hits = [
        "http://fox.com/",
        "http://fox.com/a",
        "http://www.x.com/",
        "http://www.wiki.org/",
        "http://en.wiki.org/",
    ]
    rules = [
        ("aggregator_web", "x.com"),
        ("aggregator_web", "wiki.org"),
        ("aggregator_web", "fox"),
    ]
    columns = ["pattern", "site", "verdict", "hits"]
    pages = [make_web_response(1, hits)]
    assert answer(
        reach.domain_rule_audit, columns, web_responses=pages, domain_rules=rules
    ) == [
        ("wiki.org", "wiki.org", "wrongly_passed", 1),
        ("x.com", "fox.com", "wrongly_rejected", 2),
    ]
