"""Row builders and the edge-case rows added to the sample tables in the sample warehouse.

All names, numbers, hosts, model responses and malformed text here are synthetic test data.
"""

import json

from tests.support import at

PORTAL_URL = "https://www.portal.example/"


def response(response_id, payload, *, run=1, page=0, minute=0, **overrides) -> dict:
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    defaults = {
        "source": "map",
        "query_type": "cafes",
        "neighborhood": "Doru",
        "landed_at": at(minute),
    }
    return {
        "response_id": response_id,
        "run_id": run,
        "page": page,
        "fetched_at": at(minute),
        "payload": text,
    } | (defaults | overrides)


def make_map_response(response_id, places, *, more=False, **overrides) -> dict:
    results = [
        {"title": place} if isinstance(place, str) else place for place in places
    ]
    payload = {
        "local_results": results,
        "serpapi_pagination": {"next": "token" if more else ""},
    }
    return response(response_id, payload, **overrides)


def make_web_response(response_id, hits, *, full=False, **overrides) -> dict:
    results = [
        {"title": "Venue", "url": hit} if isinstance(hit, str) else hit for hit in hits
    ]
    padding = [{"title": "Portal", "url": PORTAL_URL}] * (
        20 - len(results) if full else 0
    )
    return response(
        response_id,
        {"web": {"results": results + padding}},
        **({"source": "web"} | overrides),
    )


def term(run_id, raw_term, answer=None) -> dict:
    text = answer if answer is None or isinstance(answer, str) else json.dumps(answer)
    reply = (
        None
        if text is None
        else json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})
    )
    return {
        "run_id": run_id,
        "raw_term": raw_term,
        "asked_at": at(run_id),
        "reply": reply,
    }


def make_visit(fetch_id, url, html, *, minute=0, error=None) -> dict:
    timestamp = at(minute)
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": timestamp,
        "landed_at": timestamp,
        "error": error,
        "html": html,
    }


def make_attempt(attempt_id, phone, outcome="sent", minute=0) -> dict:
    timestamp = at(minute)
    return {
        "attempt_id": attempt_id,
        "phone": phone,
        "attempted_at": timestamp,
        "landed_at": timestamp,
        "outcome": outcome,
    }


def make_listing(row_id, name, **overrides) -> dict:
    return {"row_id": row_id, "dataset": "restaurants", "name": name} | overrides


def make_venue(row_id, name, url, **overrides) -> dict:
    return {
        "row_id": row_id,
        "source": "web",
        "dataset": "bars",
        "name": name,
        "url": url,
    } | overrides


_SNIPPET_HIT = {
    "title": " <b>Ünï</b>\u00a0*Bar~ ",
    "url": " https://odd.example/a ",
    "description": "14.5 STARS\nLocation:\u2003<i>Long</i>  Road 7, quenda maru",
    "extra_snippets": [None, "", "Call +259\u00a091 123-4567 "],
}

_MALFORMED_CSV = '\n\nphone,name,rating\r\n007,"a ""b"",\r\n\r\nc", 4.0 \n\n1,2\n,x"y,-1\n1,"open,2\n3,4,5\n'

EDGE_CASE_ROWS = {
    "search_runs": [
        (1, "map", "cafes", False, at(0)),
        (2, "web", "bars", False, at(0)),
        (3, "free", "???", False, at(0)),
        (4, "free", "long", False, at(0)),
        (5, "Map", "cafes", True, at(0)),
        (6, "market", None, False, at(0)),
        (7, "free", "no", False, at(0)),
        (8, "market", "supermarkets", False, at(-60)),
        (20, "free", "unasked", False, at(0)),
    ],
    "term_requests": [
        term(3, "???"),
        term(4, "very long " * 60),
        term(7, "no", {"label": "no", "slug": "no", "is_valid": False}),
        term(9, "a", {"label": 5, "slug": "five"}),
        term(10, "b", '{"label": "b", "slug": "b"} and more'),
        term(
            11, "c", '```json\n{"label": " A ", "slug": "", "is_valid": "false"}\n```  '
        ),
        term(12, "\u2003", {"label": "x", "slug": "x"}),
        term(13, "A", {"label": "c", "slug": "c", "corrected": None, "is_valid": None}),
        term(14, None),
    ],
    "map_responses": [
        *[
            make_map_response(
                10,
                [
                    "Twin",
                    " Twin\u00a0",
                    None,
                    {"types": [None, "Bar"], "address": "a,,b"},
                ],
                more=True,
            )
        ]
        * 2,
        make_map_response(11, ["Asked Twice"]),
        make_map_response(
            12,
            [{"title": "Twin", "rating": 4, "types": [], "type": "Cafe"}, "Twin"],
            page=1,
            more=True,
        ),
        make_map_response(13, ["After A Gap"], page=3),
        make_map_response(14, ["Negative"], page=-1, more=True),
        response(
            15, '{"local_results": [{"title": "Trailing"}]} x', neighborhood="Imba"
        ),
        response(
            16, '[{"local_results": [{"title": "Listed"}]}]', neighborhood="Velkas"
        ),
        response(17, " \u00a0", neighborhood="Tesolan"),
        response(18, '{"local_results": null}', neighborhood="Okeddar", minute=60),
        response(19, "null", neighborhood="Narumith", minute=60.001),
    ],
    "web_responses": [
        *[
            make_web_response(
                10 + page, [f"https://deep.example/{page}"], run=2, page=page, full=True
            )
            for page in range(11)
        ],
        make_web_response(
            30,
            [_SNIPPET_HIT, {"url": " "}, None, "tourvoice.example/x"],
            run=2,
            neighborhood="Imba",
        ),
        make_web_response(31, [_SNIPPET_HIT], run=3, source="free"),
        make_web_response(32, [_SNIPPET_HIT], run=4, source="free"),
        make_web_response(33, [_SNIPPET_HIT], run=7, source="free"),
        make_web_response(
            34,
            [_SNIPPET_HIT],
            run=8,
            source="market",
            query_type="supermarkets",
            full=True,
        ),
        make_web_response(
            35, ["https://mixed-search.example/"], run=8, page=1, query_type="bars"
        ),
    ],
    "site_pages": [
        make_visit(
            1,
            "https://odd.example:8080/a/b",
            "<A HREF=/x/../y/.>z</A><a href='//cdn.example/&#x1F33F;?a&amp;b'>",
        ),
        make_visit(
            2, "httpodd", '<a href="/dropped"><a href="http://kept.example/Menu">'
        ),
        make_visit(3, "https://emptied.example/", '<a href="/gone">'),
        *[make_visit(4, "https://emptied.example/", "")] * 2,
        make_visit(5, "https://emptied.example/", None),
        make_visit(6, "https://never.example/", "<p>gone", error="HTTP 404"),
    ],
    "map_listings": [
        make_listing(
            1,
            "o'rell 2nd",
            neighborhood="o'rell 2nd-ÉTAGE",
            website="https://odd.example:8080/a/b",
        ),
        make_listing(
            2,
            "O'RELL\u00a02ND",
            neighborhood="O'Rell 2nd-étage",
            rating=float("nan"),
            website="httpodd",
        ),
        make_listing(
            3,
            "Mel Diner",
            full_address="1 Zar",
            phone="09 00-000001",
            links_on_site="nan",
        ),
        make_listing(
            4,
            " <i>None</i> ",
            phone="+259900000001",
            website="https://x.example/LEXITROVE_example",
        ),
        make_listing(
            5,
            '| "#quoted", \\\r\n\r',
            phone="+259 9",
            category=" , Bar,Bar",
            neighborhood="１２３",
        ),
        make_listing(6, None, dataset="Odd/Name", rating=float("inf"), review_count=-1),
    ],
    "web_venues": [
        make_venue(
            1,
            "o'rell 2nd",
            " https://odd.example/a",
            neighborhood="o'rell 2nd-étage",
            google_maps_url="dropped",
        ),
        make_venue(
            2, "A&B */~ 🌿", None, source="free", dataset="", google_maps_url=""
        ),
        make_venue(
            3,
            "",
            "HTTPS://WWW.WOW.EXAMPLE:1/",
            source="market",
            dataset="supermarkets",
            description="\u2028\x00",
        ),
    ],
    "listing_files": [
        (1, "map", "cafes", "\ufeffname\r\na\r\n"),
        (2, "map", "cafes", _MALFORMED_CSV),
        (
            3,
            "web",
            "bars",
            "name,scraped_at,url\nA,2026-02-30T00:00:00Z,\nA,2026-02-03T04:05:06.789-02:30,nan",
        ),
    ],
    "sent_log": [("\t+259900000002\u00a0",), ("+259900000002",), (" ",)],
    "send_attempts": [
        *[make_attempt(1, " +259900000002")] * 2,
        make_attempt(2, "+259900000003"),
        make_attempt(3, "+259900000003 "),
        make_attempt(4, "\u00a0"),
        make_attempt(5, "+259900000001", "Sent"),
        make_attempt(6, "+259900000001", None),
    ],
}
