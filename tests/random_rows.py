"""Random rows drawn from low-cardinality value pools, so ties, duplicates and key collisions are common.

All names, numbers, hosts, model responses and malformed text here are synthetic test data.
"""

import csv
import io
import json
import random

from tests.odd_rows import term
from tests.support import at

FIRST_ID = 1000

PADDING = [
    "",
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\u00a0",
    "\n",
    "\u2003",
    "\r\n",
    "\v",
    "\x85",
]
SEPARATORS = ["", " ", "  ", "\u00a0", ", ", "-", " | ", "\n"]
MISSING_VALUES = [None, "", "nan", "None", " "]
NAME_PARTS = [
    "Home",
    "HOME",
    "<b>Home</b>",
    "Café Imbarco",
    "café imbarca",
    "Mel's",
    "a<b",
    "x>y",
    '"q"',
    "\\",
    "nan",
]
AREA_PARTS = [
    "Doru",
    "doru",
    "PELVO",
    "Zar",
    "12",
    "old town",
    "Quenda",
    "é",
    "NaN",
    "Wenas Tir",
    "<b>Ktc</b>",
    "ሤa",
]
ADDRESS_PARTS = [
    "1 Zar",
    "Crestview",
    "Pelvo Tarenio",
    "Main St,",
    "",
    ",",
    "Quenda Maru",
    "Hasko",
]
SNIPPET_PARTS = [
    "4.5 stars",
    "3.3★",
    "Address: 12 <b>Long Road",
    "location \t abcd",
    "+259 91\n1234567",
    "QUENDA MARU",
]
TRADES = [
    "gyms",
    "gym",
    "Gyms",
    " gyms",
    "3d print",
    "3d-print",
    "",
    "é",
    "a",
    "car wash",
    "🌿🌿",
]
HOSTS = [
    "www.a.example",
    "A.example",
    "wow.example:80",
    "wandlore.example",
    "jazz.example",
    "m.test",
    "www.",
]
HOSTS += [
    "x.friendwall.example",
    "atlasdot-example.x",
    *(f"s{i}.example" for i in range(25)),
]
HREFS = [
    "/x",
    "/a/../b",
    "//m.test/H?x",
    "/./",
    "https://friendwall.example/",
    "https://z.example//x",
    "/é&#233;",
]
ENTITY_TYPES = [
    "restaurants",
    "restaurants",
    "cafes",
    "bakeries",
    "bars",
    "nightclubs",
    "supermarkets",
    "Cafes",
]
WEB_DATASETS = [
    ("web", "bars"),
    ("web", "cafes"),
    ("market", "supermarkets"),
    ("free", "gyms"),
    ("free", "bars"),
]
MINUTE_OFFSETS = [-90_000, -84_960, -1, 0, 0, 1, 59, 60, 61, 20_160, 20_161]


class RandomRowGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        schemes = ["https://"] * 6 + ["http://", "HTTP://", "", "ftp://", "http:/"]
        paths = ["", "/", "/", "/Menu", "/p?x=/menu", "#f", "/a b"]
        self.urls = [
            self.choice(schemes) + self.choice(HOSTS) + self.choice(paths)
            for _ in range(90)
        ]

    def tables(self) -> dict[str, list]:
        return {
            "search_runs": self.rows(self.search_run, 30),
            "term_requests": self.rows(self.term_request, 150)[3:],
            "map_responses": self.delivered(self.map_response, 400),
            "web_responses": self.delivered(self.web_response, 300),
            "site_pages": self.delivered(self.site_page, 250),
            "map_listings": self.rows(self.map_listing, 400),
            "web_venues": self.rows(self.web_venue, 200),
            "listing_files": self.rows(self.listing_file, 150),
            "sent_log": self.rows(lambda _: (self.padded(self.phone()),), 60),
            "send_attempts": self.delivered(self.send_attempt, 200),
        }

    def rows(self, build_row, count: int) -> list:
        return [build_row(row_id) for row_id in range(FIRST_ID, FIRST_ID + count)]

    def delivered(self, build_row, count: int) -> list:
        rows = self.rows(build_row, count)
        return rows + self.choices(rows, k=count // 10)

    def padded(self, text: str) -> str:
        return self.choice(PADDING) + text + self.choice(PADDING)

    def or_missing(self, text: str) -> str | None:
        return self.choice(MISSING_VALUES) if self.random() < 0.2 else text

    def text(self, parts: list[str], max_parts: int = 2) -> str | None:
        sampled_parts = self.choices(parts, k=self.randint(1, max_parts))
        return self.or_missing(self.padded(self.choice(SEPARATORS).join(sampled_parts)))

    def url(self) -> str | None:
        url = self.choice(self.urls)
        return self.or_missing(url if self.random() < 0.85 else self.padded(url))

    def phone(self) -> str:
        return (
            self.choice(["09", "+2599", "+2599", "+259 9", "0-9", "2599", "\t09"])
            + f"{self.randrange(60):08d}"
        )

    def time(self):
        return at(self.choice(MINUTE_OFFSETS))

    def some_of(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def search_run(self, run_id: int) -> tuple:
        source = self.choice(["map", "map", "web", "market", "free", "free", "other"])
        return (
            run_id,
            source,
            self.choice([*ENTITY_TYPES, None]),
            self.random() < 0.15,
            self.time(),
        )

    def term_request(self, run_id: int) -> dict:
        is_valid = self.choice([True, True, False, None])
        answer = self.some_of(
            label=self.choice(TRADES),
            slug=self.choice(["gyms", "", "A/b"]),
            is_valid=is_valid,
        )
        fenced_json = (
            self.choice(["", "```", "```json\n", " ```JSON\n"])
            + json.dumps(answer)
            + self.choice(["", "\n```"])
        )
        return term(
            run_id,
            self.text(TRADES, 1),
            self.choice([None, fenced_json, fenced_json, fenced_json]),
        )

    def response(self, response_id: int, source: str, body: dict) -> tuple:
        valid_json = json.dumps(body, ensure_ascii=self.random() < 0.5)
        payload = self.choice(
            [valid_json] * 12
            + [
                valid_json[:-1],
                valid_json + "}",
                f"\n{valid_json} ",
                None,
                " ",
                "{}",
                "[]",
            ]
        )
        search_key = (
            FIRST_ID + self.randrange(25),
            source,
            self.choice(ENTITY_TYPES),
            self.choice(["Doru", "doru", "Imba"]),
        )
        page = self.choice([0, 0, 0, 1, 1, 2, 3, -1, 10])
        error = self.choice([None] * 12 + ["HTTP 429", ""])
        return response_id, *search_key, page, self.time(), self.time(), error, payload

    def map_response(self, response_id: int) -> tuple:
        places = [
            self.some_of(
                title=self.text(NAME_PARTS),
                types=self.choice([None, [], [""], ["a", None, "b"], [None]]),
                type=self.text(NAME_PARTS),
                address=self.text(ADDRESS_PARTS, 3),
                rating=self.choice([None, 4, 4.5]),
                phone=self.choice([None, "1", " 1"]),
                website=self.choice([None, *self.urls[:2]]),
            )
            for _ in range(self.randrange(7))
        ]
        pagination = self.choice(
            [None, {}, {"next": " "}, {"next": "token"}, {"next": "token"}]
        )
        return self.response(
            response_id,
            "map",
            {"local_results": places, "serpapi_pagination": pagination},
        )

    def web_response(self, response_id: int) -> tuple:
        hits = [
            self.some_of(
                title=self.text(NAME_PARTS),
                url=self.url(),
                description=self.text(SNIPPET_PARTS, 4),
                extra_snippets=[
                    self.text(SNIPPET_PARTS) for _ in range(self.randrange(3))
                ],
            )
            for _ in range(self.choice([0, 1, 19, 20, 20, 20, 21]))
        ]
        return self.response(
            response_id,
            self.choice(["web", "market", "free"]),
            {"web": {"results": hits}},
        )

    def site_page(self, fetch_id: int) -> tuple:
        anchors = self.choices(
            ['<a href="{}">', "<A x=1 href='{}'>", "<!-- <a href='{}'> -->"],
            k=self.randrange(20),
        )
        html = "".join(
            anchor.format(self.padded(self.choice(self.urls + 5 * HREFS)))
            for anchor in anchors
        )
        error = self.choice([None, None, None, None, "timeout"])
        return (
            fetch_id,
            self.choice(self.urls),
            self.time(),
            self.time(),
            error,
            self.or_missing(html),
        )

    def send_attempt(self, attempt_id: int) -> tuple:
        return (
            attempt_id,
            self.padded(self.phone()),
            self.time(),
            self.time(),
            self.choice(["sent", "failed", None]),
        )

    def stored_row(self, row_id: int) -> dict:
        return {
            "row_id": row_id,
            "name": self.text(NAME_PARTS),
            "category": self.text(["Bar", "bar", "nan", "<b>Pub</b>", ""], 3),
            "neighborhood": self.text(AREA_PARTS, self.choice([1, 1, 2])),
            "phone": self.or_missing(self.phone()),
            "rating": self.choice([None, float("nan"), 0.0, 1.0, 4.5, 4.5, 5.0, 7.0]),
            "links_on_site": self.choice(
                [*MISSING_VALUES, " | ".join(self.choices(self.urls, k=2))]
            ),
            "google_maps_url": self.url(),
            "scraped_at": self.choice([None, self.time(), self.time(), self.time()]),
        }

    def map_listing(self, row_id: int) -> dict:
        map_fields = {
            "dataset": self.choice(ENTITY_TYPES),
            "full_address": self.text(ADDRESS_PARTS, 3),
            "website": self.url(),
        }
        return (
            self.stored_row(row_id)
            | map_fields
            | {"review_count": self.choice([None, -1, 0, 5, 5])}
        )

    def web_venue(self, row_id: int) -> dict:
        source, dataset = self.choice(WEB_DATASETS)
        web_fields = {
            "source": source,
            "dataset": dataset,
            "address": self.text(ADDRESS_PARTS, 3),
            "url": self.url(),
        }
        return (
            self.stored_row(row_id)
            | web_fields
            | {"description": self.text(SNIPPET_PARTS)}
        )

    def listing_file(self, file_id: int) -> tuple:
        source, dataset = self.choice([("map", "cafes"), *WEB_DATASETS])
        rows = self.rows(
            self.map_listing if source == "map" else self.web_venue, self.randint(1, 5)
        )
        header = self.sample(list(rows[0]), self.randint(1, len(rows[0])))
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            lineterminator=self.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        writer.writerows(rows)
        csv_text = self.choice(["", "\ufeff"]) + buffer.getvalue()
        return (
            file_id,
            source,
            dataset,
            self.choice(
                [csv_text, csv_text, csv_text[: self.randrange(len(csv_text))]]
            ),
        )
