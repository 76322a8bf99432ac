"""Link extraction from HTML. All pages, including the malformed ones, are synthetic."""

import html
import random
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.odd_rows import make_visit
from tests.support import assert_cases, evaluate, to_sorted_tuples, write_warehouse
from venuedex.functions import markup
from venuedex.functions.sql import literal
from venuedex.plans.links import broken_markup_links

ORIGIN = "https://venue.example:8080"
PAGE_URL = f"{ORIGIN}/en/index.html?x=1"
LINKS_EXPR = markup.extract_links("value", literal(PAGE_URL))

HREFS = [
    "/a",
    "/b/../c/./d",
    "/..",
    "/e/.?q=/../#f",
    "//cdn.example/g",
    "http://h.example/../i",
    "j",
    "#k",
    "HTTP://l",
]
HREFS += ["/m//../n", "/../../o", "/p/é/..", "/.hidden/..x/"]
FRAGMENTS = [
    '<a href="{}">x</a>',
    "<A class=b\nHREF = '\t{} '>",
    "<a href={} id=x>",
    '<a title="1 > 0" data-href="/decoy" href="{}" href="/second">',
    '<a title=\'href="/decoy"\' href="{}?a=1&amp;b=&#233;&eacute;">',
    '<a href name="top" href="{}">',
    '<area href="{}"><abbr href="/no">',
    '<!-- <a href="{}"> -->',
    "<script type=x>if (a<b) s = '<!-- <a href=\"{}\">'</script >",
    '<STYLE>/* <a href="{}"> */</STYLE>',
    "<img alt=\"<a href='{}'>\">",
    "1 < 2, it's <b>{}</b>",
]


class AnchorParser(HTMLParser):
    def __init__(self, page: str) -> None:
        super().__init__()
        self.links = set()
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        href = next(
            (value or "" for name, value in attrs if name == "href"), ""
        ).strip()
        if tag == "a" and href.startswith(("http", "/")):
            self.links.add(href if href.startswith("http") else urljoin(PAGE_URL, href))


def test_extracted_links_match_html_parser(spark):
    rng = random.Random(2)
    layouts = [rng.choices(FRAGMENTS, k=6) for _ in range(300)]
    pages = [
        "".join(fragment.format(rng.choice(HREFS)) for fragment in layout)
        for layout in layouts
    ]
    assert_cases(
        spark, LINKS_EXPR, {page: sorted(AnchorParser(page).links) for page in pages}
    )


def test_decodes_html_entities(spark):
    decodable = [
        "&lt;&AMP;amp;",
        "&#x1F33F;&#X41;&#0065;",
        "&#150;&#x80;",
        "&NotEqualTilde;",
        "&#0;&#xD800;&#99999999999;",
    ]
    unchanged = ["a&b=1&copy=2", "&unknown;", "&#;&#xZ;", "&"]
    cases = {value: html.unescape(value) for value in decodable} | {
        value: value for value in unchanged
    }
    assert_cases(spark, markup.decode_entities("value"), cases)


def test_large_pages_are_fully_parsed(spark):
    many_links_page = "".join(f'<a href="/{i}">' for i in range(5000))
    trailing_link_page = (
        "<p x='y'>text</p><!-- - -->" * 50_000 + "<a " + "x=y " * 20_000 + "href=/last>"
    )
    assert evaluate(
        spark,
        f"size({LINKS_EXPR})",
        [many_links_page, trailing_link_page, "<" * 100_000],
    ) == [5000, 1, 0]


def test_recovers_links_from_malformed_pages(spark, tmp_path):
    visits = [
        make_visit(1, PAGE_URL, '<a href="/a"><!--</a><a href="/b">'),
        make_visit(2, PAGE_URL, '<a href="/a>x</a><a href="/b">y</a>'),
        make_visit(3, PAGE_URL, '<a href="/a" x<a href="/b">'),
        *[
            make_visit(
                4,
                PAGE_URL,
                '<html><!-- <a href="/old"> --><a href="/a"><a href="/cu',
                error="timeout",
            )
        ]
        * 2,
        make_visit(
            5, PAGE_URL, '<html><script>"<!--"</script><a href="/sound"></html>'
        ),
        make_visit(6, PAGE_URL, '<html><a href="/error-page">', error="HTTP 404"),
        make_visit(7, PAGE_URL, '<html><script>go()<a href="/a"></html>'),
    ]
    links_df = broken_markup_links(spark, write_warehouse(tmp_path, site_pages=visits))
    assert to_sorted_tuples(links_df.drop("url")) == [
        (1, f"{ORIGIN}/a", "unclosed_comment", False),
        (1, f"{ORIGIN}/b", "unclosed_comment", True),
        (2, f"{ORIGIN}/a", "unclosed_quote", True),
        (2, f"{ORIGIN}/b", "unclosed_quote", True),
        (3, f"{ORIGIN}/a", "unclosed_tag", False),
        (3, f"{ORIGIN}/b", "unclosed_tag", True),
        (4, f"{ORIGIN}/a", "truncated", False),
        (7, f"{ORIGIN}/a", "unclosed_script", True),
    ]


def test_truncating_well_formed_page_yields_no_missing_or_spurious_links(
    spark, tmp_path
):
    edge_cases = [
        '<a href="http://x/?q=a<b">',
        '<a href="http://x/?q=a>b<c">x</a>',
        "<a href=http://x/o'neil>",
    ]
    page = "".join(
        [
            *edge_cases,
            *(fragment.format(f"/link{i}") for i, fragment in enumerate(FRAGMENTS * 2)),
        ]
    )
    visits = [
        make_visit(length, PAGE_URL, page[:length], error="timeout")
        for length in range(len(page) + 1)
    ]
    link_rows = to_sorted_tuples(
        broken_markup_links(spark, write_warehouse(tmp_path, site_pages=visits)).drop(
            "url"
        )
    )
    assert {defect for _, _, defect, _ in link_rows} == {"truncated"}
    for length in range(len(page) + 1):
        links = {
            link: recovered
            for fetch_id, link, _, recovered in link_rows
            if fetch_id == length
        }
        assert AnchorParser(page[:length]).links <= {
            link for link, recovered in links.items() if not recovered
        }
        assert links.keys() <= AnchorParser(page).links
