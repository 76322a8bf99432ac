"""Extract links from venue home pages and backfill them into venue rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from venuedex.functions import markup, text, urls
from venuedex.operators.columns import assign, assign_without_pushdown
from venuedex.operators.joins import prefilter, with_group_aggregates
from venuedex.operators.patterns import PatternLists, flag_aggregators
from venuedex.operators.ranking import first_per_group
from venuedex.schemas import WEB_SOURCES

IS_SUCCESSFUL_FETCH = "error IS NULL AND html IS NOT NULL"
LATEST_FETCH_FIRST = "fetched_at DESC, fetch_id DESC"

# Sources that keep only social links, mapped to the number of links to keep when a page has no social links.
FALLBACK_LINK_LIMITS = {"market": 10, "free": 8}


def get_latest_pages(visits: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL."""
    successful_fetches = visits.filter(IS_SUCCESSFUL_FETCH).selectExpr(
        "url", "fetch_id", "fetched_at", "html"
    )
    return first_per_group(successful_fetches, ["url"], LATEST_FETCH_FIRST)


def with_links(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with a sorted array of its distinct absolute ``links``."""
    return assign_without_pushdown(
        pages, links=markup.extract_links("html", "url")
    ).drop("html")


def with_social_links(
    pages: DataFrame, source: str, domains: PatternLists
) -> DataFrame:
    """Add ``social_links``: the page's ``links`` that contain any of the source's social patterns as a substring."""
    with_patterns = domains.with_candidates(
        pages, "_social", f"'social_{source}'", f"lower({urls.join_links('links')})"
    )
    social_links_expr = (
        f"filter(links, _link -> {text.contains_any('lower(_link)', '_social')})"
    )
    return assign_without_pushdown(with_patterns, social_links=social_links_expr).drop(
        "_social"
    )


def with_link_lists(
    pages: DataFrame, sources: Sequence[str], domains: PatternLists
) -> DataFrame:
    """Add ``<source>_links`` for each source: the page's social links, falling back to its first few links."""
    for source in sources:
        links_expr = f"IF(size(social_links) > 0, social_links, slice(links, 1, {FALLBACK_LINK_LIMITS[source]}))"
        with_social = with_social_links(pages, source, domains)
        pages = with_social.selectExpr(
            "* EXCEPT (social_links)",
            f"{urls.join_links(links_expr)} AS {source}_links",
        )
    return pages


def needs_links(url_col: str) -> str:
    """Build a SQL predicate for rows that have an HTTP URL in ``url_col`` but no links yet."""
    return f"{urls.is_http(url_col)} AND {text.is_missing('links_on_site')}"


def with_pending_map_url(listings: DataFrame) -> DataFrame:
    """Add ``pending_url``: the website of a map listing that has no links yet, else null."""
    return assign(listings, pending_url=_pending_url_expr("website"))


def with_pending_web_url(venues: DataFrame, domains: PatternLists) -> DataFrame:
    """Add ``pending_url``: the URL of a web venue that has no links yet and is not an aggregator, else null."""
    url_expr = _pending_url_expr("url")
    flagged = flag_aggregators(venues, domains, "_is_aggregator", url_expr, "source")
    return assign_without_pushdown(
        flagged, pending_url=f"IF(_is_aggregator, NULL, {url_expr})"
    ).drop("_is_aggregator")


def fill_map_links(listings: DataFrame, visits: DataFrame) -> DataFrame:
    """Backfill pending map listings with all links from their home page. ``pending_url`` identifies those rows."""
    return _fill_pending_links(
        with_pending_map_url(listings), visits, _with_all_links, "all_links"
    )


def fill_web_links(
    venues: DataFrame,
    visits: DataFrame,
    domains: PatternLists,
    sources: Sequence[str] = WEB_SOURCES,
) -> DataFrame:
    """Backfill links for pending web venues using the policy of their source, which must be one of ``sources``."""
    social_sources = [source for source in sources if source in FALLBACK_LINK_LIMITS]
    when_clauses = " ".join(
        f"WHEN '{source}' THEN {source}_links" for source in social_sources
    )
    default_expr = "all_links" if len(social_sources) < len(sources) else "NULL"
    return _fill_pending_links(
        with_pending_web_url(venues, domains),
        visits,
        lambda pages: with_link_lists(_with_all_links(pages), social_sources, domains),
        (
            f"CASE source {when_clauses} ELSE {default_expr} END"
            if social_sources
            else default_expr
        ),
    )


def _pending_url_expr(url_col: str) -> str:
    return f"IF({needs_links(url_col)}, {url_col}, NULL)"


def _with_all_links(pages: DataFrame) -> DataFrame:
    return assign(pages, all_links=urls.join_links("links"))


def _fill_pending_links(
    rows: DataFrame,
    visits: DataFrame,
    add_link_columns: Callable[[DataFrame], DataFrame],
    links_expr: str,
) -> DataFrame:
    """Set ``links_on_site`` on pending rows to ``links_expr``, evaluated over the columns from ``add_link_columns``.

    A row with no successful fetch gets '' and stays pending. Visits are filtered at the scan, so the HTML of unrelated
    URLs is never shuffled. Each required page is parsed once, and the salted join distributes hot URLs such as portals
    across all tasks. Non-pending rows, eventually the vast majority, are not shuffled either.
    """
    pending = rows.filter("pending_url IS NOT NULL")
    unchanged = rows.filter("pending_url IS NULL")
    latest_pages = get_latest_pages(
        prefilter(visits, pending.selectExpr("pending_url AS url"), ["url"])
    )

    def join_page_links(pending_urls: DataFrame) -> DataFrame:
        # Force sort-merge joins: Spark assumes strings are short and would broadcast HTML or links far over its threshold.
        pages = with_links(
            pending_urls.withColumnRenamed("pending_url", "url").join(
                latest_pages.hint("merge"), "url"
            )
        )
        return (
            add_link_columns(pages)
            .withColumnRenamed("url", "pending_url")
            .hint("merge")
        )

    joined = with_group_aggregates(
        pending,
        ["pending_url"],
        spread_by="row_id, dataset, name, scraped_at",
        extend=join_page_links,
    )
    return (
        assign(joined, links_on_site=f"coalesce({links_expr}, '')")
        .selectExpr(*rows.columns)
        .union(unchanged)
    )
