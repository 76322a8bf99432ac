"""Queries over venue home page fetches and the links extracted from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import markup, urls
from venuedex.functions.sql import literal
from venuedex.jobs.visits import VisitStore
from venuedex.operators import links
from venuedex.operators.columns import assign, assign_without_pushdown, aggregate_by
from venuedex.operators.graphs import page_rank
from venuedex.operators.joins import prefilter, with_group_aggregates
from venuedex.operators.links import IS_SUCCESSFUL_FETCH, LATEST_FETCH_FIRST
from venuedex.operators.listings import union_listings
from venuedex.operators.ranking import first_per_group, top_n_per_group
from venuedex.session import run_concurrently
from venuedex.sources.exports import save_table
from venuedex.sources.scratch import checkpoint, create_scratch_folder, materialize
from venuedex.sources.warehouse import Warehouse

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def page_links_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct absolute links from each URL's latest successful fetch."""
    return _load_home_page_links(Warehouse(spark, data_dir)).selectExpr(
        "url", "explode(links) AS link", "fetch_id"
    )


def broken_markup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover links from malformed or truncated pages, returning one row per fetch and link.

    Reads fetches that returned malformed markup or timed out with a partial body. Error pages are skipped
    because they are not venue content. ``defect`` names the first defect found. Links are extracted from every
    intact anchor, and ``recovered`` flags those that browser-style parsing would miss. Possibly truncated
    links are excluded, as are links inside a comment or script that is unclosed only because of truncation.
    """
    fetches = Warehouse(spark, data_dir)["site_pages"]
    pages = fetches.filter("html IS NOT NULL AND (error IS NULL OR error = 'timeout')")
    checked = assign_without_pushdown(
        pages,
        defect=f"coalesce({markup.defect('html')}, IF(error IS NULL, NULL, 'truncated'))",
    )
    malformed = checked.filter("defect IS NOT NULL").dropDuplicates(["fetch_id"])
    parsed = assign_without_pushdown(
        malformed,
        plain=markup.extract_links("html", "url"),
        found=markup.extract_links_lenient("html", "url"),
    )
    classified = parsed.selectExpr(
        "*",
        "stack(2, false, array_intersect(found, plain), true, array_except(found, plain)) AS (recovered, links)",
    )
    return classified.selectExpr(
        "url", "fetch_id", "explode(links) AS link", "defect", "recovered"
    )


def site_link_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each home page's links per source: all links, or social links with a fallback to the first ten or eight."""
    warehouse = Warehouse(spark, data_dir)
    pages = links.with_link_lists(
        _load_home_page_links(warehouse), ["market", "free"], warehouse.domains
    )
    all_links = f"{urls.join_links('links')} AS all_links"
    return pages.selectExpr(
        "url", "size(links) AS link_count", all_links, "market_links", "free_links"
    )


def link_enrichment_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write copies of both stored tables with missing links backfilled, and return the action taken for each row."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = out_dir or create_scratch_folder(spark)
    action = "CASE WHEN pending_url IS NULL THEN 'skipped' WHEN links_on_site = '' THEN 'retry' ELSE 'filled' END"

    def write_enriched(table_name: str, enriched: DataFrame) -> DataFrame:
        return save_table(
            assign(enriched, action=action).drop("pending_url"),
            output_dir,
            f"enriched/{table_name}.parquet",
        )

    fetches = warehouse["site_pages"]
    enriched_tables = run_concurrently(
        spark,
        partial(
            write_enriched,
            "map_listings",
            links.fill_map_links(warehouse["map_listings"], fetches),
        ),
        partial(
            write_enriched,
            "web_venues",
            links.fill_web_links(warehouse["web_venues"], fetches, warehouse.domains),
        ),
    )
    return union_listings(*enriched_tables).selectExpr(
        "source", "row_id", "website_url AS url", "links_on_site", "action"
    )


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the crawl backlog per dataset: pending and skipped rows, and URLs with no successful fetch."""
    warehouse = Warehouse(spark, data_dir)
    url_counts = aggregate_by(
        _load_pending_urls(warehouse), ["url", "source", "dataset"], listings="count(*)"
    )
    fetched = assign(
        warehouse["site_pages"].filter(IS_SUCCESSFUL_FETCH).select("url").distinct(),
        is_fetched="true",
    )
    return aggregate_by(
        url_counts.join(fetched, "url", "left"),
        ["source", "dataset"],
        total_rows="sum(listings)",
        pending_rows="sum(IF(url IS NULL, 0, listings))",
        skipped_rows="sum(IF(url IS NULL, listings, 0))",
        pending_urls="count(url)",
        unfetched_urls="count(url) - count(is_fetched)",
    )


def open_site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl queue: distinct pending URLs with no successful fetch, and their failure counts."""
    warehouse = Warehouse(spark, data_dir)
    pending_urls = aggregate_by(
        _load_pending_urls(warehouse).filter("url IS NOT NULL"),
        ["url"],
        waiting_rows="count(*)",
    )
    fetch_stats = aggregate_by(
        warehouse["site_pages"],
        ["url"],
        is_fetched=f"bool_or({IS_SUCCESSFUL_FETCH})",
        visits="count(DISTINCT fetch_id)",
        last_visit_at="max(fetched_at)",
    )
    unfetched = pending_urls.join(fetch_stats, "url", "left").filter(
        "NOT coalesce(is_fetched, false)"
    )
    return unfetched.selectExpr(
        "url", "waiting_rows", "coalesce(visits, 0) AS failed_visits", "last_visit_at"
    )


def social_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social platforms and handles each home page links to, with the number of pages sharing each profile."""
    warehouse = Warehouse(spark, data_dir)
    pages = links.with_social_links(
        _load_home_page_links(warehouse), "free", warehouse.domains
    )
    social_links = assign_without_pushdown(
        pages.selectExpr("url", "explode(social_links) AS link"), site=urls.site("link")
    )
    profiles = warehouse.domains.with_candidates(
        social_links, "platforms", "'social_free'", "site"
    ).selectExpr(
        "url",
        f"explode(filter(platforms, _platform -> {urls.is_within_domain('site', '_platform')})) AS platform",
        f"lower({urls.first_path_segment('link')}) AS handle",
    )
    distinct_profiles = checkpoint(profiles.filter("handle != ''").distinct())
    with_counts = with_group_aggregates(
        distinct_profiles,
        ["handle", "platform"],
        spread_by="url",
        how="inner",
        shared_by="count(*)",
    )
    return with_counts.selectExpr("url", "platform", "handle", "shared_by")


def crawl_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs whose latest fetch failed, with their current failure streak. They are retried on every run."""
    fetches = Warehouse(spark, data_dir)["site_pages"].selectExpr(
        "url",
        "fetched_at",
        "fetch_id",
        f"IF({IS_SUCCESSFUL_FETCH}, NULL, coalesce(error, 'no body')) AS failure",
    )
    fetch_struct = "struct(fetched_at, fetch_id, failure)"
    failing = with_group_aggregates(
        checkpoint(fetches.distinct()),
        ["url"],
        spread_by="fetch_id",
        extend=lambda groups: groups.filter("latest.failure IS NOT NULL"),
        how="inner",
        latest=f"max({fetch_struct})",
        latest_good=f"max(IF(failure IS NULL, {fetch_struct}, NULL))",
    )
    in_streak = f"latest_good IS NULL OR {fetch_struct} > latest_good"
    return aggregate_by(
        failing,
        ["url"],
        fetches="count(*)",
        streak=f"count_if({in_streak})",
        failing_since=f"min(IF({in_streak}, fetched_at, NULL))",
        last_good_at="max(latest_good.fetched_at)",
        last_error="max(latest.failure)",
    )


def site_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added to or removed from each home page between its last two successful fetches.

    The fetches are selected and compared by content hash without shuffling any HTML. Only changed pages are
    parsed, within their input partitions, and only the extracted links are shuffled.
    """
    fetches = Warehouse(spark, data_dir)["site_pages"].filter(IS_SUCCESSFUL_FETCH)
    versions = fetches.selectExpr(
        "url", "fetched_at", "fetch_id", "xxhash64(html) AS digest"
    ).distinct()
    last_two = top_n_per_group(versions, ["url"], LATEST_FETCH_FIRST, 2)
    compared = assign(
        last_two,
        is_edited="min(digest) OVER (PARTITION BY url) < max(digest) OVER (PARTITION BY url)",
    )
    changed_fetches = materialize(
        compared.filter("is_edited").select("fetch_id", "position")
    )
    pages = links.with_links(prefilter(fetches, changed_fetches, ["fetch_id"])).select(
        "url", "fetched_at", "fetch_id", "links"
    )
    link_snapshots = aggregate_by(
        first_per_group(pages, ["fetch_id"], "fetched_at").join(
            changed_fetches, "fetch_id"
        ),
        ["url"],
        new="min_by(links, position)",
        old="max_by(links, position)",
        after_at="max(fetched_at)",
        before_at="min(fetched_at)",
    )
    changes = link_snapshots.selectExpr(
        "url",
        "stack(2, 'added', array_except(new, old), 'removed', array_except(old, new)) AS (change, links)",
        "before_at",
        "after_at",
    )
    return changes.selectExpr(
        "url", "explode(links) AS link", "change", "before_at", "after_at"
    )


def site_pages_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_pass_at: str = "2026-04-15T00:00:00Z",
) -> DataFrame:
    """Compact ingested fetches into a small current store and an archive in two batches, and return the rows of both."""
    fetches = Warehouse(spark, data_dir)["site_pages"]
    store = VisitStore(spark, out_dir or create_scratch_folder(spark))
    for comparison in ("<", ">="):
        store.file(
            fetches.filter(
                f"landed_at {comparison} timestamp({literal(second_pass_at)})"
            )
        )
    store.vacuum()
    return store.read().select(
        "fetch_id", "store", "url", "fetched_at", "landed_at", "error", "html"
    )


def site_authority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for venue sites and the sites they link to, using cross-site links only."""
    pages = assign_without_pushdown(
        _load_home_page_links(Warehouse(spark, data_dir)), a=urls.site("url")
    )
    edges = pages.selectExpr(
        "a",
        f"explode(array_distinct(transform(links, _link -> {urls.site('_link')}))) AS b",
    )
    return page_rank(
        edges.filter("a != b").distinct(), RANK_ITERATIONS, RANK_DAMPING
    ).withColumnRenamed("node", "site")


def _load_home_page_links(warehouse: Warehouse) -> DataFrame:
    return links.with_links(links.get_latest_pages(warehouse["site_pages"]))


def _load_pending_urls(warehouse: Warehouse) -> DataFrame:
    """Return all stored rows with ``url`` set to the URL pending link enrichment, or null if the row is not pending."""
    map_rows = links.with_pending_map_url(warehouse["map_listings"])
    web_rows = links.with_pending_web_url(warehouse["web_venues"], warehouse.domains)
    return union_listings(map_rows, web_rows).withColumnRenamed("pending_url", "url")
