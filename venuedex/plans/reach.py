"""Queries that measure the site coverage of web searches and audit the aggregator domain lists."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import text, times, urls
from venuedex.operators import responses
from venuedex.operators.columns import (
    assign,
    assign_without_pushdown,
    aggregate_by,
    aggregate_grouping_sets,
)
from venuedex.operators.patterns import flag_aggregators
from venuedex.operators.responses import WEB_API
from venuedex.sources.warehouse import Warehouse

MIN_DIRECTORY_URLS = 5

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# This many counters keep the count error below 0.03% of all hits. A 0.45% threshold therefore
# includes every site with at least 0.5% of hits and excludes every site below 0.4%.
SITE_COUNTERS = 12_000
FREQUENT_SHARE = 0.0045


def domain_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites where the aggregator substring rule (host contains pattern) disagrees with a strict domain match."""
    warehouse = Warehouse(spark, data_dir)
    hits = assign(_load_hits_with_site(warehouse), host=urls.host("url"))
    hosts = aggregate_by(hits, ["source", "site", "host"], hits="count(*)")
    with_rules = warehouse.domains.with_candidates(
        hosts, "rules", "'aggregator_' || source", "host || ' ' || site"
    )
    is_mismatch = f"contains(_rule, '.') AND contains(host, _rule) != {urls.is_within_domain('site', '_rule')}"
    mismatches = with_rules.selectExpr(
        "* EXCEPT (rules)", f"explode(filter(rules, _rule -> {is_mismatch})) AS pattern"
    )
    classified = assign(
        mismatches,
        verdict="IF(contains(host, pattern), 'wrongly_rejected', 'wrongly_passed')",
    )
    return aggregate_by(
        classified, ["source", "pattern", "site", "verdict"], hits="sum(hits)"
    )


def aggregator_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely directories: sites not flagged by the aggregator lists that have many distinct result URLs."""
    warehouse = Warehouse(spark, data_dir)
    flagged = flag_aggregators(
        _load_hits_with_site(warehouse),
        warehouse.domains,
        "is_aggregator",
        "url",
        "source",
    )
    sites = aggregate_by(
        flagged.filter("NOT is_aggregator"),
        ["site"],
        urls="count(DISTINCT lower(url))",
        hits="count(*)",
        runs="count(DISTINCT run_id)",
        neighborhoods="count(DISTINCT neighborhood)",
    )
    return sites.filter(f"urls >= {MIN_DIRECTORY_URLS}")


def district_search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of result URLs between districts. Overlapping searches waste request quota.

    URL counts are pre-aggregated by the set of districts whose searches returned them. Pairs are generated
    from this small number of sets rather than from individual hits or URLs.
    """
    hits = _add_url_key(
        responses.accepted_results(
            Warehouse(spark, data_dir)[WEB_API.table], WEB_API, ["url"]
        )
    )
    districts_by_url = aggregate_by(
        hits, ["url", "source"], districts="sort_array(collect_set(neighborhood))"
    )
    district_sets = aggregate_by(
        districts_by_url, ["source", "districts"], urls="count(*)"
    )
    exploded = district_sets.selectExpr("*", "explode(districts) AS neighborhood_a")
    pairs = exploded.selectExpr("*", "explode(districts) AS neighborhood_b").filter(
        "neighborhood_a <= neighborhood_b"
    )
    pair_counts = aggregate_by(
        pairs, ["source", "neighborhood_a", "neighborhood_b"], shared="sum(urls)"
    )
    # The self-pair has the largest intersection, so max(shared) is the district's total URL count.
    with_totals = pair_counts.selectExpr(
        "* EXCEPT (shared)",
        "max(shared) OVER (PARTITION BY source, neighborhood_a) AS urls_a",
        "max(shared) OVER (PARTITION BY source, neighborhood_b) AS urls_b",
        "shared",
    )
    return assign(
        with_totals.filter("neighborhood_a < neighborhood_b"),
        overlap="shared / (urls_a + urls_b - shared)",
    )


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL and site counts per source and month. Totals ('ALL') merge the monthly HLL sketches."""
    hits = assign(
        _load_hits(Warehouse(spark, data_dir)), month=times.utc_month("scraped_at")
    )
    monthly_sketches = aggregate_by(
        hits,
        ["source", "month"],
        hits="count(*)",
        urls=f"hll_sketch_agg(url, {SKETCH_LOG_SIZE})",
        sites=f"hll_sketch_agg({urls.site('url')}, {SKETCH_LOG_SIZE})",
    )
    totals = aggregate_grouping_sets(
        assign(monthly_sketches, period="left(string(month), 7)"),
        [["source", "period"], ["source"]],
        hits="coalesce(sum(hits), 0)",
        urls="hll_sketch_estimate(hll_union_agg(urls, true))",
        sites="hll_sketch_estimate(hll_union_agg(sites, true))",
    )
    return totals.fillna("ALL", ["source", "period"])


def approx_frequent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with roughly 0.5% or more of all hits, using a fixed-size frequent-items sketch."""
    sketch = _load_hits_with_site(Warehouse(spark, data_dir)).selectExpr(
        f"approx_top_k(site, {int(2 / FREQUENT_SHARE)}, {SITE_COUNTERS}) AS top",
        "count(*) AS total_hits",
    )
    sites = sketch.selectExpr("inline(top) AS (site, estimated_hits)", "total_hits")
    return sites.filter(f"estimated_hits >= {FREQUENT_SHARE} * total_hits")


def _add_url_key(hits: DataFrame) -> DataFrame:
    return assign_without_pushdown(hits, url=text.trim("result.url")).filter(
        "url != ''"
    )


def _load_hits(warehouse: Warehouse) -> DataFrame:
    return _add_url_key(
        responses.all_results(warehouse[WEB_API.table], WEB_API, ["url"])
    )


def _load_hits_with_site(warehouse: Warehouse) -> DataFrame:
    return _load_hits(warehouse).selectExpr(
        "*", f"explode({urls.extract_site_array('url')}) AS site"
    )
