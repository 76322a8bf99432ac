"""Queries that read, validate, summarize and export the stored datasets."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import text, urls
from venuedex.functions.sql import literal
from venuedex.jobs.listing_files import import_datasets, parse_listing_files
from venuedex.operators import summaries
from venuedex.operators.columns import assign, assign_without_pushdown, aggregate_by
from venuedex.operators.identity import cluster_entities
from venuedex.operators.joins import with_group_aggregates
from venuedex.operators.listings import union_listings
from venuedex.schemas import WEB_SOURCES
from venuedex.sources import exports
from venuedex.sources.scratch import create_scratch_folder
from venuedex.sources.warehouse import Warehouse

PERCENTS = (10, 25, 50, 75, 90, 99)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def listing_files_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse stored CSV files with differing schemas into one typed table. Malformed records are quarantined."""
    files = Warehouse(spark, data_dir)["listing_files"]
    return parse_listing_files(files, out_dir or create_scratch_folder(spark)).drop(
        "description"
    )


def listing_files_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import stored CSV files into the two tables that the search jobs resume from, and report their coverage."""
    tables = import_datasets(
        Warehouse(spark, data_dir)["listing_files"],
        out_dir or create_scratch_folder(spark),
    )
    return summaries.coverage(
        union_listings(*tables), ["source", "dataset"], "website_url"
    )


def listing_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per rule violation. Invalid listings are written to ``quarantine`` with the rules they failed."""
    rules = {
        "missing_name": text.is_missing(text.trim("name")),
        "rating_range": "nanvl(rating, NULL) NOT BETWEEN 1 AND 5",
        "negative_reviews": "review_count < 0",
        "bad_url": f"NOT {urls.is_http('website_url')} AND NOT {text.is_missing(text.trim('website_url'))}",
        "missing_time": "scraped_at IS NULL",
        "repeated_key": "row_id > first_row_id",
    }
    merge_key = text.missing_to_null(text.trim("IF(source = 'map', name, website_url)"))
    listings = with_group_aggregates(
        assign_without_pushdown(
            _load_stored_listings(spark, data_dir), merge_key=merge_key
        ),
        ["merge_key", "source", "dataset"],
        spread_by="row_id",
        extend=lambda groups: groups.filter("copies > 1").drop("copies"),
        first_row_id="min(row_id)",
        copies="count(*)",
    )
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    invalid_rows = assign_without_pushdown(
        listings, rules=f"array_compact(array({violation_exprs}))"
    ).filter("size(rules) > 0")
    quarantine = exports.save_table(
        invalid_rows, out_dir or create_scratch_folder(spark), "quarantine"
    )
    return quarantine.selectExpr(
        "source", "row_id", "explode(rules) AS rule", "dataset"
    )


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the map listings as CSV partitioned by entity type, then read the files back."""
    listings = Warehouse(spark, data_dir)["map_listings"]
    path = exports.write_csv(
        listings,
        out_dir or create_scratch_folder(spark),
        split_by="dataset",
        with_bom=False,
    )
    return exports.read_csv(spark, path, listings.schema)


def json_export_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the web venues as JSON partitioned by source, then read the files back."""
    venues = Warehouse(spark, data_dir)["web_venues"]
    path = exports.write_json(
        venues, out_dir or create_scratch_folder(spark), split_by="source"
    )
    return exports.read_json(spark, path, venues.schema)


def aggregator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored URL with its host and aggregator flags for the web, supermarket and free-text jobs."""
    warehouse = Warehouse(spark, data_dir)
    stored_urls = (
        warehouse["web_venues"]
        .select("url")
        .union(warehouse["map_listings"].select("website"))
    )
    flags = assign_without_pushdown(
        stored_urls.filter("url IS NOT NULL").distinct(), host=urls.host("url")
    )
    for source in WEB_SOURCES:
        with_patterns = warehouse.domains.with_candidates(
            flags, "patterns", literal(f"aggregator_{source}"), "host"
        )
        flags = with_patterns.selectExpr(
            "* EXCEPT (patterns)",
            f"{text.contains_any('host', 'patterns')} AS for_{source}",
        )
    return flags


def map_search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map search link from the name and neighborhood of each stored web venue that has no map link."""
    warehouse = Warehouse(spark, data_dir)
    link = urls.map_search_link("name", "neighborhood", warehouse.city)
    without_map_link = warehouse["web_venues"].filter(
        "google_maps_url IS NULL OR google_maps_url = ''"
    )
    return without_map_link.selectExpr("row_id", f"{link} AS google_maps_url")


def dataset_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating, phone, website and map link coverage for each stored dataset."""
    return summaries.coverage(
        _load_stored_listings(spark, data_dir), ["source", "dataset"], "website_url"
    )


def top_category_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent category tags in each map dataset."""
    return summaries.top_tags(Warehouse(spark, data_dir)["map_listings"])


def dataset_neighborhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count venues per neighborhood in each web, supermarket and free-text dataset, ranked by descending count."""
    return summaries.neighborhood_counts(Warehouse(spark, data_dir)["web_venues"])


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the valid ratings and review counts in each map dataset."""
    measures = Warehouse(spark, data_dir)["map_listings"].selectExpr(
        "dataset",
        """stack(2,
            'rating', IF(rating BETWEEN 1 AND 5, rating, NULL),
            'review_count', IF(review_count >= 0, double(review_count), NULL)) AS (measure, value)""",
    )
    percents = ", ".join(map(str, PERCENTS))
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTS)
    quantiles = aggregate_by(
        measures.filter("value IS NOT NULL"),
        ["dataset", "measure"],
        n="count(*)",
        estimates=f"percentile_approx(value, array({fractions}), {QUANTILE_ACCURACY})",
    )
    estimates = quantiles.selectExpr(
        "*", f"inline(arrays_zip(array({percents}), estimates)) AS (percent, estimate)"
    )
    return estimates.selectExpr("dataset", "measure", "percent", "n", "estimate")


def dedup_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate web venues by site within each dataset, returning the first row and row count of each group."""
    venues = assign_without_pushdown(
        Warehouse(spark, data_dir)["web_venues"], site=urls.site("url")
    )
    # Rows with a null site are also grouped by row_id so that they are not merged together.
    groups = aggregate_by(
        assign(venues, alone="IF(site IS NULL, row_id, NULL)"),
        ["site", "source", "dataset", "alone"],
        kept="min(struct(row_id, name, url))",
        merged_rows="count(*)",
    )
    return groups.selectExpr(
        "kept.row_id",
        "source",
        "dataset",
        "site",
        "kept.name",
        "kept.url",
        "merged_rows",
    )


def cross_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the venue sites found by map search only, web search only, or both, per entity type."""
    listings = _load_stored_listings(spark, data_dir).filter("source IN ('map', 'web')")
    listing_sites = listings.selectExpr(
        "dataset",
        "source",
        f"explode({urls.extract_site_array('website_url')}) AS site",
    )
    sites = aggregate_by(
        listing_sites,
        ["site", "dataset"],
        on_map="bool_or(source = 'map')",
        on_web="bool_or(source = 'web')",
    )
    return aggregate_by(
        sites,
        ["dataset"],
        map_only="count_if(NOT on_web)",
        web_only="count_if(NOT on_map)",
        in_both="count_if(on_map AND on_web)",
        overlap="count_if(on_map AND on_web) / count(*)",
    )


def venue_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored rows from all sources into businesses, as connected components over shared phones and sites."""
    warehouse = Warehouse(spark, data_dir)
    map_rows = warehouse["map_listings"].selectExpr(
        "struct('map' AS origin, row_id) AS member", "phone", "website"
    )
    web_rows = warehouse["web_venues"].selectExpr(
        "struct('web' AS origin, row_id) AS member", "phone", "url"
    )
    clusters = cluster_entities(
        map_rows.union(web_rows).toDF("member", "phone", "website_url"), warehouse.city
    )
    return clusters.selectExpr(
        "member.*",
        "first_member.origin AS cluster_origin",
        "first_member.row_id AS cluster_row_id",
        "cluster_size",
    )


def _load_stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return union_listings(warehouse["map_listings"], warehouse["web_venues"])
