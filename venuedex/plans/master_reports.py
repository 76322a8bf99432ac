"""Queries that summarize, audit and enrich the master directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuedex.functions import urls
from venuedex.functions.sql import literal
from venuedex.jobs.master import (
    candidates,
    load_combined_listings,
    compute_current_master,
)
from venuedex.operators import master, summaries
from venuedex.operators.columns import (
    assign,
    assign_without_pushdown,
    aggregate_by,
    aggregate_grouping_sets,
)
from venuedex.operators.identity import propagate_areas
from venuedex.operators.joins import with_group_aggregates
from venuedex.operators.master import RECENCY, ROW_KEY
from venuedex.operators.patterns import AREA_LIST_NAME
from venuedex.operators.ranking import with_global_row_number, top_n_per_group
from venuedex.operators.similarity import edit_distance_join
from venuedex.sources.scratch import checkpoint
from venuedex.sources.warehouse import Warehouse

TOP_RATED = 10
CHARACTERS_PER_TYPO = 10

_IS_RATED = "rating BETWEEN 1 AND 5"
_VENUE = ("name_key", "neighborhood")


def master_top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master's top 15 neighborhoods and top 10 categories by venue count."""
    return summaries.top_counts(compute_current_master(Warehouse(spark, data_dir)))


def master_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input dataset's rows by outcome: bad domain, missing name, duplicate or kept."""
    warehouse = Warehouse(spark, data_dir)
    flagged = master.with_rejection_reason(
        load_combined_listings(warehouse), warehouse.domains_and_areas
    )
    resolved = master.resolve_neighborhoods(
        flagged, warehouse.domains_and_areas, warehouse.city
    )
    keyed = assign(resolved, name_key="lower(name)")
    venue_stats = aggregate_by(
        keyed,
        [*_VENUE, "fault", "source_rank"],
        listings="count(*)",
        newest="max(scraped_at)",
    )
    # After aggregation, each window partition has at most one row per dataset, so the window is cheap.
    recency_rank = "row_number() OVER (PARTITION BY name_key, neighborhood, fault ORDER BY newest DESC, source_rank)"
    return aggregate_by(
        assign(venue_stats, kept=f"bigint(fault IS NULL AND {recency_rank} = 1)"),
        ["source_rank"],
        input_rows="sum(listings)",
        bad_domain_rows="sum(IF(fault = 'bad_domain', listings, 0))",
        nameless_rows="sum(IF(fault = 'nameless', listings, 0))",
        duplicate_rows="sum(IF(fault IS NULL, listings - kept, 0))",
        kept_rows="sum(kept)",
    )


def duplicate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dropped duplicate to its surviving row. A phone or website mismatch suggests an incorrect merge."""
    listings = assign(candidates(Warehouse(spark, data_dir)), name_key="lower(name)")
    duplicates = with_group_aggregates(
        checkpoint(
            listings.selectExpr(*_VENUE, *ROW_KEY, "scraped_at", "phone", "website_url")
        ),
        _VENUE,
        spread_by="row_id",
        extend=lambda venues: venues.filter("group_size > 1"),
        how="inner",
        kept=f"max_by(struct(source_rank, row_id, scraped_at, phone, website_url), {RECENCY})",
        group_size="count(*)",
    )

    def build_mismatch_expr(column: str) -> str:
        return f"coalesce(nullif({column}, '') != nullif(kept.{column}, ''), false)"

    return duplicates.filter(
        "source_rank != kept.source_rank OR row_id != kept.row_id"
    ).selectExpr(
        *ROW_KEY,
        "kept.source_rank AS kept_source_rank",
        "kept.row_id AS kept_row_id",
        "group_size",
        "IF(scraped_at <=> kept.scraped_at, 'tie', 'older') AS reason",
        f"{build_mismatch_expr('phone')} AS phone_differs",
        f"{build_mismatch_expr('website_url')} AS website_differs",
    )


def master_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record per venue from the latest non-empty value of each field across its duplicates."""
    fill_columns = (
        "category",
        "full_address",
        "phone",
        "website_url",
        "google_maps_url",
        "links_on_site",
    )
    audit_aggs = {
        "merged_rows": "count(*)",
        "first_scraped_at": "min(scraped_at)",
        "last_scraped_at": "max(scraped_at)",
    }
    merged = aggregate_by(
        assign(
            candidates(Warehouse(spark, data_dir)),
            name_key="lower(name)",
            recency=RECENCY,
        ),
        _VENUE,
        name="max_by(name, recency)",
        **{
            column: f"max_by({column}, recency) FILTER (WHERE {column} != '')"
            for column in fill_columns
        },
        reviews="max_by(struct(rating, review_count), recency) FILTER (WHERE rating IS NOT NULL)",
        **audit_aggs,
    )
    return merged.selectExpr(
        "name", "neighborhood", *fill_columns, "reviews.*", *audit_aggs
    )


def top_rated_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated venues per neighborhood and entity type."""
    rated = compute_current_master(Warehouse(spark, data_dir)).filter(_IS_RATED)
    order_by = "rating DESC, review_count DESC NULLS LAST, name"
    top_rated = top_n_per_group(
        rated, ["neighborhood", "source_rank"], order_by, TOP_RATED
    )
    return top_rated.selectExpr(
        "neighborhood", "source_rank", "position", "name", "rating", "review_count"
    )


def master_coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute venue count, completeness and mean rating by neighborhood and entity type. 'ALL' and -1 mark subtotals."""
    measures = {
        "venues": "count(row_id)",
        "with_phone": "count_if(phone != '')",
        "with_website": f"count_if({urls.is_http('website_url')})",
        "rated": f"count_if({_IS_RATED})",
        "mean_rating": f"avg(IF({_IS_RATED}, rating, NULL))",
    }
    grouping_sets = [["neighborhood", "source_rank"], ["neighborhood"], ["source_rank"]]
    totals = aggregate_grouping_sets(
        compute_current_master(Warehouse(spark, data_dir)), grouping_sets, **measures
    )
    return totals.fillna({"neighborhood": "ALL", "source_rank": -1})


def gazetteer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighborhood values missing from the gazetteer, ranked by venue count."""
    warehouse = Warehouse(spark, data_dir)
    cleaned = master.clean_listings(
        load_combined_listings(warehouse), warehouse.domains_and_areas
    )
    resolved = master.resolve_neighborhoods(
        cleaned, warehouse.domains_and_areas, warehouse.city
    )
    counts = aggregate_by(
        assign_without_pushdown(resolved, is_unlisted="method = 'own'").filter(
            "is_unlisted"
        ),
        ["neighborhood"],
        listings="count(*)",
        venues="count(DISTINCT lower(name))",
        datasets="bit_count(bit_or(shiftleft(1, source_rank)))",
    )
    return with_global_row_number(
        counts, [F.desc("venues"), "neighborhood"], "position"
    )


def similar_venue_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venue pairs within a neighborhood whose lowercased names differ by at most one edit per ten characters."""
    names = checkpoint(
        compute_current_master(Warehouse(spark, data_dir)).selectExpr(
            "neighborhood", "lower(name) AS text"
        )
    )
    pairs = edit_distance_join(
        names,
        names,
        blocks=["neighborhood"],
        radius=f"size div {CHARACTERS_PER_TYPO}",
        target_lengths=f"sequence(length(text), length(text) + length(text) div {CHARACTERS_PER_TYPO - 1})",
        condition="probe < target OR length(probe) < length(target)",
    )
    ordered_names = (
        "least(probe, target) AS name_a",
        "greatest(probe, target) AS name_b",
    )
    return pairs.selectExpr("neighborhood", *ordered_names, "distance")


def neighborhood_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a gazetteer area for master venues without one, using label propagation over shared phones and sites."""
    warehouse = Warehouse(spark, data_dir)
    master_df = compute_current_master(warehouse)
    with_areas = warehouse.domains_and_areas.with_candidates(
        master_df, "areas", literal(AREA_LIST_NAME), "lower(neighborhood)"
    )
    venues = with_areas.selectExpr(
        "struct(source_rank, row_id) AS member",
        "IF(array_contains(areas, lower(neighborhood)), neighborhood, NULL) AS area",
        "phone",
        "website_url",
    )
    propagated = propagate_areas(checkpoint(venues), warehouse.city)
    return propagated.selectExpr(
        "member.*", "area AS suggested_area", "step AS round_no"
    )
