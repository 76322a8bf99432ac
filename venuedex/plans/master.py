"""Queries that build the master directory and expose its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions.sql import literal
from venuedex.jobs import master as job
from venuedex.operators import master
from venuedex.sources.scratch import create_scratch_folder
from venuedex.sources.warehouse import Warehouse


def listings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the master's six input datasets under a common schema."""
    return job.load_combined_listings(Warehouse(spark, data_dir))


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove encyclopedia pages, rows without a name, markup and placeholder text from the combined listings."""
    warehouse = Warehouse(spark, data_dir)
    return master.clean_listings(
        job.load_combined_listings(warehouse), warehouse.domains
    )


def neighborhood_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each cleaned listing's neighborhood against the gazetteer and report the method used."""
    warehouse = Warehouse(spark, data_dir)
    cleaned = master.clean_listings(
        job.load_combined_listings(warehouse), warehouse.domains_and_areas
    )
    resolved = master.resolve_neighborhoods(
        cleaned, warehouse.domains_and_areas, warehouse.city
    )
    return resolved.selectExpr(*master.ROW_KEY, "neighborhood", "method")


def master_directory_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest row per venue in directory order, and write CSV and JSON exports with reports."""
    return job.build_master(
        Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark)
    )


def master_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and export the master from raw CSV files, quarantining malformed records."""
    warehouse = Warehouse(spark, data_dir)
    master_df = job.build_master_from_files(
        warehouse, warehouse["listing_files"], out_dir or create_scratch_folder(spark)
    )
    return master_df.drop("source_rank", "position")


def search_to_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_name: str = "initial",
) -> DataFrame:
    """Run the pipeline end to end: run the three search jobs, then build the master from the datasets they write."""
    master_df = job.search_and_build_master(
        Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark), run_name
    )
    return master_df.drop("position")


def master_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str = "2026-02-01T00:00:00Z",
) -> DataFrame:
    """Write the master from rows scraped before ``since``, upsert the later rows, and return the action per venue."""
    candidates = job.candidates(Warehouse(spark, data_dir))
    is_recent = f"scraped_at >= timestamp({literal(since)})"
    table = job.open_master_table(
        spark, f"{out_dir or create_scratch_folder(spark)}/master/table"
    )
    table.replace(
        master.latest_per_venue(
            candidates.filter(f"scraped_at IS NULL OR NOT {is_recent}")
        )
    )
    return job.upsert_master(table, candidates.filter(is_recent))


def master_refresh_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh cafes (map source) and bars and nightclubs (web source), and return the changes to the stored master."""
    types_by_source = {"map": ["cafes"], "web": ["bars", "nightclubs"]}
    return job.refresh_master(
        Warehouse(spark, data_dir),
        out_dir or create_scratch_folder(spark),
        types_by_source,
    )
