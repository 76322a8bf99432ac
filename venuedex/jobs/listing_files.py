"""Ingest datasets stored as CSV files."""

from functools import partial

from pyspark.sql import DataFrame

from venuedex.operators.listings import parse_records
from venuedex.operators.ranking import with_global_row_number
from venuedex.schemas import TABLE_SCHEMAS, create_empty_df
from venuedex.session import run_concurrently
from venuedex.sources.exports import save_table


def parse_listing_files(files_df: DataFrame, out_dir: str) -> DataFrame:
    """Parse CSV files once into the typed ``records`` table, quarantine malformed records and return the valid ones."""
    parsed_df = save_table(parse_records(files_df), out_dir, "records")
    malformed_df = parsed_df.filter("fault IS NOT NULL").selectExpr(
        "file_id", "record_no", "fault", "record"
    )
    save_table(malformed_df, out_dir, "quarantine")
    return parsed_df.filter("fault IS NULL").drop("fault", "record")


def import_datasets(files_df: DataFrame, out_dir: str) -> list[DataFrame]:
    """Write valid records to the ``map_listings`` and ``web_venues`` tables under ``imported``, and return both.

    Row IDs increase in file order, which downstream keep-first deduplication relies on.
    """
    spark = files_df.sparkSession
    records_df = with_global_row_number(
        parse_listing_files(files_df, out_dir), ["file_id", "record_no"], "row_id"
    )
    aliased_df = records_df.selectExpr(
        "*", "website_url AS website", "website_url AS url", "full_address AS address"
    )

    def write_table(table_name: str, condition: str) -> DataFrame:
        table_df = aliased_df.filter(condition).selectExpr(
            *create_empty_df(spark, TABLE_SCHEMAS[table_name]).columns
        )
        return save_table(table_df, out_dir, f"imported/{table_name}.parquet")

    return run_concurrently(
        spark,
        partial(write_table, "map_listings", "source = 'map'"),
        partial(write_table, "web_venues", "source != 'map'"),
    )
