"""Query wrappers for the four search jobs. Each returns all rows of its source after the job has run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from venuedex.jobs.directory import (
    DirectoryJob,
    FreeTextJob,
    MapJob,
    SupermarketJob,
    WebJob,
)
from venuedex.sources.scratch import create_scratch_folder
from venuedex.sources.warehouse import Warehouse


def map_directory_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new places from ingested map results to the stored listings, enrich with site links, and export."""
    return MapJob(
        Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark)
    ).run()


def web_directory_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new venue sites from ingested web results per entity type, enrich with site links, and export."""
    return WebJob(
        Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark)
    ).run()


def supermarket_directory_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new supermarkets with markup stripped and map links, add site links (preferring social), and export."""
    return SupermarketJob(
        Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark)
    ).run()


def free_text_directory_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend one dataset per valid search term, add site links (preferring social), export, and report invalid terms."""
    return FreeTextJob(
        Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark)
    ).run()


def map_directory_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Sequence[str] = ("cafes", "bars"),
) -> DataFrame:
    """Export the stored map datasets, then fully refresh the selected ones from ingested results only."""
    return _run_refresh(
        MapJob(
            Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark), types
        )
    )


def web_directory_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Sequence[str] = ("bars", "nightclubs"),
) -> DataFrame:
    """Export the stored web datasets, then fully refresh the selected ones from ingested results only."""
    return _run_refresh(
        WebJob(
            Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark), types
        )
    )


def _run_refresh(job: DirectoryJob) -> DataFrame:
    job.export_stored()
    return job.run(refresh=True)
