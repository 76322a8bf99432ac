"""Query wrappers for the streaming jobs. Each backfills its input tables in batches and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.sources.scratch import create_scratch_folder
from venuedex.sources.warehouse import Warehouse
from venuedex.streaming.ingest import MapIngest, WebIngest
from venuedex.streaming.job import StreamJob
from venuedex.streaming.monitors import ApiErrorHours, RunProgress, UrlDiscovery
from venuedex.streaming.upserts import MasterUpsert, SiteLinks, SuppressionList


def stream_map_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest map result pages and return the new places added to the datasets."""
    return _run_backfill(MapIngest, spark, data_dir, out_dir)


def stream_web_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest web result pages and return the new venues added to the web, supermarket and free-text datasets."""
    return _run_backfill(WebIngest, spark, data_dir, out_dir).drop(
        "url", "description", "category", "google_maps_url"
    )


def stream_master_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming dataset rows into the master directory and return it."""
    return _run_backfill(MasterUpsert, spark, data_dir, out_dir)


def stream_site_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each venue site's link list, updated incrementally from incoming page fetches."""
    return _run_backfill(SiteLinks, spark, data_dir, out_dir)


def stream_suppression_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the phone numbers not to contact again, updated incrementally from send attempt outcomes."""
    return _run_backfill(SuppressionList, spark, data_dir, out_dir)


def stream_api_error_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of total, failed and rate-limited requests for both search APIs."""
    return _run_backfill(ApiErrorHours, spark, data_dir, out_dir)


def stream_run_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each run's responses in its first hour, to detect runs that never started or stopped early."""
    return _run_backfill(RunProgress, spark, data_dir, out_dir)


def stream_url_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count first-seen URLs per source and day, to show when further searches have diminishing returns."""
    return _run_backfill(UrlDiscovery, spark, data_dir, out_dir)


def _run_backfill(
    job: type[StreamJob], spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return job(
        Warehouse(spark, data_dir), out_dir or create_scratch_folder(spark)
    ).backfill()
