"""Queries that validate and parse raw search API responses."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from venuedex.operators import responses, results
from venuedex.operators.responses import MAP_API, WEB_API
from venuedex.session import run_concurrently
from venuedex.sources.exports import save_table
from venuedex.sources.scratch import create_scratch_folder
from venuedex.sources.warehouse import Warehouse


def response_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return failed or unparseable responses with their quarantine reason.

    Every distinct response is written with its payload, in a single pass, to the
    ``responses/<api>/verdict=validated`` or ``responses/<api>/verdict=quarantine`` partition.
    """
    warehouse = Warehouse(spark, data_dir)
    output_path = out_dir or create_scratch_folder(spark)

    def validate_and_save(api: responses.SearchApi) -> DataFrame:
        flagged = responses.with_error_reason(
            warehouse[api.table].dropDuplicates(["response_id"]), api
        )
        classified = flagged.selectExpr(
            "*", "IF(reason IS NULL, 'validated', 'quarantine') AS verdict"
        )
        saved = save_table(
            classified, output_path, f"responses/{api.name}", partition_by="verdict"
        )
        quarantined = saved.filter("verdict = 'quarantine'")
        payload_size = "bigint(octet_length(payload)) AS payload_bytes"
        return quarantined.selectExpr(
            f"'{api.name}' AS api",
            "response_id",
            "run_id",
            "reason",
            "error",
            payload_size,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(validate_and_save, api) for api in responses.APIS)
        ),
    )


def map_page_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map page's acceptance status. Pagination follows next-page tokens until a page fails or is empty."""
    return responses.page_statuses(Warehouse(spark, data_dir)[MAP_API.table], MAP_API)


def web_page_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's acceptance status. A search ends at ten pages or its first partial, empty or failed one."""
    return responses.page_statuses(
        Warehouse(spark, data_dir)[WEB_API.table], WEB_API
    ).drop("has_next")


def map_places_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid map responses into one listing row per place."""
    places = responses.all_results(Warehouse(spark, data_dir)[MAP_API.table], MAP_API)
    return results.with_place_columns(places).selectExpr(
        "response_id",
        "position",
        "query_type AS dataset",
        *results.PLACE_COLUMNS,
        "scraped_at",
    )


def web_hits_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid web responses into one row per hit, with its title, description and full snippet text."""
    hits = responses.all_results(Warehouse(spark, data_dir)[WEB_API.table], WEB_API)
    lineage_columns = (
        "response_id",
        "position",
        "run_id",
        "source",
        "query_type",
        "neighborhood",
    )
    return results.with_hit_columns(hits).selectExpr(
        *lineage_columns, "name", "url", "description", "all_text", "scraped_at"
    )


def snippet_fields_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first phone number, rating and address from each hit's snippet text."""
    warehouse = Warehouse(spark, data_dir)
    hits = results.with_hit_columns(
        responses.all_results(warehouse[WEB_API.table], WEB_API)
    )
    extracted = results.with_snippet_fields(hits, warehouse.city)
    return extracted.selectExpr("response_id", "position", "phone", "rating", "address")
