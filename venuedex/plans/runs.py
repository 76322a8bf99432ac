"""Operational queries for search runs: validation, request planning, restart points and API quota usage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import times
from venuedex.operators import responses
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_dimension
from venuedex.operators.ranking import top_n_per_group
from venuedex.operators.requests import expand_by_district, request_columns
from venuedex.operators.terms import validate_runs
from venuedex.sources.exports import save_table
from venuedex.sources.scratch import checkpoint, create_scratch_folder
from venuedex.sources.warehouse import Warehouse

# Monthly free request quota of each API, and the web API's overage price.
MAP_QUOTA = 100
WEB_QUOTA = 2000
WEB_USD_PER_1000 = 3


def run_request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each requested run's validation status and target dataset, and write rejected runs to ``refused``."""
    runs = checkpoint(_load_validated_runs(Warehouse(spark, data_dir)).drop("term"))
    save_table(
        runs.filter("status != 'ok'").drop("dataset"),
        out_dir or create_scratch_folder(spark),
        "refused",
    )
    return runs


def search_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that each valid run may make: ten result pages per searched district."""
    warehouse = Warehouse(spark, data_dir)
    pages = _build_searches(warehouse).selectExpr(
        "*", f"explode(sequence(0, {responses.MAX_WEB_PAGES - 1})) AS page"
    )
    request_no = f"district_no * {responses.MAX_WEB_PAGES} + page + 1 AS request_no"
    return pages.selectExpr("run_id", *request_columns(warehouse.city), request_no)


def run_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search state per valid run and district, with the page to resume from if it is incomplete."""
    searches = _get_search_states(Warehouse(spark, data_dir))
    next_page = "IF(state = 'complete', NULL, accepted_pages) AS next_page"
    return searches.selectExpr(
        *responses.SEARCH_KEY, "accepted_pages", "state", next_page
    )


def open_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next request of every incomplete search, as a work queue for the search API client."""
    warehouse = Warehouse(spark, data_dir)
    incomplete = (
        _get_search_states(warehouse)
        .filter("state != 'complete'")
        .withColumnRenamed("accepted_pages", "page")
    )
    return incomplete.selectExpr(
        "run_id", *request_columns(warehouse.city), "state = 'failed' AS has_failed"
    )


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly request counts per API, with the time the free quota was exceeded and the overage cost."""
    warehouse = Warehouse(spark, data_dir)
    columns = ("response_id", "fetched_at", "error IS NOT NULL AS has_failed")
    api_dfs = [
        warehouse[api.table].selectExpr(f"'{api.name}' AS api", *columns)
        for api in responses.APIS
    ]
    requests = checkpoint(
        assign(
            reduce(DataFrame.union, api_dfs).distinct(),
            hour=times.utc_hour("fetched_at"),
        )
    )
    hourly = aggregate_by(
        requests, ["api", "hour"], requests="count(*)", failed="count_if(has_failed)"
    )
    hourly = assign(hourly, month=times.utc_month("hour"))

    quota = f"IF(api = 'map', {MAP_QUOTA}, {WEB_QUOTA})"
    monthly = aggregate_by(
        hourly, ["api", "month"], requests="sum(requests)", failed="sum(failed)"
    )
    monthly = assign(monthly, over_quota=f"greatest(requests - {quota}, 0)")

    # Window partitions are bounded by the hours in a month. Only rank requests in the hour the quota was exceeded.
    remaining_quota = f"{quota} + requests - sum(requests) OVER (PARTITION BY api, month ORDER BY hour)"
    cutoff_hours = assign(hourly, still_free=remaining_quota).filter(
        "still_free BETWEEN 0 AND requests - 1"
    )
    cutoff_requests = join_dimension(
        requests, cutoff_hours, ["api", "hour"], spread_by="response_id"
    )
    earliest = top_n_per_group(
        cutoff_requests, ["api", "hour"], "fetched_at", max(MAP_QUOTA, WEB_QUOTA) + 1
    )
    exceeded = earliest.filter("position = still_free + 1").selectExpr(
        "api", "month", "fetched_at AS exceeded_at"
    )
    usage = monthly.join(exceeded, ["api", "month"], "left")
    return assign(
        usage, cost_usd=f"IF(api = 'web', over_quota * {WEB_USD_PER_1000} / 1000, NULL)"
    )


def _load_validated_runs(warehouse: Warehouse) -> DataFrame:
    return validate_runs(warehouse["search_runs"], warehouse["term_requests"])


def _build_searches(warehouse: Warehouse) -> DataFrame:
    """Return one row per valid run and searched district, numbered from 0 in district priority order."""
    return expand_by_district(
        _load_validated_runs(warehouse).filter("status = 'ok'"),
        warehouse["areas"],
        spread_by="run_id",
    )


def _get_search_states(warehouse: Warehouse) -> DataFrame:
    """Return each search with its ``accepted_pages`` and ``state``: 'complete', 'failed' or 'missing'."""

    def get_page_statuses(api: responses.SearchApi) -> DataFrame:
        pages = responses.resolve_pagination(
            responses.parse_pages(warehouse[api.table], api, fields=())
        )
        return pages.selectExpr(
            f"'{api.name}' AS api", *responses.SEARCH_KEY, "status", "has_next"
        )

    progress = aggregate_by(
        reduce(DataFrame.union, map(get_page_statuses, responses.APIS)),
        ["api", *responses.SEARCH_KEY],
        pages="int(count_if(status = 'accepted'))",
        is_complete="bool_or(status = 'empty' OR (status = 'accepted' AND NOT has_next))",
        has_failed="bool_or(status = 'failed')",
    )
    searches = assign(
        _build_searches(warehouse), api="IF(source = 'map', 'map', 'web')"
    )
    return searches.join(progress, ["api", *responses.SEARCH_KEY], "left").selectExpr(
        "* EXCEPT (pages, is_complete, has_failed)",
        "coalesce(pages, 0) AS accepted_pages",
        "CASE WHEN is_complete THEN 'complete' WHEN has_failed THEN 'failed' ELSE 'missing' END AS state",
    )
