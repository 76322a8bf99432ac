"""Parse raw responses from the map and web search APIs and determine which pages to accept."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from venuedex.functions import formats, text
from venuedex.operators.columns import assign, assign_without_pushdown
from venuedex.operators.ranking import first_per_group

PAGE_SIZE = 20
MAX_WEB_PAGES = 10
SEARCH_KEY = ("run_id", "neighborhood")


@dataclass(frozen=True)
class SearchApi:
    """Payload schema and pagination rule of a search API. Expressions reference the parsed payload as ``body``."""

    name: str
    envelope: str
    results: str
    result_fields: Mapping[str, str]
    has_next: str

    @property
    def table(self) -> str:
        return f"{self.name}_responses"

    def body(self, fields: Sequence[str] | None = None) -> str:
        """Return an expression that parses the payload with only the given result fields, or null if unparseable."""
        field_names = self.result_fields if fields is None else fields
        result_schema = ", ".join(
            f"{name} {self.result_fields[name]}" for name in field_names
        )
        return f"IF(error IS NULL, {formats.parse_json_object('payload', self.envelope.format(result_schema))}, NULL)"


MAP_API = SearchApi(
    name="map",
    envelope="local_results array<struct<{}>>, serpapi_pagination struct<next string>",
    results="body.local_results",
    result_fields={
        "title": "string",
        "types": "array<string>",
        "type": "string",
        "address": "string",
        "rating": "double",
        "reviews": "bigint",
        "phone": "string",
        "website": "string",
        "link": "string",
    },
    has_next="coalesce(body.serpapi_pagination.next, '') != ''",
)

WEB_API = SearchApi(
    name="web",
    envelope="web struct<results array<struct<{}>>>",
    results="body.web.results",
    result_fields={
        "title": "string",
        "url": "string",
        "description": "string",
        "extra_snippets": "array<string>",
    },
    has_next=f"coalesce(array_size(body.web.results), 0) >= {PAGE_SIZE} AND page < {MAX_WEB_PAGES - 1}",
)

APIS = (MAP_API, WEB_API)


def with_error_reason(responses: DataFrame, api: SearchApi) -> DataFrame:
    """Add an error ``reason`` column, which is null for valid responses."""
    return assign_without_pushdown(
        responses, reason=_error_reason_expr(api.body(fields=()))
    )


def parse_pages(
    responses: DataFrame,
    api: SearchApi,
    fields: Sequence[str] | None = None,
    *,
    with_reason: bool = False,
) -> DataFrame:
    """Replace the payload with ``results``, ``result_count`` and ``has_next``, all null if it cannot be parsed.

    Parsing runs before any shuffle, so only the requested result ``fields`` are shuffled. ``with_reason`` keeps
    ``error`` and adds the same ``reason`` as ``with_error_reason`` without parsing again.
    """
    return assign_without_pushdown(responses, body=api.body(fields)).selectExpr(
        "* EXCEPT (landed_at, error, payload, body)",
        *(["error", f"{_error_reason_expr('body')} AS reason"] if with_reason else []),
        f"{api.results} AS results",
        f"IF(body IS NULL, NULL, coalesce(array_size({api.results}), 0)) AS result_count",
        f"IF(body IS NULL, NULL, {api.has_next}) AS has_next",
    )


def resolve_pagination(pages: DataFrame) -> DataFrame:
    """Return the first response for each page of each search, with its pagination ``status``.

    A page is reachable if every preceding page had results and ``has_next``. Reachable pages are 'accepted',
    'empty' or 'failed'; the rest are 'unreached'. Responses are deduplicated before the shuffle, so each search's
    window holds one row per sequentially requested page and can spill to disk if needed.
    """
    deduplicated = first_per_group(pages, [*SEARCH_KEY, "page"], "response_id")
    window = f"PARTITION BY {', '.join(SEARCH_KEY)} ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    is_reachable = (
        f"count_if(page >= 0 AND result_count > 0 AND has_next) OVER ({window}) = page"
    )
    return assign(deduplicated, _reached=is_reachable).selectExpr(
        "* EXCEPT (_reached)",
        """CASE
            WHEN NOT _reached THEN 'unreached'
            WHEN result_count IS NULL THEN 'failed'
            WHEN result_count = 0 THEN 'empty'
            ELSE 'accepted'
        END AS status""",
    )


def with_status(pages: DataFrame) -> DataFrame:
    """Add ``status`` to every page, marking later responses for the same page as 'repeat'."""
    statuses = resolve_pagination(pages).selectExpr("response_id", "status")
    return assign(
        pages.join(statuses, "response_id", "left"), status="coalesce(status, 'repeat')"
    )


def page_statuses(responses: DataFrame, api: SearchApi) -> DataFrame:
    """Return each distinct response with its ``status`` and the columns used to derive it."""
    pages = parse_pages(responses, api, fields=())
    return with_status(
        pages.selectExpr(
            "response_id", *SEARCH_KEY, "page", "result_count", "has_next"
        ).distinct()
    )


def accepted_pages(
    responses: DataFrame, api: SearchApi, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the parsed pages whose status is 'accepted'."""
    return (
        resolve_pagination(parse_pages(responses, api, fields))
        .filter("status = 'accepted'")
        .drop("status")
    )


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per ``result``, with a 0-based ``position`` and the fetch time as ``scraped_at``."""
    return pages.selectExpr(
        "* EXCEPT (results, result_count, has_next, fetched_at)",
        "fetched_at AS scraped_at",
        "posexplode(results) AS (position, result)",
    )


def all_results(
    responses: DataFrame, api: SearchApi, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the results of every distinct parseable response, regardless of page status."""
    pages = parse_pages(responses.filter("error IS NULL"), api, fields).filter(
        "result_count > 0"
    )
    return explode_results(pages.dropDuplicates(["response_id"]))


def accepted_results(
    responses: DataFrame, api: SearchApi, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the results from accepted pages."""
    return explode_results(accepted_pages(responses, api, fields))


def _error_reason_expr(body: str) -> str:
    return f"""CASE
        WHEN error IS NOT NULL THEN 'request_error'
        WHEN {body} IS NOT NULL THEN NULL
        WHEN coalesce({text.trim('payload')}, '') = '' THEN 'no_payload'
        ELSE 'bad_json'
    END"""
