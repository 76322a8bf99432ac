"""Normalize stored listings from all sources to a common schema, from tables or CSV content."""

from pyspark.sql import DataFrame

from venuedex.functions import formats, text
from venuedex.operators.columns import assign, assign_without_pushdown
from venuedex.operators.csv_chunks import (
    CHUNK_BYTES,
    WHOLE_FILE,
    split_into_record_batches,
)

# Files this small hold at most a byte order mark and a line break.
EMPTY_FILE_BYTES = 10

# Maps each listing column to its CSV header aliases and its parser.
_FILE_COLUMNS = {
    "name": (["name"], text.missing_to_null),
    "description": (["description"], text.missing_to_null),
    "category": (["category"], text.missing_to_null),
    "neighborhood": (["neighborhood"], text.missing_to_null),
    "full_address": (["full_address", "address"], text.missing_to_null),
    "phone": (["phone"], text.missing_to_null),
    "rating": (["rating"], formats.decimal),
    "review_count": (["review_count"], formats.integer),
    "website_url": (["website", "url", "website_url"], text.missing_to_null),
    "google_maps_url": (["google_maps_url"], text.missing_to_null),
    "links_on_site": (["links_on_site"], text.missing_to_null),
    "scraped_at": (["scraped_at"], formats.iso_timestamp),
}


def union_listings(map_listings: DataFrame, web_venues: DataFrame) -> DataFrame:
    """Union map listings and web venues with common ``source``, ``website_url`` and ``full_address`` columns."""
    map_rows = map_listings.selectExpr(
        "'map' AS source", "* EXCEPT (website)", "website AS website_url"
    )
    web_rows = web_venues.withColumnsRenamed(
        {"url": "website_url", "address": "full_address"}
    )
    return map_rows.unionByName(web_rows, allowMissingColumns=True)


def parse_records(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse CSV ``content`` into one typed listing per record. Columns are matched by header; missing ones are null.

    A malformed record keeps its record number, but has null listing columns, a ``fault`` and its raw text in
    ``record``. Files that exceed ``chunk_bytes`` or are already chunked are parsed in parallel.
    """
    chunk_expr = "chunk" if "chunk" in files.columns else f"{WHOLE_FILE} AS chunk"
    files = files.selectExpr("file_id", "source", "dataset", "content", chunk_expr)
    non_empty_files = files.filter(
        f"chunk IS NOT NULL OR octet_length(content) > {EMPTY_FILE_BYTES}"
    )
    with_header = assign_without_pushdown(
        split_into_record_batches(non_empty_files, chunk_bytes),
        header=formats.parse_csv_fields("get(lines, 0)"),
    )
    column_indices = ", ".join(
        _header_index(aliases) for aliases, _ in _FILE_COLUMNS.values()
    )
    records = assign_without_pushdown(
        with_header, width="size(header)", places=f"array({column_indices})"
    ).selectExpr(
        "file_id",
        "source",
        "dataset",
        "width",
        "places",
        "skipped",
        "posexplode(lines) AS (place, record)",
    )
    validated = assign(
        assign_without_pushdown(
            records.filter("place > 0"), fields=formats.parse_csv_fields("record")
        ),
        record_no="skipped + place",
        fault="CASE WHEN fields IS NULL THEN 'unclosed_quote' WHEN size(fields) != width THEN 'field_count' END",
    )
    columns = [
        f"IF(fault IS NULL, {parse(f'get(fields, places[{index}])')}, NULL) AS {name}"
        for index, (name, (_, parse)) in enumerate(_FILE_COLUMNS.items())
    ]
    return validated.selectExpr(
        "file_id",
        "record_no",
        "source",
        "dataset",
        *columns,
        "fault",
        "IF(fault IS NULL, NULL, record) AS record",
    )


def _header_index(aliases: list[str]) -> str:
    """Build a SQL expression for the zero-based index in ``header`` of the first matching alias, or null."""
    positions = ", ".join(
        f"nullif(array_position(header, '{alias}'), 0)" for alias in aliases
    )
    return f"int(coalesce({positions})) - 1"
