"""DuckDB SQL equivalents of the search jobs."""

from venuedex.plans.arrivals_sql import MAP_FIRST_ARRIVALS, WEB_FIRST_ARRIVALS
from venuedex.plans.common_sql import map_link, title, null_if_nan
from venuedex.plans.links_sql import SITE_LINK_SELECTION, is_pending
from venuedex.plans.responses_sql import (
    MAP_PLACES_PARSE,
    SNIPPET_FIELDS_EXTRACT,
    WEB_HITS_PARSE,
)
from venuedex.plans.terms_sql import TERM_NORMALIZE

FIRST_PLACES = f"""
SELECT 'map' AS source, p.*, name_key, is_new
FROM ({MAP_FIRST_ARRIVALS}) JOIN ({MAP_PLACES_PARSE}) p USING (response_id, position)"""

FIRST_HITS = f"""
SELECT f.*, name, url, description, address, phone, rating,
    CASE f.source
        WHEN 'web' THEN upper(rtrim(dataset, 's')[1]) || lower(rtrim(dataset, 's')[2:])
        WHEN 'market' THEN 'Supermarket'
        ELSE {title('label')} END AS category,
    CASE WHEN f.source != 'web' THEN {map_link('name', 'f.neighborhood')} END AS google_maps_url
FROM ({WEB_FIRST_ARRIVALS}) f
    JOIN ({WEB_HITS_PARSE}) USING (response_id, position)
    JOIN ({SNIPPET_FIELDS_EXTRACT}) USING (response_id, position)
    LEFT JOIN ({TERM_NORMALIZE}) USING (run_id)"""

_MAP_COLUMNS = """
    dataset, row_id, name, category, neighborhood, full_address, rating, review_count, phone, website, links_on_site,
    google_maps_url, scraped_at"""
_VENUE_COLUMNS = "dataset, row_id, name, url, description, category, neighborhood, address, phone, rating"


def rows_after_job(source: str, refreshed_datasets: tuple[str, ...] = ()) -> str:
    """Build SQL for a source's rows after an incremental run, or after a full refresh of the given datasets."""
    stored_sql = (
        "SELECT 'map' AS source, * FROM map_listings"
        if source == "map"
        else "SELECT * FROM web_venues"
    )
    first_seen_sql, url_col = (
        (FIRST_PLACES, "website") if source == "map" else (FIRST_HITS, "url")
    )
    links_col = {"market": "market_links", "free": "free_links"}.get(
        source, "all_links"
    )
    dataset_filter = (
        f"dataset IN {list(refreshed_datasets)}" if refreshed_datasets else "true"
    )
    return f"""
WITH merged AS (
    SELECT * FROM ({stored_sql}) WHERE {f'NOT {dataset_filter}' if refreshed_datasets else 'true'}
    UNION ALL BY NAME
    SELECT * FROM ({first_seen_sql}) WHERE {dataset_filter if refreshed_datasets else 'is_new'}
)
SELECT m.* REPLACE (
    {null_if_nan('rating')} AS rating,
    CASE WHEN {dataset_filter} AND {is_pending(f'm.{url_col}', 'source')} THEN coalesce({links_col}, '') ELSE links_on_site END
        AS links_on_site)
FROM merged m LEFT JOIN ({SITE_LINK_SELECTION}) s ON s.url = m.{url_col}
WHERE source = '{source}'"""


MAP_DIRECTORY_BUILD = f"SELECT {_MAP_COLUMNS} FROM ({rows_after_job('map')})"

MAP_DIRECTORY_REFRESH = (
    f"SELECT {_MAP_COLUMNS} FROM ({rows_after_job('map', ('cafes', 'bars'))})"
)

WEB_DIRECTORY_BUILD = (
    f"SELECT {_VENUE_COLUMNS}, links_on_site, scraped_at FROM ({rows_after_job('web')})"
)

WEB_DIRECTORY_REFRESH = f"""
SELECT {_VENUE_COLUMNS}, links_on_site, scraped_at FROM ({rows_after_job('web', ('bars', 'nightclubs'))})"""

SUPERMARKET_DIRECTORY_BUILD = f"""
SELECT {_VENUE_COLUMNS}, google_maps_url, links_on_site, scraped_at FROM ({rows_after_job('market')})"""

FREE_TEXT_DIRECTORY_BUILD = f"""
SELECT {_VENUE_COLUMNS}, google_maps_url, links_on_site, scraped_at FROM ({rows_after_job('free')})"""
