"""DuckDB SQL equivalents of the master directory build and its intermediate stages."""

from venuedex.plans.common_sql import clean, title, null_if_nan
from venuedex.plans.directories_sql import rows_after_job

_COLUMNS_TO_CLEAN = (
    "name",
    "category",
    "neighborhood",
    "full_address",
    "phone",
    "website_url",
    "links_on_site",
)


def _build_union_sql(
    map_relation: str, web_relation: str, identity: str = "row_id"
) -> str:
    return f"""
SELECT list_position(['restaurants', 'cafes', 'bakeries'], dataset) - 1 AS source_rank, {identity}, name, category,
    neighborhood, full_address, phone, {null_if_nan('rating')} AS rating, review_count, website AS website_url,
    google_maps_url, links_on_site, 'Google Maps / SerpApi' AS source, scraped_at
FROM {map_relation} WHERE source_rank IS NOT NULL
UNION ALL
SELECT list_position(['web bars', 'web nightclubs', 'market supermarkets'], w.source || ' ' || dataset) + 2 AS feed,
    {identity}, name, category, neighborhood, address, phone, {null_if_nan('rating')}, NULL, url,
    CASE WHEN feed = 5 THEN google_maps_url END, links_on_site, 'Brave Search API', scraped_at
FROM {web_relation} w WHERE feed IS NOT NULL"""


HAS_BAD_DOMAIN = """
EXISTS (SELECT 1 FROM domain_rules WHERE list_name = 'bad' AND regexp_matches(lower(website_url), pattern))"""


def _build_clean_sql(listings_sql: str) -> str:
    columns = ", ".join(
        f"nullif(nullif({clean(name)}, 'nan'), 'None') AS {name}"
        for name in _COLUMNS_TO_CLEAN
    )
    return f"SELECT * FROM (SELECT * REPLACE ({columns}) FROM ({listings_sql}) WHERE NOT {HAS_BAD_DOMAIN}) WHERE name != ''"


def _build_resolve_sql(listings_sql: str) -> str:
    return rf"""
WITH searched_rows AS (
    SELECT *, lower(coalesce(neighborhood, '')) AS given, (
        SELECT arg_min(a.name, priority) FROM areas a
        WHERE contains(lower(concat(c.full_address, ' ', c.name)), lower(a.name))) AS found
    FROM ({_build_clean_sql(listings_sql)}) c
), judged AS (
    SELECT *, CASE
        WHEN given IN (SELECT lower(name) FROM areas) THEN 'known'
        WHEN found IS NOT NULL THEN 'found'
        WHEN given SIMILAR TO '(?s)nan|.{{0,2}}|\d+|.*(quenda|zelmaria).*' THEN 'unknown'
        ELSE 'own' END AS method
    FROM searched_rows
)
SELECT * EXCLUDE (given, found) REPLACE (
    CASE method WHEN 'unknown' THEN 'Unknown/Other' WHEN 'found' THEN {title('found')} ELSE {title('given')} END
        AS neighborhood)
FROM judged"""


def build_master_sql(listings_sql: str, tie_break: str = "row_id") -> str:
    """Build the SQL that deduplicates the combined listings, keeping the latest row per venue."""
    return f"""
SELECT * EXCLUDE (method) FROM ({_build_resolve_sql(listings_sql)})
QUALIFY row_number() OVER (
    PARTITION BY lower(name), neighborhood ORDER BY scraped_at DESC NULLS LAST, source_rank, {tie_break}) = 1"""


LISTINGS_UNION = _build_union_sql("map_listings", "web_venues")

LISTINGS_CLEAN = _build_clean_sql(LISTINGS_UNION)

RESOLVED_LISTINGS = _build_resolve_sql(LISTINGS_UNION)

NEIGHBORHOOD_RESOLVE = (
    f"SELECT source_rank, row_id, neighborhood, method FROM ({RESOLVED_LISTINGS})"
)

MASTER_ROWS = build_master_sql(LISTINGS_UNION)

MASTER_DIRECTORY_BUILD = f"""
SELECT *, row_number() OVER (ORDER BY neighborhood, category NULLS LAST, rating DESC NULLS LAST, name) AS position
FROM ({MASTER_ROWS})"""

_IS_RECENT = "coalesce(scraped_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00', false)"

MASTER_INCREMENTAL_MERGE = f"""
WITH stored AS (SELECT DISTINCT lower(name) AS name_key, neighborhood FROM ({RESOLVED_LISTINGS}) WHERE NOT {_IS_RECENT})
SELECT m.*, CASE WHEN name_key IS NULL THEN 'inserted' WHEN {_IS_RECENT} THEN 'updated' ELSE 'kept' END AS action
FROM ({MASTER_ROWS}) m LEFT JOIN stored s ON name_key = lower(name) AND s.neighborhood = m.neighborhood"""

_LISTINGS_AFTER_SEARCHES = _build_union_sql(
    f"({rows_after_job('map')})",
    f"(({rows_after_job('web')}) UNION ALL ({rows_after_job('market')}))",
    identity="row_id, response_id, position",
)

SEARCH_TO_MASTER = f"""
SELECT name, nullif(category, '') AS category, neighborhood, nullif(full_address, '') AS full_address,
    nullif(phone, '') AS phone, rating, review_count, nullif(website_url, '') AS website_url,
    nullif(google_maps_url, '') AS google_maps_url, nullif(links_on_site, '') AS links_on_site, source, scraped_at
FROM ({build_master_sql(_LISTINGS_AFTER_SEARCHES, 'row_id NULLS LAST, response_id, position')})"""

_LISTINGS_AFTER_REFRESH = _build_union_sql(
    f"({rows_after_job('map', ('cafes',))})",
    f"""(({rows_after_job('web', ('bars', 'nightclubs'))})
        UNION ALL BY NAME (SELECT * FROM web_venues WHERE source = 'market'))""",
    identity="row_id, response_id, position",
)

MASTER_REFRESH_CHANGES = f"""
WITH o AS (
    SELECT lower(name) AS name_key, neighborhood, source_rank AS old_source_rank, row_id AS old_row_id
    FROM ({MASTER_ROWS})
), n AS (
    SELECT lower(name) AS name_key, * FROM ({build_master_sql(_LISTINGS_AFTER_REFRESH, 'row_id NULLS LAST, response_id, position')})
)
SELECT name_key, neighborhood,
    CASE WHEN old_row_id IS NULL THEN 'inserted' WHEN name IS NULL THEN 'deleted'
        WHEN row_id IS NOT NULL THEN 'promoted' ELSE 'replaced' END AS change,
    old_source_rank, old_row_id, source_rank, row_id, name, nullif(category, '') AS category,
    nullif(full_address, '') AS full_address, nullif(phone, '') AS phone, rating, review_count,
    nullif(website_url, '') AS website_url, nullif(google_maps_url, '') AS google_maps_url,
    nullif(links_on_site, '') AS links_on_site, source, scraped_at
FROM o FULL JOIN n USING (name_key, neighborhood)
WHERE (old_source_rank, old_row_id) IS DISTINCT FROM (source_rank, row_id)"""
