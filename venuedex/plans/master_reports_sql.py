"""DuckDB SQL equivalents of the master directory reports."""

from venuedex.plans.master_sql import (
    HAS_BAD_DOMAIN,
    LISTINGS_CLEAN,
    LISTINGS_UNION,
    MASTER_ROWS,
    RESOLVED_LISTINGS,
)

_RANKED_LISTINGS = f"""
SELECT *, lower(name) AS name_key, count(*) OVER (PARTITION BY name_key, neighborhood) AS group_size,
    row_number() OVER (PARTITION BY name_key, neighborhood ORDER BY scraped_at DESC NULLS LAST, source_rank, row_id)
        AS place
FROM ({RESOLVED_LISTINGS})"""

MASTER_TOP_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{column}' AS dimension, (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS position,
    {column} AS value, count(*) AS venues
FROM ({MASTER_ROWS}) WHERE {column} != ''
GROUP BY {column}
QUALIFY position <= {limit}"""
    for column, limit in (("neighborhood", 15), ("category", 10))
)

MASTER_STAGE_COUNTS = f"""
SELECT source_rank, count(*) AS input_rows, count(*) FILTER (is_bad) AS bad_domain_rows,
    count(*) FILTER (NOT is_bad AND c.name IS NULL) AS nameless_rows,
    count(c.name) - count(m.name) AS duplicate_rows, count(m.name) AS kept_rows
FROM (SELECT source_rank, row_id, {HAS_BAD_DOMAIN} AS is_bad FROM ({LISTINGS_UNION}))
    LEFT JOIN ({LISTINGS_CLEAN}) c USING (source_rank, row_id)
    LEFT JOIN ({MASTER_ROWS}) m USING (source_rank, row_id)
GROUP BY source_rank"""

DUPLICATE_LINEAGE = f"""
WITH ranked AS ({_RANKED_LISTINGS})
SELECT d.source_rank, d.row_id, k.source_rank AS kept_source_rank, k.row_id AS kept_row_id, d.group_size,
    CASE WHEN d.scraped_at IS NOT DISTINCT FROM k.scraped_at THEN 'tie' ELSE 'older' END AS reason,
    coalesce(d.phone != '' AND k.phone != '' AND d.phone != k.phone, false) AS phone_differs,
    coalesce(d.website_url != '' AND k.website_url != '' AND d.website_url != k.website_url, false) AS website_differs
FROM ranked d JOIN ranked k USING (name_key, neighborhood)
WHERE d.place > 1 AND k.place = 1"""

_GOLDEN_RECORD_COLUMNS = ", ".join(
    f"arg_min({column}, place) FILTER ({column} != '') AS {column}"
    for column in (
        "category",
        "full_address",
        "phone",
        "website_url",
        "google_maps_url",
        "links_on_site",
    )
)

MASTER_GOLDEN_RECORD = f"""
SELECT arg_min(name, place) AS name, neighborhood, {_GOLDEN_RECORD_COLUMNS},
    first(rating ORDER BY place) FILTER (rating IS NOT NULL) AS rating,
    first(review_count ORDER BY place) FILTER (rating IS NOT NULL) AS review_count,
    count(*) AS merged_rows, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM ({_RANKED_LISTINGS})
GROUP BY name_key, neighborhood"""

TOP_RATED_PER_AREA = f"""
SELECT neighborhood, source_rank, (row_number() OVER best_first)::INT AS position, name, rating, review_count
FROM ({MASTER_ROWS}) WHERE rating BETWEEN 1 AND 5
WINDOW best_first AS (PARTITION BY neighborhood, source_rank ORDER BY rating DESC, review_count DESC NULLS LAST, name)
QUALIFY position <= 10"""

MASTER_COVERAGE_TOTALS = f"""
SELECT coalesce(m.neighborhood, 'ALL') AS neighborhood, coalesce(m.source_rank, -1) AS source_rank, count(*) AS venues,
    count(*) FILTER (phone != '') AS with_phone, count(*) FILTER (website_url LIKE 'http%') AS with_website,
    count(*) FILTER (rating BETWEEN 1 AND 5) AS rated, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM ({MASTER_ROWS}) m
GROUP BY CUBE (m.neighborhood, m.source_rank)"""

GAZETTEER_CANDIDATES = f"""
SELECT neighborhood, count(*) AS listings, count(DISTINCT lower(name)) AS venues,
    count(DISTINCT source_rank)::INT AS datasets, row_number() OVER (ORDER BY venues DESC, neighborhood) AS position
FROM ({RESOLVED_LISTINGS}) WHERE method = 'own'
GROUP BY neighborhood"""
