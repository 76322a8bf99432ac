"""DuckDB SQL equivalents of the queries over stored datasets."""

from venuedex.plans.common_sql import (
    host,
    to_international_phone,
    is_aggregator,
    map_link,
    missing,
    site,
    trim,
    null_if_missing,
    null_if_nan,
)

STORED_LISTINGS = """
SELECT 'map' AS source, *, website AS url FROM map_listings UNION ALL BY NAME SELECT * FROM web_venues"""

LISTING_VALIDATION = f"""
WITH keyed AS (
    SELECT *, {null_if_missing(trim("CASE source WHEN 'map' THEN name ELSE url END"))} AS merge_key FROM ({STORED_LISTINGS})
), checked AS (
    SELECT source, row_id, dataset,
        {missing(trim('name'))} AS missing_name,
        NOT isnan(rating) AND (rating < 1 OR rating > 5) AS rating_range,
        review_count < 0 AS negative_reviews,
        NOT {missing(trim('url'))} AND url NOT LIKE 'http%' AS bad_url,
        scraped_at IS NULL AS missing_time,
        merge_key IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY source, dataset, merge_key) AS repeated_key
    FROM keyed
)
SELECT source, row_id, rule, dataset
FROM checked UNPIVOT (
    is_broken FOR rule IN (missing_name, rating_range, negative_reviews, bad_url, missing_time, repeated_key))
WHERE is_broken"""

CSV_EXPORT_ROUNDTRIP = f"""
SELECT nullif(dataset, '') AS dataset, row_id, nullif(name, '') AS name, nullif(category, '') AS category,
    nullif(neighborhood, '') AS neighborhood, nullif(full_address, '') AS full_address,
    {null_if_nan('rating')} AS rating, review_count, nullif(phone, '') AS phone, nullif(website, '') AS website,
    nullif(links_on_site, '') AS links_on_site, nullif(google_maps_url, '') AS google_maps_url, scraped_at
FROM map_listings"""

JSON_EXPORT_ROUNDTRIP = f"""
SELECT source, dataset, row_id, name, url, description, category, neighborhood, address, phone,
    {null_if_nan('rating')} AS rating, google_maps_url, links_on_site, scraped_at
FROM web_venues"""

AGGREGATOR_FLAGS = f"""
SELECT url, {host('url')} AS host, {is_aggregator('url', "'web'")} AS for_web,
    {is_aggregator('url', "'market'")} AS for_market, {is_aggregator('url', "'free'")} AS for_free
FROM (SELECT DISTINCT url FROM ({STORED_LISTINGS}) WHERE url IS NOT NULL)"""

MAP_SEARCH_LINKS = f"""
SELECT row_id, {map_link('name', 'neighborhood')} AS google_maps_url
FROM web_venues WHERE coalesce(web_venues.google_maps_url, '') = ''"""

DATASET_COVERAGE_SUMMARY = f"""
SELECT source, dataset, count(*) AS total_rows, count(*) FILTER (NOT isnan(rating)) AS with_rating,
    count(*) FILTER (NOT {missing('phone')}) AS with_phone, count(*) FILTER (url LIKE 'http%') AS with_website,
    count(*) FILTER (NOT {missing('google_maps_url')}) AS with_map_link
FROM ({STORED_LISTINGS})
GROUP BY source, dataset"""

TOP_CATEGORY_TAGS = f"""
WITH pieces AS (SELECT dataset, unnest(string_split(category, ',')) AS piece FROM map_listings),
    tags AS (SELECT dataset, {trim('piece')} AS tag FROM pieces)
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, tag))::INT AS position, tag,
    count(*) AS tag_count
FROM tags WHERE NOT {missing('tag')}
GROUP BY dataset, tag
QUALIFY position <= 8"""

DATASET_NEIGHBORHOOD_COUNTS = f"""
SELECT source, dataset, neighborhood, count(*) AS venues,
    (row_number() OVER (PARTITION BY source, dataset ORDER BY count(*) DESC, neighborhood))::INT AS position
FROM web_venues WHERE NOT {missing('neighborhood')}
GROUP BY source, dataset, neighborhood"""

DEDUP_BY_SITE = f"""
SELECT row_id, source, dataset, {site('url')} AS site, name, url,
    CASE WHEN site IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY source, dataset, site) END AS merged_rows
FROM web_venues
QUALIFY site IS NULL OR row_id = min(row_id) OVER (PARTITION BY source, dataset, site)"""

CROSS_SOURCE_OVERLAP = f"""
WITH m AS (SELECT DISTINCT dataset, {site('website')} AS site, true AS on_map FROM map_listings WHERE site IS NOT NULL),
    w AS (SELECT DISTINCT dataset, {site('url')} AS site, true AS on_web FROM web_venues
        WHERE source = 'web' AND site IS NOT NULL)
SELECT dataset, count(*) FILTER (on_web IS NULL) AS map_only, count(*) FILTER (on_map IS NULL) AS web_only,
    count(*) FILTER (on_map AND on_web) AS in_both, in_both / count(*) AS overlap
FROM m FULL JOIN w USING (dataset, site)
GROUP BY dataset"""

VENUE_IDENTITY_CLUSTERS = rf"""
WITH RECURSIVE members AS (
    SELECT *, row_number() OVER (ORDER BY origin, row_id) AS member
    FROM (SELECT 'map' AS origin, row_id, phone, website AS url FROM map_listings
        UNION ALL SELECT 'web', row_id, phone, url FROM web_venues)
), all_marks AS (
    SELECT member, 'phone' AS kind, {to_international_phone('phone')} AS mark FROM members WHERE mark SIMILAR TO '\+259\d{{9}}'
    UNION ALL
    SELECT member, 'site', {site('url')} AS mark FROM members WHERE mark IS NOT NULL
), marks AS (
    SELECT * FROM all_marks QUALIFY count(*) OVER (PARTITION BY kind, mark) <= 25
), linked AS (
    SELECT DISTINCT a.member AS near, b.member AS far FROM marks a JOIN marks b USING (kind, mark)
), reach AS (
    SELECT member, member AS near FROM members
    UNION
    SELECT member, far FROM reach JOIN linked USING (near)
), clusters AS (
    SELECT member, min(near) AS head, count(*) AS cluster_size FROM reach GROUP BY member
)
SELECT m.origin, m.row_id, h.origin AS cluster_origin, h.row_id AS cluster_row_id, cluster_size
FROM clusters c JOIN members m ON m.member = c.member JOIN members h ON h.member = c.head"""
