"""DuckDB reference SQL for the arrival queries."""

from venuedex.plans.common_sql import (
    clean,
    is_aggregator,
    trim,
    null_if_missing,
    null_if_nan,
)
from venuedex.plans.responses_sql import (
    ACCEPTED_HITS,
    ACCEPTED_PLACES,
    MAP_PAGE_ACCEPTANCE,
    WEB_PAGE_ACCEPTANCE,
)
from venuedex.plans.terms_sql import TERM_NORMALIZE

_NAMED_LISTINGS = (
    f"SELECT *, {trim('name')} AS name_key FROM map_listings WHERE name_key != ''"
)

MAP_FIRST_ARRIVALS = f"""
SELECT dataset, name_key, response_id, position, scraped_at,
    count(*) OVER (PARTITION BY dataset, name_key) AS sightings,
    NOT EXISTS (SELECT 1 FROM ({_NAMED_LISTINGS}) m WHERE m.dataset = p.dataset AND m.name_key = p.name_key) AS is_new
FROM ({ACCEPTED_PLACES}) p
QUALIFY row_number() OVER (PARTITION BY dataset, name_key ORDER BY scraped_at, response_id, position) = 1"""

WEB_FIRST_ARRIVALS = f"""
WITH venues AS (
    SELECT h.*, CASE source WHEN 'free' THEN slug ELSE query_type END AS dataset
    FROM ({ACCEPTED_HITS}) h LEFT JOIN ({TERM_NORMALIZE}) USING (run_id)
    WHERE (source != 'free' OR is_valid) AND NOT {is_aggregator('h.url', 'h.source')}
)
SELECT source, dataset, url_key, response_id, position, neighborhood, scraped_at,
    count(*) OVER (PARTITION BY source, dataset, url_key) AS sightings,
    NOT EXISTS (
        SELECT 1 FROM web_venues w WHERE w.source = v.source AND w.dataset = v.dataset AND {trim('w.url')} = v.url_key
    ) AS is_new
FROM venues v
QUALIFY row_number() OVER (PARTITION BY source, dataset, url_key ORDER BY scraped_at, response_id, position) = 1"""

PAGE_YIELD_COUNTERS = " UNION ALL ".join(
    f"""
SELECT '{api}' AS api, response_id, run_id, p.neighborhood, page, result_count, count(*) FILTER (is_new) AS new_count
FROM ({acceptance_sql}) p LEFT JOIN ({first_arrivals_sql}) USING (response_id)
WHERE status = 'accepted'
GROUP BY ALL"""
    for api, acceptance_sql, first_arrivals_sql in (
        ("map", MAP_PAGE_ACCEPTANCE, MAP_FIRST_ARRIVALS),
        ("web", WEB_PAGE_ACCEPTANCE, WEB_FIRST_ARRIVALS),
    )
)

MAP_RESUME_AFTER_STOP = f"""
WITH early_responses AS (
    SELECT * FROM map_responses WHERE landed_at < TIMESTAMPTZ '2026-04-15 00:00:00+00'
), saved AS (
    SELECT *, 1 AS load_no FROM ({MAP_FIRST_ARRIVALS.replace('map_responses', 'early_responses')}) WHERE is_new
    UNION ALL
    SELECT *, 2 FROM ({MAP_FIRST_ARRIVALS}) WHERE is_new
)
SELECT dataset, name_key, load_no, response_id, position, scraped_at FROM saved
QUALIFY row_number() OVER (PARTITION BY dataset, name_key ORDER BY load_no) = 1"""

MAP_REFRESH_REPLAY = f"""
WITH resets AS (
    SELECT query_type AS dataset, max(started_at) AS reset_at FROM search_runs WHERE source = 'map' AND is_refresh
    GROUP BY query_type
), candidates AS (
    SELECT dataset, name_key, row_id, scraped_at, reset_at
    FROM ({_NAMED_LISTINGS}) LEFT JOIN resets USING (dataset) WHERE reset_at IS NULL
    UNION ALL BY NAME
    SELECT dataset, name_key, response_id, position, scraped_at, reset_at
    FROM ({ACCEPTED_PLACES}) LEFT JOIN resets USING (dataset) WHERE reset_at IS NULL OR scraped_at >= reset_at
)
SELECT dataset, name_key, row_id, response_id, position, scraped_at, reset_at FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY dataset, name_key ORDER BY row_id NULLS LAST, scraped_at, response_id, position) = 1"""

_DIFF_COLUMNS = f"""
    dataset, name_key, true AS present, {null_if_missing(trim('phone'))} AS phone,
    {null_if_missing(trim('website'))} AS website, {null_if_nan('rating')} AS rating"""

MAP_STORE_DIFF = f"""
WITH o AS (
    SELECT {_DIFF_COLUMNS} FROM ({_NAMED_LISTINGS})
    QUALIFY row_number() OVER (PARTITION BY dataset, name_key ORDER BY row_id) = 1
), n AS (
    SELECT {_DIFF_COLUMNS} FROM ({ACCEPTED_PLACES})
    QUALIFY row_number() OVER (
        PARTITION BY dataset, name_key ORDER BY scraped_at DESC, response_id DESC, position DESC) = 1
)
SELECT dataset, name_key,
    CASE
        WHEN o.present IS NULL THEN 'added'
        WHEN n.present IS NULL THEN 'unseen'
        WHEN (o.phone, o.website, o.rating) IS NOT DISTINCT FROM (n.phone, n.website, n.rating) THEN 'same'
        ELSE 'changed' END AS status,
    o.phone AS old_phone, n.phone AS new_phone, o.website AS old_website, n.website AS new_website,
    o.rating AS old_rating, n.rating AS new_rating
FROM o FULL JOIN n USING (dataset, name_key)"""

VENUE_CHANGE_HISTORY = f"""
WITH marked AS (
    SELECT *, lag((phone, website, rating)) OVER venue IS DISTINCT FROM (phone, website, rating) AS is_change
    FROM ({ACCEPTED_PLACES})
    WINDOW venue AS (PARTITION BY dataset, name_key ORDER BY scraped_at, response_id, position)
), versioned AS (
    SELECT *, (count(*) FILTER (is_change) OVER venue)::INT AS version
    FROM marked
    WINDOW venue AS (PARTITION BY dataset, name_key ORDER BY scraped_at, response_id, position)
)
SELECT dataset, name_key, version, phone, website, rating, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY dataset, name_key ORDER BY version) AS valid_to, count(*) AS sightings
FROM versioned
GROUP BY dataset, name_key, version, phone, website, rating"""

MAP_BRANCH_RECOVERY = f"""
WITH places AS (
    SELECT *, lower({clean('full_address')}) AS address_key FROM ({ACCEPTED_PLACES})
), kept AS (
    SELECT dataset, name_key, lower({clean('full_address')}) AS address_key FROM ({_NAMED_LISTINGS})
    UNION
    SELECT dataset, name_key, address_key
    FROM places SEMI JOIN (SELECT * FROM ({MAP_FIRST_ARRIVALS}) WHERE is_new) USING (response_id, position)
)
SELECT dataset, name_key, address_key, count(*) OVER (PARTITION BY dataset, name_key, address_key) AS sightings,
    response_id, position, name, category, neighborhood, full_address, rating, review_count, phone, website,
    google_maps_url, scraped_at
FROM places
    SEMI JOIN (SELECT * FROM kept WHERE address_key != '') USING (dataset, name_key)
    ANTI JOIN kept USING (dataset, name_key, address_key)
WHERE address_key != ''
QUALIFY row_number() OVER (
    PARTITION BY dataset, name_key, address_key ORDER BY scraped_at, response_id, position) = 1"""
