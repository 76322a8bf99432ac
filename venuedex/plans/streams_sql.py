"""DuckDB SQL reference queries for the expected output of the streaming jobs once all input is processed."""

from venuedex.plans.contacts_sql import LOGGED_PHONES, SUCCESSFUL_ATTEMPTS
from venuedex.plans.directories_sql import FIRST_HITS, FIRST_PLACES
from venuedex.plans.links_sql import LATEST_GOOD_FETCHES, SITE_LINK_SELECTION
from venuedex.plans.master_sql import MASTER_ROWS
from venuedex.plans.reach_sql import HITS_WITH_SITE
from venuedex.plans.responses_sql import ALL_API_RESPONSES

STREAM_MAP_INGEST = f"""
SELECT dataset, name_key, name, category, neighborhood, full_address, rating, review_count, phone, website,
    google_maps_url, scraped_at
FROM ({FIRST_PLACES}) WHERE is_new"""

STREAM_WEB_INGEST = f"""
SELECT source, dataset, url_key, name, neighborhood, address, phone, rating, scraped_at
FROM ({FIRST_HITS}) WHERE is_new"""

STREAM_MASTER_UPSERT = MASTER_ROWS

STREAM_SITE_LINKS = f"""
SELECT url, fetch_id, fetched_at, all_links AS links_on_site
FROM ({LATEST_GOOD_FETCHES}) JOIN ({SITE_LINK_SELECTION}) USING (url)"""

STREAM_SUPPRESSION_LIST = f"""
SELECT phone, phone IN ({LOGGED_PHONES}) AS in_log, count(attempt_id) AS sends, min(attempted_at) AS first_sent_at
FROM ({LOGGED_PHONES} UNION SELECT phone FROM ({SUCCESSFUL_ATTEMPTS})) LEFT JOIN ({SUCCESSFUL_ATTEMPTS}) USING (phone)
GROUP BY phone"""

STREAM_API_ERROR_HOURS = f"""
SELECT api, fetched_at - to_microseconds(epoch_us(fetched_at) % 3600000000) AS hour_start, count(*) AS requests,
    count(error) AS failed, count(*) FILTER (error = 'HTTP 429') AS rate_limited,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late
FROM ({ALL_API_RESPONSES})
GROUP BY api, hour_start"""

STREAM_RUN_PROGRESS = f"""
SELECT r.run_id, count(response_id) AS responses, count(error) AS failed,
    count(DISTINCT neighborhood)::INT AS districts, max(fetched_at) AS last_fetched_at,
    CASE WHEN responses = 0 THEN 'silent' WHEN districts < 10 THEN 'partial' ELSE 'covered' END AS state
FROM search_runs r
    LEFT JOIN ({ALL_API_RESPONSES}) a ON a.run_id = r.run_id AND fetched_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
GROUP BY r.run_id"""

STREAM_URL_DISCOVERY = f"""
WITH dated AS (
    SELECT source, url_key, make_timestamp(epoch_us(scraped_at))::DATE AS day,
        min(day) OVER (PARTITION BY source, url_key) AS first_day
    FROM ({HITS_WITH_SITE})
)
SELECT source, day, count(*) AS hits, count(DISTINCT url_key) AS urls,
    count(DISTINCT url_key) FILTER (day = first_day) AS new_urls
FROM dated
GROUP BY source, day"""
