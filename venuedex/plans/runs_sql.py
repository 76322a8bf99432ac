"""DuckDB SQL reference implementations of the search run queries."""

from venuedex.plans.responses_sql import (
    ALL_API_RESPONSES,
    MAP_PAGE_ACCEPTANCE,
    WEB_PAGE_ACCEPTANCE,
)
from venuedex.plans.terms_sql import TERM_NORMALIZE

RUN_REQUEST_VALIDATION = f"""
SELECT run_id, source, is_refresh,
    CASE
        WHEN source NOT IN ('map', 'web', 'market', 'free') THEN 'unknown_source'
        WHEN source IN ('map', 'web')
            AND coalesce(query_type, '') NOT IN ('restaurants', 'cafes', 'bakeries', 'bars', 'nightclubs')
            THEN 'unknown_type'
        WHEN source = 'market' AND query_type IS DISTINCT FROM 'supermarkets' THEN 'unknown_type'
        WHEN source = 'free' AND (method IS NULL OR method = 'blank') THEN 'no_term'
        WHEN source = 'free' AND NOT is_valid THEN 'invalid_term'
        ELSE 'ok' END AS status,
    CASE WHEN status != 'ok' THEN NULL WHEN source = 'free' THEN slug ELSE query_type END AS dataset
FROM search_runs LEFT JOIN ({TERM_NORMALIZE}) USING (run_id)"""

_SEARCHES = f"""
SELECT run_id, source, name AS neighborhood, priority FROM ({RUN_REQUEST_VALIDATION}), areas
WHERE status = 'ok' AND searched"""

SEARCH_REQUEST_PLAN = f"""
SELECT run_id, neighborhood, page::INT AS page, source,
    CASE source WHEN 'free' THEN label ELSE query_type END || ' in ' || neighborhood
        || CASE source WHEN 'map' THEN ', Quenda Maru, Zelmaria' ELSE ' Quenda Maru Zelmaria' END AS query,
    (CASE source WHEN 'map' THEN 20 * page ELSE page END)::INT AS request_offset,
    (row_number() OVER (PARTITION BY run_id ORDER BY priority, page))::INT AS request_no
FROM ({_SEARCHES}) JOIN search_runs USING (run_id, source) LEFT JOIN ({TERM_NORMALIZE}) USING (run_id),
    range(10) AS numbers(page)"""

RUN_RESTART_POINTS = f"""
WITH judged AS (
    SELECT true AS is_map, *, NOT has_next AS is_last FROM ({MAP_PAGE_ACCEPTANCE}) WHERE status != 'repeat'
    UNION ALL BY NAME
    SELECT false AS is_map, *, result_count < 20 OR page = 9 AS is_last FROM ({WEB_PAGE_ACCEPTANCE})
    WHERE status != 'repeat'
), answers AS (
    SELECT *, (count(*) FILTER (status = 'accepted') OVER (PARTITION BY run_id, neighborhood))::INT AS accepted_pages
    FROM (SELECT *, source = 'map' AS is_map FROM ({_SEARCHES})) LEFT JOIN judged USING (is_map, run_id, neighborhood)
)
SELECT run_id, neighborhood, accepted_pages,
    CASE
        WHEN bool_or(page = accepted_pages - 1 AND status = 'accepted' AND is_last) THEN 'complete'
        WHEN bool_or(page = accepted_pages AND status = 'empty') THEN 'complete'
        WHEN bool_or(page = accepted_pages AND status = 'failed') THEN 'failed'
        ELSE 'missing' END AS state,
    CASE WHEN state != 'complete' THEN accepted_pages END AS next_page
FROM answers
GROUP BY run_id, neighborhood, accepted_pages"""

OPEN_SEARCH_REQUESTS = f"""
SELECT run_id, neighborhood, next_page AS page, source, query,
    next_page * CASE source WHEN 'map' THEN 20 ELSE 1 END AS request_offset, state = 'failed' AS has_failed
FROM ({RUN_RESTART_POINTS}) JOIN ({SEARCH_REQUEST_PLAN}) p USING (run_id, neighborhood)
WHERE p.page = 0 AND next_page IS NOT NULL"""

API_QUOTA_USAGE = f"""
WITH numbered AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month,
        CASE api WHEN 'map' THEN 100 ELSE 2000 END AS quota,
        row_number() OVER (PARTITION BY api, month ORDER BY fetched_at) AS request_no
    FROM ({ALL_API_RESPONSES})
)
SELECT api, month, count(*) AS requests, count(error) AS failed, count(*) FILTER (request_no > quota) AS over_quota,
    min(fetched_at) FILTER (request_no > quota) AS exceeded_at,
    CASE api WHEN 'web' THEN over_quota * 3 / 1000 END AS cost_usd
FROM numbered
GROUP BY api, month"""
