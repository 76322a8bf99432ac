"""DuckDB SQL equivalents of the response queries."""

from venuedex.plans.common_sql import (
    SPACE,
    SPACE_CHARACTERS,
    clean,
    is_json_object,
    trim,
)

ALL_API_RESPONSES = "SELECT DISTINCT 'map' AS api, * FROM map_responses UNION ALL SELECT DISTINCT 'web', * FROM web_responses"


def _build_response_body_sql(table: str) -> str:
    body = f"CASE WHEN error IS NULL AND {is_json_object('payload')} THEN payload END"
    return f"SELECT DISTINCT *, {body} AS body FROM {table}"


def _build_page_acceptance_sql(table: str, results_path: str, has_next: str) -> str:
    return f"""
WITH RECURSIVE counted AS (
    SELECT *, CASE WHEN body IS NOT NULL THEN coalesce(json_array_length(body, '{results_path}'), 0)::INT END AS result_count
    FROM ({_build_response_body_sql(table)})
), landed AS (
    SELECT response_id, run_id, neighborhood, page, result_count,
        CASE WHEN body IS NOT NULL THEN {has_next} END AS has_next,
        response_id > min(response_id) OVER (PARTITION BY run_id, neighborhood, page) AS is_repeat
    FROM counted
), reached AS (
    SELECT * FROM landed WHERE page = 0 AND NOT is_repeat
    UNION ALL
    SELECT l.* FROM reached r JOIN landed l ON (l.run_id, l.neighborhood) = (r.run_id, r.neighborhood)
    WHERE l.page = r.page + 1 AND NOT l.is_repeat AND r.result_count > 0 AND r.has_next
)
SELECT * EXCLUDE (is_repeat), CASE
    WHEN is_repeat THEN 'repeat'
    WHEN response_id NOT IN (SELECT response_id FROM reached) THEN 'unreached'
    WHEN result_count IS NULL THEN 'failed'
    WHEN result_count = 0 THEN 'empty'
    ELSE 'accepted' END AS status
FROM landed"""


def _build_explode_results_sql(table: str, results_path: str) -> str:
    return f"""
SELECT *, unnest(results) AS result, unnest(range(len(results)))::INT AS position
FROM (SELECT * EXCLUDE (payload, body), json_extract(body, '{results_path}[*]') AS results FROM ({_build_response_body_sql(table)}))"""


RESPONSE_QUARANTINE = f"""
SELECT api, response_id, run_id,
    CASE
        WHEN error IS NOT NULL THEN 'request_error'
        WHEN coalesce({trim('payload')}, '') = '' THEN 'no_payload'
        ELSE 'bad_json' END AS reason,
    error, strlen(payload) AS payload_bytes
FROM ({ALL_API_RESPONSES})
WHERE error IS NOT NULL OR NOT {is_json_object('payload')}"""

MAP_PAGE_ACCEPTANCE = _build_page_acceptance_sql(
    "map_responses",
    "$.local_results",
    "coalesce(body ->> '$.serpapi_pagination.next', '') != ''",
)

WEB_PAGE_ACCEPTANCE = f"""
SELECT * EXCLUDE (has_next) FROM ({_build_page_acceptance_sql('web_responses', '$.web.results', 'result_count >= 20 AND page < 9')})"""

MAP_PLACES_PARSE = f"""
WITH places AS (
    SELECT *, coalesce(result ->> 'address', '') AS address, string_split(address, ',') AS parts
    FROM ({_build_explode_results_sql('map_responses', '$.local_results')})
)
SELECT response_id, position, query_type AS dataset, coalesce(result ->> 'title', '') AS name,
    coalesce(nullif(array_to_string(result ->> '$.types[*]', ', '), ''), result ->> 'type', '') AS category,
    {trim('coalesce(parts[-2], address)')} AS neighborhood, address AS full_address,
    (result ->> 'rating')::DOUBLE AS rating, (result ->> 'reviews')::BIGINT AS review_count,
    coalesce(result ->> 'phone', '') AS phone, coalesce(result ->> 'website', '') AS website,
    coalesce(result ->> 'link', '') AS google_maps_url, fetched_at AS scraped_at
FROM places"""

WEB_HITS_PARSE = f"""
WITH hits AS (
    SELECT *, coalesce(result ->> 'title', '') AS title,
        list_prepend(coalesce(result ->> 'description', ''), result ->> '$.extra_snippets[*]') AS raw_texts
    FROM ({_build_explode_results_sql('web_responses', '$.web.results')})
), tidied AS (
    SELECT *, CASE source WHEN 'web' THEN raw_texts ELSE list_transform(raw_texts, lambda t: {clean('t')}) END AS texts
    FROM hits
)
SELECT response_id, position, run_id, source, query_type, neighborhood,
    CASE source WHEN 'web' THEN {trim('title')} ELSE {clean('title')} END AS name,
    coalesce(result ->> 'url', '') AS url, texts[1] AS description, array_to_string(texts, ' ') AS all_text,
    fetched_at AS scraped_at
FROM tidied"""

SNIPPET_FIELDS_EXTRACT = rf"""
WITH matches AS (
    SELECT response_id, position, source,
        regexp_extract(all_text, '\+?259[{SPACE_CHARACTERS}\-]?\d[\d{SPACE_CHARACTERS}\-]{{6,}}|\+?0\d{{9}}') AS phone,
        regexp_extract(all_text, '(?i)(\d\.\d){SPACE}*(?:out of 5|stars?|★|/5)', 1) AS rating,
        regexp_extract(
            all_text, '(?i)(?:address|location)[:{SPACE_CHARACTERS}]+([^,\n]{{5,60}}(?:,{SPACE}*Quenda Maru)?)', 1
        ) AS address
    FROM ({WEB_HITS_PARSE})
)
SELECT response_id, position, {trim('phone')} AS phone, try_cast(rating AS DOUBLE) AS rating,
    CASE source WHEN 'web' THEN {trim('address')} ELSE {clean('address')} END AS address
FROM matches"""

ACCEPTED_PLACES = f"""
SELECT *, {trim('name')} AS name_key FROM ({MAP_PLACES_PARSE})
WHERE name_key != '' AND response_id IN (SELECT response_id FROM ({MAP_PAGE_ACCEPTANCE}) WHERE status = 'accepted')"""

ACCEPTED_HITS = f"""
SELECT *, {trim('url')} AS url_key FROM ({WEB_HITS_PARSE})
WHERE url_key != '' AND response_id IN (SELECT response_id FROM ({WEB_PAGE_ACCEPTANCE}) WHERE status = 'accepted')"""
