"""DuckDB SQL equivalents of the contact queries."""

from venuedex.plans.common_sql import to_international_phone, missing, trim
from venuedex.plans.links_sql import LINK_ENRICHMENT_MERGE

LOGGED_PHONES = (
    f"SELECT {trim('line')} AS phone FROM sent_log WHERE {trim('line')} != ''"
)

ATTEMPTS = f"SELECT DISTINCT * REPLACE ({trim('phone')} AS phone) FROM send_attempts"

SUCCESSFUL_ATTEMPTS = (
    f"SELECT * FROM ({ATTEMPTS}) WHERE outcome = 'sent' AND phone != ''"
)

CONTACT_SCREENING = rf"""
WITH contacts AS (SELECT row_id, dataset, name, {to_international_phone('phone')} AS phone FROM map_listings)
SELECT row_id, dataset, phone,
    CASE WHEN {missing('name')} THEN 'Business Owner' ELSE {trim("split_part(name, '|', 1)")} END AS business_name,
    CASE
        WHEN phone IS NULL THEN 'invalid'
        WHEN phone IN ({LOGGED_PHONES}) THEN 'suppressed'
        WHEN row_id > min(row_id) OVER (PARTITION BY dataset, phone) THEN 'repeat'
        ELSE 'due' END AS status,
    coalesce(phone SIMILAR TO '\+259\d{{9}}', false) AS well_formed
FROM contacts"""

CONTACT_RUN_PREPARE = f"""
SELECT phone, row_id, business_name, 'Hello ' || business_name || ', is your menu online?' AS message,
    replace(url_encode(message), '%2F', '/') AS encoded_message
FROM ({CONTACT_SCREENING}) WHERE dataset = 'restaurants' AND status = 'due'"""

CONTACT_RUN_RESUME = f"""
SELECT phone, row_id, business_name, count(attempt_id) AS attempts, max(attempted_at) AS last_attempt_at,
    row_number() OVER (ORDER BY row_id) AS queue_no
FROM ({CONTACT_RUN_PREPARE}) LEFT JOIN ({ATTEMPTS}) USING (phone)
WHERE phone NOT IN (SELECT phone FROM ({SUCCESSFUL_ATTEMPTS}))
GROUP BY phone, row_id, business_name"""

CONTACT_RUN_TOTALS = f"""
WITH outcomes AS (
    SELECT dataset, CASE
        WHEN status != 'due' THEN status
        WHEN phone IN (SELECT phone FROM ({SUCCESSFUL_ATTEMPTS})) THEN 'sent'
        WHEN phone IN (SELECT phone FROM ({ATTEMPTS})) THEN 'tried'
        ELSE 'waiting' END AS result
    FROM ({CONTACT_SCREENING})
)
SELECT dataset, result, count(*) AS contacts FROM outcomes GROUP BY dataset, result"""

SENT_LOG_APPEND = f"""
SELECT phone, false AS is_new FROM ({LOGGED_PHONES})
UNION ALL
SELECT DISTINCT phone, true FROM ({SUCCESSFUL_ATTEMPTS}) WHERE phone NOT IN ({LOGGED_PHONES})"""

REPEAT_CONTACT_AUDIT = f"""
SELECT * FROM (
    SELECT attempt_id, phone, attempted_at, phone IN ({LOGGED_PHONES}) AS in_log, row_number() OVER sends - 1 AS earlier_sends,
        lag(attempted_at) OVER sends AS previous_at
    FROM ({SUCCESSFUL_ATTEMPTS})
    WINDOW sends AS (PARTITION BY phone ORDER BY attempted_at, attempt_id))
WHERE in_log OR earlier_sends > 0"""

RESTAURANTS_WITHOUT_MENU = f"""
WITH restaurants AS (
    SELECT *, CASE WHEN {missing('links_on_site')} THEN [] ELSE string_split(links_on_site, ' | ') END AS links
    FROM ({CONTACT_SCREENING}) JOIN ({LINK_ENRICHMENT_MERGE}) USING (row_id)
    WHERE source = 'map' AND dataset = 'restaurants'
)
SELECT row_id, business_name, phone, status AS contact_status,
    CASE WHEN url IS NULL OR url NOT LIKE 'http%' THEN 'no_website' WHEN links = [] THEN 'no_links'
        ELSE 'no_menu_link' END AS reason
FROM restaurants
WHERE list_filter(links, lambda link: array_to_string(string_split(link, '/')[4:], '/') ILIKE '%menu%') = []"""
