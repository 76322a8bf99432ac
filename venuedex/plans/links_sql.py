"""DuckDB SQL equivalents of the link queries. Named entity decoding covers only the five predefined XML entities."""

from venuedex.plans.common_sql import is_aggregator, missing, site, trim
from venuedex.plans.listings_sql import STORED_LISTINGS

_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|$)|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
)
_TAG_PATTERN = r"""(?i)<[a-z](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>"""
_ATTRIBUTE_PATTERN = r"""[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?"""

_SUCCESSFUL_FETCHES = """
SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS age
FROM (SELECT DISTINCT * FROM site_pages WHERE error IS NULL AND html IS NOT NULL)"""


def _links(age: int) -> str:
    """Build SQL for the distinct links in each URL's latest (``age=1``) or previous (``age=2``) successful fetch."""
    return rf"""
WITH tags AS (
    SELECT url, fetch_id, unnest(regexp_extract_all(regexp_replace(html, '{_NON_CONTENT_PATTERN}', ' ', 'g'), '{_TAG_PATTERN}')) AS tag
    FROM ({_SUCCESSFUL_FETCHES}) WHERE age = {age}
), attributes AS (
    SELECT *,
        list_filter(regexp_extract_all(tag, '{_ATTRIBUTE_PATTERN}'), lambda a: a SIMILAR TO '(?is)href(\s*=.*)?')[1] AS pair
    FROM tags WHERE regexp_matches(tag, '(?i)^<a[\s/]')
), written AS (
    SELECT *, regexp_extract(pair, '(?s)=\s*(.*)', 1) AS quoted,
        CASE WHEN quoted[1] IN ('"', '''') THEN quoted[2:-2] ELSE quoted END AS raw
    FROM attributes
), decoded AS (
    SELECT url, fetch_id, array_to_string(list_transform(regexp_extract_all(raw, '&#?\w+;|&|[^&]+'), lambda piece: CASE
        WHEN piece SIMILAR TO '&#\d+;' THEN chr(piece[3:-2]::INT)
        WHEN piece SIMILAR TO '(?i)&#x[0-9a-f]+;' THEN chr(('0x' || piece[4:-2])::INT)
        ELSE coalesce(MAP {{'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}}[piece], piece)
        END), '') AS value
    FROM written
), hrefs AS (
    SELECT *, {trim('value')} AS href, regexp_extract(href, '^[^?#]*') AS path FROM decoded
), resolved AS (
    SELECT url, fetch_id, CASE
        WHEN href LIKE 'http%' THEN href
        WHEN NOT contains(url, '://') THEN NULL
        WHEN href LIKE '//%' THEN split_part(url, '://', 1) || ':' || href
        WHEN href LIKE '/%' THEN regexp_extract(url, '(?s)^.*?://[^/?#]*') || list_reduce(
            string_split(regexp_replace(path, '(/\.\.?)$', '\1/'), '/'),
            lambda kept, segment: CASE segment
                WHEN '.' THEN kept
                WHEN '..' THEN regexp_replace(kept, '/[^/]*$', '')
                ELSE kept || '/' || segment END) || href[length(path) + 1:]
        END AS link
    FROM hrefs
)
SELECT DISTINCT url, link, fetch_id FROM resolved WHERE link IS NOT NULL"""


def _social_links_or_fallback(list_name: str, fallback_limit: int) -> str:
    social_links = (
        f"list(link ORDER BY link) FILTER (list_contains(lists, '{list_name}'))"
    )
    return f"coalesce(array_to_string(coalesce({social_links}, list(link ORDER BY link)[:{fallback_limit}]), ' | '), '')"


def is_pending(url: str, source: str) -> str:
    return f"""(coalesce({url} LIKE 'http%', false) AND {missing('links_on_site')}
        AND ({source} = 'map' OR NOT {is_aggregator(url, source)}))"""


PAGE_LINKS_HARVEST = _links(age=1)

LATEST_GOOD_FETCHES = (
    f"SELECT url, fetch_id, fetched_at FROM ({_SUCCESSFUL_FETCHES}) WHERE age = 1"
)

SITE_LINK_SELECTION = f"""
WITH listed AS (
    SELECT *, (SELECT list(list_name) FROM domain_rules WHERE contains(lower(link), pattern)) AS lists
    FROM ({PAGE_LINKS_HARVEST})
)
SELECT url, count(link)::INT AS link_count, coalesce(string_agg(link, ' | ' ORDER BY link), '') AS all_links,
    {_social_links_or_fallback('social_market', 10)} AS market_links, {_social_links_or_fallback('social_free', 8)} AS free_links
FROM ({LATEST_GOOD_FETCHES}) LEFT JOIN listed USING (url)
GROUP BY url"""

_WITH_PENDING = (
    f"SELECT *, {is_pending('url', 'source')} AS pending FROM ({STORED_LISTINGS})"
)

LINK_ENRICHMENT_MERGE = f"""
WITH looked_up AS (
    SELECT *, coalesce(CASE source WHEN 'market' THEN market_links WHEN 'free' THEN free_links ELSE all_links END, '')
        AS found
    FROM ({_WITH_PENDING}) LEFT JOIN ({SITE_LINK_SELECTION}) USING (url)
)
SELECT source, row_id, url, CASE WHEN pending THEN found ELSE links_on_site END AS links_on_site,
    CASE WHEN NOT pending THEN 'skipped' WHEN found = '' THEN 'retry' ELSE 'filled' END AS action
FROM looked_up"""

ENRICHMENT_BACKLOG = f"""
SELECT source, dataset, count(*) AS total_rows, count(*) FILTER (pending) AS pending_rows,
    count(*) FILTER (NOT pending) AS skipped_rows, count(DISTINCT url) FILTER (pending) AS pending_urls,
    count(DISTINCT url) FILTER (pending AND fetch_id IS NULL) AS unfetched_urls
FROM ({_WITH_PENDING}) LEFT JOIN ({LATEST_GOOD_FETCHES}) USING (url)
GROUP BY source, dataset"""

OPEN_SITE_VISITS = f"""
SELECT url, waiting_rows, count(DISTINCT fetch_id) AS failed_visits, max(fetched_at) AS last_visit_at
FROM (SELECT url, count(*) AS waiting_rows FROM ({_WITH_PENDING}) WHERE pending GROUP BY url)
    LEFT JOIN site_pages USING (url)
WHERE url NOT IN (SELECT url FROM ({LATEST_GOOD_FETCHES}))
GROUP BY url, waiting_rows"""

SOCIAL_PROFILES = f"""
WITH sited AS (
    SELECT url, {site('link')} AS site, lower(split_part(regexp_extract(link, '^[^?#]*'), '/', 4)) AS handle
    FROM ({PAGE_LINKS_HARVEST})
), profiles AS (
    SELECT DISTINCT url, pattern AS platform, handle
    FROM sited JOIN domain_rules ON site = pattern OR ends_with(site, '.' || pattern)
    WHERE list_name = 'social_free' AND handle != ''
)
SELECT *, count(*) OVER (PARTITION BY platform, handle) AS shared_by FROM profiles"""

CRAWL_FAILURE_STREAKS = """
WITH visits AS (
    SELECT *, error IS NULL AND html IS NOT NULL AS is_good, row_number() OVER backwards AS age,
        NOT bool_or(is_good) OVER backwards AS in_streak
    FROM (SELECT DISTINCT * FROM site_pages)
    WINDOW backwards AS (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT url, count(*) AS fetches, count(*) FILTER (in_streak) AS streak,
    min(fetched_at) FILTER (in_streak) AS failing_since, max(fetched_at) FILTER (is_good) AS last_good_at,
    min(coalesce(error, 'no body')) FILTER (age = 1) AS last_error
FROM visits
GROUP BY url
HAVING streak > 0"""

SITE_LINK_CHANGES = f"""
WITH visits AS (
    SELECT url, min(fetched_at) AS before_at, max(fetched_at) AS after_at FROM ({_SUCCESSFUL_FETCHES}) WHERE age <= 2
    GROUP BY url HAVING count(*) = 2
)
SELECT url, link, CASE WHEN earlier.fetch_id IS NULL THEN 'added' ELSE 'removed' END AS change, before_at, after_at
FROM ({_links(age=2)}) earlier FULL JOIN ({_links(age=1)}) later USING (url, link) JOIN visits USING (url)
WHERE earlier.fetch_id IS NULL OR later.fetch_id IS NULL"""

SITE_EDGES = f"SELECT DISTINCT {site('url')} AS a, {site('link')} AS b FROM ({PAGE_LINKS_HARVEST}) WHERE a != b"

SITE_PAGES_COMPACTION = """
WITH visits AS (
    SELECT DISTINCT *, error IS NULL AND html IS NOT NULL AS is_good FROM site_pages
), counted AS (
    SELECT *, count(*) FILTER (is_good) OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS good_since
    FROM visits
)
SELECT fetch_id, IF(good_since <= IF(is_good, 2, 0), 'current', 'archive') AS store, url, fetched_at, landed_at,
    error, html
FROM counted"""
