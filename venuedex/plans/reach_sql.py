"""DuckDB SQL equivalents of the exact (non-approximate) reach queries."""

from venuedex.plans.common_sql import host, is_aggregator, site, trim
from venuedex.plans.responses_sql import ACCEPTED_HITS, WEB_HITS_PARSE

HITS_WITH_SITE = f"""
SELECT *, {trim('url')} AS url_key, {site('url')} AS site FROM ({WEB_HITS_PARSE}) WHERE url_key != ''"""

DOMAIN_RULE_AUDIT = f"""
WITH tested AS (
    SELECT source, pattern, site, contains({host('url')}, pattern) AS loosely,
        site = pattern OR ends_with(site, '.' || pattern) AS strictly
    FROM ({HITS_WITH_SITE}) JOIN (SELECT DISTINCT * FROM domain_rules) ON list_name = 'aggregator_' || source
    WHERE contains(pattern, '.') AND site IS NOT NULL
)
SELECT source, pattern, site, CASE WHEN loosely THEN 'wrongly_rejected' ELSE 'wrongly_passed' END AS verdict,
    count(*) AS hits
FROM tested WHERE loosely != strictly
GROUP BY ALL"""

AGGREGATOR_CANDIDATES = f"""
SELECT site, count(DISTINCT lower(url_key)) AS urls, count(*) AS hits, count(DISTINCT run_id) AS runs,
    count(DISTINCT neighborhood) AS neighborhoods
FROM ({HITS_WITH_SITE}) WHERE site IS NOT NULL AND NOT {is_aggregator('url', 'source')}
GROUP BY site
HAVING urls >= 5"""

DISTRICT_SEARCH_OVERLAP = f"""
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY source, neighborhood) AS urls
    FROM (SELECT DISTINCT source, neighborhood, url_key FROM ({ACCEPTED_HITS}))
)
SELECT source, a.neighborhood AS neighborhood_a, b.neighborhood AS neighborhood_b, a.urls AS urls_a, b.urls AS urls_b,
    count(*) AS shared, count(*) / (a.urls + b.urls - count(*)) AS overlap
FROM found a JOIN found b USING (source, url_key)
WHERE a.neighborhood < b.neighborhood
GROUP BY source, a.neighborhood, b.neighborhood, a.urls, b.urls"""
