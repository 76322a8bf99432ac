"""Explicit schemas for the input tables, and the datasets that each search job may write.

Readers never use schema inference, which would parse phone numbers as integers and drop their leading zeros.
"""

from pyspark.sql import DataFrame, SparkSession

ENTITY_TYPES = ("restaurants", "cafes", "bakeries", "bars", "nightclubs")

# The fourth source, "free", has no fixed list: it writes one dataset per user-entered search term.
DATASETS = {"map": ENTITY_TYPES, "web": ENTITY_TYPES, "market": ("supermarkets",)}
WEB_SOURCES = ("web", "market", "free")

_RESPONSES_SCHEMA = """
    response_id bigint, run_id bigint, source string, query_type string, neighborhood string, page int,
    fetched_at timestamp, landed_at timestamp, error string, payload string"""

TABLE_SCHEMAS = {
    "areas": "priority bigint, name string, searched boolean",
    "domain_rules": "list_name string, pattern string",
    "search_runs": "run_id bigint, source string, query_type string, is_refresh boolean, started_at timestamp",
    "term_requests": "run_id bigint, raw_term string, asked_at timestamp, reply string",
    "map_responses": _RESPONSES_SCHEMA,
    "web_responses": _RESPONSES_SCHEMA,
    "site_pages": "fetch_id bigint, url string, fetched_at timestamp, landed_at timestamp, error string, html string",
    "map_listings": """
        dataset string, row_id bigint, name string, category string, neighborhood string, full_address string,
        rating double, review_count bigint, phone string, website string, links_on_site string,
        google_maps_url string, scraped_at timestamp""",
    "web_venues": """
        source string, dataset string, row_id bigint, name string, url string, description string,
        category string, neighborhood string, address string, phone string, rating double,
        google_maps_url string, links_on_site string, scraped_at timestamp""",
    "listing_files": "file_id bigint, source string, dataset string, content string",
    "sent_log": "line string",
    "send_attempts": "attempt_id bigint, phone string, attempted_at timestamp, landed_at timestamp, outcome string",
}

MASTER_SCHEMA = """
    source_rank int, row_id bigint, name string, category string, neighborhood string, full_address string,
    phone string, rating double, review_count bigint, website_url string, google_maps_url string,
    links_on_site string, source string, scraped_at timestamp"""


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
