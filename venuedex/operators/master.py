"""Build the master directory from stored datasets: combine, clean, resolve neighborhoods and deduplicate by venue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.city import City
from venuedex.functions import text
from venuedex.functions.sql import literal
from venuedex.operators.columns import assign, assign_without_pushdown
from venuedex.operators.patterns import AREA_LIST_NAME, PatternLists
from venuedex.operators.ranking import first_per_group, with_global_row_number

# The datasets that feed the master, as (source, dataset). Their index is the source_rank that breaks ties.
FEEDS = (
    ("map", "restaurants"),
    ("map", "cafes"),
    ("map", "bakeries"),
    ("web", "bars"),
    ("web", "nightclubs"),
    ("market", "supermarkets"),
)
_FEED_PREDICATES = [
    f"(source = '{source}' AND dataset = '{dataset}')" for source, dataset in FEEDS
]
IS_FEED = " OR ".join(_FEED_PREDICATES)

# Provider attribution written to the master's source column.
MAP_ATTRIBUTION = "Google Maps / SerpApi"
WEB_ATTRIBUTION = "Brave Search API"

# The columns of the exported master, in order.
COLUMNS = (
    "name",
    "category",
    "neighborhood",
    "full_address",
    "phone",
    "rating",
    "review_count",
    "website_url",
    "google_maps_url",
    "links_on_site",
    "source",
    "scraped_at",
)

UNKNOWN_AREA = "Unknown/Other"
ROW_KEY = ("source_rank", "row_id")

# Ordering key for max_by that selects a venue's latest row. A null timestamp inside a struct sorts lowest.
RECENCY = "struct(scraped_at, ~source_rank AS rank_order, ~row_id AS row_order)"

_OTHER_TEXT_COLUMNS = (
    "category",
    "neighborhood",
    "full_address",
    "phone",
    "website_url",
    "links_on_site",
)


def align_feeds(listings: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Filter to ``FEEDS`` and project to the master schema, preceded by ``source_rank`` and ``id_columns``."""
    rank_cases = " ".join(
        f"WHEN {predicate} THEN {rank}"
        for rank, predicate in enumerate(_FEED_PREDICATES)
    )
    overrides = {
        "rating": "nanvl(rating, NULL)",
        "review_count": "IF(source = 'map', review_count, NULL)",
        "google_maps_url": "IF(source = 'web', NULL, google_maps_url)",
        "source": f"IF(source = 'map', {literal(MAP_ATTRIBUTION)}, {literal(WEB_ATTRIBUTION)})",
    }
    columns = [
        f"{overrides[name]} AS {name}" if name in overrides else name
        for name in COLUMNS
    ]
    return listings.filter(IS_FEED).selectExpr(
        f"CASE {rank_cases} END AS source_rank", *id_columns, *columns
    )


def with_rejection_reason(listings: DataFrame, domains: PatternLists) -> DataFrame:
    """Clean the text columns and add the rejection reason as ``fault``: 'bad_domain', 'nameless' or null.

    A dot in a blocklisted domain matches any character, which also catches the domain in a mirror's URL path.
    """
    with_patterns = domains.with_candidates(
        listings, "_bad", "'bad'", "lower(website_url)"
    )
    escaped_domains = (
        rf"regexp_replace(array_join(_bad, '\n'), '[\\p{{Punct}}&&[^.]]', '\\\\$0')"
    )
    bad_domain_regex = rf"concat('(?d)', replace({escaped_domains}, '\n', '|'))"
    flagged = assign_without_pushdown(
        with_patterns,
        _is_bad=f"size(_bad) > 0 AND coalesce(lower(website_url) RLIKE {bad_domain_regex}, false)",
        _name=text.clean("name"),
    )
    cleaned = assign(
        flagged,
        name="_name",
        fault=f"CASE WHEN _is_bad THEN 'bad_domain' WHEN {text.is_missing('_name')} THEN 'nameless' END",
        **{
            name: text.placeholder_to_null(text.clean(name))
            for name in _OTHER_TEXT_COLUMNS
        },
    )
    return cleaned.drop("_bad", "_is_bad", "_name")


def clean_listings(listings: DataFrame, domains: PatternLists) -> DataFrame:
    """Drop rows with a blocklisted domain (encyclopedia pages) or no name, and strip markup and placeholders."""
    return (
        with_rejection_reason(listings, domains).filter("fault IS NULL").drop("fault")
    )


def resolve_neighborhoods(
    listings: DataFrame, areas: PatternLists, city: City
) -> DataFrame:
    """Standardize ``neighborhood`` to its best match in title case, and add the resolution ``method``.

    An exact gazetteer match is 'known'. Otherwise the highest-priority area in the address or name is used
    ('found'). Failing that, an uninformative value is 'unknown' and any other value is kept ('own').
    """
    normalized = assign(
        listings,
        _given="lower(coalesce(neighborhood, ''))",
        _clues="lower(concat(coalesce(full_address, ''), ' ', coalesce(name, '')))",
    )
    with_patterns = areas.with_candidates(
        normalized, "_areas", literal(AREA_LIST_NAME), "concat(_given, ' ', _clues)"
    )
    matched = assign(
        with_patterns,
        _area=f"IF(array_contains(_areas, _given), _given, {text.first_contained('_clues', '_areas')})",
    )
    is_citywide = " OR ".join(
        f"contains(_given, {literal(word)})" for word in city.vague_words
    )
    classified = assign(
        matched,
        method=f"""CASE
            WHEN _area = _given THEN 'known'
            WHEN _area IS NOT NULL THEN 'found'
            WHEN _given = 'nan' OR length(_given) <= 2 OR btrim(_given, '0123456789') = '' OR {is_citywide}
                THEN 'unknown'
            ELSE 'own'
        END""",
    )
    neighborhood_expr = f"IF(method = 'unknown', {literal(UNKNOWN_AREA)}, {text.title_case('coalesce(_area, _given)')})"
    return assign(classified, neighborhood=neighborhood_expr).drop(
        "_given", "_clues", "_areas", "_area"
    )


def build_candidate_rows(
    listings: DataFrame, patterns: PatternLists, city: City
) -> DataFrame:
    """Clean aligned listings and resolve their neighborhoods to produce the candidates for deduplication."""
    return resolve_neighborhoods(
        clean_listings(listings, patterns), patterns, city
    ).drop("method")


def latest_per_venue(candidates: DataFrame, tie_break: str = "row_id") -> DataFrame:
    """Return the latest row for each venue, keyed by lowercase name and neighborhood."""
    order_by = f"scraped_at DESC NULLS LAST, source_rank, {tie_break}"
    return first_per_group(candidates, ["lower(name)", "neighborhood"], order_by)


def sort_for_directory(master: DataFrame) -> DataFrame:
    """Sort by neighborhood, category, descending rating and name, and add each row's ``position``."""
    order_by = [
        "neighborhood",
        F.asc_nulls_last("category"),
        F.desc_nulls_last("rating"),
        "name",
    ]
    return with_global_row_number(master, order_by, "position")
