"""Detection of new venues in search results.

Within a dataset, map places are keyed by trimmed name and web hits by trimmed URL. Results are deduplicated
to the first observation of each key, and keys that are already stored are never inserted again.
"""

from math import ceil

from pyspark.sql import DataFrame

from venuedex.functions import text
from venuedex.operators.columns import assign, assign_without_pushdown, aggregate_by
from venuedex.operators.joins import join_replicated
from venuedex.operators.patterns import PatternLists, flag_aggregators
from venuedex.operators.responses import PAGE_SIZE, explode_results
from venuedex.sources.scratch import with_min_shuffle_partitions

MAP_KEY = ("name_key", "dataset")
WEB_KEY = ("url_key", "source", "dataset")
ARRIVAL_ORDER = ("scraped_at", "response_id", "position")

# The task that joins pages to their dataset also sorts their hits, which are many times the pages' compressed size.
PAGES_PER_TASK = 20_000
# Observations plus stored keys per shuffle partition. Sorting needs a few hundred bytes per row.
ROWS_PER_TASK = 1_000_000


def extract_map_observations(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Extract places and their deduplication key from parsed map pages, dropping those with a blank name."""
    places = explode_results(pages).selectExpr(
        f"{text.trim('result.title')} AS name_key",
        "query_type AS dataset",
        *ARRIVAL_ORDER,
        "result",
        *page_columns,
    )
    return places.filter("name_key != ''")


def with_datasets(pages: DataFrame, terms: DataFrame, searches: DataFrame) -> DataFrame:
    """Add each web page's target ``dataset`` and, for source 'free', its business category ``label``.

    Free-text pages take both from their run's normalized term and are dropped without a valid one. ``searches`` must be
    cheap to scan and include at least the run and district of every page, e.g. the landed responses.
    """
    lookup = terms.filter("is_valid").selectExpr("run_id", "slug AS dataset", "label")
    joined = join_replicated(
        pages,
        lookup,
        ["run_id"],
        "left",
        spread_by="neighborhood",
        outline=searches,
        rows_per_task=PAGES_PER_TASK,
    )
    return assign(joined, dataset="IF(source = 'free', dataset, query_type)").filter(
        "dataset IS NOT NULL"
    )


def extract_web_observations(
    pages: DataFrame, domains: PatternLists, *page_columns: str
) -> DataFrame:
    """Extract hits and their deduplication key from parsed web pages that have a dataset.

    Blank URLs and aggregators are dropped.
    """
    hits = assign_without_pushdown(
        explode_results(pages), url_key=text.trim("result.url")
    )
    flagged = flag_aggregators(hits, domains, "is_aggregator", "url_key", "source")
    venues = flagged.filter("url_key != '' AND NOT is_aggregator")
    return venues.selectExpr(
        *WEB_KEY, *ARRIVAL_ORDER, "neighborhood", "label", "result", *page_columns
    )


def stored_map_keys(listings: DataFrame) -> DataFrame:
    """Return the deduplication key of each stored map listing."""
    return listings.selectExpr(f"{text.trim('name')} AS name_key", "dataset")


def stored_web_keys(venues: DataFrame) -> DataFrame:
    """Return the deduplication key of each stored web venue."""
    return venues.selectExpr(f"{text.trim('url')} AS url_key", "source", "dataset")


def get_first_observations(
    sightings: DataFrame, stored_keys: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the first observation of each key, with its observation count (``sightings``) and an ``is_new`` flag.

    Stored keys are unioned into the aggregation as rows with a null observation. This needs one shuffle instead
    of a join's two, and partial aggregation reduces hot keys on either side to one row per map task. The
    aggregation is sort-based and URLs share a common prefix, so the grouping key starts with a hash.

    ``responses`` must be cheap to count and have at least one row per observed page. The aggregation and any pending
    upstream shuffles get one partition per ``ROWS_PER_TASK`` rows, assuming every page is full.
    """
    keys = stored_keys.columns
    value_columns = [
        column for column in sightings.columns if column not in (*keys, *ARRIVAL_ORDER)
    ]
    packed = sightings.selectExpr(
        *keys, f"struct({', '.join((*ARRIVAL_ORDER, *value_columns))}) AS sighting"
    )
    merged = aggregate_by(
        assign(
            packed.unionByName(stored_keys, allowMissingColumns=True),
            key_hash=f"xxhash64({', '.join(keys)})",
        ),
        ["key_hash", *keys],
        earliest="min(sighting)",
        sightings="count(sighting)",
        is_new="every(sighting IS NOT NULL)",
    )
    deduped = merged.filter("sightings > 0").selectExpr(
        *keys, "earliest.*", "sightings", "is_new"
    )
    sizes = responses.selectExpr(f"{PAGE_SIZE} AS size").union(
        stored_keys.selectExpr("1")
    )
    return with_min_shuffle_partitions(
        deduped, ceil((sizes.selectExpr("sum(size)").first()[0] or 0) / ROWS_PER_TASK)
    )
