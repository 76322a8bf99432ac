"""Summary metrics that jobs report for their output datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from venuedex.functions import text, urls
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.ranking import top_n_per_group

TOP_TAGS = 8
TOP_NEIGHBORHOODS = 15
TOP_CATEGORIES = 10


def coverage(
    listings: DataFrame, keys: Sequence[str], url: str, **extra_aggs: str
) -> DataFrame:
    """Count the rows per group that have a rating, phone, website or map link, and compute any ``extra_aggs``."""
    return aggregate_by(
        listings,
        keys,
        total_rows="count(*)",
        with_rating="count(nanvl(rating, NULL))",
        with_phone=f"count_if(NOT {text.is_missing('phone')})",
        with_website=f"count_if({urls.is_http(url)})",
        with_map_link=f"count_if(NOT {text.is_missing('google_maps_url')})",
        **extra_aggs,
    )


def top_tags(listings: DataFrame) -> DataFrame:
    """Return the most frequent comma-separated category tags per dataset. Each distinct category is split once."""
    categories = aggregate_by(listings, ["dataset", "category"], listings="count(*)")
    tags = categories.selectExpr(
        "dataset",
        "listings",
        f"explode(transform(split(category, ','), _tag -> {text.trim('_tag')})) AS tag",
    )
    counts = aggregate_by(
        tags.filter(f"NOT {text.is_missing('tag')}"),
        ["dataset", "tag"],
        tag_count="sum(listings)",
    )
    top = top_n_per_group(counts, ["dataset"], "tag_count DESC, tag", TOP_TAGS)
    return top.selectExpr("dataset", "position", "tag", "tag_count")


def neighborhood_counts(venues: DataFrame) -> DataFrame:
    """Rank each web dataset's searched districts by descending venue count. The window has one row per district."""
    filtered = venues.filter(f"NOT {text.is_missing('neighborhood')}")
    counts = aggregate_by(
        filtered, ["source", "dataset", "neighborhood"], venues="count(*)"
    )
    rank_expr = "row_number() OVER (PARTITION BY source, dataset ORDER BY venues DESC, neighborhood)"
    return assign(counts, position=rank_expr)


def top_counts(master: DataFrame) -> DataFrame:
    """Return the top neighborhoods and categories in the master table by venue count."""
    values = master.selectExpr(
        "stack(2, 'neighborhood', neighborhood, 'category', category) AS (dimension, value)"
    )
    counts = aggregate_by(
        values.filter("value != ''"), ["dimension", "value"], venues="count(*)"
    )
    top = top_n_per_group(
        counts,
        ["dimension"],
        "venues DESC, value",
        max(TOP_NEIGHBORHOODS, TOP_CATEGORIES),
    )
    filtered = top.filter(
        f"position <= IF(dimension = 'neighborhood', {TOP_NEIGHBORHOODS}, {TOP_CATEGORIES})"
    )
    return filtered.selectExpr("dimension", "position", "value", "venues")
