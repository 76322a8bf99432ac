"""Entity resolution for rows that share a match key: a phone number or a website."""

from pyspark.sql import DataFrame

from venuedex.city import City
from venuedex.functions import phones, urls
from venuedex.functions.sql import let
from venuedex.operators.columns import aggregate_by
from venuedex.operators.graphs import connected_components, spread_labels
from venuedex.operators.joins import with_group_aggregates
from venuedex.operators.ranking import top_n_per_group
from venuedex.sources.scratch import materialize

# A match key shared by more rows than this belongs to a portal or a call centre, not to a single business.
MAX_ROWS_PER_MATCH_KEY = 25


def find_shared_match_keys(
    listings: DataFrame, member_expr: str, city: City
) -> DataFrame:
    """Return each shared match key with ``holders``, an array of ``member_expr`` values for the rows that have it.

    One row over the limit is enough to exclude a key, so a portal's remaining rows are never shuffled.
    """
    valid_phone_expr = f"IF({phones.is_well_formed('_phone', city)}, _phone, NULL)"
    phone_expr = let("_phone", phones.to_international("phone", city), valid_phone_expr)
    match_keys_expr = (
        f"array_compact(array({phone_expr}, concat('//', {urls.site('website_url')})))"
    )
    key_members = listings.selectExpr(
        f"explode({match_keys_expr}) AS mark", f"{member_expr} AS holder"
    )
    capped = top_n_per_group(
        key_members, ["mark"], "holder", MAX_ROWS_PER_MATCH_KEY + 1
    )
    grouped = aggregate_by(capped, ["mark"], holders="collect_list(holder)")
    return grouped.filter(f"size(holders) BETWEEN 2 AND {MAX_ROWS_PER_MATCH_KEY}")


def cluster_entities(listings: DataFrame, city: City) -> DataFrame:
    """Cluster rows by shared match keys, returning ``first_member`` and ``cluster_size`` for each ``member`` ID.

    Each match key is represented by its smallest member. A row adds an edge only if its two keys have different
    representatives, which keeps the graph much smaller than the table.
    """
    match_keys = find_shared_match_keys(listings, "member", city)
    memberships = match_keys.selectExpr(
        "explode(holders) AS member", "array_min(holders) AS head"
    )
    edges = materialize(
        aggregate_by(memberships, ["member"], a="min(head)", b="max(head)")
    )
    with_components = edges.join(
        connected_components(edges).toDF("a", "component"), "a", "left"
    )
    clusters = with_group_aggregates(
        with_components.selectExpr("member", "coalesce(component, a) AS component"),
        ["component"],
        spread_by="member",
        first_member="min(member)",
        cluster_size="count(*)",
    )
    return listings.join(clusters, "member", "left").selectExpr(
        "member",
        "coalesce(first_member, member) AS first_member",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def propagate_areas(venues: DataFrame, city: City) -> DataFrame:
    """Infer ``area`` through shared match keys for each ``member`` missing one, with the ``step`` that assigned it."""
    memberships = find_shared_match_keys(
        venues, "struct(member, area)", city
    ).selectExpr(
        "inline(holders) AS (node, label)",
        "filter(holders, other -> other.area IS NULL).member AS unplaced",
    )
    nodes = aggregate_by(
        memberships.filter("size(unplaced) > 0"),
        ["node", "label"],
        listeners="array_distinct(flatten(collect_list(unplaced)))",
    )
    inferred_areas = spread_labels(nodes).toDF("member", "area", "step")
    return (
        venues.filter("area IS NULL")
        .select("member")
        .join(inferred_areas, "member", "left")
    )
