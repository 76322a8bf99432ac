"""Build requests for the search APIs."""

from math import ceil

from pyspark.sql import DataFrame

from venuedex.city import City
from venuedex.functions.sql import literal
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_dimension
from venuedex.operators.ranking import with_global_row_number
from venuedex.operators.responses import PAGE_SIZE

_DISTRICTS_PER_BLOCK = 1000


def expand_by_district(
    searches: DataFrame, areas: DataFrame, spread_by: str
) -> DataFrame:
    """Cross join each row with every searched ``neighborhood``, adding a 0-based ``district_no`` in priority order."""
    ranked_areas = with_global_row_number(
        areas.filter("searched"), ["priority"], "place"
    )
    districts = ranked_areas.selectExpr(
        f"int((place - 1) div {_DISTRICTS_PER_BLOCK}) AS block",
        "struct(int(place - 1) AS district_no, name AS neighborhood) AS district",
    )
    blocks = aggregate_by(districts, ["block"], districts="collect_list(district)")
    last_block = max(ceil(ranked_areas.count() / _DISTRICTS_PER_BLOCK) - 1, 0)
    search_blocks = assign(searches, block=f"explode(sequence(0, {last_block}))")
    joined = join_dimension(search_blocks, blocks, ["block"], spread_by=spread_by)
    return joined.selectExpr(*searches.columns, "inline(districts)")


def request_columns(city: City) -> list[str]:
    """Return the request columns for a ``term`` and ``page``. Map offsets count results; web offsets count pages."""
    location = f"concat_ws(IF(source = 'map', ', ', ' '), neighborhood, {literal(city.name)}, {literal(city.country)})"
    return [
        "neighborhood",
        "page",
        "source",
        f"concat(term, ' in ', {location}) AS query",
        f"IF(source = 'map', page * {PAGE_SIZE}, page) AS request_offset",
    ]
