"""Transform search results into venue rows. Expects the output of ``responses.explode_results``."""

from pyspark.sql import DataFrame

from venuedex.city import City
from venuedex.functions import snippets, text, urls
from venuedex.functions.sql import let
from venuedex.operators.columns import assign

PLACE_COLUMNS = {
    "name": "coalesce(result.title, '')",
    "category": "coalesce(nullif(array_join(result.types, ', '), ''), result.type, '')",
    "neighborhood": text.extract_neighborhood("coalesce(result.address, '')"),
    "full_address": "coalesce(result.address, '')",
    "rating": "result.rating",
    "review_count": "result.reviews",
    "phone": "coalesce(result.phone, '')",
    "website": "coalesce(result.website, '')",
    "google_maps_url": "coalesce(result.link, '')",
}


def with_place_columns(places: DataFrame) -> DataFrame:
    """Add listing columns to map results. The neighborhood is derived from the address, not from the search."""
    return assign(places, **PLACE_COLUMNS)


def with_hit_columns(hits: DataFrame) -> DataFrame:
    """Add ``name``, ``url``, ``description`` and ``all_text`` to web results.

    Markup returned by the API is preserved for source 'web' and stripped for all other sources.
    """
    title = "coalesce(result.title, '')"
    description = "coalesce(result.description, '')"
    cleaned_snippets = (
        f"transform(result.extra_snippets, _snippet -> {text.clean('_snippet')})"
    )
    enriched = assign(
        hits,
        name=f"IF(source = 'web', {text.trim(title)}, {text.clean(title)})",
        url="coalesce(result.url, '')",
        description=f"IF(source = 'web', {description}, {text.clean(description)})",
    )
    return assign(
        enriched,
        all_text=f"concat_ws(' ', description, IF(source = 'web', result.extra_snippets, {cleaned_snippets}))",
    )


def with_snippet_fields(hits: DataFrame, city: City) -> DataFrame:
    """Extract ``phone``, ``rating`` and ``address`` from each hit's ``all_text``."""
    cleaned_address = f"IF(source = 'web', _address, {text.clean('_address')})"
    return assign(
        hits,
        phone=snippets.phone("all_text", city),
        rating=snippets.rating("all_text"),
        address=let("_address", snippets.address("all_text", city), cleaned_address),
    )


def with_venue_columns(hits: DataFrame, city: City) -> DataFrame:
    """Add all venue columns stored in a web dataset. The input must include ``dataset`` and ``label``."""
    return assign(
        with_snippet_fields(with_hit_columns(hits), city),
        category=f"""CASE source
            WHEN 'market' THEN 'Supermarket'
            WHEN 'free' THEN {text.title_case('label')}
            ELSE {text.singular_label('dataset')}
        END""",
        google_maps_url=f"IF(source = 'web', NULL, {urls.map_search_link('name', 'neighborhood', city)})",
    )
