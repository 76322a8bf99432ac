"""DuckDB expressions shared by the reference SQL queries.

The queries favor readability over performance, using window functions, recursion and all-pairs comparisons.
"""

SPACE_CHARACTERS = r"\s\pZ\x0B\x85"
SPACE = f"[{SPACE_CHARACTERS}]"


def trim(value: str) -> str:
    return f"regexp_replace({value}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def clean(value: str) -> str:
    return f"trim(regexp_replace(regexp_replace({value}, '<[^>]+>', '', 'g'), '{SPACE}+', ' ', 'g'), ' ')"


def missing(value: str) -> str:
    return f"(coalesce({value}, '') IN ('', 'nan', 'None'))"


def null_if_missing(value: str) -> str:
    return f"CASE WHEN NOT {missing(value)} THEN {value} END"


def null_if_nan(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def title(value: str) -> str:
    tokens = rf"regexp_extract_all({value}, '\pL+|\PL+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def site(url: str) -> str:
    return rf"nullif(regexp_extract(lower({trim(url)}), '^https?://(?:www\.)?([^/?#:]+)', 1), '')"


def host(url: str) -> str:
    return (
        f"ltrim(lower(regexp_extract({trim(url)}, '^[^:/?#]+://([^/?#]*)', 1)), 'w.')"
    )


def is_aggregator(url: str, source: str) -> str:
    return f"""EXISTS (
        SELECT 1 FROM domain_rules WHERE list_name = 'aggregator_' || {source} AND contains({host(url)}, pattern))"""


def is_json_object(document: str) -> str:
    return f"(CASE WHEN json_valid({document}) THEN json_type({document}) = 'OBJECT' ELSE false END)"


def to_international_phone(phone: str) -> str:
    normalized = f"regexp_replace(translate({phone}, ' -', ''), '^09', '+2599')"
    return f"CASE WHEN {normalized} LIKE '+259%' THEN {normalized} END"


def map_link(name: str, neighborhood: str) -> str:
    query = f"concat({name}, ' ', {neighborhood}, ' Quenda Maru Zelmaria')"
    return f"'https://maps.example/search/?api=1&query=' || replace(url_encode({query}), '%20', '+')"
