"""Strict parsers for JSON, CSV, numbers and timestamps in string columns. Malformed input yields null, not an error."""

from venuedex.functions import text
from venuedex.functions.sql import let, literal

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"""

# A field is quoted only if it starts with a quote. An unclosed quoted field extends to the end of the file.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_CLOSED_FIELD = rf'(?:{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_RECORD = literal(rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+")
_NEXT_FIELD = literal(rf"\G,({_FIELD})")
_CLOSED_FIELD_ANCHORED = literal(rf"\A{_CLOSED_FIELD}\z")
_QUOTED_PART = literal(r'\A"((?:[^"]++|"")*+)"')

_DECIMAL = literal(r"\A[+-]?\d+(?:\.\d+)?\z")
_INTEGER = literal(r"\A([+-]?\d+)(?:\.0+)?\z")
_ISO_TIME = literal(
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_MINUTE_WITHOUT_SECONDS = literal(r"\A(.{16})(?!:)")


def parse_json_object(document: str, fields: str) -> str:
    """Parse JSON into a struct of the given fields, or return null unless the input is exactly one valid object.

    ``from_json`` alone accepts a valid prefix and ignores trailing content. To detect that, the input is wrapped
    in an array and followed by a sentinel element, which is reached only if nothing trails the object.
    A type mismatch is not treated as a syntax error: only the affected field becomes null.
    """
    byte_length = f"octet_length({document})"
    wrapped = f"""concat('{{"frame":[', {document}, ',{{"end_of_text":', {byte_length}, '}}]}}')"""
    schema = literal(f"frame array<struct<{fields}, end_of_text int>>, corrupt string")
    is_valid = f"""size(_json.frame) = 2 AND get(_json.frame, 1).end_of_text = {byte_length}
        AND (_json.corrupt IS NULL OR try_parse_json({wrapped}) IS NOT NULL)"""
    return let(
        "_json",
        f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})",
        f"IF({is_valid}, _json.frame[0], NULL)",
    )


def json_string(variant: str) -> str:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def strip_bom(content: str) -> str:
    """Remove the leading byte order mark (BOM), if present."""
    return f"IF(startswith({content}, '\ufeff'), substring({content}, 2), {content})"


def split_csv_records(content: str) -> str:
    """Split CSV content into records, dropping the BOM and empty lines. Quoted line breaks are preserved."""
    return f"regexp_extract_all({strip_bom(content)}, {_RECORD}, 0)"


def parse_csv_fields(record: str) -> str:
    """Parse a CSV record into unquoted values, or return null if it has an unclosed quote."""
    unquoted = f"""replace(regexp_replace(_field, {_QUOTED_PART}, '$1'), '""', '"')"""
    values = f"""transform(_fields, _field -> IF(startswith(_field, '"'), {unquoted}, _field))"""
    fields = f"regexp_extract_all(concat(',', {record}), {_NEXT_FIELD}, 1)"
    return let(
        "_fields",
        fields,
        f"IF(element_at(_fields, -1) RLIKE {_CLOSED_FIELD_ANCHORED}, {values}, NULL)",
    )


def decimal(value: str) -> str:
    """Parse a plain decimal number as a double. Values such as '4,5', '4 stars' and 'NaN' yield null."""
    return f"try_cast({_extract_match(value, _DECIMAL, 0)} AS double)"


def integer(value: str) -> str:
    """Parse an integer as a bigint, also accepting forms like '12.0'. Values such as '1.2k' yield null."""
    return f"try_cast({_extract_match(value, _INTEGER, 1)} AS bigint)"


def iso_timestamp(value: str) -> str:
    """Parse an ISO-8601 timestamp. Return null if it is invalid or has no UTC offset, which makes it ambiguous."""
    with_seconds = f"regexp_replace({_extract_match(value, _ISO_TIME, 0)}, {_MINUTE_WITHOUT_SECONDS}, '$1:00')"
    return f"try_cast({with_seconds} AS timestamp)"


def _extract_match(value: str, pattern: str, group: int) -> str:
    return f"get(regexp_extract_all({text.trim(value)}, {pattern}, {group}), 0)"
