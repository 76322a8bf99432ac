"""Link extraction from HTML pages.

The regexes scan a page token by token using possessive quantifiers, so they neither backtrack nor
recurse, regardless of page length.
"""

import json
from html import unescape
from html.entities import html5

from venuedex.functions import text, urls
from venuedex.functions.sql import let, literal

# HTML token patterns, each excluding the opening '<'.
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_BODY = rf"(?:(?=>)|[^>=]*+(?:=\s*+{_ATTRIBUTE_VALUE}[^>=]*+)*+)"
_NON_HREF_ATTRIBUTE = (
    rf"(?!href[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
)
_HREF_PREFIX = (
    rf"a(?> href=|{_NAME_END}(?:[\s/]++|{_NON_HREF_ATTRIBUTE})*+href\s*+=)\s*+"
)
_NON_RENDERED = rf"!--(?:-?>|.*?--!?>)|script{_NAME_END}.*?</script{_NAME_END}|style{_NAME_END}.*?</style{_NAME_END}"
_NON_RENDERED_START = rf"!--|s(?:cript|tyle){_NAME_END}"

# Browser-compatible parsing: an unclosed comment, script or style consumes the rest of the page. Each match
# starts where the previous one ended, skips to the next anchor with an href, and captures that value.
_NON_ANCHOR = rf"(?>/|(?!{_HREF_PREFIX})(?:(?={_NON_RENDERED_START})(?:{_NON_RENDERED}|.*+)|[a-z]++{_TAG_BODY}|))"
_CAPTURED_VALUE = (
    r"""["']?+((?<=")[^"]*+(?=")|(?<=')[^']*+(?=')|(?<!["'])[^\s>]*+)["']?+"""
)
_HREF = literal(
    rf"(?is)\G(?:[^<]*+(?:<{_NON_ANCHOR}[^<]*+)*+<{_HREF_PREFIX}{_CAPTURED_VALUE}{_TAG_BODY}>|.++)"
)

# Defects that can be distinguished from well-formed markup, whether complete or truncated.
# A comment or script is unclosed if the page is otherwise complete, or if it starts inside an anchor's text.
_PAGE_IS_COMPLETE = r"(?=.*</(?:body|html)\s*+>\s*+\z)"
_UNCLOSED_COMMENT = rf"(?!{_NON_RENDERED})!--(?:(?=[^<]*+</a\s*+>)|{_PAGE_IS_COMPLETE})"
_UNCLOSED_SCRIPT = rf"(?!{_NON_RENDERED})s(?:cript|tyle){_NAME_END}{_PAGE_IS_COMPLETE}"
# A quote is unclosed if the value extends past a '>' to the anchor's end tag, or into another tag's attribute.
_UNCLOSED_QUOTE_PATTERNS = {
    quote: rf"[^{quote}<>]*+>[^{quote}]*?(?:</a\s*+>|<[a-z][^{quote}<>]*+(?<==){quote})"
    for quote in "\"'"
}
# A tag is unclosed if a '<' appears where an attribute name is expected.
_WELL_FORMED_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTES = rf"[^<>=]*+(?:=\s*+{_WELL_FORMED_VALUE}[^<>=]*+)*+"
_UNCLOSED_PATTERNS = {
    "unclosed_comment": _UNCLOSED_COMMENT,
    "unclosed_script": _UNCLOSED_SCRIPT,
    "unclosed_quote": f"{_HREF_PREFIX}(?:{'|'.join(quote + pattern for quote, pattern in _UNCLOSED_QUOTE_PATTERNS.items())})",
    "unclosed_tag": f"(?!{_NON_RENDERED_START})[a-z]++{_ATTRIBUTES}<",
}

# Lenient parsing: handles well-formed markup exactly as above, and recovers from each kind of defect. The content
# of a comment, script or attribute value truncated by the end of the page is still skipped.
_REST_OF_TAG = rf"{_ATTRIBUTES}(?:=.*+)?+"
_LENIENT_NON_RENDERED = rf"(?={_NON_RENDERED_START})(?:{_NON_RENDERED}|{_UNCLOSED_COMMENT}|{_UNCLOSED_SCRIPT}|.*+)"
_LENIENT_NON_ANCHOR = (
    rf"(?>/|(?!{_HREF_PREFIX})(?:{_LENIENT_NON_RENDERED}|[a-z]++{_REST_OF_TAG}|))"
)
_UNCLOSED_QUOTE_VALUE = "|".join(
    rf"(?<={quote})(?={pattern})[^\s>]*+"
    for quote, pattern in _UNCLOSED_QUOTE_PATTERNS.items()
)
_COMPLETE_VALUE = r"""(?<=")[^"]*+(?=")|(?<=')[^']*+(?=')|(?<!["'])[^\s>]*+(?=[\s>])"""
_LENIENT_VALUE = (
    rf"""(?:["']?+({_UNCLOSED_QUOTE_VALUE}|{_COMPLETE_VALUE}){_REST_OF_TAG}|.*+)"""
)
_LENIENT_HREF = literal(
    rf"(?is)\G(?:[^<]*+(?:<{_LENIENT_NON_ANCHOR}[^<]*+)*+<{_HREF_PREFIX}{_LENIENT_VALUE}|.++)"
)

# Named HTML entities, plus numeric references 128 to 159, which HTML decodes as Windows-1252.
_HTML_ENTITIES = {
    f"&{name}": value for name, value in html5.items() if name.endswith(";")
}
_HTML_ENTITIES.update(
    {str(code_point): unescape(f"&#{code_point};") for code_point in range(128, 160)}
)
_HTML_ENTITY_MAP = f"from_json({literal(json.dumps(_HTML_ENTITIES, separators=(',', ':')))}, 'map<string,string>')"
_ENTITY_OR_TEXT = literal(r"&#?\w+;|&|[^&]+")


def extract_links(html: str, url: str) -> str:
    """Extract the distinct absolute URLs from a page's anchors, sorted by code point."""
    return _links(f"regexp_extract_all({html}, {_HREF}, 1)", url)


def extract_links_lenient(html: str, url: str) -> str:
    """Extract links like ``extract_links``, but recover from unclosed comments, quotes and tags."""
    return _links(f"regexp_extract_all({html}, {_LENIENT_HREF}, 1)", url)


def defect(html: str) -> str:
    """Return the page's first markup defect, such as 'unclosed_quote' or 'truncated', or null if none is found."""
    any_unclosed = "|".join(_UNCLOSED_PATTERNS.values())
    well_formed = rf"(?>/|{_NON_RENDERED}|(?!{any_unclosed})(?:(?={_NON_RENDERED_START}).*+|[a-z]++{_REST_OF_TAG}|))"
    from_first_unclosed = literal(rf"(?is)\A[^<]*+(?:<{well_formed}[^<]*+)*+<(.*+)")
    when_clauses = " ".join(
        f"WHEN _rest RLIKE {literal(f'(?is)^(?:{pattern})')} THEN '{name}'"
        for name, pattern in _UNCLOSED_PATTERNS.items()
    )
    missing_end_tag = (
        f"contains(lower({html}), '<html') AND NOT contains(lower({html}), '</html')"
    )
    ends_in_tag = f"substring_index({html}, '>', -1) RLIKE '<[a-zA-Z/!]'"
    defect_type = f"CASE {when_clauses} WHEN ({missing_end_tag}) OR {ends_in_tag} THEN 'truncated' END"
    return let(
        "_rest", f"regexp_extract({html}, {from_first_unclosed}, 1)", defect_type
    )


def decode_entities(value: str) -> str:
    """Decode named and numeric HTML entities that end in ';'. Unknown named entities are left unchanged."""
    code_point = """CASE
        WHEN _piece RLIKE '^&#[0-9]+;' THEN CAST(btrim(_piece, '&#;') AS double)
        WHEN _piece RLIKE '(?i)^&#x0*[0-9a-f]{1,6};' THEN CAST(conv(btrim(_piece, '&#xX;'), 16, 10) AS double)
        WHEN _piece RLIKE '(?i)^&#x[0-9a-f]+;' THEN 0
    END"""
    character = f"""coalesce(
        try_element_at({_HTML_ENTITY_MAP}, coalesce(string(try_cast(_code AS int)), _piece)),
        CASE
            WHEN _code IS NULL THEN _piece
            WHEN _code = 0 OR _code > {0x10FFFF} OR (_code >= {0xD800} AND _code <= {0xDFFF}) THEN '\ufffd'
            ELSE decode(unhex(lpad(hex(int(_code)), 8, '0')), 'UTF-32')
        END)"""
    decoded = f"""CASE
        WHEN _piece = '&amp;' THEN '&'
        WHEN startswith(_piece, '&') AND endswith(_piece, ';') THEN {let('_code', code_point, character)}
        ELSE _piece
    END"""
    tokens = f"transform(regexp_extract_all({value}, {_ENTITY_OR_TEXT}, 0), _piece -> {decoded})"
    return f"IF(contains({value}, '&'), array_join({tokens}, ''), {value})"


def _links(hrefs: str, url: str) -> str:
    decoded = f"transform({hrefs}, _raw -> {text.trim(decode_entities('_raw'))})"
    resolved = f"transform({decoded}, _href -> {urls.resolve('_href', '_origin')})"
    return f"sort_array(array_distinct(array_compact({let('_origin', urls.origin(url), resolved)})))"
