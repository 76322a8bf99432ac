"""Taking URLs apart and putting them together.

Patterns are used instead of ``parse_url``, which rejects the spaces that collected URLs often hold.
"""

from venuedex.city import City
from venuedex.functions import text
from venuedex.functions.sql import let, literal

LINK_SEPARATOR = " | "

_AUTHORITY = literal(r"^[^:/?#]+://([^/?#]*)")
_SITE = literal(r"^https?://(?:www\.)?([^/?#:]+)")
_HOST_AND_PORT = literal(r"://(?:[^/?#]*@)?([^/?#]*)")
_FIRST_SEGMENT = literal(r"^[^:/?#]+://[^/?#]*/([^/?#]*)")
_PATH = literal(r"^[^?#]*")


def is_http(url: str) -> str:
    """Whether the URL can be visited: it starts with 'http', untrimmed and in lower case. Never null."""
    return f"coalesce(startswith({url}, 'http'), false)"


def host(url: str) -> str:
    """The text that aggregator lists are matched against, '' for a URL without scheme.

    It is the lower-cased host and port without any leading 'w' and '.' characters, so
    'www.wow.example' gives 'ow.example'. Use ``site`` to identify a web site.
    """
    return f"trim(LEADING 'w.' FROM lower(regexp_extract({text.trim(url)}, {_AUTHORITY}, 1)))"


def extract_site_array(url: str) -> str:
    """An array holding the URL's site, or nothing. Exploding it extracts and filters in one evaluation."""
    return f"regexp_extract_all(lower({text.trim(url)}), {_SITE}, 1)"


def site(url: str) -> str:
    """The lower-cased host of an http(s) URL without 'www.' and port, else null."""
    return f"get({extract_site_array(url)}, 0)"


def is_within_domain(site_name: str, domain: str) -> str:
    """Whether a site is the domain itself or one of its subdomains."""
    return f"endswith(concat('.', {site_name}), concat('.', {domain}))"


def origin(url: str) -> str:
    """The URL's 'scheme://host:port', or null if it has no scheme."""
    scheme = f"substring_index({url}, '://', 1)"
    return f"IF(contains({url}, '://'), concat({scheme}, '://', regexp_extract({url}, {_HOST_AND_PORT}, 1)), NULL)"


def first_path_segment(url: str) -> str:
    """The first segment of the URL's path, '' if there is none."""
    return f"regexp_extract({url}, {_FIRST_SEGMENT}, 1)"


def resolve(href: str, page_origin: str) -> str:
    """The absolute form of a link that starts with 'http', '//' or '/'; null for any other."""
    return f"""CASE
        WHEN startswith({href}, 'http') THEN {href}
        WHEN startswith({href}, '//') THEN concat(substring_index({page_origin}, '://', 1), ':', {href})
        WHEN startswith({href}, '/')
            THEN concat({page_origin}, IF(contains({href}, '/.'), {_remove_dot_segments(href)}, {href}))
    END"""


def _remove_dot_segments(href: str) -> str:
    """Resolve '.' and '..' in a root-relative link as RFC 3986 does; query and fragment stay."""
    closed_path = (
        "IF(endswith(_path, '/.') OR endswith(_path, '/..'), concat(_path, '/'), _path)"
    )
    path = f"""aggregate(split(substring({closed_path}, 2), '/'), '', (_kept, _segment) -> CASE _segment
        WHEN '.' THEN _kept
        WHEN '..' THEN left(_kept, length(_kept) - length(substring_index(_kept, '/', -1)) - 1)
        ELSE concat(_kept, '/', _segment)
    END)"""
    resolved = f"concat({path}, substring({href}, length(_path) + 1))"
    return let("_path", f"regexp_extract({href}, {_PATH}, 0)", resolved)


def form_encode(value: str) -> str:
    """Encode for a query string: letters, digits and _.-~ stay, and a space becomes '+'."""
    return f"replace(replace(url_encode({value}), '*', '%2A'), '%7E', '~')"


def percent_encode(value: str) -> str:
    """Percent-encode everything but letters, digits and _.-~/, so a space becomes %20."""
    return f"replace(replace({form_encode(value)}, '+', '%20'), '%2F', '/')"


def map_search_link(name: str, neighborhood: str, city: City) -> str:
    """A link that searches the map for a venue, for sources that supply no map link."""
    place = literal(f"{city.name} {city.country}")
    search = (
        f"concat_ws(' ', coalesce({name}, ''), coalesce({neighborhood}, ''), {place})"
    )
    return f"concat({literal(city.map_search_url)}, {form_encode(search)})"


def join_links(links: str) -> str:
    """An array of links in the text form that datasets store."""
    return f"array_join({links}, {literal(LINK_SEPARATOR)})"


def split_links(links: str) -> str:
    """The array of links in a stored link list; empty if the list is missing."""
    separator = literal(rf"\Q{LINK_SEPARATOR}\E")
    return f"IF({text.is_missing(links)}, array(), split({links}, {separator}))"
