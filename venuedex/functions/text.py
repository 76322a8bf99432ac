"""Spark SQL expressions for cleaning and normalizing free text."""

from functools import reduce

from venuedex.functions.sql import let, literal, literals

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that legacy collectors wrote for missing values, in addition to null and the empty string.
PLACEHOLDERS = ("nan", "None")

# Matches an HTML tag. An unclosed '<' is captured with the rest of the text to avoid rescanning it.
_TAG = literal(r"<[^>]+>|(<[^>]*\z)")
_SPACES = literal(r"(?U)\s+")
_LETTER_OR_NON_LETTER_RUN = literal(r"\p{L}+|\P{L}+")

# Fast path: most values are plain ASCII words, so one cheap match skips the expensive processing.
_ALREADY_CLEAN = literal(r"\A(?:[!-;=-~]++ ?+)*+\z")
_PLAIN_WORDS = literal(r"\A[a-z ]*+\z")


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean(text: str) -> str:
    """Strip HTML tags, collapse whitespace and trim. HTML entities are not decoded."""
    cleaned = f"regexp_replace(regexp_replace({text}, {_TAG}, '$1'), {_SPACES}, ' ')"
    return f"trim(IF({text} RLIKE {_ALREADY_CLEAN}, {text}, {cleaned}))"


def is_missing(text: str) -> str:
    """Check whether the text is null, empty or a placeholder. Never null."""
    return f"(coalesce({text}, '') IN ('', {literals(PLACEHOLDERS)}))"


def missing_to_null(text: str) -> str:
    """Convert empty strings and placeholders to null."""
    return f"nullif({placeholder_to_null(text)}, '')"


def placeholder_to_null(text: str) -> str:
    """Convert placeholders to null, preserving empty strings."""
    return reduce(
        lambda expr, placeholder: f"nullif({expr}, {literal(placeholder)})",
        PLACEHOLDERS,
        text,
    )


def title_case(text: str) -> str:
    """Capitalize each run of letters. Unlike ``initcap``, this turns "o'rell 2nd" into "O'Rell 2Nd"."""
    runs = f"transform(regexp_extract_all({text}, {_LETTER_OR_NON_LETTER_RUN}, 0), _run -> initcap(_run))"
    return f"IF({text} RLIKE {_PLAIN_WORDS}, initcap({text}), array_join({runs}, ''))"


def singular_label(plural: str) -> str:
    """Convert a plural entity type to the category label used in stored datasets: 'Bar', but also 'Bakerie'."""
    stem = f"trim(TRAILING 's' FROM {plural})"
    return f"concat(upper(left({stem}, 1)), lower(substring({stem}, 2)))"


def slug(label: str) -> str:
    """Slugify a lowercase label into a dataset name: ASCII letters and digits, joined by underscores."""
    return f"btrim(regexp_replace({label}, '[^a-z0-9]+', '_'), '_')"


def contains_any(text: str, patterns: str) -> str:
    """Check whether any element of the array ``patterns`` is a literal substring of the text."""
    return let(
        "_text", text, f"exists({patterns}, _pattern -> contains(_text, _pattern))"
    )


def first_contained(text: str, patterns: str) -> str:
    """Return the first element of the array ``patterns`` that is a substring of the text, or null."""
    return let(
        "_text",
        text,
        f"get(filter({patterns}, _pattern -> contains(_text, _pattern)), 0)",
    )


def extract_neighborhood(address: str) -> str:
    """Extract the second-to-last comma-separated part of an address, or the whole address if it has no comma."""
    return trim(f"substring_index(substring_index({address}, ',', -2), ',', 1)")


def business_name(name: str) -> str:
    """Return the venue name up to the first '|' for use in greetings, or 'Business Owner' if it is missing."""
    name_prefix = trim(f"substring_index({name}, '|', 1)")
    return f"IF({is_missing(name)}, 'Business Owner', {name_prefix})"
