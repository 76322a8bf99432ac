"""Phone numbers in international form."""

from venuedex.city import City
from venuedex.functions.sql import literal


def to_international(phone: str, city: City) -> str:
    """Drop spaces and hyphens and give local mobile numbers (09...) the calling code.

    Null unless the result starts with the city's calling code. Its length is not checked.
    """
    compact = f"replace(replace({phone}, ' ', ''), '-', '')"
    prefix = literal(f"+{city.calling_code}")
    return f"""CASE
        WHEN startswith({compact}, '09') THEN concat({prefix}, substring({compact}, 2))
        WHEN startswith({compact}, {prefix}) THEN {compact}
    END"""


def is_well_formed(phone: str, city: City) -> str:
    """Whether an international number is the calling code and exactly nine digits. Never null."""
    pattern = literal(rf"\A\+{city.calling_code}[0-9]{{9}}\z")
    return f"coalesce({phone} RLIKE {pattern}, false)"
