"""Table-driven tests for the scalar functions. The phone numbers and hosts are synthetic."""

from datetime import date

import pytest

from tests.support import evaluate
from venuedex import City
from venuedex.functions import text, urls
from venuedex.functions.sql import literal

CITY = City()
SPECIAL_CHARS_TEXT = (
    "".join(map(chr, range(1, 128))) + "é\u00a0ሤ🌿${spark.master}\\%\\u0041"
)


def test_literal_round_trips_special_characters(spark):
    assert evaluate(spark, literal(SPECIAL_CHARS_TEXT), [None]) == [SPECIAL_CHARS_TEXT]


def test_clean_preserves_many_unclosed_tags(spark):
    assert evaluate(
        spark, f"length({text.clean('value')})", ["<b>" + "<$1" * 200_000]
    ) == [600_000]


def test_calling_code_must_be_digits():
    with pytest.raises(ValueError, match="calling code"):
        City(calling_code="+259")
