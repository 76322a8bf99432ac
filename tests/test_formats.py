"""Tests for the JSON, CSV, number and timestamp parsers. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime

from tests.support import assert_cases, evaluate
from venuedex.functions import formats

JSON_DOCUMENT = (
    '{"skipped": [1, {"a": "}"}], "items": [{"name": "x\\"y"}, null], "last": true}'
)


def is_single_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_json_validation_matches_strict_parser(spark):
    offsets = range(len(JSON_DOCUMENT) + 1)
    texts = [JSON_DOCUMENT[:end] for end in offsets] + [
        JSON_DOCUMENT[start:] for start in offsets
    ]
    texts += [
        JSON_DOCUMENT[:offset] + JSON_DOCUMENT[offset + 1 :] for offset in offsets
    ]
    texts += [
        JSON_DOCUMENT[:offset] + char + JSON_DOCUMENT[offset:]
        for offset in offsets
        for char in ',}]x"\n'
    ]
    texts += [
        "{}{}",
        "{},{}",
        "[{}]",
        "null",
        "{'a': 1}",
        '{}],"closed":true}',
        '{}],"more":[1',
    ]
    parse_expr = formats.parse_json_object("value", "items array<struct<name string>>")
    assert_cases(
        spark,
        f"{parse_expr} IS NOT NULL",
        {text: is_single_json_object(text) for text in texts},
    )


def test_json_type_mismatch_nulls_only_that_field(spark):
    parse_expr = formats.parse_json_object("value", "rating double, name string")
    assert_cases(
        spark,
        f"to_json({parse_expr})",
        {'{"rating": [], "name": "x"}': '{"name":"x"}', '{"rating": NaN}': None},
    )


def test_csv_round_trips_stdlib_writer_output(spark):
    rng, cases = random.Random(1), {}
    for _ in range(200):
        values = [
            "".join(rng.choices('a,"\r\n é', k=rng.randrange(5))) for _ in range(12)
        ]
        rows = [values[start : start + 3] for start in range(0, 12, 3)]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerows(
            rows
        )
        cases[rng.choice(["", "\ufeff"]) + buffer.getvalue()] = rows
    assert_cases(
        spark,
        f"transform({formats.split_csv_records('value')}, line -> {formats.parse_csv_fields('line')})",
        cases,
    )


def test_csv_quote_handling(spark):
    cases = {
        'a,"b': None,
        '"a""': None,
        'a"b,""': ['a"b', ""],
        ",": ["", ""],
        '"$1\\"': ["$1\\"],
    }
    assert_cases(spark, formats.parse_csv_fields("value"), cases)


def test_long_csv_field_does_not_overflow_the_stack(spark):
    fields_expr = formats.parse_csv_fields(f"{formats.split_csv_records('value')}[0]")
    assert evaluate(
        spark, f"length({fields_expr}[0])", ['"' + 'a""\n' * 100_000 + '"']
    ) == [300_000]


def test_number_parsing(spark):
    assert_cases(
        spark,
        formats.decimal("value"),
        {" 4.0 ": 4.0, "-5": -5.0, "4,5": None, "NaN": None, "1e3": None},
    )
    assert_cases(
        spark,
        formats.integer("value"),
        {"12.0": 12, "-1": -1, "1.2k": None, "1.5": None, "9" * 30: None},
    )


def test_timestamps_require_utc_offset_and_valid_datetime(spark):
    cases = {
        " 2026-02-03T04:05:06.000007+02:00": datetime(2026, 2, 3, 2, 5, 6, 7, UTC),
        "2026-02-03T04:05Z": datetime(2026, 2, 3, 4, 5, tzinfo=UTC),
        "2026-02-03T04:05:06": None,
        "2026-02-30T04:05:06Z": None,
        "2026-02-03T25:05:06Z": None,
        "2026": None,
    }
    assert_cases(spark, formats.iso_timestamp("value"), cases)
