"""Tests for parsing large CSV files in parallel chunks. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from tests.event_log import task_metrics
from tests.support import frame, records, to_sorted_tuples
from venuedex.operators.listings import parse_records
from venuedex.schemas import TABLE_SCHEMAS
from venuedex.sources.listing_files import read_listing_folder


def generate_malformed_csvs(count: int) -> list[str]:
    """Generate random mixes of quotes, commas and line endings, including stray or unclosed quotes and multiline headers."""
    rng = random.Random(1)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "a",
        "é🌿",
        "\ufeff",
        "x,y\n",
    ]
    headers = [
        "name,phone\n",
        "\ufeffname,phone\r\n",
        "\n" * 30 + "name\n",
        '"a\n\n\nb,\nc",name\n',
        "",
    ]
    return [
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randrange(120)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "12")
    return session


@pytest.mark.parametrize("chunk_bytes", [1, 25])
def test_chunked_parsing_matches_whole_file_parsing(spark, chunk_bytes):
    files_df = frame(
        spark,
        TABLE_SCHEMAS["listing_files"],
        [
            (n, "map", "bars", text)
            for n, text in enumerate(generate_malformed_csvs(300))
        ],
    )
    chunked_df = parse_records(files_df, chunk_bytes)
    whole_file_df = parse_records(files_df)
    assert chunked_df.dtypes == whole_file_df.dtypes
    assert {row["fault"] for row in records(whole_file_df)} == {
        None,
        "unclosed_quote",
        "field_count",
    }
    assert to_sorted_tuples(chunked_df) == to_sorted_tuples(whole_file_df)


def test_split_reads_match_whole_file_reads(small_splits, tmp_path):
    (tmp_path / "free/día + 100%").mkdir(parents=True)
    texts = generate_malformed_csvs(60)
    for i, text in enumerate([*texts[:20], "name,phone\n" + "".join(texts)]):
        (tmp_path / f"free/día + 100%/{i}.csv").write_bytes(text.encode() + b"\xff\n")
    whole_file_df, chunked_df = (
        parse_records(read_listing_folder(small_splits, str(tmp_path), size))
        for size in (1 << 20, 40)
    )
    assert to_sorted_tuples(chunked_df) == to_sorted_tuples(whole_file_df) != []


def test_large_file_is_split_across_tasks(small_splits, tmp_path):
    names = [f'Venue {i}\n"{"x" * (i % 50)}",\r\nend' for i in range(30_000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("name", "phone"), *((name, "007") for name in names)]
    )
    (tmp_path / "map/bars").mkdir(parents=True)
    (tmp_path / "map/bars/large.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    parsed_rows = []

    def parse():
        df = parse_records(read_listing_folder(small_splits, str(tmp_path), 1 << 18))
        parsed_rows.extend(
            to_sorted_tuples(
                df.selectExpr("record_no", "name", "phone", "spark_partition_id()")
            )
        )

    stages = task_metrics(small_splits, parse)
    assert [row[:3] for row in parsed_rows] == [
        (record_no, name, "007") for record_no, name in enumerate(names, 1)
    ]
    assert len({row[3] for row in parsed_rows}) >= 6
    assert (
        max(task["Input Metrics"]["Records Read"] for stage in stages for task in stage)
        < 3 * len(names) / 8
    )
