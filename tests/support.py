"""Test helpers for building small tables and reading results."""

import csv
import importlib
import importlib.util
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from venuedex.catalog import QUERIES
from venuedex.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 2026-04-01 00:00 UTC."""
    return datetime(2026, 4, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_warehouse(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every warehouse table as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row.values()) for row in records(df)),
        key=lambda row: [(v is None, v) for v in row],
    )


def to_multiset(rows: Iterable[Mapping]) -> Counter:
    """Convert rows to a multiset, preserving column names and order and rounding doubles to nine significant digits."""

    def normalize(value):
        return f"{value:.9g}" if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize(value)) for name, value in row.items()) for row in rows
    )


def evaluate(
    spark: SparkSession, expression: str, values: Iterable[str | None]
) -> list:
    """Evaluate a SQL expression for each input string, exposed as the column ``value``."""
    df = frame(spark, "number int, value string", enumerate(values))
    results = records(df.selectExpr("number", f"{expression} AS result"))
    return [row["result"] for row in sorted(results, key=lambda row: row["number"])]


def assert_cases(spark: SparkSession, expression: str, cases: Mapping) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def sql_of(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> list[dict]:
    with duckdb.connect() as db:
        for name in TABLE_SCHEMAS:
            db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, table in extra_tables.items():
            db.register(name, table)
        return db.sql(statement).to_arrow_table().to_pylist()


def json_lines(folder: Path) -> list[dict]:
    """Read the records of a JSON Lines output directory, in file order."""
    return [
        json.loads(line)
        for file in sorted(folder.rglob("part-*.json"))
        for line in file.read_bytes().splitlines()
    ]


def csv_records(folder: Path) -> list[dict]:
    """Read the records of a CSV output directory with Python's ``csv`` module, in file order."""
    csv.field_size_limit(1 << 24)
    rows = []
    for file in sorted(folder.rglob("part-*.csv")):
        with file.open(newline="", encoding="utf-8-sig") as lines:
            rows.extend(csv.DictReader(lines))
    return rows


def read_parquet_records(folder: Path | str) -> list[dict]:
    return pq.read_table(folder).to_pylist()


def current_version_path(folder: Path) -> Path:
    """Return the path of a job's latest published version, resolved as an external reader would, without the library."""
    return max(folder.glob("exports/*/_SUCCESS")).parent


def export_folders(folder: Path, file_format: str) -> dict[str, Path]:
    """Map each dataset to the directory of its current export in the given format."""
    manifest = json_lines(current_version_path(folder) / "manifest")
    return {
        entry["dataset"]: folder / "exports" / entry["folder"]
        for entry in manifest
        if entry["format"] == file_format
    }


def read_exported_records(folder: Path, file_format: str = "json") -> list[dict]:
    """Read the records from the current export of every dataset."""
    read_records = csv_records if file_format == "csv" else json_lines
    return [
        record
        for export_dir in export_folders(folder, file_format).values()
        for record in read_records(export_dir)
    ]


@contextmanager
def stopped_at(owner: object, step: str) -> Iterator[None]:
    """Inject a failure into the function named ``step`` on ``owner`` and assert that the enclosed job hits it."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, lambda *_, **__: 1 / 0)
        yield
