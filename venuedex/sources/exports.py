"""Readers and writers for the files exported to downstream consumers.

Each writer overwrites only its own subfolder of ``out_dir``, never ``out_dir`` itself.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from venuedex.schemas import create_empty_df
from venuedex.sources.files import HadoopPath

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}
_CSV = {"header": True, "escape": '"', "lineSep": "\n", **_TIMES}
_CSV_WRITE = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    **_CSV,
}
_CSV_READ = {"multiLine": True, "enforceSchema": False, **_CSV}
_JSON_WRITE = {"ignoreNullFields": False, **_TIMES}
_READ_BACK = {"recursiveFileLookup": True, "mode": "FAILFAST"}
_READ_DAMAGED = {**_READ_BACK, "mode": "PERMISSIVE", "ignoreCorruptFiles": True}
# On a mounted file system, Hadoop would otherwise write a hidden checksum file for each of the many small exports.
_PLAIN_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_PART_COLUMN = "output"


def write_csv(
    rows: DataFrame, out_dir: str, *, split_by: str | None = None, with_bom: bool = True
) -> str:
    """Overwrite ``csv`` with UTF-8 files (header, doubled quotes, ISO-8601 timestamps) and return its path.

    ``split_by`` partitions the output by a column, with one subfolder per value. ``with_bom`` adds a byte order mark
    so that spreadsheet applications detect the encoding.
    """
    rows = _prepare_for_export(rows, split_by)
    if with_bom:
        rows = rows.withColumnRenamed(rows.columns[0], f"\ufeff{rows.columns[0]}")
    _writer(rows, split_by).options(**_CSV_WRITE).csv(f"{out_dir}/csv")
    return f"{out_dir}/csv"


def write_json(rows: DataFrame, out_dir: str, *, split_by: str | None = None) -> str:
    """Overwrite ``json`` with JSON Lines files, including null fields, and return its path. See ``write_csv``."""
    _writer(_prepare_for_export(rows, split_by), split_by).options(**_JSON_WRITE).json(
        f"{out_dir}/json"
    )
    return f"{out_dir}/json"


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``. Empty strings and nulls are indistinguishable, so both are read as null."""
    return spark.read.schema(schema).options(**_CSV_READ, **_READ_BACK).csv(path)


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    *,
    as_array: bool = False,
) -> DataFrame:
    """Read the output of ``write_json`` or, with ``as_array``, files that each contain one JSON array of records."""
    return (
        spark.read.schema(schema)
        .options(multiLine=as_array, timeZone="UTC", **_READ_BACK)
        .json(path)
    )


def read_permissive(
    spark: SparkSession, kind: str, paths: list[str], schema: StructType
) -> DataFrame:
    """Read 'csv' or 'json' files, filling malformed records with nulls and skipping the rest of a corrupt file."""
    options = _CSV_READ if kind == "csv" else {"timeZone": "UTC"}
    return (
        spark.read.schema(schema)
        .options(**options, **_READ_DAMAGED)
        .format(kind)
        .load(paths)
    )


def build_roundtrip_exprs(rows: DataFrame, kind: str) -> list[str]:
    """Build column expressions that simulate a 'csv' or 'json' round trip: NaN and CSV empty strings become null."""
    templates = {"double": "nanvl({}, NULL)"} | (
        {"string": "nullif({}, '')"} if kind == "csv" else {}
    )
    return [
        templates.get(data_type, "{}").format(name) for name, data_type in rows.dtypes
    ]


def save_table(
    rows: DataFrame, out_dir: str, name: str, *, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet output ``name`` and return a DataFrame that reads it back."""
    path = f"{out_dir}/{name}"
    _writer(rows).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(report: DataFrame, out_dir: str, name: str) -> None:
    """Overwrite ``reports/<name>`` with JSON records."""
    _writer(report).options(**_JSON_WRITE).json(f"{out_dir}/reports/{name}")


def read_report(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """Read a report, or return an empty DataFrame if it does not exist."""
    path = f"{out_dir}/reports/{name}"
    return (
        read_json(spark, path, schema)
        if HadoopPath(spark, path).exists()
        else create_empty_df(spark, schema)
    )


def build_report_write_actions(
    reports: Mapping[str, DataFrame], out_dir: str
) -> list[Callable[[], None]]:
    """Return one write action per report, to run concurrently with a job's other writes."""
    return [
        partial(write_report, report, out_dir, name) for name, report in reports.items()
    ]


def get_partition_folder(expr: str) -> str:
    """Return a SQL expression for the partition folder that ``split_by`` writes a value to."""
    return f"concat('{_PART_COLUMN}=', {_encode_partition_name(expr)})"


def _encode_partition_name(expr: str) -> str:
    """Return a SQL expression for a safe folder name. Slugs of user input can be empty or exceed file name limits."""
    sanitized = f"concat(left(regexp_replace({expr}, '[^a-z0-9_]', '_'), 60), '-', left(sha2({expr}, 256), 16))"
    return rf"IF({expr} RLIKE '\\A[a-z0-9_]{{1,80}}\\z', {expr}, {sanitized})"


def _prepare_for_export(rows: DataFrame, split_by: str | None) -> DataFrame:
    """Replace NaN, which neither format supports, with null, and add the partition column if ``split_by`` is set."""
    columns = [
        f"nanvl({name}, NULL) AS {name}" if data_type == "double" else name
        for name, data_type in rows.dtypes
    ]
    if split_by:
        columns.append(f"{_encode_partition_name(split_by)} AS {_PART_COLUMN}")
    return rows.selectExpr(*columns)


def _writer(rows: DataFrame, split_by: str | None = None) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return (
        writer.options(**_PLAIN_FILES).partitionBy(_PART_COLUMN) if split_by else writer
    )
