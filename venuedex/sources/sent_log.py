"""Append-only text log of contacted phone numbers, one per line.

A log is either a folder of files or a single imported file. An imported file is never modified: appends go to the
sibling folder ``<file>.d``, and the file's path refers to both.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from venuedex.schemas import TABLE_SCHEMAS, create_empty_df
from venuedex.sources.files import HadoopPath


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log into a ``line`` column. A missing log reads as empty. In a single-file log, CR also ends a line."""
    location = HadoopPath(spark, path)
    if location.is_file():
        return (
            spark.read.text(path)
            .toDF("line")
            .union(read_log(spark, _get_append_path(spark, path)))
        )
    if not location.exists():
        return create_empty_df(spark, TABLE_SCHEMAS["sent_log"])
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")


def append_to_log(lines: DataFrame, path: str) -> DataFrame:
    """Append a single-column DataFrame to the log as new files, and return the lines as written."""
    folder = f"{_get_append_path(lines.sparkSession, path)}/{uuid.uuid4().hex}"
    lines.write.text(folder, lineSep="\n")
    return read_log(lines.sparkSession, folder)


def _get_append_path(spark: SparkSession, path: str) -> str:
    return f"{path}.d" if HadoopPath(spark, path).is_file() else path
