"""Reader for CSV listing datasets produced by external collectors."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.operators.columns import aggregate_by
from venuedex.operators.csv_chunks import CHUNK_BYTES, WHOLE_FILE
from venuedex.session import get_shuffle_partitions

# Approximate size of one listing line, used to derive the number of lines per chunk.
_LINE_BYTES = 256


def read_listing_folder(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read ``<path>/<source>/<dataset>/*.csv`` with the ``listing_files`` schema plus a ``chunk`` column.

    A file of up to ``chunk_bytes`` becomes one row. Larger files are read using Spark's input splits, to avoid loading
    a whole file in one task, and returned as chunks of complete lines for ``csv_chunks``. ``file_id`` is a hash of the
    file's path relative to ``path``, so it is stable across runs.
    """
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    small_files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(path)
        .filter(f"length <= {chunk_bytes}")
    )
    lines = (
        spark.read.options(**options)
        .text(path, lineSep="\n")
        .filter(f"_metadata.file_size > {chunk_bytes}")
    )
    numbered_lines = lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
        "value",
    ).selectExpr(
        "*",
        f"named_struct('start', file_block_start, 'part', line div {chunk_bytes // _LINE_BYTES + 1}) AS chunk",
    )
    chunks = aggregate_by(
        numbered_lines.repartition(get_shuffle_partitions(spark), "file_path", "chunk"),
        ["file_path", "chunk"],
        content=r"array_join(sort_array(collect_list(struct(line, value))).value, '\n') || '\n'",
    )
    files = small_files.selectExpr(
        "path", f"{WHOLE_FILE} AS chunk", "string(content) AS content"
    ).union(
        chunks.selectExpr(
            "url_decode(replace(file_path, '+', '%2B'))", "chunk", "content"
        )
    )
    return files.selectExpr(
        "xxhash64(substring_index(path, '/', -3)) AS file_id",
        "split_part(path, '/', -3) AS source",
        "split_part(path, '/', -2) AS dataset",
        "make_valid_utf8(content) AS content",
        "chunk",
    )
