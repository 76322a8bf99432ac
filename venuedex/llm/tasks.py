"""Helpers for running NumPy functions on bounded-size chunks inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuedex.llm.arrays import iter_blocks, lengths_to_offsets
from venuedex.session import get_shuffle_partitions

# Bytes of text processed per chunk. Working memory is tens of times this size, or that of a single longer text.
CHUNK_BYTES = 2 << 20

SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]
Schema = str | StructType


class WorkerCache[Value]:
    """A value that each Python worker lazily builds from a broadcast factory and caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Value]) -> None:
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Value:
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast on all nodes. Tasks must not access the value afterwards."""
        self._slot.destroy()


def choose_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return a partition count high enough to bound the partition size and keep every shuffle task busy."""
    return max(ceil(total_size / partition_size), get_shuffle_partitions(spark))


def map_partitions(
    df: DataFrame,
    schema: Schema,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in schema order."""
    arrow_schema = _to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(filter(len, batches)):
            yield from _to_arrow_table(arrow_schema, columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    dfs: Sequence[DataFrame],
    key: str,
    schema: Schema,
    func: Callable[..., Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each group of one DataFrame, or each cogroup of two. The caller must bound the group size."""
    arrow_schema = _to_arrow_schema(schema)

    def process_group(*tables):
        return pa.concat_tables(
            [
                arrow_schema.empty_table(),
                *(_to_arrow_table(arrow_schema, columns) for columns in func(*tables)),
            ]
        )

    grouped, *other_grouped = (df.groupBy(key) for df in dfs)
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda left, right: process_group(left, right), schema
        )
    return grouped.applyInArrow(lambda table: process_group(table), schema)


def with_text_columns(
    docs: DataFrame,
    schema: str,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str] = ("text",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from chunks of ``input_cols``, the first of which must be the text.

    Existing columns with the same names are replaced. Non-input columns never leave the JVM.
    """
    arrow_schema = _to_arrow_schema(schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = iter_blocks(_text_offsets(arrays[0]), chunk_bytes)
        tables = [
            _to_arrow_table(arrow_schema, func(*(array[chunk] for array in arrays)))
            for chunk in chunks
        ]
        return (
            pa.concat_tables([arrow_schema.empty_table(), *tables])
            .to_struct_array()
            .combine_chunks()
        )

    result = F.arrow_udf(process_batch, StructType.fromDDL(schema))(*input_cols)
    return docs.withColumns({name: result[name] for name in arrow_schema.names})


def sum_counts(
    df: DataFrame, size: int, count: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``count`` to every batch and return the element-wise sum of its arrays of ``size`` counters."""

    def count_partition(batches):
        totals = sum(map(count, batches), np.zeros(size, np.int64))
        yield np.flatnonzero(totals), totals[totals != 0]

    sums = (
        map_partitions(df, "cell int, total bigint", count_partition)
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with at most ``chunk_bytes`` of ``text``, or with a single longer text."""
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        *full_chunks, last_chunk = iter_blocks(
            _text_offsets(table["text"]), chunk_bytes
        )
        yield from (table[chunk] for chunk in full_chunks)
        buffered = table[last_chunk].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by an integer key into tables of many small groups, never splitting a group."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def numpy_columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def passthrough_struct(docs: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into the struct ``others`` to avoid collisions with working columns."""
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in excluded_cols
    ]
    return F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_cols)
    ).alias("others")


def passthrough_schema(df: DataFrame, schema: str) -> StructType:
    """Return an output schema with the passthrough struct ``others`` followed by the fields in ``schema``."""
    return StructType([df.schema["others"], *StructType.fromDDL(schema)])


def _text_offsets(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return cumulative text sizes with a fixed per-row overhead, which also bounds the row count of a chunk."""
    return lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 16)


def _to_arrow_schema(schema: Schema) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_arrow_table(arrow_schema: pa.Schema, columns: Columns) -> pa.Table:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array | pa.ChunkedArray)
            else pa.array(column, field.type)
        )
        for field, column in zip(arrow_schema, columns, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=arrow_schema)
