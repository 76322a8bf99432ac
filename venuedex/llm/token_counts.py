"""Exact token counts using a two-tier map-side lookup: a broadcast table, then a per-worker cache."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.llm.arrays import list_array, list_sums, mix64
from venuedex.llm.tasks import (
    Columns,
    WorkerCache,
    map_groups,
    map_partitions,
    iter_text_chunks,
    with_text_columns,
)
from venuedex.llm.texts import Texts
from venuedex.llm.tokenizer import Encoder, make_encoder_factory

_MAX_KEY_BYTES = 15
_CHUNK_BYTES = 4 << 20
_SUMMARIES_PER_MERGE = 16
_SUMMARY_SCHEMA = "branch int, pieces array<binary>, counts array<bigint>"


class TokenCountTable:
    """An open-addressing hash table that maps short pre-tokens to their token counts, using 17 bytes per slot.

    Each key packs the pre-token's bytes and length into two 64-bit words, so hash collisions never cause false hits.
    """

    def __init__(self, pieces: pa.Array, token_counts: np.ndarray) -> None:
        capacity = 2 * len(pieces) + 1
        self._keys = np.zeros((capacity, 2), np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)
        keys, slots = self._keys_and_slots(pieces)
        pending = np.flatnonzero(token_counts)
        while len(pending):
            to_insert = pending[self._lengths[slots[pending]] == 0]
            to_insert = to_insert[np.unique(slots[to_insert], return_index=True)[1]]
            self._keys[slots[to_insert]], self._lengths[slots[to_insert]] = (
                keys[to_insert],
                token_counts[to_insert],
            )
            pending = np.setdiff1d(pending, to_insert, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % capacity

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys, slots = self._keys_and_slots(pieces)
        token_counts = np.zeros(len(pieces), np.int64)
        pending = np.arange(len(pieces))
        while len(pending):
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            token_counts[pending[is_hit]] = self._lengths[slots[is_hit]]
            is_collision = ~is_hit & (self._lengths[slots] != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return token_counts

    def _keys_and_slots(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(pieces)
        starts = texts.offsets[:-1]
        sizes = np.minimum(texts.lengths, _MAX_KEY_BYTES + 1)
        head = texts.packed(starts, sizes)
        tail = texts.packed(starts + np.minimum(sizes, 8), np.clip(sizes - 8, 0, 7)) | (
            sizes.astype(np.uint64) << 56
        )
        return np.column_stack([head, tail]), (
            mix64(head ^ mix64(tail)) % len(self._lengths)
        ).astype(np.int64)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, *, table_entries: int = 1 << 16
) -> DataFrame:
    """Add ``n_tokens``: the number of ids the tokenizer library produces for the full ``text``, with no tokens added.

    The first pass finds the ``table_entries`` most frequent pre-tokens and broadcasts their token counts. The second
    pass looks up each pre-token in that table and encodes the misses through the worker's cache. Each task emits only
    one bounded-size summary, and the resulting counts do not depend on the table's contents.

    Null or empty text has zero tokens. Rows are counted independently, so duplicate rows and null ids are preserved,
    and empty input returns no rows. An existing ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    text = F.make_valid_utf8("text")
    encoder_factory = make_encoder_factory(tokenizer_path)
    encoder = WorkerCache(spark, encoder_factory)
    frequent_pieces = _frequent_pre_tokens(
        docs.select(text.alias("text")), encoder, table_entries
    )
    lookup_table = TokenCountTable(
        frequent_pieces, encoder_factory().count_pieces(frequent_pieces)
    )
    count_chunk = partial(
        _count_chunk_tokens,
        encoder=encoder,
        table=WorkerCache(spark, lambda: lookup_table),
    )
    return with_text_columns(docs, "n_tokens bigint", count_chunk, [text], _CHUNK_BYTES)


def _count_chunk_tokens(
    texts: pa.Array, encoder: WorkerCache[Encoder], table: WorkerCache[TokenCountTable]
) -> Columns:
    pieces, offsets = encoder.get().pre_tokens(Texts.of(texts))
    dict_encoded = pieces.dictionary_encode()
    token_counts = table.get().look_up(dict_encoded.dictionary)
    misses = np.flatnonzero(token_counts == 0)
    token_counts[misses] = encoder.get().count_pieces(
        dict_encoded.dictionary.take(misses)
    )
    return [list_sums(token_counts[dict_encoded.indices.to_numpy()], offsets)]


def _frequent_pre_tokens(
    texts: DataFrame, encoder: WorkerCache[Encoder], limit: int
) -> pa.Array:
    """Find the most frequent short pre-tokens by tree aggregation of one top-k summary row per partition."""

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        summary = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            pieces, _ = encoder.get().pre_tokens(Texts.of(chunk["text"]))
            counts = pa.table(pieces.value_counts().flatten(), ["pieces", "counts"])
            counts = counts.filter(
                pc.less_equal(pc.binary_length(counts["pieces"]), _MAX_KEY_BYTES)
            )
            summary = _most_frequent(
                counts if summary is None else pa.concat_tables([summary, counts]),
                limit,
            )
        if summary is not None:
            yield _summary_to_row(chunk["branch"], summary)

    def merge_summaries(rows: pa.Table) -> Iterator[Columns]:
        counts = pa.table(
            {name: pc.list_flatten(rows[name]) for name in ("pieces", "counts")}
        )
        yield _summary_to_row(rows["branch"], _most_frequent(counts, limit))

    num_branches = texts.rdd.getNumPartitions()
    summaries = map_partitions(
        texts.withColumn("branch", F.spark_partition_id()),
        _SUMMARY_SCHEMA,
        summarize_partition,
    )
    while num_branches > 1:
        num_branches = ceil(num_branches / _SUMMARIES_PER_MERGE)
        summaries = map_groups(
            [summaries.withColumn("branch", F.col("branch") % num_branches)],
            "branch",
            _SUMMARY_SCHEMA,
            merge_summaries,
        )
    return pc.list_flatten(
        summaries.select("pieces").toArrow()["pieces"]
    ).combine_chunks()


def _most_frequent(counts: pa.Table, limit: int) -> pa.Table:
    totals = counts.group_by("pieces", use_threads=False).aggregate([("counts", "sum")])
    order = np.argsort(-totals["counts_sum"].to_numpy(), kind="stable")
    return pa.table({"pieces": totals["pieces"], "counts": totals["counts_sum"]}).take(
        order[:limit]
    )


def _summary_to_row(branch: pa.ChunkedArray, summary: pa.Table) -> Columns:
    return branch[:1], *(
        list_array(np.array([0, len(summary)]), column.combine_chunks())
        for column in summary.columns
    )
