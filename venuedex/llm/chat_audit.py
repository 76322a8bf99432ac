"""Audit digests of formatted conversations, to verify that turns are unchanged and the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuedex.llm.chat_format import ROLE_END, TURN_END, TURN_START, unescaped
from venuedex.llm.tasks import Columns, map_partitions
from venuedex.sources.scratch import checkpoint

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint"
)
_BATCH_ROWS = 4096


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Return one row per conversation in ``format_conversations`` output, using only its rendered text and mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes all text
    covered by the loss mask, and ``loss_chars`` counts its code points. Both inputs are unescaped first. Unsplit
    conversations are hashed without a shuffle. Only the parts of split conversations are shuffled; they are hashed
    incrementally in order, so the full conversation never has to fit in memory.
    """
    text, turns = F.col("text"), F.col("text")
    for marker, separator in {TURN_START: "", ROLE_END: "\n", TURN_END: "\n"}.items():
        turns = F.replace(turns, F.lit(marker), F.lit(separator))
    masked = F.expr(
        "transform(loss_spans, span -> string(substring(bytes, span.start + 1, span.end - span.start)))"
    )
    formatted_df = formatted_df.withColumn("bytes", text.cast("binary"))
    loss_texts = F.transform(masked, unescaped)
    parsed_df = formatted_df.withColumns(
        {"turns": unescaped(turns), "loss": F.array_join(loss_texts, "")}
    )
    parts_df = parsed_df.select(
        "conv_id",
        "part",
        "is_whole",
        F.regexp_count(text, F.lit(rf"\Q{TURN_START}\E")).alias("n_turns"),
        _digest_if_whole("turns"),
        F.length("loss").alias("loss_chars"),
        _digest_if_whole("loss"),
        F.length(text).alias("formatted_chars"),
        F.size("token_ids").alias("n_tokens"),
    )
    parts_df = checkpoint(parts_df)
    whole_df = parts_df.filter("is_whole").withColumnsRenamed(
        {"turns": "turns_sha256", "loss": "loss_sha256"}
    )
    split_df = (
        parts_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole_df.to(StructType.fromDDL(_DIGEST_SCHEMA)).union(
        map_partitions(split_df, _DIGEST_SCHEMA, _merge_parts)
    )


def _digest_if_whole(col_name: str) -> Column:
    return (
        F.when(F.col("is_whole"), F.sha2(col_name, 256))
        .otherwise(F.col(col_name))
        .alias(col_name)
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        (conv_id, *_digest_parts(group))
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, _BATCH_ROWS):
        yield [list(column) for column in zip(*rows, strict=True)]


def _digest_parts(parts: Iterable[dict]) -> tuple:
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for part in parts:
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
        for name in totals:
            totals[name] += part[name]
    turns_hash, loss_hash = (hasher.hexdigest() for hasher in hashers.values())
    return (
        totals["n_turns"],
        turns_hash,
        totals["loss_chars"],
        loss_hash,
        totals["formatted_chars"],
        totals["n_tokens"],
    )
