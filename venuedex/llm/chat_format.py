"""Format conversations as training text, with a loss mask aligned to token offsets."""

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuedex.llm.arrays import (
    Spans,
    iter_blocks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from venuedex.llm.tasks import (
    CHUNK_BYTES,
    SPAN_LIST_TYPE,
    Columns,
    WorkerCache,
    map_partitions,
)
from venuedex.llm.texts import Texts
from venuedex.llm.tokenizer import Encoder, make_encoder_factory
from venuedex.operators.ranking import with_offsets
from venuedex.sources.scratch import materialize

# A turn is rendered as TURN_START + role + ROLE_END + text + TURN_END. Each marker is a single token.
TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_TURN_BYTES = f"octet_length(role) + octet_length(text) + {len(TURN_START + ROLE_END + TURN_END)}L"
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, "
    f"text string, token_ids array<int>, loss_mask array<boolean>, loss_spans {SPAN_LIST_TYPE}"
)


def escape(text: str) -> str:
    r"""Insert an extra backslash between ``<`` and ``|`` so that input text cannot inject special tokens."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescaped(text: Column) -> Column:
    """Reverse ``escape`` on a string column."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    trained_roles: Collection[str] = ("assistant",),
    train_turn_end: bool = False,
    part_bytes: int | None = None,
) -> DataFrame:
    """Render each conversation from its (``conv_id``, ``turn``, ``role``, ``text``) rows and tokenize it once.

    Returns ``conv_id``, the rendered ``text``, its ``token_ids``, a ``loss_mask`` that is true for the text tokens of
    ``trained_roles`` (and their end markers, if ``train_turn_end``), and ``loss_spans``, the UTF-8 byte ranges covered
    by the mask. The tokenizer must use a byte-level ``.json`` vocabulary.

    By default each conversation is one row, held in memory by one task. Set ``part_bytes`` unless every conversation
    is known to fit. Larger conversations, measured with markers and before escaping, are then split into rows ordered
    by ``part``, with ``is_whole`` false. Part n contains the turns that start in the n-th range of ``part_bytes``
    bytes, so it exceeds the limit by less than its last turn. The parts are tokenized by separate tasks, and
    concatenating them gives the full conversation.

    Rows are ordered by turn with nulls last, then by role and text. A null role or text is treated as empty, duplicate
    rows are all rendered, and rows with a null ``conv_id`` form one conversation. Text is never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    if part_bytes is not None and part_bytes < 1:
        raise ValueError("A part must have room for at least one byte")
    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    parts = _assign_parts(normalized_df, part_bytes).groupBy(
        "conv_id", "part", "is_whole"
    )
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"),
        F.sum(F.expr(_TURN_BYTES)).alias("size"),
    )
    encoder = WorkerCache(
        turns_df.sparkSession,
        make_encoder_factory(tokenizer_path, markers=(TURN_START, ROLE_END, TURN_END)),
    )
    trained_roles = frozenset(trained_roles)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in iter_blocks(
                lengths_to_offsets(batch["size"].to_numpy()), CHUNK_BYTES
            ):
                chunk = batch[block]
                texts, spans = _render(
                    chunk["turns"].to_pylist(), trained_roles, train_turn_end
                )
                yield chunk["conv_id"], chunk["part"], chunk["is_whole"], *_encode(
                    texts, spans, encoder.get()
                )

    return map_partitions(parts, _FORMATTED_SCHEMA, format_partition)


def _assign_parts(df: DataFrame, part_bytes: int | None) -> DataFrame:
    """Add ``part`` and ``is_whole``. Only oversized conversations are range-sorted, which spreads each across tasks."""
    unsplit_cols = {"part": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    if part_bytes is None:
        return df.withColumns(unsplit_cols)
    sizes_df = df.groupBy(F.col("conv_id").alias("overlong_id")).agg(
        F.sum(F.expr(_TURN_BYTES)).alias("size")
    )
    oversized_df = materialize(sizes_df.filter(F.col("size") > part_bytes))
    if oversized_df.isEmpty():
        return df.withColumns(unsplit_cols)
    join_cond = F.expr("conv_id <=> overlong_id")
    offsets_df = with_offsets(
        df.join(oversized_df, join_cond, "left_semi"),
        ["conv_id"],
        _TURN_ORDER,
        _TURN_BYTES,
    )
    split_df = offsets_df.selectExpr(
        *df.columns, f"offset div {part_bytes} AS part", "false AS is_whole"
    )
    return (
        df.join(oversized_df, join_cond, "left_anti")
        .withColumns(unsplit_cols)
        .unionByName(split_df)
    )


def _render(
    parts: list[list[dict]], trained_roles: frozenset[str], train_turn_end: bool
) -> tuple[Texts, np.ndarray]:
    """Return the rendered conversation texts and the byte ranges to train on, in ascending order."""
    rendered, offsets, spans = bytearray(), [0], []
    for turns in parts:
        for turn in turns:
            rendered += (TURN_START + escape(turn["role"]) + ROLE_END).encode()
            start = len(rendered)
            rendered += (escape(turn["text"]) + TURN_END).encode()
            end = len(rendered) if train_turn_end else len(rendered) - len(TURN_END)
            if turn["role"] in trained_roles and start < end:
                spans.append((start, end))
        offsets.append(len(rendered))
    return Texts(np.frombuffer(rendered, np.uint8), np.array(offsets)), np.array(
        spans, np.int64
    ).reshape(-1, 2)


def _encode(texts: Texts, spans: np.ndarray, encoder: Encoder) -> Columns:
    """Return the texts, their token IDs, a mask of the tokens that overlap a span, and those tokens' byte ranges."""
    token_ids, tokens = encoder.encode_with_offsets(texts)
    start_idx = np.searchsorted(tokens.ends, spans[:, 0], "right")
    end_idx = np.searchsorted(tokens.starts, spans[:, 1], "left")
    mask = np.zeros(len(token_ids), bool)
    mask[concat_ranges(start_idx, end_idx - start_idx)] = True
    loss_spans = Spans(
        texts.owner_of(spans[:, 0]), tokens.starts[start_idx], tokens.ends[end_idx - 1]
    ).merged()
    list_columns = (list_array(tokens.offsets, column) for column in (token_ids, mask))
    return texts.to_arrow(), *list_columns, loss_spans.to_lists(texts.offsets)
