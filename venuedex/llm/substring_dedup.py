"""Remove repeated passages using seed-and-extend matching.

Winnowing selects an anchor in each word window based only on its content, so identical windows have the same anchor
at the same offset. A *seed* is an anchor occurrence together with the consecutive windows that selected it, and its
*context* is the words of those windows. Seeds are joined on their anchor and extended left and right, and the matches
of adjacent seeds are merged into maximal repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.llm.arrays import (
    Spans,
    iter_blocks,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    unnest,
    sliding_window_argmin,
)
from venuedex.llm.tasks import (
    SPAN_LIST_TYPE,
    Columns,
    passthrough_schema,
    map_partitions,
    numpy_columns,
    passthrough_struct,
    iter_text_chunks,
    iter_group_batches,
)
from venuedex.llm.texts import Texts
from venuedex.operators.columns import aggregate_by
from venuedex.operators.joins import with_group_aggregates
from venuedex.sources.scratch import materialize

# ``version`` is a hash of the text, used to distinguish rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SEED_SCHEMA = (
    "anchor bigint, context bigint, doc_id bigint, version int, "
    "start int, windows int, lead int, is_first boolean, has_partner boolean"
)
_CONTEXT_SCHEMA = (
    "anchor bigint, doc_id bigint, version int, start int, lead int, context binary"
)
_MATCH_SCHEMA = "doc_id bigint, version int, start int, end int"
_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, repeats {SPAN_LIST_TYPE}"
)

_HASH_BASE = 0x9E3779B97F4A7C15
_CONTEXT_BATCH_BYTES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, *, max_contexts: int = 1024
) -> DataFrame:
    """Remove every occurrence of any passage of at least ``min_words`` words that repeats within or across documents.

    Returns each row with its remaining ``text``, original ``n_words``, ``n_removed``, and ``repeats``, the maximal
    ranges of removed word indices. Words are split on ASCII whitespace and compared exactly. A passage is removed with
    its trailing whitespace, leaving the rest of the text unchanged. Repeats are detected on the original input only.

    Seeds with equal 64-bit anchor and context hashes are treated as full matches. One representative of each such
    group is extended word by word against the anchor's other contexts, which avoids shuffling the text of duplicate
    contexts. An anchor with more than ``max_contexts`` contexts is split by using each full window as the anchor,
    which does not affect the result.

    Null texts stay null and have zero words. Texts may be any length. Duplicate rows count as repeats of each other.
    Rows with a null id are excluded from matching and keep their text. Other columns are preserved unless their names
    collide with an output column. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word")
    passthrough = passthrough_struct(docs, "text", "n_words", "n_removed", "repeats")
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.hash("text").alias("version"),
        "text",
        passthrough,
    )
    seeds = materialize(
        _find_shared_seeds(rows.filter("doc_id IS NOT NULL").drop("others"), min_words)
    )

    # Both joins use all columns of ``rows`` so that Spark reuses the exchange and shuffles the texts only once.
    with_seeds = _attach_items(
        rows,
        _distinct_context_seeds(seeds, max_contexts),
        "anchor",
        "start",
        "windows",
        "lead",
        "is_hot",
    )
    contexts = map_partitions(
        with_seeds, _CONTEXT_SCHEMA, partial(_read_contexts, min_words=min_words)
    )
    by_anchor = contexts.repartition("anchor").sortWithinPartitions("anchor")
    matches = map_partitions(
        by_anchor, _MATCH_SCHEMA, partial(_extend_seeds, min_words=min_words)
    )
    with_matches = _attach_items(
        rows, matches.unionByName(_find_full_matches(seeds, min_words)), "start", "end"
    )
    result = map_partitions(
        with_matches, passthrough_schema(rows, _RESULT_SCHEMA), _remove_repeated_spans
    )
    return result.select("others.*", *result.columns[1:])


def _find_shared_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the seeds whose anchor occurs more than once.

    Each chunk leaves one seed per anchor unsalted to match other chunks, and salts the rest to limit skew. Sorting
    makes the chunks deterministic, so a retried task salts the same seeds.
    """
    seeds = map_partitions(
        docs.sortWithinPartitions(*_DOCUMENT_KEY),
        _SEED_SCHEMA,
        partial(_winnow, min_words=min_words),
    )
    count_expr = "count(*) OVER (PARTITION BY anchor, IF(is_first, 0, hash(doc_id, start))) AS met"
    return (
        seeds.selectExpr("*", count_expr)
        .filter("has_partner OR met > 1")
        .drop("is_first", "has_partner", "met")
    )


def _find_full_matches(seeds: DataFrame, min_words: int) -> DataFrame:
    duplicate_seeds = with_group_aggregates(
        seeds,
        ["anchor", "context"],
        spread_by="doc_id, start",
        extend=lambda groups: groups.filter("copies > 1"),
        how="left_semi",
        copies="count(*)",
    )
    return duplicate_seeds.selectExpr(
        *_DOCUMENT_KEY, "start", f"start + windows + {min_words - 1} AS end"
    )


def _distinct_context_seeds(seeds: DataFrame, max_contexts: int) -> DataFrame:
    """Return one seed per distinct context for anchors with multiple contexts."""
    distinct = aggregate_by(
        seeds,
        ["anchor", "context"],
        seed="min(struct(doc_id, version, start, windows, lead))",
    )
    return with_group_aggregates(
        materialize(distinct.select("anchor", "seed.*")),
        ["anchor"],
        spread_by="doc_id, start",
        extend=lambda anchors: anchors.filter("has_several"),
        how="inner",
        has_several="count(*) > 1",
        is_hot=f"count(*) > {max_contexts}",
    )


def _attach_items(docs: DataFrame, items: DataFrame, *fields: str) -> DataFrame:
    """Left join each document to an array of its distinct ``items``. The document's length bounds the array size."""
    items_by_doc = items.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias("items")
    )
    return docs.join(items_by_doc.hint("merge"), _DOCUMENT_KEY, "left")


def _rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash of each window of ``length`` words."""
    powers, inverses = (
        np.full(len(word_hashes), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return mix64(window_sums * inverses[: len(window_sums)])


def _winnow(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[Columns]:
    """Yield seeds. A seed's first window begins at word ``start`` of its document, ``lead`` words before the anchor."""
    anchor_words = (min_words + 2) // 3
    for chunk in iter_text_chunks(batches):
        words = Texts.of(chunk["text"]).words()
        word_hashes = words.hashes()
        anchor_hashes = _rolling_hashes(word_hashes, anchor_words)
        window_counts = np.maximum(words.counts - min_words + 1, 0)
        windows = concat_ranges(words.offsets[:-1], window_counts)
        anchor_pos = sliding_window_argmin(anchor_hashes, min_words - anchor_words + 1)[
            windows
        ]
        seed_offsets = run_offsets(anchor_pos)
        first_word = windows[seed_offsets[:-1]]
        row = parent_indices(lengths_to_offsets(window_counts))[seed_offsets[:-1]]
        anchors = anchor_hashes[anchor_pos[seed_offsets[:-1]]]
        contexts = np.add.reduceat(
            _rolling_hashes(word_hashes, min_words)[windows], seed_offsets[:-1]
        )
        distinct = np.unique_all(anchors)
        yield (
            anchors.view(np.int64),
            contexts.view(np.int64),
            *chunk.select(_DOCUMENT_KEY).take(row).columns,
            first_word - words.offsets[row],
            np.diff(seed_offsets),
            anchor_pos[seed_offsets[:-1]] - first_word,
            distinct.indices[distinct.inverse_indices] == np.arange(len(anchors)),
            distinct.counts[distinct.inverse_indices] > 1,
        )


def _read_contexts(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Yield each seed's context text. Seeds of hot anchors are split into one per window, keyed by the window hash."""
    for chunk in iter_text_chunks(
        batch.filter(batch["items"].is_valid()) for batch in batches
    ):
        words = Texts.of(chunk["text"]).words()
        row, anchor, start, windows, lead, is_hot = unnest(chunk["items"])
        n_splits = np.where(is_hot, windows, 1)
        start = concat_ranges(start, n_splits)
        row, anchor, windows, lead, is_hot = (
            np.repeat(col, n_splits) for col in (row, anchor, windows, lead, is_hot)
        )
        first_word = words.offsets[row] + start
        if is_hot.any():
            anchor[is_hot] = _rolling_hashes(words.hashes(), min_words)[
                first_word[is_hot]
            ].view(np.int64)
            windows[is_hot], lead[is_hot] = 1, 0
        sizes = (
            words.ends[first_word + windows + min_words - 2] - words.starts[first_word]
        )
        for block in iter_blocks(lengths_to_offsets(sizes), _CONTEXT_BATCH_BYTES):
            texts = words.texts.slices(
                words.starts[first_word[block]], sizes[block]
            ).to_arrow()
            yield anchor[block], *chunk.select(_DOCUMENT_KEY).take(
                row[block]
            ).columns, start[block], lead[block], texts


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Yield repeated spans. A window repeats if another seed with the same anchor matches across the whole window."""
    for table in iter_group_batches(batches, "anchor"):
        anchor, start, lead = numpy_columns(table, "anchor", "start", "lead")
        words = Texts.of(table["context"]).words()
        word_ids = words.numbered()[0]
        anchor_pos = words.offsets[:-1] + lead
        groups = parent_indices(run_offsets(anchor))
        left = _SeedExtension(
            groups, word_ids, anchor_pos[:, None] - np.arange(1, lead.max() + 1), lead
        )
        right = _SeedExtension(
            groups,
            word_ids,
            anchor_pos[:, None] + np.arange(min_words),
            words.counts - lead,
        )
        repeat_starts = []
        for n_left in range(lead.max() + 1):
            seeds = np.flatnonzero(
                (n_left <= lead) & (min_words - n_left <= words.counts - lead)
            )
            classes = left.classes(n_left) * (len(lead) + 1) + right.classes(
                min_words - n_left
            )
            distinct = np.unique_all(classes[seeds])
            repeat_starts.append(
                anchor_pos[seeds[distinct.counts[distinct.inverse_indices] > 1]]
                - n_left
            )
        first_word = np.concatenate(repeat_starts)
        seed, first_word, end = Spans(
            parent_indices(words.offsets)[first_word],
            first_word,
            first_word + min_words,
        ).merged()
        shift = start[seed] - words.offsets[seed]
        yield *table.select(_DOCUMENT_KEY).take(
            seed
        ).columns, first_word + shift, end + shift


class _SeedExtension:
    """Match lengths in one direction between seeds that share an anchor.

    Seeds are sorted by their words in that direction, so only adjacent seeds need comparing: the match length of any
    two seeds is the minimum over the adjacent pairs between them. This avoids enumerating all pairs.
    """

    def __init__(
        self,
        groups: np.ndarray,
        word_ids: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        contexts = np.where(
            np.arange(positions.shape[1]) < lengths[:, None],
            word_ids.take(positions, mode="clip"),
            -1,
        )
        keys = np.ascontiguousarray(np.column_stack([groups, contexts]), np.int32)
        self._order = np.argsort(keys.view(f"S{keys[0].nbytes}").ravel())
        mismatches = keys[self._order[1:]] != keys[self._order[:-1]]
        self._reach = (
            np.append(
                0,
                np.where(
                    mismatches.any(axis=1), mismatches.argmax(axis=1), keys.shape[1]
                ),
            )
            - 1
        )

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per seed, shared by seeds that match for at least ``length`` words."""
        classes = np.empty(len(self._order), np.int64)
        classes[self._order] = np.cumsum(self._reach < length)
        return classes


def _remove_repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        repeats = Spans.from_lists(chunk["items"], words.offsets).merged()
        next_word_starts = np.append(words.starts, len(texts.data))[repeats.end]
        ends = np.minimum(next_word_starts, texts.offsets[repeats.owner + 1])
        byte_spans = Spans(repeats.owner, words.starts[repeats.start], ends)
        deduplicated = texts.without(byte_spans).to_arrow(
            chunk["text"].is_valid().to_numpy()
        )
        yield chunk["others"], deduplicated, words.counts, repeats.covered(
            len(texts)
        ), repeats.to_lists(words.offsets)
