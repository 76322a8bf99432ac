"""Detect benchmark contamination in training text using a word-level FM-index per shard."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.llm.arrays import (
    Spans,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from venuedex.llm.fm_index import FmIndex
from venuedex.llm.tasks import (
    CHUNK_BYTES,
    SPAN_LIST_TYPE,
    Columns,
    WorkerCache,
    with_text_columns,
)
from venuedex.llm.texts import Texts, Words, byte_class
from venuedex.sources.scratch import RollingScratchTable

_LOWERCASE_TABLE = bytes(range(256)).lower()
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
# Symbol 0 is the index's end-of-text sentinel. Symbol 1 separates documents so that matches cannot span them.
_SEPARATOR, _FIRST_WORD = 1, 2
_MATCHES_SCHEMA = f"n_words bigint, n_hit bigint, hits {SPAN_LIST_TYPE}, item_ids array<string>, clean_text string"


class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, represented as ranges over their word IDs."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = _words(Texts.of(items["text"]))
        self.item_ids = items["item_id"].combine_chunks()
        self.numbers, self.vocabulary = words.numbered()
        self._first_words = words.offsets[:-1]
        self._widths = np.minimum(words.counts, window_words)
        self._counts = np.where(words.counts > 0, words.counts - self._widths + 1, 0)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's item index, start and end. Computed on demand to keep idle blocks as small as their text."""
        item_idx = parent_indices(lengths_to_offsets(self._counts))
        starts = concat_ranges(self._first_words, self._counts)
        return item_idx, starts, starts + self._widths[item_idx]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    *,
    min_hit_percent: int = 5,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 8 << 20,
    blocks_per_pass: int = 32,
) -> DataFrame:
    """Flag the words of each document's ``text`` that are covered by an n-gram from a benchmark item's ``text``.

    An n-gram is ``window_words`` consecutive words, or the whole item if it is shorter. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. Adds ``n_words``, ``n_hit``, ``hits`` (the merged
    ranges of word positions), ``item_ids`` (sorted, distinct strings), ``clean_text`` (the text with those ranges
    removed) and ``contaminated`` (true if at least one word and at least ``min_hit_percent`` percent of words match).

    Each task indexes ``shard_bytes`` of its own partition at a time, so the corpus is never shuffled. The benchmark is
    sized and broadcast in blocks of about ``block_bytes``, which are searched against a shard's index sequentially.
    Workers hold at most ``blocks_per_pass`` blocks per pass, so only a benchmark larger than that needs extra passes.

    Null or empty text has no words, in both documents and items, and texts may have any length. Duplicate documents
    get the same result and duplicate items count once. An item with a null ID produces hits but is not listed in
    ``item_ids``. An empty benchmark produces no hits, and empty ``docs`` returns no rows. Existing columns with the
    output names are overwritten.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    matches_df = docs.withColumns(
        {
            "hits": F.lit(None).cast(SPAN_LIST_TYPE),
            "item_ids": F.lit(None).cast("array<string>"),
        }
    )
    scratch_table = RollingScratchTable()
    factories = (
        partial(_BenchmarkNgrams, items, window_words)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    for pass_idx, blocks in enumerate(
        batched(
            map(partial(WorkerCache, docs.sparkSession), factories), blocks_per_pass
        )
    ):
        search_fn = partial(_search_shard, blocks=blocks)
        matches_df = (
            scratch_table.advance(matches_df.drop("clean_text"))
            if pass_idx
            else matches_df
        )
        matches_df = with_text_columns(
            matches_df,
            _MATCHES_SCHEMA,
            search_fn,
            ["text", "hits", "item_ids"],
            shard_bytes,
        )
    return matches_df.withColumns(
        {
            "clean_text": F.coalesce("clean_text", "text"),
            "contaminated": F.expr(
                f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
            ),
        }
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").filter(
        "text != ''"
    )
    n_blocks = ceil(
        (
            items.agg(
                F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
            ).first()[0]
            or 1
        )
        / block_bytes
    )
    for block_idx in range(n_blocks):
        yield items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_idx}"
        ).distinct().toArrow()


def _words(texts: Texts) -> Words:
    return texts.translate(_LOWERCASE_TABLE).words(_WORD_BYTES)


def _search_shard(
    shard: pa.Array,
    earlier_hits: pa.Array,
    earlier_items: pa.Array,
    blocks: Sequence[WorkerCache[_BenchmarkNgrams]],
) -> Columns:
    """Index a shard and merge each block's matches with those of earlier passes. Only modified texts are returned."""
    texts = Texts.of(shard)
    words = _words(texts)
    word_ids, vocabulary = words.numbered()
    index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _SEPARATOR))
    hits = Spans.from_lists(earlier_hits, words.offsets)
    items = pa.table(
        {
            "row": pc.list_parent_indices(earlier_items),
            "item_id": earlier_items.flatten(),
        }
    )
    for block in blocks:
        new_hits, new_items = _find_occurrences(words, vocabulary, index, block.get())
        hits = Spans(*map(np.concatenate, zip(hits, new_hits))).merged()
        items = _drop_duplicates(
            pa.concat_tables([items.cast(new_items.schema), new_items]).drop_null()
        )
    hit_counts = hits.covered(len(texts))
    clean_texts = texts.without(
        Spans(hits.owner, words.starts[hits.start], words.ends[hits.end - 1])
    )

    items = items.sort_by([("row", "ascending"), ("item_id", "ascending")])
    item_lists = list_array(
        np.searchsorted(items["row"], np.arange(len(texts) + 1)),
        items["item_id"].combine_chunks(),
    )
    return (
        words.counts,
        hit_counts,
        hits.to_lists(words.offsets),
        item_lists,
        clean_texts.to_arrow(hit_counts > 0),
    )


def _find_occurrences(
    words: Words, vocabulary: pa.Array, index: FmIndex, ngrams: _BenchmarkNgrams
) -> tuple[Spans, pa.Table]:
    """Return the word spans where the n-grams occur in a shard, and the matching (``row``, ``item_id``) pairs."""
    item_idx, starts, ends = ngrams.windows()
    symbols = (
        pc.index_in(ngrams.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[ngrams.numbers]
    )
    oov_prefix_sum = lengths_to_offsets(symbols < 0)
    candidates = np.flatnonzero(oov_prefix_sum[starts] == oov_prefix_sum[ends])
    first_rows, counts = index.search(
        symbols + _FIRST_WORD, starts[candidates], ends[candidates]
    )

    # Identical n-grams share a suffix array range, so deduplicate to locate each once however many items contain it.
    results = np.column_stack(
        [first_rows, counts, ends[candidates] - starts[candidates]]
    )[counts > 0]
    unique_matches, ngram_to_match = np.unique(results, axis=0, return_inverse=True)
    match_items = pa.table(
        {"match": ngram_to_match, "item": item_idx[candidates[counts > 0]]}
    )
    first_rows, counts, lengths = unique_matches.T
    positions = index.locate(concat_ranges(first_rows, counts))
    match_idx = parent_indices(lengths_to_offsets(counts))
    rows = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )

    pairs = _drop_duplicates(pa.table({"match": match_idx, "row": rows})).join(
        _drop_duplicates(match_items), "match", use_threads=False
    )
    items = pa.table(
        {"row": pairs["row"], "item_id": ngrams.item_ids.take(pairs["item"])}
    )
    return Spans(rows, positions - rows, positions - rows + lengths[match_idx]), items


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
