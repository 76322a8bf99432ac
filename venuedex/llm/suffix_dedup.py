"""Exact substring deduplication across documents, using one suffix array per shard.

Only the earliest document in a group of exact duplicates is indexed, since the others are removed in full and add no
unique substrings. Documents are hash-partitioned into bundles of bounded size and processed in four stages:

1. *Filter.* Each byte window selects a content-defined anchor inside itself. A window whose anchor appears in no
   other document cannot be duplicated there. This stage shuffles only anchor hashes.
2. *Index.* The remaining text is split into shards. Each shard's suffix array and longest common prefix (LCP) array
   identify the duplicates within it, leaving one suffix per distinct window.
3. *Merge.* Those suffixes are partitioned by anchor in sorted order, which colocates equal windows from all shards.
   Merging the sorted runs by binary search identifies the duplicates across shards.
4. *Remove.* Matches are shuffled back to their bundles, where the matched bytes are removed.

Anchors and runs are shuffled as packed rows along a ``Route``. For a large corpus, intermediate partitions (stops)
aggregate the anchor counts and merge the runs. This keeps the rows large and reduces skew from very frequent strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.llm.anchor_tally import (
    ANCHOR_COUNTS_SCHEMA,
    build_first_hop_requests,
    find_shared_anchors,
    lookup_window_counts,
)
from venuedex.llm.arrays import (
    Spans,
    iter_blocks,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
    sliding_window_argmin,
)
from venuedex.llm.routing import Route
from venuedex.llm.suffix_arrays import build_lcp_array, build_suffix_array
from venuedex.llm.suffix_runs import RUN_SCHEMA, Run, partition_runs, merge_runs
from venuedex.llm.tasks import (
    SPAN_LIST_TYPE,
    Columns,
    Schema,
    passthrough_schema,
    map_groups,
    map_partitions,
    numpy_columns,
    passthrough_struct,
    choose_partition_count,
)
from venuedex.llm.texts import Texts
from venuedex.operators.joins import with_group_aggregates
from venuedex.sources.scratch import materialize

_SHARDS_PER_BUNDLE = 6
_SHARDS_PER_BUCKET = 16
_WINDOW_BATCH_SIZE = 1 << 15

# A match marks ``windows`` consecutive windows from ``start`` as duplicates. If ``source`` is non-negative, they equal
# the windows starting at ``source`` in the same document, and are duplicates only if those are.
_MATCH_SCHEMA = "bundle int, start bigint, windows int, source bigint"
# Indexing emits both runs and matches. Matches pass through the merge under negative stops, so indexing runs only once.
_RUN_OR_MATCH_SCHEMA = f"{RUN_SCHEMA}, {_MATCH_SCHEMA}"
_RESULT_SCHEMA = (
    f"kept binary, n_bytes bigint, n_removed bigint, spans {SPAN_LIST_TYPE}"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = 1 << 19,
    hot_windows: int = 1 << 16,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Returns the rows with ``kept`` (the remaining bytes), ``n_bytes`` (the original size), ``n_removed`` and ``spans``
    (the maximal removed byte ranges). ``text`` is ``kept`` with U+FFFD where a removal split a character. Substrings
    never cross document boundaries and are matched against the original input. Exact duplicate documents are detected
    by SHA-256; all other matches compare bytes.

    A suffix array covers at most ``shard_bytes``, even within a longer text. If an anchor has more than
    ``hot_windows`` windows, regardless of its document count, they are partitioned by window hash so that no single
    task has to merge them all. A shard is split into at most ``fan_out`` runs, and each additional factor of
    ``fan_out`` in corpus size adds a shuffle hop.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a null
    id are excluded from matching and keep their text. Other columns are preserved unless an output column has the same
    name. Empty input returns no rows.
    """
    if not 2 <= min_bytes <= _WINDOW_BATCH_SIZE:
        raise ValueError(
            f"The least length of a repeat must be from 2 to {_WINDOW_BATCH_SIZE} bytes"
        )
    passthrough = passthrough_struct(
        docs, "text", "kept", "n_bytes", "n_removed", "spans"
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.xxhash64("doc_id", "text").alias("tag"),
        passthrough,
    )
    doc_stats = materialize(
        rows.selectExpr(
            "doc_id", "tag", "octet_length(text) AS size", "sha2(text, 256) AS digest"
        )
    )
    spark = docs.sparkSession
    total_bytes = doc_stats.selectExpr("sum(coalesce(size, 0) + 16)").first()[0] or 0
    num_bundles = choose_partition_count(
        spark, total_bytes, _SHARDS_PER_BUNDLE * shard_bytes
    )
    num_buckets = choose_partition_count(
        spark, total_bytes, _SHARDS_PER_BUCKET * shard_bytes
    )
    num_targets = choose_partition_count(spark, total_bytes, 2 * shard_bytes)
    to_buckets = Route(num_bundles, num_buckets, fan_out)
    to_targets = Route(num_bundles, num_targets, fan_out)
    stages = _DedupStages(min_bytes, shard_bytes, hot_windows, to_buckets, to_targets)

    bundle_expr = f"int(pmod(tag, {num_bundles})) AS bundle"
    rows = rows.selectExpr("*", bundle_expr).repartition("bundle")
    duplicates = materialize(
        _find_duplicate_docs(doc_stats.filter(f"size >= {min_bytes}")).selectExpr(
            "tag", bundle_expr
        )
    )

    def map_bundles(
        func: Callable, schema: Schema, stage_input: DataFrame | None = None
    ) -> DataFrame:
        side_input = (
            duplicates
            if stage_input is None
            else duplicates.unionByName(stage_input, allowMissingColumns=True)
        )
        return map_groups([rows, side_input], "bundle", schema, func)

    shared_anchors = find_shared_anchors(
        map_bundles(stages.list_anchors, ANCHOR_COUNTS_SCHEMA), to_buckets
    )
    runs = map_bundles(
        stages.index_bundle,
        _RUN_OR_MATCH_SCHEMA,
        shared_anchors.selectExpr("int(stop) AS bundle", "anchors"),
    )
    for hop in range(2, to_targets.hops + 1):
        runs = map_partitions(
            _partition_by_stop(runs), _RUN_OR_MATCH_SCHEMA, partial(stages.relay, hop)
        )
    matches = map_partitions(_partition_by_stop(runs), _MATCH_SCHEMA, stages.merge)
    result = map_bundles(stages.cut, passthrough_schema(rows, _RESULT_SCHEMA), matches)
    return result.select(
        "others.*",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        *result.columns[1:],
    )


def _partition_by_stop(runs: DataFrame) -> DataFrame:
    return runs.repartition("stop").sortWithinPartitions("stop")


def _find_duplicate_docs(doc_stats: DataFrame) -> DataFrame:
    grouped = with_group_aggregates(
        doc_stats,
        ["digest"],
        spread_by="tag",
        extend=lambda groups: groups.filter("copies > 1"),
        how="inner",
        copies="count(*)",
        earliest="min(doc_id)",
    )
    return grouped.filter("doc_id > earliest")


class _DocumentBundle:
    """A bundle's documents, sorted by id so that byte positions are consistent across stages.

    ``side_input`` holds the tags of rows that exactly duplicate an earlier document. Its untagged rows are the
    stage-specific input, exposed as ``news``.
    """

    def __init__(self, rows: pa.Table, side_input: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.news = side_input.filter(side_input["tag"].is_null())
        self.is_copy = np.isin(self.rows["tag"], side_input["tag"].drop_null())
        self.number = rows["bundle"][0].as_py()
        self.texts = Texts.of(self.rows["text"])
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()


@dataclass(frozen=True)
class _DedupStages:
    width: int
    shard_bytes: int
    hot_windows: int
    to_buckets: Route
    to_targets: Route

    def list_anchors(self, rows: pa.Table, side_input: pa.Table) -> Iterator[Columns]:
        """Yield a bundle's distinct anchors with their document and window counts."""
        bundle = _DocumentBundle(rows, side_input)
        starts, counts, keys = self._fragments(bundle)
        yield build_first_hop_requests(
            self.to_buckets, bundle.number, keys, bundle.texts.owner_of(starts), counts
        )

    def index_bundle(self, rows: pa.Table, side_input: pa.Table) -> Iterator[Columns]:
        """Split the fragments with shared anchors into shards and index each shard."""
        bundle = _DocumentBundle(rows, side_input)
        if not bundle.news.num_rows:
            return
        starts, counts, keys = self._fragments(bundle)
        frequencies = lookup_window_counts(bundle.news, keys)
        starts, counts, keys, frequencies = (
            column[frequencies > 0] for column in (starts, counts, keys, frequencies)
        )
        targets = np.where(
            frequencies > self.hot_windows,
            -1,
            (mix64(keys) % self.to_targets.destinations).astype(np.int64),
        )
        new_bytes = np.minimum(
            counts + self.width - 1, np.diff(starts + counts, prepend=-self.width)
        )
        for shard in iter_blocks(lengths_to_offsets(new_bytes), self.shard_bytes):
            yield from self._index_shard(
                bundle, starts[shard], counts[shard], targets[shard]
            )

    def relay(self, hop: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Pass existing matches through, then merge, deduplicate and repartition each stop's runs for the next hop."""
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).columns
            for stop, rows in self._portions(batch):
                run, matches = _deduplicate_suffixes(merge_runs(rows, self.width))
                yield _pad_match_columns(matches)
                stops = self.to_targets.stops(hop, stop, run.targets)
                yield from map(
                    _pad_run_columns,
                    partition_runs(Texts.of(rows["text"]), self.width, stops, *run[1:]),
                )

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Pass existing matches through and merge all runs of each target partition to find the remaining matches."""
        current_target, deduplicated = None, None
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(
                ["bundle", "start", "windows", "source"]
            ).columns
            for stop, rows in self._portions(batch):
                run = merge_runs(rows, self.width)
                deduplicated, matches = _deduplicate_suffixes(
                    deduplicated.merged_with(run) if stop == current_target else run
                )
                current_target = stop
                yield matches

    def cut(self, rows: pa.Table, side_input: pa.Table) -> Iterator[Columns]:
        bundle = _DocumentBundle(rows, side_input)
        texts, (start, windows, source) = bundle.texts, numpy_columns(
            bundle.news, "start", "windows", "source"
        )
        is_duplicate = np.zeros(len(texts.data), bool)
        has_source = source >= 0
        for block in iter_blocks(lengths_to_offsets(windows), self.shard_bytes):
            is_duplicate[
                concat_ranges(start[block], windows[block] * ~has_source[block])
            ] = True
        is_duplicate[concat_ranges(start[has_source], windows[has_source])] = (
            is_duplicate[concat_ranges(source[has_source], windows[has_source])]
        )
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        span_starts = np.append(span_starts, texts.offsets[:-1][bundle.is_copy])
        span_ends = np.append(
            span_ends + self.width - 1, texts.offsets[1:][bundle.is_copy]
        )
        spans = Spans(texts.owner_of(span_starts), span_starts, span_ends).merged()
        remaining = texts.without(spans).to_arrow()
        yield bundle.rows["others"], remaining, texts.lengths, spans.covered(
            len(texts)
        ), spans.to_lists(texts.offsets)

    def _portions(self, batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield each stop with its runs, in chunks of roughly one shard."""
        runs = batch.filter(batch["text"].is_valid())
        stops, sizes = numpy_columns(runs, "stop", "size")
        for start, end in pairwise(
            run_offsets(stops, lengths_to_offsets(sizes)[1:] // self.shard_bytes)
        ):
            yield int(stops[start]), runs[start:end]

    def _fragments(self, bundle: _DocumentBundle) -> np.ndarray:
        """Return the start, window count and anchor key of each fragment (consecutive windows that share an anchor).

        A window's anchor starts at the offset of its minimal t-mer (short substring), modulo the number of candidate
        offsets. This changes less often than a plain minimizer would (mod-minimizers; Groot Koerkamp and Pibiri, 2024).
        """
        texts = bundle.texts
        tmer_size = min(4, self.width)
        num_candidates = (self.width - tmer_size) // 2 + 1
        window_counts = np.maximum(texts.lengths * ~bundle.is_copy - self.width + 1, 0)[
            : len(bundle.doc_ids)
        ]
        run_lengths = np.column_stack(
            [window_counts, texts.lengths[: len(window_counts)] - window_counts]
        ).ravel()
        is_window = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        fragments = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(is_window), _WINDOW_BATCH_SIZE):
            tmers = texts.octets[
                offset : offset + _WINDOW_BATCH_SIZE + self.width - tmer_size
            ].astype(np.uint32)
            argmins = sliding_window_argmin(
                (tmers & 256**tmer_size - 1) * 0x9E3779B1, self.width - tmer_size + 1
            )
            argmins = argmins[: len(is_window) - offset]
            anchors = argmins - (
                argmins - np.arange(len(argmins), dtype=np.int32) >= num_candidates
            ) * np.int32(num_candidates)
            runs = run_offsets(anchors, is_window[offset : offset + len(argmins)])
            starts, counts = np.stack([runs[:-1], np.diff(runs)])[
                :, is_window[offset + runs[:-1]]
            ]
            hashes = texts.hashes(
                anchors[starts] + np.int64(offset), self.width - num_candidates + 1
            )
            keys = ((hashes >> 32) % self.to_buckets.destinations << 32) | (
                hashes & 0xFFFFFFFF
            )
            fragments.append(np.stack([offset + starts, counts, keys.view(np.int64)]))
        return np.hstack(fragments)

    def _index_shard(
        self,
        bundle: _DocumentBundle,
        starts: np.ndarray,
        counts: np.ndarray,
        targets: np.ndarray,
    ) -> Iterator[Columns]:
        """Yield the matches within a shard, then sorted runs of its distinct windows.

        Equal windows are adjacent in the suffix array, earliest first. Only that canonical occurrence is forwarded.
        """
        texts = bundle.texts
        rows, span_starts, span_ends = Spans(
            texts.owner_of(starts), starts, starts + counts + self.width - 1
        ).merged()
        positions = concat_ranges(span_starts, span_ends - span_starts)
        doc_ids = np.repeat(bundle.doc_ids[rows], span_ends - span_starts)
        shard = Texts(
            texts.data[positions], lengths_to_offsets(span_ends - span_starts)
        )
        fragment_at = np.full(len(positions), -1, np.int32)
        fragment_at[concat_ranges(np.searchsorted(positions, starts), counts)] = (
            parent_indices(lengths_to_offsets(counts))
        )

        suffixes = build_suffix_array(shard.data, self.width)
        prefix_ids = np.cumsum(
            build_lcp_array(shard, suffixes, self.width) < self.width
        )
        is_window = fragment_at[suffixes] >= 0
        suffixes = suffixes[is_window]
        group_offsets = run_offsets(prefix_ids[is_window])
        canonical = suffixes[group_offsets[:-1]]
        canonical_at = np.arange(len(positions))
        canonical_at[suffixes] = np.repeat(canonical, np.diff(group_offsets))

        duplicates = np.flatnonzero(canonical_at != np.arange(len(positions)))
        sources = np.where(
            doc_ids[duplicates] > doc_ids[canonical_at[duplicates]],
            -1,
            positions[canonical_at[duplicates]],
        )
        yield _pad_match_columns(
            _merge_matched_windows(
                np.full(len(duplicates), bundle.number), positions[duplicates], sources
            )
        )

        targets = targets[fragment_at[canonical]]
        byte_offsets = positions[canonical]
        targets[targets < 0] = (
            texts.hashes(byte_offsets[targets < 0], self.width)
            % self.to_targets.destinations
        )
        metadata = (
            doc_ids[canonical],
            np.full(len(canonical), bundle.number),
            targets,
            byte_offsets,
        )
        stops = self.to_targets.stops(1, bundle.number, targets)
        yield from map(
            _pad_run_columns,
            partition_runs(texts, self.width, stops, byte_offsets, *metadata),
        )


def _pad_match_columns(matches: Columns) -> Columns:
    return -1 - matches[0], *[pa.nulls(len(matches[0]))] * 4, *matches


def _pad_run_columns(runs: Columns) -> Columns:
    return *runs, *[pa.nulls(len(runs[0]))] * 4


def _deduplicate_suffixes(run: Run) -> tuple[Run, Columns]:
    """Among equal suffixes, keep those with the smallest document id in the run and return the rest as matches."""
    group_offsets = run_offsets(run.prefixes)
    is_duplicate = run.doc_ids > np.repeat(
        np.minimum.reduceat(run.doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    bundles = run.bundles[is_duplicate]
    positions = run.positions[is_duplicate]
    order = stable_argsort(
        bundles.astype(np.int64) * (positions.max(initial=0) + 1) + positions
    )
    return run.take(np.flatnonzero(~is_duplicate)), _merge_matched_windows(
        bundles[order], positions[order], np.full(len(order), -1)
    )


def _merge_matched_windows(
    bundles: np.ndarray, positions: np.ndarray, sources: np.ndarray
) -> Columns:
    """Merge consecutive matched windows, sorted by position, into ranges."""
    distances = np.where(sources < 0, 0, positions - sources)
    range_offsets = run_offsets(
        bundles, positions - np.arange(len(positions)), distances
    )
    return (
        bundles[range_offsets[:-1]],
        positions[range_offsets[:-1]],
        np.diff(range_offsets),
        sources[range_offsets[:-1]],
    )
