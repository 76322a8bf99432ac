"""Exact document self-join on the Jaccard similarity of word n-gram sets, using prefix trees.

1. *Deduplicate and prefilter.* Documents with identical sets are deduplicated, and a set is dropped if it has too many
   unique shingles to match any other set.
2. *Sort.* Shingle frequencies are computed over the remaining sets, and each set is sorted rarest first. Any two
   matching sets then share a shingle in their short prefixes.
3. *Block.* Each shingle is assigned to the block of the first set that contains it, in a random ordering of the sets.
   Each set is replicated to the blocks of its prefix. Near-duplicates share almost all their blocks, so replication
   stays low regardless of set size.
4. *Join.* Each block's sets are indexed in a ``PrefixTree`` and probed against it. A block too large for one task is
   split into slices, and sets that remain unconnected are then probed against every slice.

Shingles are compared by hash. Two distinct shingles collide with a probability of one in 2^57.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from venuedex.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from venuedex.llm.prefix_tree import OrderedSet, PrefixTree
from venuedex.llm.tasks import Columns, map_partitions, numpy_columns, with_text_columns
from venuedex.llm.texts import Texts
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.graphs import connected_components
from venuedex.operators.joins import join_salted, prefilter, with_group_aggregates
from venuedex.operators.ranking import first_per_group
from venuedex.session import get_shuffle_partitions
from venuedex.sources.scratch import RollingScratchTable, materialize

SLICE_SHINGLES = 1 << 19

_LOWERCASE_TABLE = bytes(range(256)).lower()
# The prefilter checks as many shingles as a match may be missing, plus 1 / _PREFILTER_SHARE of the set.
_PREFILTER_SHARE = 8
# Per-set overhead, in shingles, applied when slicing a block. This also bounds the number of sets per slice.
_SET_WEIGHT = 512
_ROW_KEY_EXPR = "xxhash64(doc_id, text) AS row_key"
_SETS_SCHEMA = "digest binary, size bigint, hashes array<bigint>"
_LINKS_SCHEMA = "a bigint, b bigint, n_shared bigint"


def find_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document's set contains the distinct shingles of its full ``text``, or a single shingle if it has fewer than
    ``shingle_words`` words. Words are split on ASCII whitespace, and A-Z are lowercased. Two documents match if their
    Jaccard similarity is at least ``min_percent`` percent. ``representative_id`` is the minimum id with an identical
    set. Edges between already connected documents are skipped, so a group of near-duplicates costs about as much as
    scanning it. A task holds one text in memory, or sets totalling about ``slice_shingles`` shingles.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows are preserved. A row with
    a null id gets its group's id, which is null only if all member ids are null. Other columns are ignored, and empty
    input returns no rows.
    """
    join = _SimilarityJoin(shingle_words, min_percent, slice_shingles, is_spanning=True)
    rows, sets = join.reduce(docs)
    matched = materialize(sets.join(join.components(join.deal(docs, sets)), "node"))
    matched = with_group_aggregates(
        matched, ["component"], spread_by="node", least_id="min(first_id)"
    )
    grouped = with_group_aggregates(
        rows.filter("size > 0"),
        ["digest"],
        spread_by="doc_id",
        extend=lambda groups: groups.join(
            matched.select("digest", "least_id"), "digest", "left"
        ),
        first_id="min(doc_id)",
    )
    empty_docs = assign(rows.filter("size = 0"), first_id="doc_id")
    return grouped.unionByName(empty_docs, allowMissingColumns=True).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least_id, first_id) AS component_id",
        "first_id AS representative_id",
    )


def find_jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return each matching pair of distinct sets once, with intersection size ``n_shared`` and union size ``n_union``.

    ``left_id`` is the smaller ``representative_id`` and ``right_id`` the larger, with nulls ordered first. See
    ``find_jaccard_groups`` for the mapping from documents to representatives and for edge case handling.
    """
    join = _SimilarityJoin(
        shingle_words, min_percent, slice_shingles, is_spanning=False
    )
    _, sets = join.reduce(docs)
    edges = join.all_links(join.deal(docs, sets))
    for side, other_side in ("ab", "ba"):
        endpoints = sets.selectExpr(
            f"node AS {side}", f"struct(first_id, size) AS end_{side}"
        )
        edges = join_salted(materialize(edges), endpoints, [side], spread_by=other_side)
    return edges.selectExpr(
        "least(end_a, end_b).first_id AS left_id",
        "greatest(end_a, end_b).first_id AS right_id",
        "n_shared",
        "end_a.size + end_b.size - n_shared AS n_union",
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    shingle_words: int
    percent: int
    slice_shingles: int
    is_spanning: bool

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be from 1 to 100 percent"
            )

    def reduce(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's set ``digest``, and the distinct candidate sets, each with a ``node`` id.

        Under any fixed ordering, the first k shingles shared by two matching sets lie within each set's first
        ``size - overlap + k`` shingles, where ``overlap`` is the minimum overlap for a match. Each set therefore emits
        only that many of its smallest hashes, and is kept only if at least k of them are also emitted by other sets.
        """
        table = RollingScratchTable()
        rows = with_text_columns(
            docs.selectExpr("doc_id", "text", _ROW_KEY_EXPR),
            _SETS_SCHEMA,
            partial(self._sets, whole=False),
        )
        rows = table.advance(rows.drop("text"))
        postings = assign(rows, tag="xxhash64(digest)").selectExpr(
            "tag", "explode(hashes) AS shingle"
        )
        tag_ranges = aggregate_by(
            postings, ["shingle"], tag="min(tag)", last_tag="max(tag)"
        )
        unique_counts = aggregate_by(
            tag_ranges.filter("tag = last_tag"), ["tag"], private="count(*)"
        )

        sets = aggregate_by(
            rows.filter("size > 0"),
            ["digest", "size"],
            first_id="min(doc_id)",
            row_key="min(row_key)",
        )
        sets = assign(sets, tag="xxhash64(digest)", overlap=self._least_overlap).join(
            unique_counts, "tag", "left"
        )
        shared_expr = f"least(size, size - overlap + ceil(size / {_PREFILTER_SHARE})) - coalesce(private, 0)"
        sets = sets.filter(f"{shared_expr} >= ceil(overlap / {_PREFILTER_SHARE})").drop(
            "tag", "overlap", "private"
        )
        sets = materialize(assign(sets, node="monotonically_increasing_id()"))
        return table.advance(rows.select("doc_id", "digest", "size")), sets

    def deal(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return one row per set and prefix ``block``, with the sorted ``tokens`` and the block's ``slices`` count.

        A token is a shingle's hash with its log frequency in the high bits. Shingles unique to one set, which would
        sort first, are omitted.
        """
        texts = prefilter(docs.selectExpr("text", _ROW_KEY_EXPR), sets, ["row_key"])
        hashed = with_text_columns(texts, _SETS_SCHEMA, self._sets).drop("text")
        hashed = first_per_group(hashed, ["digest"], "row_key").join(
            sets.select("digest", "node"), "digest"
        )
        postings = materialize(hashed).selectExpr(
            "node", "size", "explode(hashes) AS shingle"
        )
        ranked = with_group_aggregates(
            postings,
            ["shingle"],
            spread_by="node",
            extend=lambda shingles: shingles.filter("holders > 1"),
            how="inner",
            holders="count(*)",
            block="min(xxhash64(node))",
        )
        token_expr = (
            "shiftleft(bigint(log2(holders)), 57) | shiftrightunsigned(shingle, 7)"
        )
        ranked = ranked.selectExpr("node", "size", f"{token_expr} AS token", "block")
        by_set = ranked.repartition(get_shuffle_partitions(docs.sparkSession), "node")
        ordered = aggregate_by(
            by_set,
            ["node", "size"],
            ranked="sort_array(collect_list(struct(token, block)))",
        )
        prefix_expr = f"slice(ranked.block, 1, int(greatest(size(ranked) - {self._least_overlap} + 1, 0)))"
        members = ordered.selectExpr(
            "node",
            "size",
            "ranked.token AS tokens",
            f"size(ranked) + {_SET_WEIGHT} AS weight",
            f"explode(array_distinct({prefix_expr})) AS block",
        )
        return with_group_aggregates(
            materialize(members),
            ["block"],
            spread_by="node",
            extend=lambda blocks: blocks.filter("sets > 1"),
            how="inner",
            sets="count(*)",
            slices=self._slices("sum(weight)", "count(*)"),
        )

    def components(self, members: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each matched ``node``.

        Large blocks are sliced twice with different hashes, which connects most of a near-duplicate group. Any missing
        edge must involve a set outside the block's largest component, so only those sets are probed again.
        """
        replicated = assign(
            members,
            component="node",
            dealing="explode(IF(slices > 1, array(0, 1), array(0)))",
        )
        cell_expr = "xxhash64(block, dealing, pmod(xxhash64(node, dealing), slices))"
        edges = materialize(
            self._search(
                assign(replicated, cell=cell_expr, is_probe="true", is_stored="true")
            )
        )
        components = connected_components(edges.select("a", "b"))
        if members.filter("slices > 1").isEmpty():
            return components
        sliced = members.filter("slices > 1").join(components, "node", "left")
        sliced = materialize(assign(sliced, component="coalesce(component, node)"))
        component_sizes = aggregate_by(
            sliced, ["block", "component"], weight="sum(weight)", sets="count(*)"
        )
        blocks = aggregate_by(
            component_sizes,
            ["block"],
            largest="max(struct(weight, component)).component",
            shares=self._slices("sum(weight) - max(weight)", "sum(sets)"),
        )
        unresolved = join_salted(
            sliced,
            materialize(blocks.filter("shares > 0")),
            ["block"],
            spread_by="node",
        )
        extra_edges = materialize(
            self._across_slices(unresolved, unresolved.filter("component != largest"))
        )
        return (
            components
            if extra_edges.isEmpty()
            else connected_components(edges.union(extra_edges).select("a", "b"))
        )

    def all_links(self, members: DataFrame) -> DataFrame:
        members = assign(members, component="node", shares="slices")
        return self._across_slices(members, members).filter("a < b").distinct()

    @property
    def _least_overlap(self) -> str:
        return f"((size * {self.percent} + 99) div 100)"

    def _slices(self, weight_expr: str, set_count_expr: str) -> str:
        return f"least(ceil(({weight_expr}) / {self.slice_shingles}), ceil({set_count_expr} / 2))"

    def _across_slices(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        """Split each block's probes into ``shares`` groups and match each group against every slice of the block."""
        stored = assign(
            members,
            slice="pmod(xxhash64(node), slices)",
            share="explode(sequence(0, shares - 1))",
        )
        probes = assign(
            probes,
            slice="explode(sequence(0, slices - 1))",
            share="pmod(xxhash64(node), shares)",
        )
        combined = assign(stored, is_probe="false").unionByName(
            assign(probes, is_probe="true")
        )
        return self._search(
            assign(
                combined, cell="xxhash64(block, slice, share)", is_stored="NOT is_probe"
            )
        )

    def _search(self, cell_members: DataFrame) -> DataFrame:
        rows = cell_members.select(
            "cell", "is_probe", "is_stored", "node", "component", "size", "tokens"
        )
        rows = rows.repartition(get_shuffle_partitions(rows.sparkSession), "cell")
        return map_partitions(
            rows.sortWithinPartitions("cell", "is_probe", "size", "node"),
            _LINKS_SCHEMA,
            self._search_cells,
        )

    def _search_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Match each probe against the sets already indexed in its cell."""
        current_cell, tree = None, None
        for batch in batches:
            edges = []
            fields = (
                column.tolist() for column in numpy_columns(batch, *batch.column_names)
            )
            for cell, is_probe, is_stored, node, component, size, tokens in zip(
                *fields, strict=True
            ):
                if cell != current_cell:
                    current_cell = cell
                    tree = PrefixTree(self.percent)
                member = OrderedSet(node, component, size, tokens.tolist())
                for other, overlap in tree.matches(member) if is_probe else ():
                    edges.append((node, other.node, overlap))
                    if self.is_spanning:
                        tree.connect(member, other)
                if is_stored:
                    tree.insert(member)
                if len(edges) >= self.slice_shingles:
                    yield np.array(edges).T
                    edges = []
            yield np.array(edges, np.int64).reshape(-1, 3).T

    def _sets(self, texts: pa.Array, whole: bool = True) -> Columns:
        """Return each text's set digest, size and sorted hashes (all if ``whole``, else the prefilter prefix)."""
        hashes, offsets = _build_shingle_sets(Texts.of(texts), self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        sizes = np.diff(offsets)
        prefix_lengths = (
            sizes
            - (sizes * self.percent + 99) // 100
            + (sizes + _PREFILTER_SHARE - 1) // _PREFILTER_SHARE
        )
        lengths = sizes if whole else np.minimum(sizes, prefix_lengths)
        return (
            digests,
            sizes,
            list_array(
                lengths_to_offsets(lengths),
                hashes[concat_ranges(offsets[:-1], lengths)],
            ),
        )


def _build_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = texts.translate(_LOWERCASE_TABLE).words()
    word_hashes = np.pad(words.hashes(), (0, shingle_words))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    widths = np.repeat(widths, counts)
    offsets = lengths_to_offsets(counts)
    hashes = widths.astype(np.uint64)
    for step in range(shingle_words):
        hashes = mix64(hashes + word_hashes[starts + step] * (step < widths))
    hashes = hashes.view(np.int64)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_indices = run_offsets(parent_indices(offsets), hashes)[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
