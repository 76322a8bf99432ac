"""Partitioning, serialization and merging of sorted runs from per-shard suffix arrays.

Runs get shorter as the shard count grows. Operations are therefore vectorized across all runs in a stage, which keeps
the cost per suffix roughly independent of the number of runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from venuedex.llm.arrays import (
    iter_blocks,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    stable_argsort,
)
from venuedex.llm.tasks import CHUNK_BYTES, Columns
from venuedex.llm.texts import Texts

# One row per run. Consecutive suffixes form a piece, whose overlapping prefixes are stored once in ``text``. ``order``
# lists the positional indices of the run's ``size`` suffixes in sorted order, using the narrowest integer type that fits.
RUN_SCHEMA = "stop bigint, size int, pieces binary, order binary, text binary"

_PIECE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("bundle", "<i4"),
        ("target", "<i4"),
        ("start", "<u4"),
        ("count", "<i4"),
    ]
)
_SUFFIXES_PER_SEARCH = 2048


class Run(NamedTuple):
    """Sorted suffixes as parallel arrays: each suffix's prefix bytes, their offset in the accompanying text buffer,
    its source document and bundle, its target partition, and its position in the bundle.
    """

    prefixes: np.ndarray
    places: np.ndarray
    doc_ids: np.ndarray
    bundles: np.ndarray
    targets: np.ndarray
    positions: np.ndarray

    def take(self, indices: np.ndarray) -> Run:
        return Run(*(column.take(indices) for column in self))

    def merged_with(self, other: Run) -> Run:
        combined = Run(*map(np.concatenate, zip(self, other, strict=True)))
        return combined.take(
            _merged_order(
                combined.prefixes,
                lengths_to_offsets([len(self.prefixes), len(other.prefixes)]),
            )
        )


def partition_runs(
    texts: Texts,
    width: int,
    stops: np.ndarray,
    byte_offsets: np.ndarray,
    doc_ids: np.ndarray,
    bundles: np.ndarray,
    targets: np.ndarray,
    positions: np.ndarray,
) -> Iterator[Columns]:
    """Partition sorted suffixes, given as ``Run`` columns, into one ``RUN_SCHEMA`` row per stop."""
    by_stop = stable_argsort(stops)
    stops = stops[by_stop]
    byte_offsets = byte_offsets[by_stop]
    run_bounds = run_offsets(stops)
    by_offset = stable_argsort(
        parent_indices(run_bounds) * len(texts.data) + byte_offsets
    )
    order = np.empty(
        len(byte_offsets), np.min_scalar_type(np.diff(run_bounds).max() - 1)
    )
    order[by_offset] = np.arange(len(order)) - run_bounds[parent_indices(run_bounds)]

    piece_bounds = run_offsets(
        targets[by_stop[by_offset]],
        byte_offsets[by_offset] - np.arange(len(byte_offsets)),
    )
    first_suffixes = by_offset[piece_bounds[:-1]]
    counts = np.diff(piece_bounds)
    first_pieces = np.searchsorted(piece_bounds, run_bounds)
    starts = byte_offsets[first_suffixes]
    metadata = (
        column[by_stop[first_suffixes]]
        for column in (doc_ids, bundles, targets, positions)
    )
    pieces = np.rec.fromarrays([*metadata, counts], _PIECE_DTYPE)
    columns = [
        stops[run_bounds[:-1]],
        np.diff(run_bounds),
        _to_binary_array(pieces, first_pieces),
        _to_binary_array(order, run_bounds),
    ]
    text_offsets = lengths_to_offsets(counts + width - 1)[first_pieces]
    for block in iter_blocks(text_offsets, CHUNK_BYTES):
        piece_slice = slice(first_pieces[block.start], first_pieces[block.stop])
        data = texts.slices(starts[piece_slice], counts[piece_slice] + width - 1).data
        yield *(column[block] for column in columns), Texts(
            data, lengths_to_offsets(np.diff(text_offsets)[block])
        ).to_arrow()


def merge_runs(batch: pa.RecordBatch, width: int) -> Run:
    """Deserialize a batch of ``RUN_SCHEMA`` rows and merge them into a single sorted run."""
    sizes = batch["size"].to_numpy()
    pieces = Texts.of(batch["pieces"]).data.view(_PIECE_DTYPE)
    *metadata, starts, counts = (pieces[name] for name in _PIECE_DTYPE.names)
    orders = Texts.of(batch["order"])
    text = Texts.of(batch["text"]).data
    run_bounds = lengths_to_offsets(sizes)
    piece_bounds = lengths_to_offsets(counts)
    widths = np.repeat(orders.lengths // sizes, sizes)
    suffixes = (
        orders.packed(lengths_to_offsets(widths)[:-1], widths).view(np.int64)
        + run_bounds[parent_indices(run_bounds)]
    )
    piece_ids = parent_indices(piece_bounds)[suffixes]
    byte_offsets = suffixes + piece_ids * (width - 1)
    prefixes = np.ndarray(len(text) - width + 1, f"S{width}", text, strides=(1,))[
        byte_offsets
    ]
    order = _merged_order(prefixes, run_bounds)
    piece_ids = piece_ids[order]
    positions = suffixes[order] + (starts - piece_bounds[:-1])[piece_ids]
    return Run(
        prefixes.take(order),
        byte_offsets[order],
        *(column[piece_ids] for column in metadata),
        positions,
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists as binary values, which Spark transfers to Python much faster than mostly-null array columns."""
    return Texts(np.frombuffer(values, np.uint8), offsets * values.itemsize).to_arrow()


def _merged_order(prefixes: np.ndarray, run_bounds: np.ndarray) -> np.ndarray:
    """Return the sort indices from merging runs pairwise, using binary search to find each suffix's insertion point.

    Search keys are prefixed with the index of their run pair, so a single search can cover many short pairs.
    """
    order = np.arange(len(prefixes))
    records = np.empty(len(order), [("pair", ">u4"), ("prefix", prefixes.dtype)])
    records["prefix"], keys = prefixes, records.view(f"S{records.itemsize}")
    while len(run_bounds) > 2:
        run_ids = parent_indices(run_bounds)
        run_bounds = np.append(run_bounds[:-1:2], len(order))
        for pairs in iter_blocks(run_bounds, _SUFFIXES_PER_SEARCH):
            block = slice(run_bounds[pairs.start], run_bounds[pairs.stop])
            merged = order[block]
            is_right = run_ids[block] & 1 == 1
            records["pair"][merged] = run_ids[block] >> 1
            left, right = merged[~is_right], merged[is_right]
            slots = keys.take(left).searchsorted(keys.take(right)) + np.arange(
                len(right)
            )
            is_free = np.ones(len(merged), bool)
            is_free[slots] = False
            merged[slots], merged[np.flatnonzero(is_free)] = right, left
    return order
