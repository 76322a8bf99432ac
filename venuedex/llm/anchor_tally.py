"""For each document bundle, find the anchors that occur in multiple documents and their total window counts.

Counts are partially aggregated at each hop on the way to the anchor's bucket, and the totals return along the same
route. This limits skew: even an anchor present in every bundle adds only one record per sender to any group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from venuedex.llm.arrays import list_sums, parent_indices, run_offsets, stable_argsort
from venuedex.llm.routing import Route, pack, unpack
from venuedex.llm.tasks import Columns, map_groups

ANCHOR_COUNTS_SCHEMA = "stop bigint, sender bigint, anchors binary"

# A key is the anchor's bucket ID followed by 32 more bits of its hash. Counts saturate instead of overflowing.
_ANCHOR_COUNT_DTYPE = np.dtype(
    [("key", "<i8"), ("documents", "u1"), ("windows", "<u4")]
)
_MULTIPLE_DOCUMENTS = 2


def build_first_hop_requests(
    route: Route,
    bundle_id: int,
    keys: np.ndarray,
    doc_ids: np.ndarray,
    window_counts: np.ndarray,
) -> Columns:
    """Build a bundle's ``ANCHOR_COUNTS_SCHEMA`` requests from each fragment's key, document and window count.

    The input arrays must be sorted by document.
    """
    order = stable_argsort(keys)
    key_doc_offsets = run_offsets(keys[order], doc_ids[order])
    keys = keys[order[key_doc_offsets[:-1]]]
    return _build_requests(
        route,
        1,
        bundle_id,
        _sum_by_key(
            keys, np.ones_like(keys), list_sums(window_counts[order], key_doc_offsets)
        ),
    )


def find_shared_anchors(asked: DataFrame, route: Route, hop: int = 1) -> DataFrame:
    """Respond to ``ANCHOR_COUNTS_SCHEMA`` requests with the totals of each sender's shared anchors.

    In each response, ``stop`` is the sender of the request.
    """
    if hop == route.hops:
        return map_groups([asked], "stop", ANCHOR_COUNTS_SCHEMA, _answer)
    asked = asked.repartition("stop")
    forwarded_df = map_groups(
        [asked],
        "stop",
        ANCHOR_COUNTS_SCHEMA,
        partial(_forward_requests, route, hop + 1),
    )
    return map_groups(
        [asked, find_shared_anchors(forwarded_df, route, hop + 1)],
        "stop",
        ANCHOR_COUNTS_SCHEMA,
        _relay_responses,
    )


def lookup_window_counts(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return each anchor's corpus-wide window count, or 0 if it occurs in only one document."""
    totals, _ = unpack(answers["anchors"], _ANCHOR_COUNT_DTYPE)
    indices = (
        pc.index_in(pa.array(keys), pa.array(totals["key"])).fill_null(-1).to_numpy()
    )
    return np.append(totals["windows"], 0)[indices]


def _forward_requests(route: Route, hop: int, asked: pa.Table) -> Iterator[Columns]:
    yield _build_requests(
        route,
        hop,
        asked["stop"][0].as_py(),
        _aggregate_counts(unpack(asked["anchors"], _ANCHOR_COUNT_DTYPE)[0])[0],
    )


def _answer(asked: pa.Table) -> Iterator[Columns]:
    counts, sizes = unpack(asked["anchors"], _ANCHOR_COUNT_DTYPE)
    totals, inverse_indices = _aggregate_counts(counts)
    yield _build_responses(
        asked,
        sizes,
        counts["key"],
        (totals["windows"] * (totals["documents"] == _MULTIPLE_DOCUMENTS))[
            inverse_indices
        ],
    )


def _relay_responses(asked: pa.Table, answers: pa.Table) -> Iterator[Columns]:
    counts, sizes = unpack(asked["anchors"], _ANCHOR_COUNT_DTYPE)
    yield _build_responses(
        asked, sizes, counts["key"], lookup_window_counts(answers, counts["key"])
    )


def _aggregate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key, returning the totals in ascending key order and each input record's index into them."""
    order = stable_argsort(counts["key"] - counts["key"].min())
    inverse_indices = np.empty(len(counts), np.int64)
    keys, doc_counts, window_counts = (
        counts[name][order] for name in _ANCHOR_COUNT_DTYPE.names
    )
    inverse_indices[order] = parent_indices(run_offsets(keys))
    return _sum_by_key(keys, doc_counts, window_counts), inverse_indices


def _sum_by_key(
    keys: np.ndarray, doc_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    key_offsets = run_offsets(keys)
    doc_counts = np.minimum(list_sums(doc_counts, key_offsets), _MULTIPLE_DOCUMENTS)
    window_counts = np.minimum(
        list_sums(window_counts, key_offsets),
        np.iinfo(_ANCHOR_COUNT_DTYPE["windows"]).max,
    )
    return np.rec.fromarrays(
        [keys[key_offsets[:-1]], doc_counts, window_counts], _ANCHOR_COUNT_DTYPE
    ).view(np.ndarray)


def _build_requests(route: Route, hop: int, sender: int, counts: np.ndarray) -> Columns:
    return _pack_messages(route.stops(hop, sender, counts["key"] >> 32), sender, counts)


def _build_responses(
    asked: pa.Table, sizes: np.ndarray, keys: np.ndarray, window_counts: np.ndarray
) -> Columns:
    shared_indices = np.flatnonzero(window_counts)
    senders = np.repeat(asked["sender"].to_numpy(), sizes)
    totals = np.rec.fromarrays(
        [
            keys[shared_indices],
            np.full(len(shared_indices), _MULTIPLE_DOCUMENTS),
            window_counts[shared_indices],
        ],
        _ANCHOR_COUNT_DTYPE,
    )
    return _pack_messages(
        senders[shared_indices], asked["stop"][0].as_py(), totals.view(np.ndarray)
    )


def _pack_messages(
    destinations: np.ndarray, sender: int, counts: np.ndarray
) -> Columns:
    offsets = run_offsets(destinations)
    return (
        destinations[offsets[:-1]],
        np.full(len(offsets) - 1, sender),
        pack(counts, offsets),
    )
