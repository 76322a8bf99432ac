from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from venuedex.llm.anchor_tally import (
    ANCHOR_COUNTS_SCHEMA,
    build_first_hop_requests,
    find_shared_anchors,
    lookup_window_counts,
)
from venuedex.llm.routing import Route, pack, unpack


@pytest.mark.parametrize(
    ("sources", "destinations", "fan_out"),
    [(1, 1, 2), (7, 50, 4), (90, 27, 3), (33, 65, 8)],
)
def test_routes_all_sources_to_one_node_per_destination(sources, destinations, fan_out):
    route = Route(sources, destinations, fan_out)
    counts_by_node = {source: Counter(range(destinations)) for source in range(sources)}
    for hop in range(1, route.hops + 1):
        counts_by_sender, counts_by_node = counts_by_node, {}
        for sender, counts in counts_by_sender.items():
            next_nodes = route.stops(hop, sender, np.array(list(counts))).tolist()
            assert len(set(next_nodes)) <= fan_out
            for node, (destination, count) in zip(
                next_nodes, counts.items(), strict=True
            ):
                counts_by_node.setdefault(node, Counter())[destination] += count
        assert max(counts.total() for counts in counts_by_node.values()) <= 2 * max(
            sources, destinations
        )
    assert sorted(list(counts.items()) for counts in counts_by_node.values()) == [
        [(n, sources)] for n in range(destinations)
    ]


@pytest.mark.parametrize(
    ("gigabytes", "hops"), [(0.5, 1), (50, 2), (1000, 2), (100_000, 3)]
)
def test_shuffle_rows_per_bundle_are_bounded_at_any_corpus_size(gigabytes, hops):
    route = Route(int(gigabytes * 1024 / 3), int(gigabytes * 1024 / 8), 1024)
    num_anchors = 200_000
    keys = np.random.default_rng(1).integers(route.destinations << 32, size=num_anchors)
    next_nodes, _, payloads = build_first_hop_requests(
        route, 5, keys, np.arange(num_anchors) // 100, np.full(num_anchors, 15)
    )
    assert route.hops == hops
    assert len(next_nodes) <= 400
    assert payloads.nbytes <= 6 * num_anchors


@pytest.mark.parametrize("fan_out", [2, 3, 1024])
def test_bundles_receive_window_counts_for_shared_anchors(small_batches, fan_out):
    route = Route(11, 7, fan_out)
    rng = np.random.default_rng(fan_out)
    fragments = [
        (
            rng.integers(7, size=200) << 32 | rng.integers(200, size=200),
            np.arange(200) // 70,
            np.arange(1, 201),
        )
        for _ in range(route.sources)
    ]
    # Add two anchors with very high window counts: one shared by just two documents, one confined to a single document.
    fragments[0][0][[0, 199]], fragments[0][0][[1, 2]], fragments[0][2][[0, 1]] = (
        900,
        901,
        5_000_000,
    )
    window_counts, docs_by_anchor = Counter(), {}
    for bundle, columns in enumerate(fragments):
        for key, doc_index, count in zip(*columns, strict=True):
            window_counts[key] += count
            docs_by_anchor.setdefault(key, set()).add((bundle, doc_index))

    bundle_requests = (
        build_first_hop_requests(route, bundle, *columns)
        for bundle, columns in enumerate(fragments)
    )
    requests = pa.concat_tables(
        pa.table(list(columns), ["stop", "sender", "anchors"])
        for columns in bundle_requests
    )
    responses = find_shared_anchors(
        small_batches.createDataFrame(requests, ANCHOR_COUNTS_SCHEMA), route
    ).toArrow()
    for bundle, (keys, *_) in enumerate(fragments):
        actual = lookup_window_counts(
            responses.filter(responses["stop"].to_numpy() == bundle), keys
        )
        assert actual.tolist() == [
            window_counts[key] * (len(docs_by_anchor[key]) > 1) for key in keys
        ]


@pytest.mark.parametrize("offsets", [[0], [0, 1], [0, 3, 3, 10]])
def test_pack_unpack_round_trip(offsets):
    records = np.array(
        [(-n, n) for n in range(offsets[-1])], [("wide", "<i8"), ("narrow", "u1")]
    )
    unpacked, sizes = unpack(pack(records, np.array(offsets)), records.dtype)
    assert (unpacked.tolist(), sizes.tolist()) == (
        records.tolist(),
        np.diff(offsets).tolist(),
    )


def test_route_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="fan-out"):
        Route(5, 5, 1)
