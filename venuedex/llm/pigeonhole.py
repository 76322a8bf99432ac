"""Match 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds of at least -1 that sum to ``distance - m + 1``. For any such
allocation, two fingerprints within the distance are within the threshold on some partition (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). Each fingerprint can thus use the thresholds that minimise its candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from venuedex.llm.arrays import list_sums, mix64, parent_indices, run_offsets
from venuedex.llm.tasks import (
    Columns,
    map_partitions,
    numpy_columns,
    sum_counts,
    iter_group_batches,
)
from venuedex.operators.columns import aggregate_by
from venuedex.sources.scratch import materialize

BITS = 64

_HISTOGRAM_BITS = 11
# Cost of shuffling one probe, measured in candidate verifications.
_PROBE_COST = 32
# All members of a bucket share a set of fixed bits. ``free`` is the mask of the remaining bits.
_BUCKET_MEMBER_SCHEMA = (
    "bucket bigint, free bigint, fingerprint bigint, is_entry boolean, is_probe boolean"
)


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit values into a matrix with one row per value and one column per bit, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, max_bucket: int
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the graph of all pairs within ``distance``.

    ``fingerprints`` has one row per distinct ``fingerprint`` and is scanned three times. Each task reduces its verified
    matches to a spanning forest, so the output grows with the number of fingerprints rather than the number of pairs.
    """
    fingerprints = fingerprints.select("fingerprint")
    moments = sum_counts(fingerprints, (BITS + 1) ** 2, _bit_moments).reshape(
        BITS + 1, BITS + 1
    )
    partitions = group_correlated_bits(
        moments, _choose_partition_count(moments[-1, -1], distance)
    )
    estimator = CandidateEstimator.fit(fingerprints, partitions, distance)
    members = map_partitions(
        fingerprints,
        _BUCKET_MEMBER_SCHEMA,
        partial(_emit_entries_and_probes, estimator=estimator),
    )
    buckets = (
        _split_oversized_buckets(members, distance, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_partitions(
        buckets, "a bigint, b bigint", partial(_verify_candidates, distance=distance)
    )


def group_correlated_bits(moments: np.ndarray, count: int) -> list[np.ndarray]:
    """Split the bits into ``count`` partitions of nearly equal width, greedily adding the most correlated bit to each.

    Concentrating the skew in a few partitions keeps the others selective, so threshold allocation can favour them.
    ``moments`` counts how often each pair of bits is set together, with an extra final bit that is always set.
    """
    joint_probs = moments / max(moments[-1, -1], 1)
    covariance = joint_probs[:BITS, :BITS] - np.outer(
        joint_probs[-1, :BITS], joint_probs[-1, :BITS]
    )
    std_products = np.outer(*[np.sqrt(covariance.diagonal())] * 2)
    correlation = np.divide(
        np.abs(covariance),
        std_products,
        out=np.ones_like(std_products),
        where=std_products > 0,
    )
    remaining, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(np.arange(BITS), count)):
        bits = []
        for _ in range(width):
            bits.append(
                remaining.pop(
                    correlation[np.ix_(remaining, bits or remaining)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds per partition and query, using dynamic programming over partitions.

    ``costs[partition, threshold + 1, query]`` covers the thresholds from -1 to the distance.
    """
    num_partitions, num_thresholds, num_queries = costs.shape
    min_costs, best_units = costs[0], np.zeros(costs.shape, np.int64)
    best_units[0] = np.arange(num_thresholds)[:, None]
    for partition in range(1, num_partitions):
        options = [
            min_costs[budget::-1] + costs[partition, : budget + 1]
            for budget in range(num_thresholds)
        ]
        best_units[partition] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])
    thresholds, budget = np.empty((num_partitions, num_queries), np.int64), np.full(
        num_queries, num_thresholds - 1
    )
    for partition in reversed(range(num_partitions)):
        thresholds[partition] = (
            best_units[partition, budget, np.arange(num_queries)] - 1
        )
        budget -= thresholds[partition] + 1
    return thresholds


class CandidateEstimator:
    """Estimates candidate counts from exact histograms of each partition's slices, assuming slices are independent."""

    def __init__(
        self, partitions: Sequence[np.ndarray], distance: int, histograms: np.ndarray
    ) -> None:
        self.partitions = partitions
        self.distance = distance
        self._total = histograms[0].sum()
        # For each slice and value, the fraction of fingerprints at a Hamming distance of exactly 0, 1, ... from it.
        self._rings = np.zeros((len(histograms), distance + 1, 1 << _HISTOGRAM_BITS))
        self._rings[:, 0] = histograms / max(self._total, 1)
        for bit in range(_HISTOGRAM_BITS):
            self._rings[:, 1:] += self._rings[
                :, :-1, np.arange(1 << _HISTOGRAM_BITS) ^ (1 << bit)
            ]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, partitions: Sequence[np.ndarray], distance: int
    ) -> CandidateEstimator:
        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = to_bit_matrix(batch["fingerprint"].to_numpy())
            slices = (
                values
                for partition in partitions
                for values in _slice_values(bits, partition)
            )
            return np.concatenate(
                [
                    np.bincount(values, minlength=1 << _HISTOGRAM_BITS)
                    for values in slices
                ]
            )

        num_slices = sum(
            ceil(len(partition) / _HISTOGRAM_BITS) for partition in partitions
        )
        totals = sum_counts(
            fingerprints, num_slices << _HISTOGRAM_BITS, compute_histograms
        )
        return cls(partitions, distance, totals.reshape(num_slices, -1))

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return expected candidate counts plus probe costs, in the shape that ``allocate_thresholds`` expects."""
        bits = to_bit_matrix(fingerprints)
        slice_pmfs = iter(self._rings)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, partition in zip(costs, self.partitions, strict=True):
            pmf = np.eye(len(radii), 1)
            for values in _slice_values(bits, partition):
                slice_pmf = next(slice_pmfs)[:, values]
                pmf = np.array(
                    [
                        (pmf[radius::-1] * slice_pmf[: radius + 1]).sum(axis=0)
                        for radius in radii
                    ]
                )
            probe_counts = np.array(
                [[comb(len(partition), radius)] for radius in radii], float
            )
            cost[1:] = np.cumsum(self._total * pmf + _PROBE_COST * probe_counts, axis=0)
        return costs


def _slice_values(bits: np.ndarray, partition: np.ndarray) -> list[np.ndarray]:
    slices = np.array_split(partition, ceil(len(partition) / _HISTOGRAM_BITS))
    return [bits[:, columns] @ (1 << np.arange(len(columns))) for columns in slices]


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    bits = np.column_stack(
        [to_bit_matrix(batch["fingerprint"].to_numpy()), np.ones(batch.num_rows)]
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    More partitions need fewer probes but produce larger buckets, so a large corpus gets fewer, wider partitions.
    """

    def estimate_cost(count: int) -> float:
        width = BITS // count
        num_probes = sum(comb(width, unit // count) for unit in range(distance + 1))
        return num_probes * (_PROBE_COST + num_fingerprints / 2.0**width)

    return min(range(1, distance + 2), key=estimate_cost)


def _bit_mask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


def _build_bucket_members(
    parent: np.ndarray,
    fixed: np.uint64,
    free: np.uint64,
    values: np.ndarray,
    *rest: np.ndarray,
) -> list[np.ndarray]:
    """Build bucket member columns, deriving each bucket key from the parent bucket and the value's ``fixed`` bits."""
    bucket = mix64(mix64(parent ^ fixed) + (values & fixed))
    return [
        bucket.view(np.int64),
        np.full(len(values), free & ~fixed).view(np.int64),
        *rest,
    ]


def _emit_entries_and_probes(
    batches: Iterator[pa.RecordBatch], estimator: CandidateEstimator
) -> Iterator[Columns]:
    """For each fingerprint and bit partition, emit an index entry and probes for the buckets within its threshold."""
    root = np.zeros(1, np.uint64)
    all_bits = _bit_mask(range(BITS))
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        allocation = allocate_thresholds(estimator.costs(fingerprints))
        for partition, thresholds in zip(estimator.partitions, allocation, strict=True):
            build_members = partial(
                _build_bucket_members, root, _bit_mask(partition), all_bits
            )
            yield build_members(
                fingerprints.view(np.uint64),
                fingerprints,
                np.ones(len(fingerprints), bool),
                thresholds >= 0,
            )
            for radius in range(1, thresholds.max() + 1):
                flips = np.array(
                    [_bit_mask(bits) for bits in combinations(partition, radius)],
                    np.uint64,
                )
                probes = np.repeat(fingerprints[thresholds >= radius], len(flips))
                is_probe = np.ones(len(probes), bool)
                yield build_members(
                    probes.view(np.uint64) ^ np.resize(flips, len(probes)),
                    probes,
                    ~is_probe,
                    is_probe,
                )


def _split_oversized_buckets(
    members: DataFrame, distance: int, max_bucket: int
) -> DataFrame:
    """Split oversized buckets by reapplying the pigeonhole principle to their free bits, preserving all matches.

    The loop terminates because each split consumes free bits, and few free bits allow few distinct fingerprints.
    """
    can_split = f"bit_count(free) > {max(distance, max_bucket.bit_length() - 1)}"
    completed = []
    while True:
        members = materialize(members)
        splittable = members.filter(can_split)
        sizes = aggregate_by(
            splittable,
            ["bucket"],
            size="count(*)",
            meets="any(is_entry) AND any(is_probe)",
        )
        oversized = materialize(sizes.filter(f"size > {max_bucket}"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed, members).drop("free")
        completed.append(members.join(oversized, "bucket", "left_anti"))
        members = members.join(oversized.filter("meets"), "bucket", "left_semi")
        members = map_partitions(
            members,
            _BUCKET_MEMBER_SCHEMA,
            partial(_subdivide_buckets, distance=distance),
        )


def _subdivide_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[Columns]:
    for batch in batches:
        bucket, free, *rest = numpy_columns(batch, *batch.schema.names)
        for mask in np.unique(free.view(np.uint64)):
            rows = free.view(np.uint64) == mask
            parents = bucket[rows].view(np.uint64)
            values = rest[0][rows].view(np.uint64)
            for block in np.array_split(
                np.flatnonzero(to_bit_matrix(np.array([mask]))), distance + 1
            ):
                yield _build_bucket_members(
                    parents,
                    _bit_mask(block),
                    mask,
                    values,
                    *(column[rows] for column in rest),
                )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[Columns]:
    """Compare each probe with the smaller entries in its bucket and yield a spanning forest of the matches.

    Matches with larger fingerprints are found by those fingerprints' own probes.
    """
    for table in iter_group_batches(batches, "bucket"):
        table = table.sort_by(
            [
                ("bucket", "ascending"),
                ("is_entry", "descending"),
                ("fingerprint", "ascending"),
            ]
        )
        bucket, values, is_entry, is_probe = numpy_columns(
            table, "bucket", "fingerprint", "is_entry", "is_probe"
        )
        nodes, node_indices = np.unique(values, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_offsets = run_offsets(bucket)
        entries_end = (bucket_offsets[:-1] + list_sums(is_entry, bucket_offsets))[
            parent_indices(bucket_offsets)
        ]
        probe = np.flatnonzero(is_probe)
        entry = bucket_offsets[parent_indices(bucket_offsets)][is_probe]
        while len(probe):
            is_active = (entry < entries_end[probe]) & (
                values.take(entry, mode="clip") < values[probe]
            )
            probe, entry = probe[is_active], entry[is_active]
            is_match = (
                np.bitwise_count((values[probe] ^ values[entry]).view(np.uint64))
                <= distance
            )
            _union_sets(
                roots, node_indices[probe[is_match]], node_indices[entry[is_match]]
            )
            entry += 1
        has_parent = roots != np.arange(len(nodes))
        yield nodes[has_parent], nodes[roots[has_parent]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each node pair. ``roots`` is fully path-compressed before and after the call."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
