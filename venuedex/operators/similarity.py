"""Exact edit-distance join that avoids an all-pairs comparison.

Each target is split into radius + 1 segments. Any string within that radius contains one segment unchanged, at nearly
the same position, so candidates come from an equi-join on segments (Pass-Join; Li, Deng, Wang and Feng, 2011).
Common substrings in venue names, such as ' restaurant', skew some segment buckets. In those buckets the shared
segment is removed from both sides, which keeps them within the radius, and the remainder is split again.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from venuedex.functions import edits
from venuedex.operators.columns import assign_without_pushdown, aggregate_by
from venuedex.operators.joins import join_lookup
from venuedex.sources.scratch import materialize

# Buckets with more targets than this are split again.
MAX_BUCKET_SIZE = 1000

# Splitting expands a probe into about radius^2 rows. When a bucket has fewer targets than that, as with a rare,
# very long string, comparing against them directly is cheaper.
_SHOULD_SPLIT_BUCKET = "count(*) > pow(max(radius), 2)"


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    *,
    radius: str,
    target_lengths: str,
    blocks: Sequence[str] = (),
    condition: str = "true",
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the distinct ``probe`` and ``target`` pairs in each block whose edit ``distance`` is within the radius.

    Both inputs must contain ``text`` and the blocking keys in ``blocks``, and are scanned several times. ``radius``
    is a SQL expression over the target length ``size``. ``target_lengths`` is a SQL expression over a probe's
    ``text`` that returns an array of candidate target lengths. Pairs must also satisfy ``condition``.
    """
    targets = _bucket_by_length(targets, "array(length(text))", radius, blocks)
    probes = _bucket_by_length(probes, target_lengths, radius, blocks)
    buckets = aggregate_by(targets, ["bucket"], is_worth_cutting=_SHOULD_SPLIT_BUCKET)
    probes = join_lookup(probes, buckets, ["bucket"])
    targets = join_lookup(targets, buckets, ["bucket"])

    final_probes, final_targets = [], []
    while True:
        probes = _split_into_sub_buckets(probes, shifted=True)
        targets = _split_into_sub_buckets(targets, shifted=False)
        is_skewed = f"count(*) > {bucket_limit} AND {_SHOULD_SPLIT_BUCKET}"
        buckets = aggregate_by(
            targets.filter("size > radius"), ["bucket"], is_crowded=is_skewed
        )
        skewed_buckets = materialize(buckets.filter("is_crowded").drop("is_crowded"))
        if skewed_buckets.isEmpty():
            break
        final_probes.append(probes.join(skewed_buckets, "bucket", "left_anti"))
        final_targets.append(targets.join(skewed_buckets, "bucket", "left_anti"))
        probes = materialize(probes.join(skewed_buckets, "bucket", "left_semi"))
        targets = materialize(targets.join(skewed_buckets, "bucket", "left_semi"))

    left = reduce(DataFrame.unionByName, final_probes, probes)
    right = reduce(DataFrame.unionByName, final_targets, targets)
    candidates = left.selectExpr(
        "bucket", *blocks, "text AS probe", "parity AS probe_parity"
    ).join(right.selectExpr("bucket", "text AS target", "parity", "radius"), "bucket")
    pruned = candidates.filter(
        f"bit_count(probe_parity ^ parity) <= 2 * radius AND ({condition})"
    )
    scored = assign_without_pushdown(
        pruned, distance=edits.bounded_levenshtein("probe", "target", "radius")
    )
    return (
        scored.filter("distance >= 0")
        .select(*blocks, "probe", "target", "distance")
        .distinct()
    )


def _bucket_by_length(
    df: DataFrame, lengths: str, radius: str, blocks: Sequence[str]
) -> DataFrame:
    """Assign each string to one bucket per target length within its block.

    ``parity`` is a bitmask with one bit per character class, toggled on each occurrence. An edit flips at most
    two bits, so most candidates can be pruned before their distance is computed.
    """
    parity = "aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter) % 64))"
    exploded = df.selectExpr(*blocks, "text", f"{parity} AS parity").selectExpr(
        "*", f"explode({lengths}) AS size"
    )
    return exploded.selectExpr(
        "* EXCEPT (size)",
        f"int({radius}) AS radius",
        f"xxhash64({', '.join([*blocks, 'int(size)'])}) AS bucket",
        "text AS rest",
        "int(size) AS size",
    )


def _split_into_sub_buckets(df: DataFrame, shifted: bool) -> DataFrame:
    """Explode each row into one sub-bucket per segment, removing that segment from ``rest``.

    Probes try every segment position that allows at most ``piece`` edits before it and the remaining
    edits after it. Rows that do not benefit from splitting get a single empty segment.
    """
    edits_left = "(radius - piece)"
    length_diff = "(length(rest) - size)"
    shifts = f"sequence(greatest(-piece, {length_diff} - {edits_left}), least(piece, {length_diff} + {edits_left}))"
    shift = f"explode(IF(is_worth_cutting, {shifts}, array(0)))" if shifted else "0"
    start, end = (
        f"int(bigint(size) * {index} div (radius + 1))"
        for index in ("piece", "(piece + 1)")
    )
    segments = df.selectExpr(
        "*", "explode(sequence(0, IF(is_worth_cutting, radius, 0))) AS piece"
    )
    spans = segments.selectExpr("*", f"{shift} AS shift").selectExpr(
        "* EXCEPT (shift)",
        f"{start} + shift AS start",
        f"IF(is_worth_cutting, {end} - {start}, 0) AS width",
    )
    return spans.filter("start >= 0 AND start + width <= length(rest)").selectExpr(
        "* EXCEPT (bucket, rest, size, piece, start, width)",
        "xxhash64(bucket, piece, substring(rest, start + 1, width)) AS bucket",
        "concat(left(rest, start), substring(rest, start + width + 1)) AS rest",
        "size - width AS size",
    )
