"""Ranking and row numbering that never sort a whole table or a skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuedex.operators.columns import assign, aggregate_by
from venuedex.session import get_shuffle_partitions
from venuedex.sources.scratch import checkpoint

# Up to this rank Spark applies a rank filter in every map task, before the shuffle (WindowGroupLimit).
_MAP_SIDE_RANK_LIMIT = 1000
_MAX_SALT_BUCKETS = 1024


def first_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group. Each map task emits one row per group, regardless of skew."""
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    A limit too large for Spark's map-side rank filter is first applied within salted buckets of each group.
    """
    if limit > _MAP_SIDE_RANK_LIMIT:
        num_salt_buckets = min(
            get_shuffle_partitions(rows.sparkSession), _MAX_SALT_BUCKETS
        )
        salted = assign(rows, _share=f"pmod(xxhash64(*), {num_salt_buckets})")
        rows = _filter_by_rank(salted, [*keys, "_share"], order, limit, rank_col).drop(
            "_share", rank_col
        )
    return _filter_by_rank(rows, keys, order, limit, rank_col)


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number. The output partitions preserve the sort order.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    """
    sorted_df = _range_partition_and_sort(rows, order)
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return sorted_df.selectExpr(
        "* EXCEPT (_range, _slot)",
        f"array({offsets_sql})[_range] + _slot AS {output_col}",
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_number`` and ``lag`` over groups of any size, ascending by the ``order`` columns.

    Adds ``sequence_no``, the 1-based row number within the group, and ``previous``, a struct of the preceding
    row's ``lag_cols``. Sorting by keys and order spreads a skewed group across range partitions. Only a partition's
    last group can continue into the next, so one carryover row per partition is enough to link them.
    """
    values = f"struct({', '.join(lag_cols)})"
    df = assign(
        _range_partition_and_sort(rows, [*keys, *order]),
        _group=f"struct({', '.join(keys)})",
    )
    window = f"OVER (PARTITION BY {', '.join(keys)}, _range ORDER BY _slot)"
    return df.join(
        F.broadcast(_compute_range_carryover(df, values)), ["_range", "_group"], "left"
    ).selectExpr(
        *rows.columns,
        f"row_number() {window} + coalesce(_earlier, 0L) AS sequence_no",
        f"coalesce(lag({values}) {window}, _last) AS previous",
    )


def with_offsets(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], size: str
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of the integer ``size`` per group, ascending by the ``order`` columns.

    Supports groups of any size. As in ``with_previous_row``, each partition's first group carries over earlier totals.
    """
    df = assign(
        _range_partition_and_sort(rows, [*keys, *order]),
        _group=f"struct({', '.join(keys)})",
    )
    totals = aggregate_by(df, ["_range", "_group"], _share=f"sum({size})")
    ranges = aggregate_by(
        totals,
        ["_range"],
        ends="array(min(struct(_group, _share)), max(struct(_group, _share)))",
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover = ranges.selectExpr("_range", "inline(array_distinct(ends))").selectExpr(
        "_range",
        "_group",
        f"sum(_share) OVER (PARTITION BY _group ORDER BY _range {frame}) AS _earlier",
    )
    local_offset = f"sum({size}) OVER (PARTITION BY {', '.join(keys)}, _range ORDER BY _slot {frame})"
    return df.join(F.broadcast(carryover), ["_range", "_group"], "left").selectExpr(
        *rows.columns,
        f"coalesce(_earlier, 0L) + coalesce({local_offset}, 0L) AS offset",
    )


def _compute_range_carryover(sorted_df: DataFrame, values: str) -> DataFrame:
    """For each range partition's first group, return its row count and last row from the preceding partitions."""
    ranges = aggregate_by(
        sorted_df,
        ["_range"],
        head="min(_group)",
        tail="max(_group)",
        tail_rows="max(_slot) - max_by(_slot, struct(_group, -_slot)) + 1",
        last_row=f"max_by({values}, _slot)",
    )
    bounds = ranges.selectExpr(
        "_range",
        "stack(2, head, 0L, NULL, tail, tail_rows, last_row) AS (_group, size, last)",
    )
    window = "OVER (PARTITION BY _group ORDER BY _range, size)"
    totals = bounds.selectExpr(
        "*", f"sum(size) {window} AS _earlier", f"lag(last) {window} AS _last"
    )
    return totals.filter("size = 0").drop("size", "last")


def _filter_by_rank(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {rank_col}"
    return rows.selectExpr("*", rank_expr).filter(f"{rank_col} <= {limit}")


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort rows and add their partition ID and index within it. Checkpointing pins the sampled range bounds."""
    row_index = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return checkpoint(
        rows.orderBy(*order).selectExpr(
            "*", "spark_partition_id() AS _range", f"{row_index} AS _slot"
        )
    )
