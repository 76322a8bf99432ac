"""Tests for the skew-handling operators: results are correct and no single task processes an entire hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import frame, records, to_sorted_tuples
from venuedex.operators import joins
from venuedex.operators.columns import aggregate_by
from venuedex.operators.joins import join_lookup, with_group_aggregates
from venuedex.operators.ranking import (
    first_per_group,
    with_global_row_number,
    top_n_per_group,
    with_offsets,
    with_previous_row,
)

ROWS = 6000


@pytest.fixture(scope="module")
def data():
    """Generate skewed rows: half share one hot key, and many tie on ``time``."""
    rng = random.Random(3)
    return [
        ("hot" if row_id % 2 else f"k{rng.randrange(900)}", rng.randrange(50), row_id)
        for row_id in range(ROWS)
    ]


@pytest.fixture(scope="module")
def rows(many_tasks, data):
    return frame(many_tasks, "key string, time int, row int", data)


def max_task_share(df) -> float:
    rows_per_task = Counter(
        row["task"] for row in records(df.selectExpr("spark_partition_id() AS task"))
    )
    return max(rows_per_task.values()) / ROWS


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_first_per_group_applies_partial_limit_before_shuffle(rows, data):
    result_df = first_per_group(rows, ["key"], "time, row")
    assert to_sorted_tuples(result_df) == sorted(
        {row[0]: row for row in sorted(data, reverse=True)}.values()
    )
    assert "1, Partial" in get_final_plan(result_df).split("Exchange")[1]


def test_top_n_per_group_with_large_limit(rows, data):
    top_df = top_n_per_group(rows, ["key"], "time, row", 1500).filter("key = 'hot'")
    hot_rows = sorted(row for row in data if row[0] == "hot")
    assert to_sorted_tuples(top_df) == [
        (*row, position) for position, row in enumerate(hot_rows[:1500], start=1)
    ]


def test_with_global_row_number_follows_sort_order_across_partitions(rows, data):
    numbered_df = with_global_row_number(
        rows, ["key", F.desc("time"), "row"], "position"
    )
    sorted_rows = sorted(data, key=lambda row: (row[0], -row[1], row[2]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert max_task_share(numbered_df) < 0.2
    assert (
        with_global_row_number(rows.filter("row < 0"), ["row"], "position").count() == 0
    )


def test_with_previous_row_matches_window_function(rows):
    window = "OVER (PARTITION BY key ORDER BY time, row)"
    result_df = with_previous_row(rows, ["key"], ["time", "row"], ["row"])
    expected_df = rows.selectExpr("*", f"row_number() {window}", f"lag(row) {window}")
    assert to_sorted_tuples(
        result_df.selectExpr(
            "key", "time", "row", "sequence_no", "previous.row AS before"
        )
    ) == to_sorted_tuples(expected_df)
    assert max_task_share(result_df.filter("sequence_no > 0")) < 0.35


@pytest.mark.parametrize("key", ["key", "nullif(key, 'hot')"])
def test_with_offsets_matches_window_function(rows, key):
    rows = rows.selectExpr(f"{key} AS key", "time", "row")
    result_df = with_offsets(rows, ["key"], ["time", "row"], "row % 7")
    expected_df = rows.selectExpr(
        "*", "sum(row % 7) OVER (PARTITION BY key ORDER BY time, row) - row % 7"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected_df)
    assert max_task_share(result_df.filter("offset >= 0")) < 0.35


def test_with_group_aggregates_distributes_hot_key_across_tasks(rows, data):
    result_df = with_group_aggregates(rows, ["key"], spread_by="row", size="count(*)")
    group_sizes = Counter(key for key, _, _ in data)
    assert to_sorted_tuples(result_df) == sorted(
        (*row, group_sizes[row[0]]) for row in data
    )
    assert max_task_share(result_df.filter("size > 0")) < 0.2


def test_join_lookup_uses_aqe_skew_join(rows):
    joined_df = join_lookup(
        rows, aggregate_by(rows, ["key"], size="count(*)"), ["key"], "left"
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == ROWS


def test_saturated_bloom_filter_keeps_whole_groups_without_false_negatives(
    rows, data, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4)
    lookup_df = rows.filter("row < 200")
    lookup_keys = {key for key, _, row_id in data if row_id < 200}
    candidate_rows = to_sorted_tuples(joins.prefilter(rows, lookup_df, ["key"]))
    candidate_keys = {key for key, _, _ in candidate_rows}
    assert lookup_keys < candidate_keys and candidate_rows == sorted(
        row for row in data if row[0] in candidate_keys
    )
    assert to_sorted_tuples(joins.bloom_anti_join(rows, lookup_df, ["key"])) == sorted(
        row for row in data if row[0] not in lookup_keys
    )
