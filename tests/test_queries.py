"""Check each query on the sample warehouse against its reference SQL or brute-force implementation."""

import re
from concurrent.futures import wait

import pytest

from tests import brute_force
from tests.event_log import QUERY_TAG, events
from tests.support import (
    to_multiset,
    run_sql,
    sql_of,
    to_sorted_tuples,
    write_warehouse,
)
from venuedex.catalog import QUERIES


def parametrize_queries(names):
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in names]
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert expected, "the sample should exercise the query"
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


@parametrize_queries(filter(sql_of, QUERIES))
def test_matches_sql(name, run, sample):
    assert_same_rows(run.rows, run_sql(sample, sql_of(name)))


@parametrize_queries(name for name in QUERIES if hasattr(brute_force, name))
def test_matches_brute_force(name, run, sample):
    assert_same_rows(run.rows, getattr(brute_force, name)(sample))


def test_only_inexact_queries_lack_reference_implementation():
    """Sketches, models and malformed-page recovery are covered by their own test modules."""
    unchecked = {
        name for name in QUERIES if not sql_of(name) and not hasattr(brute_force, name)
    }
    assert unchecked == {
        name
        for name in QUERIES
        if name.startswith(("approx_", "broken_")) or name.endswith("_model")
    }


@parametrize_queries(QUERIES)
def test_result_plan_has_no_scalar_python_udf(name, run):
    assert "EvalPython" not in run.plan


def test_no_execution_uses_cross_join_or_row_at_a_time_python_udf(spark, query_runs):
    """The event log also covers intermediate writes, checkpoints, iterations and micro-batches."""
    wait(query_runs.values())
    executions = events(spark, "SQLExecutionStart")
    plans = [
        event["physicalPlanDescription"]
        for event in executions
        if QUERY_TAG in event["jobTags"]
    ]
    assert len(plans) >= len(query_runs)
    forbidden_operators = re.compile(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    )
    assert [plan[:3000] for plan in plans if forbidden_operators.search(plan)][:1] == []


@parametrize_queries(
    ["map_places_parse", "snippet_fields_extract", "web_page_acceptance"]
)
def test_payloads_are_scanned_once(name, run):
    final_plan = run.plan.split("== Initial Plan ==")[0]
    assert (
        sum(
            "FileScan" in line and "payload#" in line
            for line in final_plan.splitlines()
        )
        == 1
    )


def test_empty_tables_return_zero_totals(spark, tmp_path):
    data_dir = write_warehouse(tmp_path)
    assert to_sorted_tuples(QUERIES["master_coverage_totals"](spark, data_dir)) == [
        ("ALL", -1, 0, 0, 0, 0, None)
    ]
    assert to_sorted_tuples(QUERIES["approx_distinct_urls"](spark, data_dir)) == [
        ("ALL", "ALL", 0, 0, 0)
    ]
