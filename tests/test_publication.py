"""Export recovery after crashes, data loss and corruption, plus master revisions and row counts."""

import os
import shutil

import pytest

from tests.event_log import task_metrics
from tests.odd_rows import make_listing, make_map_response
from tests.support import (
    csv_records,
    current_version_path,
    json_lines,
    records,
    stopped_at,
    to_sorted_tuples,
    write_warehouse,
)
from venuedex import Warehouse
from venuedex.jobs import master
from venuedex.operators.counters import RowCounter
from venuedex.sources import exports
from venuedex.sources.journal import CommitLog
from venuedex.sources.row_table import MergeOnReadTable
from venuedex.sources.scratch import checkpoint
from venuedex.sources.stored_table import SnapshotTable

ROWS = "dataset string, name string"


def corrupt_preserving_metadata(directory, old_bytes, new_bytes):
    """Simulate corruption by replacing bytes in the part files while preserving their sizes and timestamps."""
    for file in directory.glob("part-*"):
        original_stat = file.stat()
        file.write_bytes(file.read_bytes().replace(old_bytes, new_bytes))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_published_changes_stay_consistent_with_master_after_crash_at_any_step(
    spark, tmp_path
):
    existing_rows = [
        make_listing(1, "Gone", dataset="cafes"),
        make_listing(2, "Kept", dataset="cafes"),
        make_listing(3, "Diner"),
    ]
    data_dir = write_warehouse(
        tmp_path / "data",
        map_listings=existing_rows,
        map_responses=[make_map_response(1, ["Kept", "New"])],
    )
    warehouse = Warehouse(spark, data_dir)
    output_dir = str(tmp_path)

    def assert_master_names(*names):
        version_path = current_version_path(tmp_path / "master")
        for rows in (
            csv_records(version_path / "csv"),
            json_lines(version_path / "json"),
        ):
            assert tuple(row["name"] for row in rows) == names

    master.build_master_from_searches(warehouse, output_dir)
    for target, attr_name in (
        (MergeOnReadTable, "write"),
        (SnapshotTable, "add"),
        (exports, "write_json"),
        (CommitLog, "commit"),
    ):
        with stopped_at(target, attr_name):
            master.refresh_master(warehouse, output_dir, {"map": ["cafes"]})
        assert_master_names("Diner", "Gone", "Kept")
        assert records(master.read_published_changes(spark, output_dir)) == []
    first_changes = [("gone", "deleted"), ("kept", "replaced"), ("new", "inserted")]
    assert (
        to_sorted_tuples(
            master.refresh_master(warehouse, output_dir, {"map": ["cafes"]}).select(
                "name_key", "change"
            )
        )
        == first_changes
    )
    assert_master_names("Diner", "Kept", "New")

    with stopped_at(exports, "write_csv"):
        master.refresh_master(warehouse, output_dir, {"map": ["restaurants"]})
    assert (
        records(master.refresh_master(warehouse, output_dir, {"map": ["bakeries"]}))
        == []
    )
    history = to_sorted_tuples(
        master.read_published_changes(spark, output_dir).select(
            "revision", "name_key", "change"
        )
    )
    assert history == [
        *((1, *change) for change in first_changes),
        (2, "diner", "deleted"),
    ]
    assert_master_names("Kept", "New")


def test_master_build_reports_row_counts_with_single_input_scan(spark, tmp_path):
    existing_rows = [
        make_listing(i, f"Venue {i % 10}" if i % 7 else None) for i in range(700)
    ]
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path / "data", map_listings=existing_rows)
    )
    stages = task_metrics(spark, lambda: master.build_master(warehouse, str(tmp_path)))
    assert (
        sum(
            task["Input Metrics"]["Records Read"] >= 700
            for stage in stages
            for task in stage
        )
        == 1
    )
    expected_counts = {"combined_rows": 700, "duplicate_rows": 590, "final_rows": 10}
    assert json_lines(tmp_path / "master/reports/row_counts") == [expected_counts]


def test_rows_are_counted_when_all_are_filtered_out(spark):
    counter = RowCounter(
        spark.range(50, numPartitions=3), rows="true", even="id % 2 = 0"
    )
    assert counter.totals(checkpoint(counter.rows.filter("id < 0").distinct())) == {
        "rows": 50,
        "even": 25,
    }


def test_recomputed_tasks_are_not_double_counted(spark):
    """Range-partition sampling for the sort reruns the observed tasks, as an executor loss would."""
    counter = RowCounter(spark.range(50, numPartitions=3), rows="true")
    assert counter.totals(checkpoint(counter.rows.orderBy("id", ascending=False))) == {
        "rows": 50
    }
