"""Tests for snapshot tables, exports and the shared checkpoint directory."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.event_log import task_metrics, total
from tests.support import (
    at,
    csv_records,
    frame,
    json_lines,
    read_parquet_records,
    to_sorted_tuples,
)
from venuedex.operators.columns import aggregate_by
from venuedex.sources import exports, stored_table
from venuedex.sources.files import HadoopPath
from venuedex.sources.scratch import RollingScratchTable, get_checkpoint_dir
from venuedex.sources.stored_table import SnapshotTable

COUNTS_SCHEMA = "key string, total bigint"
EXPORT_SCHEMA = "number int, part string, text string, rating double, time timestamp"
TEXTS = [
    'a,"b"',
    '"',
    '""',
    "\\",
    '\\"',
    "\r",
    "a\r\nb\n",
    " x\t",
    "#x",
    "\ufeffx",
    "é🌿\u2028",
]
TEXTS += ["nan", "007", "x" * 50_000]
PARTITION_VALUES = ["plain", "Odd/Name", "long" * 100]


def add_up(rows):
    return aggregate_by(rows, ["key"], total="sum(total)")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), frame(spark, COUNTS_SCHEMA, [("seed", 1)]))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "IF(id = 3, raise_error('stop'), 'x') AS key", "id AS total"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df)
    table.add(frame(spark, COUNTS_SCHEMA, [("unfinished", 1)]))
    (success_marker,) = tmp_path.glob("*/_SUCCESS")
    success_marker.unlink()
    assert to_sorted_tuples(table.read()) == [("seed", 1)]
    table.add(frame(spark, COUNTS_SCHEMA, [("next", 2)]))
    assert to_sorted_tuples(table.read()) == [("next", 2), ("seed", 1)]


def test_batch_writes_are_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLD_AFTER", 2)
    table = SnapshotTable(
        str(tmp_path),
        frame(spark, COUNTS_SCHEMA, [("a", 100)]),
        merge=add_up,
        keys=["key"],
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.add(
            frame(spark, COUNTS_SCHEMA, [("a", 1), (f"b{batch_id % 2}", 1)]), batch_id
        )
    assert to_sorted_tuples(table.read()) == [("a", 104), ("b0", 2), ("b1", 2)]
    assert to_sorted_tuples(
        table.read(touched_by=frame(spark, "key string", [("a",)]))
    ) == [("a", 104)]
    superseded = [folder.split("-")[-2] for folder in table.superseded_folders()]
    assert superseded == ["added", "added", "fold_1_0", "added", "fold_1_2"]
    assert table.vacuum() == table.superseded_folders() == []
    assert to_sorted_tuples(table.add(frame(spark, COUNTS_SCHEMA, []), 3)) == [
        ("a", 1),
        ("b1", 1),
    ]
    assert to_sorted_tuples(table.read()) == [("a", 104), ("b0", 2), ("b1", 2)]


def test_compaction_is_incremental_and_lookup_prunes_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLD_AFTER", 3)
    table = SnapshotTable.empty(spark, str(tmp_path), COUNTS_SCHEMA, keys=["key"])
    for batch_id in range(6):
        table.add(
            frame(spark, COUNTS_SCHEMA, [(f"k{i}", batch_id) for i in range(500)]),
            batch_id,
        )
    assert [
        len(read_parquet_records(folder)) for folder in tmp_path.glob("*-fold_*")
    ] == [1500, 1500]
    matched_df = table.read(touched_by=frame(spark, "key string", [("k7",)]))
    assert (
        0
        < total(
            task_metrics(spark, matched_df.collect), "Input Metrics", "Records Read"
        )
        < 300
    )
    assert to_sorted_tuples(matched_df) == [("k7", batch_id) for batch_id in range(6)]


@pytest.mark.parametrize("with_bom", [False, True])
def test_csv_round_trips_arbitrary_text(spark, tmp_path, with_bom):
    rows = [
        (i, PARTITION_VALUES[i % 3], text, 0.1, at(1e-6 / 60))
        for i, text in enumerate(TEXTS)
    ]
    input_df = frame(
        spark, EXPORT_SCHEMA, [*rows, (99, "plain", "", float("nan"), None)]
    )
    for _ in range(2):
        exports.write_csv(input_df, str(tmp_path), split_by="part", with_bom=with_bom)
    assert to_sorted_tuples(exports.read_csv(spark, str(tmp_path), EXPORT_SCHEMA)) == [
        *rows,
        (99, "plain", None, None, None),
    ]
    assert sorted(row["text"] for row in csv_records(tmp_path)) == sorted([*TEXTS, ""])
    assert {row["time"] for row in csv_records(tmp_path)} == {
        "2026-04-01T00:00:00.000001+00:00",
        "",
    }
    assert len(list(tmp_path.glob("csv/output=*"))) == len(PARTITION_VALUES)
    assert (
        next(tmp_path.rglob("*.csv")).read_bytes().startswith(b"\xef\xbb\xbf")
        == with_bom
    )


def test_json_preserves_nulls_and_unescaped_unicode(spark, tmp_path):
    rows = [
        (i, "", text, None, at(1e-6 / 60)) for i, text in enumerate([*TEXTS, "", None])
    ]
    exports.write_json(
        frame(spark, EXPORT_SCHEMA, rows), str(tmp_path), split_by="part"
    )
    assert (
        to_sorted_tuples(exports.read_json(spark, str(tmp_path), EXPORT_SCHEMA)) == rows
    )
    assert all(record["rating"] is None for record in json_lines(tmp_path))
    assert any("é🌿".encode() in file.read_bytes() for file in tmp_path.rglob("*.json"))


def test_read_json_supports_arrays(spark, tmp_path):
    (tmp_path / "rows.json").write_text(
        json.dumps([{"key": "a", "total": 1}, {"key": "b"}], indent=2)
    )
    assert to_sorted_tuples(
        exports.read_json(spark, str(tmp_path), COUNTS_SCHEMA, as_array=True)
    ) == [("a", 1), ("b", None)]


def test_rolling_table_deletes_previous_version_only_after_successful_write(spark):
    table = RollingScratchTable()
    first_df = table.advance(frame(spark, COUNTS_SCHEMA, [("a", 1)]))
    files = [HadoopPath(spark, file) for file in first_df.inputFiles()]
    with pytest.raises(PySparkException):
        table.advance(first_df.selectExpr("key", "total div 0 AS total"))
    second_df = table.advance(first_df.selectExpr("key", "total + 1 AS total"))
    assert to_sorted_tuples(second_df) == [("a", 2)]
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]
