"""Upserts by key, file-level compaction, vacuuming and key index lookups."""

import random
import shutil
from pathlib import Path

import pytest

from tests.event_log import task_metrics, total
from tests.odd_rows import make_visit
from tests.support import frame, read_parquet_records, stopped_at, to_sorted_tuples
from venuedex.cli import main
from venuedex.jobs.visits import VisitStore
from venuedex.operators import joins
from venuedex.schemas import TABLE_SCHEMAS
from venuedex.sources import key_index, row_table, stored_table
from venuedex.sources.files import HadoopPath
from venuedex.sources.key_index import KeyLookup
from venuedex.sources.row_table import MergeOnReadTable
from venuedex.sources.stored_table import SnapshotTable

PAIR_SCHEMA = "id bigint, value bigint"


def directory_size(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*") if file.is_file())


def numbers(spark, start: int, end: int, files: int = 1):
    return spark.range(start, end, numPartitions=files).selectExpr("id", "id AS value")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_random_changes_match_reference_dict(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(row_table, "MAX_PARTS", 7)
    rng, expected = random.Random(broadcast_bytes), {key: key for key in range(20)}
    table = MergeOnReadTable(str(tmp_path), numbers(spark, 0, 20), "id")
    for step in range(100, 106):
        inserted = dict.fromkeys(
            rng.sample(sorted(set(range(40)) - expected.keys()), 5), step
        )
        changed_keys = rng.sample(sorted(expected), 8)
        updated, deleted = dict.fromkeys(changed_keys[:4], step), dict.fromkeys(
            changed_keys[4:], 0
        )
        changes = {"inserted": inserted, "updated": updated, "deleted": deleted}
        table.write(
            **{
                change_type: frame(spark, PAIR_SCHEMA, rows.items()).coalesce(1)
                for change_type, rows in changes.items()
            }
        )
        expected = {
            key: value
            for key, value in (expected | inserted | updated).items()
            if key not in deleted
        }
        assert table.vacuum() == []
        assert to_sorted_tuples(table.read()) == sorted(expected.items())


def test_interrupted_or_empty_commit_leaves_table_unchanged(spark, tmp_path):
    table = MergeOnReadTable(str(tmp_path), numbers(spark, 0, 2), "id")
    table.write(updated=numbers(spark, 0, 0))
    assert not any(tmp_path.iterdir())
    with stopped_at(HadoopPath, "touch"):
        table.write(inserted=numbers(spark, 5, 6), deleted=numbers(spark, 0, 1))
    assert to_sorted_tuples(table.read()) == [(0, 0), (1, 1)]


def test_compaction_rewrites_only_files_with_many_deleted_rows(spark, tmp_path, capsys):
    table = MergeOnReadTable(str(tmp_path / "own"), numbers(spark, 0, 0), "id")
    initial_files = set(
        table.write(inserted=numbers(spark, 0, 400, files=4)).inputFiles()
    )
    table.write(deleted=numbers(spark, 50, 110))
    table.compact()
    assert len(initial_files - set(table.read().inputFiles())) == 1
    assert sorted(
        row["id"] for row in read_parquet_records(max(tmp_path.glob("own/*/deleted")))
    ) == list(range(100, 110))

    # The copy simulates a table written by an earlier application: vacuum lists its superseded files but never deletes them.
    inherited_dir = shutil.copytree(tmp_path / "own", tmp_path / "inherited")
    superseded_paths = MergeOnReadTable(
        str(inherited_dir), numbers(spark, 0, 0), "id"
    ).vacuum()
    main(["superseded", str(inherited_dir)], spark)
    assert (
        len(superseded_paths) == 2
        and all(Path(path).exists() for path in superseded_paths)
        and capsys.readouterr().out.split() == superseded_paths
    )

    assert table.vacuum() == [] and directory_size(tmp_path / "own") < directory_size(
        inherited_dir
    )
    assert [row[0] for row in to_sorted_tuples(table.read())] == [
        *range(50),
        *range(110, 400),
    ]


def test_visit_store_writes_incrementally_and_vacuum_reclaims_space(spark, tmp_path):
    def make_visits_df(minute: int, sites: range):
        urls_by_id = {minute * 1000 + site: f"http://{site}" for site in sites}
        rows = [
            make_visit(
                fetch_id,
                url,
                random.Random(fetch_id).randbytes(1000).hex(),
                minute=minute,
            )
            for fetch_id, url in urls_by_id.items()
        ]
        return frame(spark, TABLE_SCHEMAS["site_pages"], rows)

    store = VisitStore(spark, str(tmp_path))
    store.file(make_visits_df(1, range(200)).union(make_visits_df(2, range(200))))
    live_size = directory_size(tmp_path / "current")
    store.file(make_visits_df(3, range(1)))
    assert directory_size(tmp_path / "current") < 1.05 * live_size
    for minute in range(4, 13):
        store.file(make_visits_df(minute, range(minute % 2, 200, 2)))
    assert directory_size(tmp_path / "current") > 3 * live_size
    assert store.vacuum() == []
    assert directory_size(tmp_path / "current") < 2 * live_size
    assert to_sorted_tuples(store.read().groupBy("store").count()) == [
        ("archive", 901),
        ("current", 400),
    ]


def test_key_lookup_scans_similar_volume_when_table_grows_tenfold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "BUCKET_BYTES", 8 << 20)
    scan_metrics = []
    key_expr = "md5(string(id)) AS key"
    for size in (300_000, 3_000_000):
        table = SnapshotTable.empty(
            spark, str(tmp_path / str(size)), "key string", keys=["key"]
        )
        table.replace(spark.range(size).selectExpr(key_expr))
        matched_df = table.read(touched_by=spark.range(-100, 400).selectExpr(key_expr))
        stages = task_metrics(spark, matched_df.collect)
        scan_metrics.append(
            [
                total(stages, "Input Metrics", metric)
                for metric in ("Records Read", "Bytes Read")
            ]
        )
        assert matched_df.count() == 400
    assert [
        len(list(tmp_path.glob(f"{size}/*/key_bucket=*")))
        for size in (300_000, 3_000_000)
    ] == [2, 16]
    (small_scan_rows, small_scan_bytes), (large_scan_rows, large_scan_bytes) = (
        scan_metrics
    )
    assert (
        0 < large_scan_rows < 1.2 * small_scan_rows
        and 0 < large_scan_bytes < 2 * small_scan_bytes
    ), scan_metrics


@pytest.mark.parametrize("listed_keys", [key_index.MAX_LISTED_KEYS, 3])
def test_key_lookup_finds_all_matches_in_indexed_and_unindexed_writes(
    spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(key_index, "MAX_LISTED_KEYS", listed_keys)
    monkeypatch.setattr(key_index, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(stored_table, "INDEX_FROM_BYTES", 4000)
    table = SnapshotTable.empty(spark, str(tmp_path), PAIR_SCHEMA, keys=["id"])
    for batch_id, size in enumerate((2000, 10, 2000)):
        table.add(
            spark.range(size, numPartitions=1).selectExpr(
                "id", f"{batch_id}L AS value"
            ),
            batch_id,
        )
    assert (
        table.vacuum() == [] and len(list(tmp_path.glob("00000000-*/key_bucket=*"))) > 4
    )
    lookup = KeyLookup(
        frame(spark, "id bigint", [(-1,), (7,), (7,), (500,), (1999,)]), ["id"]
    )
    assert to_sorted_tuples(table.read(lookup)) == [
        (7, 0),
        (7, 1),
        (7, 2),
        (500, 0),
        (500, 2),
        (1999, 0),
        (1999, 2),
    ]
    assert to_sorted_tuples(table.read(frame(spark, "id bigint", []))) == []
    assert table.read().count() == 4010
