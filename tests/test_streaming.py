"""Tests for late, duplicate and replayed batches. Each delivery starts a new job that resumes from the checkpoint."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.event_log import task_metrics, total
from tests.odd_rows import (
    make_attempt,
    make_listing,
    make_map_response,
    make_visit,
    make_web_response,
)
from tests.support import arrow_table, at, frame, to_sorted_tuples, write_warehouse
from venuedex import Warehouse
from venuedex.catalog import STREAMS
from venuedex.schemas import TABLE_SCHEMAS
from venuedex.sources import stored_table
from venuedex.streaming.ingest import MapIngest
from venuedex.streaming.monitors import ApiErrorHours, RunProgress, UrlDiscovery
from venuedex.streaming.upserts import MasterUpsert, SiteLinks, SuppressionList


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to the landing directory, runs a job to completion and returns its result."""
    seed_tables = {
        "map_listings": [make_listing(1, "Stored", dataset="cafes")],
        "sent_log": [("+2591",)],
    }
    warehouse = Warehouse(spark, write_warehouse(tmp_path / "data", **seed_tables))

    def land_and_run(job_cls, out="out", **tables):
        for table, rows in tables.items():
            table_dir = tmp_path / "landing" / table
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(TABLE_SCHEMAS[table], rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        job = job_cls(warehouse, str(tmp_path / out))
        job.start(str(tmp_path / "landing")).awaitTermination()
        return job.result()

    return land_and_run


def test_late_pages_insert_update_and_retract_venues(deliver):
    def ingest_pages(*pages):
        return dict(
            to_sorted_tuples(
                deliver(MapIngest, map_responses=pages).select("name", "scraped_at")
            )
        )

    second_page = make_map_response(30, ["Deep", "Shared"], page=1, minute=2)
    assert ingest_pages(
        second_page, make_map_response(40, ["Shared", "Stored"], run=2, minute=9)
    ) == {"Shared": at(9)}
    after_first_page = ingest_pages(
        make_map_response(20, ["First"], more=True, minute=1), second_page
    )
    assert after_first_page == {"First": at(1), "Deep": at(2), "Shared": at(2)}
    assert ingest_pages(make_map_response(10, ["Original"], minute=0)) == {
        "Original": at(0),
        "Shared": at(9),
    }


def test_chain_history_is_read_only_when_first_occurrence_may_be_retracted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "INDEX_FROM_BYTES", 20_000)
    job = MapIngest(
        Warehouse(spark, write_warehouse(tmp_path / "data")), str(tmp_path / "out")
    )

    def merge_and_count_reads(batch_id, *pages):
        batch_df = frame(spark, TABLE_SCHEMAS["map_responses"], pages)
        return total(
            task_metrics(spark, lambda: job.merge(batch_df, batch_id)),
            "Input Metrics",
            "Records Read",
        )

    def collect_venues():
        return dict(to_sorted_tuples(job.result().select("name", "scraped_at")))

    history = [make_map_response(i, ["Chain"], run=i, minute=i) for i in range(1, 5001)]
    merge_and_count_reads(0, *history)
    merge_and_count_reads(1, make_map_response(6000, ["Chain"], run=6000, minute=6000))
    assert (
        merge_and_count_reads(
            2, make_map_response(6001, ["Chain", "New"], run=6001, minute=6001)
        )
        < len(history) / 10
    )
    assert collect_venues() == {"Chain": at(1), "New": at(6001)}
    # An earlier response to the first search supersedes the page containing the venue's first occurrence.
    assert merge_and_count_reads(
        3, make_map_response(0, [], run=1, minute=7000)
    ) >= len(history)
    assert collect_venues() == {"Chain": at(2), "New": at(6001)}


def make_crashing_job(job_cls):
    """Return a job subclass that fails after writing a batch but before committing it to the checkpoint."""

    class CrashingJob(job_cls):
        def merge(self, batch, batch_id):
            super().merge(batch, batch_id)
            raise RuntimeError("stopped")

    return CrashingJob


@pytest.mark.parametrize("name", STREAMS)
def test_stream_replays_failed_batch_and_requires_checkpoint(deliver, tmp_path, name):
    def make_inputs(record_id: int) -> dict:
        tables = {
            "map_responses": [
                make_map_response(record_id, [f"Place {record_id}"], run=record_id)
            ],
            "web_responses": [
                make_web_response(record_id, [f"http://{record_id}"], run=record_id)
            ],
            "search_runs": [(record_id, "map", "cafes", False, at(0))],
            "map_listings": [make_listing(record_id, f"Place {record_id}")],
            "site_pages": [make_visit(record_id, f"http://{record_id}", "")],
            "send_attempts": [make_attempt(record_id, "+2592")],
        }
        return {
            table: rows
            for table, rows in tables.items()
            if table in STREAMS[name].inputs
        }

    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(make_crashing_job(STREAMS[name]), **make_inputs(1))
    assert (
        to_sorted_tuples(deliver(STREAMS[name], **make_inputs(2)))
        == to_sorted_tuples(deliver(STREAMS[name], out="unbroken"))
        != []
    )

    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        deliver(STREAMS[name], out="copy")


def test_crash_before_checkpoint_commit_creates_no_duplicates(deliver):
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(
            make_crashing_job(SuppressionList),
            send_attempts=[make_attempt(1, "+2592", minute=5)],
        )
    suppressed_df = deliver(
        SuppressionList,
        send_attempts=[
            make_attempt(1, "+2592", minute=5),
            make_attempt(2, "+2592", minute=-9e5),
        ],
    )
    assert to_sorted_tuples(suppressed_df) == [
        ("+2591", True, 0, None),
        ("+2592", False, 2, at(-9e5)),
    ]


def test_upsert_does_not_overwrite_newer_row(deliver):
    deliver(MasterUpsert, map_listings=[make_listing(2, "A", scraped_at=at(5))])
    master_df = deliver(
        MasterUpsert,
        map_listings=[make_listing(1, "a", scraped_at=at(1)), make_listing(3, "B")],
    )
    assert to_sorted_tuples(master_df.select("row_id")) == [(2,), (3,)]


def test_failed_and_older_visits_do_not_overwrite_links(deliver):
    deliver(
        SiteLinks, site_pages=[make_visit(2, "http://a", "<a href=/new>", minute=5)]
    )
    late_visits = [
        make_visit(1, "http://a", "<a href=/old>"),
        make_visit(3, "http://a", "", minute=9, error="HTTP 500"),
    ]
    assert to_sorted_tuples(deliver(SiteLinks, site_pages=late_visits)) == [
        ("http://a", 2, at(5), "http://a/new")
    ]


def test_deduplicates_responses_across_batches(deliver):
    rate_limited = make_map_response(
        1, [], error="HTTP 429", minute=59, landed_at=at(200)
    )
    deliver(ApiErrorHours, map_responses=[rate_limited])
    hourly_df = deliver(
        ApiErrorHours,
        map_responses=[rate_limited],
        web_responses=[make_web_response(1, [], minute=60)],
    )
    assert to_sorted_tuples(hourly_df) == [
        ("map", at(0), 1, 1, 1, 1),
        ("web", at(60), 1, 0, 0, 0),
    ]


def test_responses_may_arrive_before_their_run(deliver):
    assert (
        deliver(
            RunProgress,
            map_responses=[
                make_map_response(1, [], minute=60),
                make_map_response(2, [], minute=61),
            ],
        ).count()
        == 0
    )
    progress_df = deliver(
        RunProgress,
        search_runs=[
            (1, "map", "cafes", False, at(0)),
            (2, "map", "bars", False, at(0)),
        ],
    )
    assert to_sorted_tuples(progress_df) == [
        (1, 1, 0, 1, at(60), "partial"),
        (2, 0, 0, 0, None, "silent"),
    ]


def test_late_hit_backdates_url_discovery(deliver):
    deliver(UrlDiscovery, web_responses=[make_web_response(2, ["http://a"], minute=1)])
    daily_df = deliver(
        UrlDiscovery,
        web_responses=[make_web_response(1, [" http://a", "http://a"], minute=-1)],
    )
    assert to_sorted_tuples(daily_df) == [
        ("web", at(-1).date(), 2, 1, 1),
        ("web", at(1).date(), 1, 1, 0),
    ]


def test_running_stream_processes_one_file_per_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "site_pages").mkdir(parents=True)
    for i in range(2):
        table = arrow_table(
            TABLE_SCHEMAS["site_pages"], [make_visit(i, f"http://{i}", "")]
        )
        pq.write_table(table, landing_dir / f"site_pages/{i}.parquet")
    job = SiteLinks(Warehouse(spark, str(tmp_path)), str(tmp_path / "out"))
    query = job.start(str(landing_dir), every="1 second", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    assert job.result().count() == len(list(tmp_path.glob("out/links/*/_SUCCESS"))) == 2
