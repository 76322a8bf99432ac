"""Partitioning of search hits across tasks, using many synthetic result pages."""

import pytest
from tests.odd_rows import term, make_web_response
from tests.support import to_multiset, records, run_sql, sql_of, write_warehouse
from venuedex.catalog import QUERIES
from venuedex.operators import arrivals

PAGES, HITS_PER_PAGE = 200, 10
TOTAL_HITS = PAGES * HITS_PER_PAGE


def sites(page: int) -> list[str]:
    return [
        f"http://site{page}.example/{position}" for position in range(HITS_PER_PAGE)
    ]


@pytest.fixture(scope="module")
def many_pages(tmp_path_factory) -> str:
    pages = [make_web_response(i, sites(i), source="free", run=i) for i in range(PAGES)]
    requests = [term(i, "gyms") for i in range(PAGES)]
    return write_warehouse(
        tmp_path_factory.mktemp("many_pages"),
        term_requests=requests,
        web_responses=pages,
    )


@pytest.fixture
def one_partition(spark, monkeypatch):
    """Return a session with one shuffle partition, with PAGES_PER_TASK lowered so the pages need ten tasks."""
    monkeypatch.setattr(arrivals, "PAGES_PER_TASK", PAGES // 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def outgrown(one_partition, monkeypatch):
    """Return the `one_partition` session with sightings sized for twenty tasks and AQE coalescing disabled."""
    monkeypatch.setattr(arrivals, "ROWS_PER_TASK", TOTAL_HITS // 10)
    one_partition.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return one_partition


def max_shuffle_records_read(stages: list[list[dict]]) -> int:
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for stage in stages
        for task in stage
    )


def max_shuffle_records_written(stages: list[list[dict]]) -> int:
    return max(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for stage in stages
        for task in stage
    )


@pytest.mark.parametrize(
    "name",
    [
        "free_text_directory_build",
    ],
)
def test_higher_partition_count_does_not_change_results(
    one_partition, sample, monkeypatch, name
):
    monkeypatch.setattr(arrivals, "ROWS_PER_TASK", 2000)
    assert to_multiset(records(QUERIES[name](one_partition, sample))) == to_multiset(
        run_sql(sample, sql_of(name))
    )
