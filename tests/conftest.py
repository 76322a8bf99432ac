"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample tables for each scale factor."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from tests.event_log import QUERY_TAG
from tests.odd_rows import EDGE_CASE_ROWS
from tests.random_rows import RandomRowGenerator
from tests.support import read_parquet_records, records, write_warehouse
from venuedex import build_session
from venuedex.catalog import QUERIES
from venuedex.schemas import TABLE_SCHEMAS

EXCLUDED_EVENTS = (
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


class QueryRun(NamedTuple):
    name: str
    rows: list[dict]
    out: Path
    plan: str
    types: list[tuple[str, str]]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with an unusual UTC offset, to catch results that depend on the session time zone.

    The optimizing JIT compiler is disabled because its overhead doesn't pay off in short runs.
    """
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
        }
    )


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Spark session that simulates large inputs by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root, tmp_path_factory) -> str:
    """Path to the sample warehouse: the sf0.01 tables plus handwritten and randomly generated edge-case rows."""
    tables = {
        name: read_parquet_records(data_root / f"sf0.01/{name}.parquet")
        for name in TABLE_SCHEMAS
    }
    for extra_rows_by_table in (EDGE_CASE_ROWS, RandomRowGenerator(seed=1).tables()):
        for name, rows in extra_rows_by_table.items():
            tables[name] += rows
    return write_warehouse(tmp_path_factory.mktemp("sample"), **tables)


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, tmp_path_factory):
    """Run each query named in a selected test's ``query`` marker once, in the background while other tests run."""
    query_names = dict.fromkeys(
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("query")
    )
    spark, sample = (
        map(request.getfixturevalue, ("spark", "sample"))
        if query_names
        else (None, None)
    )
    out_root = tmp_path_factory.mktemp("queries")

    def run_query(name: str) -> QueryRun:
        spark.sparkContext.addJobTag(QUERY_TAG)
        query, out_dir = QUERIES[name], out_root / name
        writes_files = "out_dir" in inspect.signature(query).parameters
        df = (
            query(spark, sample, str(out_dir)) if writes_files else query(spark, sample)
        )
        return QueryRun(
            name,
            records(df),
            out_dir,
            df._jdf.queryExecution().executedPlan().toString(),
            df.dtypes,
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, query_runs) -> QueryRun:
    """Result of the query named in the current test's ``query`` marker."""
    return query_runs[request.node.get_closest_marker("query").args[0]].result()
