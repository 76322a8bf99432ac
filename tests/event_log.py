"""Helpers for reading execution metrics, including those of intermediate jobs, from the test session's event log."""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession

# Job tag applied to all jobs triggered by the query runs on the sample warehouse.
QUERY_TAG = "sample-query"


def events(spark: SparkSession, *event_types: str, offset: int = 0) -> Iterator[dict]:
    with _flush_event_log(spark).open("rb") as log_file:
        log_file.seek(offset)
        for line in log_file:
            if (
                line.startswith(b'{"Event"')
                and line.endswith(b"\n")
                and any(t.encode() in line[:90] for t in event_types)
            ):
                yield json.loads(line)


def task_metrics(spark: SparkSession, action: Callable[[], object]) -> list[list[dict]]:
    """Run an action and return task metrics, grouped by stage, for all stages submitted by it or its threads."""
    tag, offset = _run_tagged(spark, action)
    tagged_stage_ids = set()
    metrics_by_stage = defaultdict(list)
    for event in events(spark, "StageSubmitted", "TaskEnd", offset=offset):
        if event.get("Properties", {}).get("test.tag") == tag:
            tagged_stage_ids.add(event["Stage Info"]["Stage ID"])
        elif event.get("Stage ID") in tagged_stage_ids and "Task Metrics" in event:
            metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])
    return list(metrics_by_stage.values())


def max_broadcast_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the row count of its largest broadcast, after filters and aggregations."""
    return max(broadcast_row_counts(spark, action), default=0)


def broadcast_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the row count of each of its broadcasts."""
    tag, offset = _run_tagged(spark, action)
    row_counts_by_stage = {}
    for event in events(spark, "StageSubmitted", "TaskEnd", offset=offset):
        if event.get("Properties", {}).get("test.tag") == tag:
            if any(
                "BroadcastExchange" in rdd.get("Scope", "")
                for rdd in event["Stage Info"]["RDD Info"]
            ):
                row_counts_by_stage[event["Stage Info"]["Stage ID"]] = Counter()
        elif event.get("Stage ID") in row_counts_by_stage and (
            task := event.get("Task Metrics")
        ):
            counts = row_counts_by_stage[event["Stage ID"]]
            counts["read"] += (
                task["Input Metrics"]["Records Read"]
                + task["Shuffle Read Metrics"]["Total Records Read"]
            )
            for metric in event["Task Info"]["Accumulables"]:
                if metric.get("Name") == "number of output rows":
                    counts[metric["ID"]] += int(metric["Update"])
    return [
        min((+counts).values(), default=0) for counts in row_counts_by_stage.values()
    ]


def total(stages: list[list[dict]], group: str, metric: str) -> int:
    return sum(task[group][metric] for stage in stages for task in stage)


def _run_tagged(spark: SparkSession, action: Callable[[], object]) -> tuple[str, int]:
    """Run an action and return the tag set on its stages and the byte offset where its events start in the log."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    offset = _flush_event_log(spark).stat().st_size
    sc.setLocalProperty("test.tag", tag)
    try:
        action()
    finally:
        sc.setLocalProperty("test.tag", None)
    return tag, offset


def _flush_event_log(spark: SparkSession) -> Path:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    return log_path
