"""SparkSession defaults and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Regex matching and HTML parsing take seconds per megabyte, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Exports have many small folders, and the overhead of one task per folder would far exceed the listing time.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # IN lists up to this length are pushed down value by value, which lets key index lookups skip Parquet pages.
    "spark.sql.parquet.pushdown.inFilterThreshold": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The library adds no artifacts, and disabling isolation lets restarted streams reuse their compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One job overflows the default codegen cache of 100 classes, forcing later batches and jobs to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for the library. Query results do not depend on these defaults."""
    conf = (
        SparkConf()
        .setAppName("venuedex")
        .setAll(list({**DEFAULT_SPARK_CONF, **(overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session with the same SQL and file system settings and ``num_partitions`` initial shuffle partitions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        session.conf.set(key, num_partitions)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
