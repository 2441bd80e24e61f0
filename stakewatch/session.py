"""Spark session setup and concurrent execution of independent Spark jobs."""

import secrets
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Hadoop commits all completed task files under this attempt ID (default 0). A random ID stops
    # a session from committing files left by a killed session, which would duplicate rows.
    "spark.hadoop.mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30)),
    # Merges and micro-batches repeatedly generate the same code; cache it to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming aggregation state is never evicted, so store it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stakewatch", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SPARK_CONF, **(extra_conf or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run ``job`` for each item on up to ``at_once`` threads and return results in input order.

    The threads only submit Spark jobs, and they inherit the caller's job group. On failure,
    pending items are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
