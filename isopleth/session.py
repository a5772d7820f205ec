"""Create a SparkSession tuned for the project's jobs and share it between concurrent jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup tables grow with the data, so use AQE instead of hints for broadcast and skew joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so merges can skip files by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of economies, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack of values replaced by active temporary_settings blocks, keyed by session and config key.
_SUSPENDED_SETTINGS: dict[tuple[SparkSession, str], list[str]] = {}
_SUSPEND_LOCK = Lock()


def get_session(
    app_name: str = "isopleth",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark settings for the duration of a ``with`` block.

    If blocks overlap across threads, the last one to exit restores the original values.
    """
    with _SUSPEND_LOCK:
        for key, value in values.items():
            _SUSPENDED_SETTINGS.setdefault((spark, key), []).append(spark.conf.get(key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SUSPEND_LOCK:
            for key in values:
                spark.conf.set(key, _SUSPENDED_SETTINGS[spark, key].pop())


@contextmanager
def side_by_side(
    spark: SparkSession, jobs: Mapping[Any, Callable[[], Any]]
) -> Iterator[dict[Any, Future]]:
    """Run independent Spark jobs concurrently so that small stages do not leave executors idle.

    Jobs inherit the caller's job group and scheduler pool. Any still running when the block exits,
    for example because another job failed, are cancelled.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_with_tag(job: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for key, job in jobs.items()
        }
        try:
            yield futures
        finally:
            while wait(futures.values(), timeout=0.1).not_done:
                sc.cancelJobsWithTag(job_tag)
