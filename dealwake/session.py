"""Spark session setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

MAX_BROADCAST_BYTES_CONF = "spark.dealwake.maxBroadcastBytes"
MAX_BATCH_BYTES_CONF = "spark.dealwake.maxBytesPerBatch"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the call site of every column operation makes each micro-batch take much longer to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds. Enlarge it and share across consumers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in UTC with the web UI disabled. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("dealwake").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a table is broadcast rather than shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(32 << 20)))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes read from a file backlog per micro-batch. Later batches process the remainder."""
    return int(spark.conf.get(MAX_BATCH_BYTES_CONF, str(8 << 30)))


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session in the same application that inherits the shuffle partition count but no temp views."""
    session = spark.newSession()
    session.conf.set(_SHUFFLE_PARTITIONS_CONF, get_shuffle_partitions(spark))
    return session


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that a small table does not leave the cluster idle.

    The tasks inherit the caller's job group, so cancelling the caller cancels them. Failures are raised
    only after all tasks have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
