"""SparkSession setup and helpers for the session configuration that operators depend on."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Static settings, fixed at application startup: clean up unreferenced checkpoints, and cache the generated code
# for the many small plans of an iterative fit. Artifact isolation is disabled because the library adds no
# session artifacts, and a per-session class loader would only slow down every compilation.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Applied only when neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
}
MAX_CONCURRENT_ACTIONS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("ratecast").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, values: Mapping[str, str]) -> None:
    """Apply settings for the rest of the session, skipping any already set by the cluster or the caller."""
    for key, value in values.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def with_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each action's shuffle files as soon as the action ends."""
    return with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def compute_once(compute: Callable[[], T]) -> Callable[[], T]:
    """Return a lazy, thread-safe wrapper that runs ``compute`` once and caches its result or exception."""
    lock, future = Lock(), Future()

    def get_result() -> T:
        with lock:
            if not future.done():
                try:
                    future.set_result(compute())
                except Exception as error:
                    future.set_exception(error)
        return future.result()

    return get_result
