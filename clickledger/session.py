"""Spark session defaults and a helper for running independent writes concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only. Job results do not depend on the session configuration.
DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10GB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "30000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "30000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**28),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**28),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("clickledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_CONFIG, **(config or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        wrapped_steps = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]
