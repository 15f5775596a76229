"""SparkSession setup, temporary config overrides and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def build_session(app_name: str = "tallyhouse") -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        # Recording the Python call site of every column costs more than running a small report.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config inside the block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Threads inherit the caller's workspace, job group and tags, so cancellation propagates to them.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]
