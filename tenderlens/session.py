"""Spark session setup and concurrent execution of independent jobs in one session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which projecting a wide export would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let jobs and micro-batches reuse each other's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs; master and sizing come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not already configured."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def submit(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    job: Callable[[Item], Result],
    item: Item,
) -> Future[Result]:
    """Submit a job to a thread pool with the caller's job group, scheduler pool and context."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)


def run_each(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for every item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [submit(spark, pool, job, item) for item in items]
        return [future.result() for future in futures]
