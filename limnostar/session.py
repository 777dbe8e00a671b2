"""SparkSession helpers. Jobs work with any session and leave its configuration unchanged."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so Spark should split code for wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Above this many groups per task, sketches fall back to sort-based aggregation at twice the cost.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Iterative and multi-step jobs repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("limnostar").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Settings that already have the requested value are neither set nor restored, so threads
    requesting the same value do not restore each other's overrides.
    """
    current_values = {key: spark.conf.get(key, None) for key in settings}
    values_to_restore = {
        key: value for key, value in current_values.items() if value != settings[key]
    }
    try:
        for key in values_to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 3
) -> list:
    """Run independent actions in a thread pool to use otherwise idle cores.

    Results are returned in input order. Exceptions propagate only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
