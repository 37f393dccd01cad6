"""SparkSession helpers: creation, temporary config overrides and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These options only reduce planning time; query results do not depend on them.
_PLANNING_OPTIONS = {
    # Recording the Python call site of every column triples the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The report alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to cluster config."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_PLANNING_OPTIONS, **(options or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_active(spark: SparkSession) -> Iterator[None]:
    """Make `spark` this thread's active session, restoring the previous one on exit."""
    jvm_session_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = jvm_session_cls.getActiveSession()
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous_session.isDefined():
            jvm_session_cls.setActiveSession(previous_session.get())
        else:
            jvm_session_cls.clearActiveSession()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently in the caller's job group and return their results."""
    decorator = inheritable_thread_target(spark)
    # When pinned thread mode is disabled, PySpark returns the session instead of a decorator.
    targets = map(decorator, actions) if callable(decorator) else actions
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
