"""SparkSession configuration and helpers for running jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The join operators isolate the hottest keys themselves; AQE handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Incremental and batch runs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python stack trace for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("estate-analytics")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(overrides or {})}).getOrCreate()


class ScopedConfDefault:
    """A temporary, reference-counted default for a session config key.

    The value stays set while any thread is using it and never overrides an existing setting.
    """

    def __init__(self, name: str, value: str):
        self._name, self._value = name, value
        self._users: Counter[str] = Counter()
        self._lock = Lock()

    @contextmanager
    def applied_to(self, spark: SparkSession) -> Iterator[None]:
        """Apply the default for the duration of the ``with`` block."""
        # Key by UUID because multiple Python objects can wrap the same JVM session.
        session_id = spark._jsparkSession.sessionUUID()
        with self._lock:
            if (
                is_managed := session_id in self._users
                or spark.conf.get(self._name, None) is None
            ):
                spark.conf.set(self._name, self._value)
                self._users[session_id] += 1
        try:
            yield
        finally:
            if is_managed:
                with self._lock:
                    self._users -= Counter([session_id])
                    if session_id not in self._users:
                        spark.conf.unset(self._name)


def submit_in_background(spark: SparkSession, func: Callable, *args: object) -> Future:
    """Run ``func`` in a background thread so the caller can submit other Spark jobs meanwhile."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(func), *args)
    pool.shutdown(wait=False)
    return future


def map_concurrently(spark: SparkSession, func: Callable, *iterables: Iterable) -> list:
    """Map ``func`` over ``iterables`` concurrently. The calls' Spark jobs must be independent."""
    futures = [submit_in_background(spark, func, *args) for args in zip(*iterables)]
    wait(futures)
    return [future.result() for future in futures]
