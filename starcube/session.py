"""Spark session configuration tuned for the jobs. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE skip the sort and hash join the fact-sized dimensions when their partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch aggregates fall back to sort-based aggregation above this many groups, and the number
    # of region-year groups exceeds the default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A single load or report overflows the default codegen cache of 100 classes. With artifact
    # isolation, each streaming query would also recompile them for its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("starcube")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial count if set."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, changes: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `changes`, leaving `spark` unmodified."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(changes)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
