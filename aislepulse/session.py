"""Spark session settings."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
TUNING = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Events take about 10x more space in a sort or hash table than in a file or shuffle, so Spark's
# default partition sizes are too large for jobs that buffer all their rows.
ROWS_PER_TASK = 500_000
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 1024**2,
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session, defaulting to the UTC time zone with the Spark UI disabled."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **TUNING,
    }
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Cap partition sizes inside the block so more input yields more tasks, not larger ones.

    Shuffles get enough partitions for the row count `rows`. Session settings that already produce
    smaller tasks take precedence.
    """
    settings = {
        key: str(min(max_bytes, _parse_byte_size(spark.conf.get(key, str(max_bytes)))))
        for key, max_bytes in TASK_BYTES.items()
    }
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (required_partitions := math.ceil(rows / ROWS_PER_TASK)) > int(
        current_partitions
    ):
        settings[_INITIAL_PARTITIONS] = str(required_partitions)
    with temporary_settings(spark, settings):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
