"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions; see operators.joins.lookup_join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs and micro-batches repeat the same stages, so reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
_settings_lock = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    conf = {**DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("orderloom").config(map=conf).getOrCreate()


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark to list and read many files per task, keeping explicit settings."""
    parallelism = 4 * spark.sparkContext.defaultParallelism
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": 64 * 1024,
    }
    with _settings_lock:
        unset_keys = [
            key for key in small_file_conf if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, small_file_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
