"""Scratch space for operators whose intermediate data is as large as the corpus."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orderloom.runtime.scratch import new_folder, short_lived

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# A row can be several megabytes, so Parquet must be able to flush a row group after any row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up shuffle files after each job in the context, and its scratch tables on exit.

    Yields a function that materializes a result like ``store``, to a path that is kept after exit.
    """
    results_dir = new_folder(spark, "results")
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived(spark):
            yield lambda df: _write(df, f"{results_dir}/{uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def small_batches(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``n_bytes``; rows are never split.

    A task holds several off-heap copies of a batch, and its allocators retain that memory.
    """
    previous_value = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, previous_value)


@cache
def settle_worker() -> None:
    """Tune memory management for many short tasks, once per Python worker."""
    # Spark runs GC after every task. Freeze existing objects so it skips the imported libraries.
    gc.collect()
    gc.freeze()
    # After freeing a block this large, glibc reuses smaller ones instead of mapping new pages.
    np.empty(16 << 20, np.uint8)


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame with potentially large rows to shared scratch space and read it back."""
    return _write(df, new_folder(df.sparkSession, "rows"))


def store_hashes(df: DataFrame) -> DataFrame:
    """Materialize like ``store``, but uncompressed, for data that is mostly incompressible hashes."""
    return _write(df, new_folder(df.sparkSession, "rows"), {"compression": "none"})


def _write(df: DataFrame, path: str, options: Mapping = _SMALL_ROW_GROUPS) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
