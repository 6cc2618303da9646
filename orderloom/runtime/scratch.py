"""Scratch space on shared storage for intermediate results that must survive executor loss.

Each application creates its own folder under ``spark.checkpoint.dir`` and deletes only that
folder when the process exits.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.runtime.files import resolve_hadoop_path

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing ``short_lived`` block or process exits."""
    return f"{_block_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Streaming jobs need this for each micro-batch."""
    folder, cleanup = _create_temp_folder(spark, _application_folder(spark))
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read the result back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measuring(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect the aggregate metrics in ``measures`` in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[..., tuple[DataFrame, dict[str, Any]]]:
    """Return a ``materialize_measuring`` variant that deletes the previous iteration's output."""
    cleanup_callbacks: list[Callable[[], None]] = []

    def materialize_iteration(
        rows: DataFrame, /, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        folder, cleanup = _create_temp_folder(
            spark, _block_folder.get() or _application_folder(spark)
        )
        context = copy_context()
        context.run(_block_folder.set, folder)
        result = context.run(materialize_measuring, rows, **measures)
        if cleanup_callbacks:
            cleanup_callbacks.pop()()
        cleanup_callbacks.append(cleanup)
        return result

    return materialize_iteration


def _application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key], cleanup = _create_temp_folder(spark, root)
            atexit.register(cleanup)
        return _application_folders[cache_key]


def _create_temp_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder and return its path and a callback that deletes only it."""
    folder = f"{parent}/orderloom-{uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)

    def cleanup() -> None:
        with suppress(Py4JError, OSError):
            fs.delete(path, True)

    return folder, cleanup
