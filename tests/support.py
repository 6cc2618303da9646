"""Shared test helpers: DuckDB access, result comparison and Spark session configuration."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from orderloom.definitions import statement

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@cache
def database(data_dir: str):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows as dicts."""
    relation = database(data_dir).sql(statement(name))
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only ``columns`` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that two row collections match, ignoring order and allowing a float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_definition(
    result_df: DataFrame, data_dir: str, name: str, rows=None
) -> None:
    """Assert that schema and rows match a SQL definition; pass ``rows`` if already collected."""
    relation = database(data_dir).sql(statement(name))
    types = [str(type_).lower().replace(" ", "") for type_ in relation.types]
    schema = [
        (column, SPARK_TYPES.get(t, t)) for column, t in zip(relation.columns, types)
    ]
    assert result_df.dtypes == schema, (result_df.dtypes, schema)
    assert_same_rows(result_df.collect() if rows is None else rows, relation.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def event_log(spark: SparkSession, folder: Path, *ignored: str) -> Iterator[None]:
    """Capture Spark's event log within the context, excluding the ``ignored`` event types."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf().set("spark.eventLog.excludedPatterns", ",".join(ignored))
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    folder.mkdir()
    log_uri = jvm.java.net.URI(folder.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.listenerBus().addToEventLogQueue(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()


def events(folder: Path, event_type: str) -> Iterator[dict]:
    """Yield events of the given type from a completed ``event_log``."""
    with (folder / "events").open() as log_file:
        yield from (
            json.loads(line)
            for line in log_file
            if f'SparkListener{event_type}"' in line[:120]
        )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        normalized = (
            f"{value:.6e}" if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in normalized]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
