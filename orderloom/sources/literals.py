"""Build small DataFrames from driver-side rows, such as a job's audit records."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_rows(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a DataFrame by embedding ``rows`` as a literal in the query plan.

    Unlike ``createDataFrame``, this starts no Python workers, and the optimizer knows the size.
    """
    records = list(rows)
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    df = spark.range(0, 1, 1, 1).select(inline(parsed))
    return df if records else df.limit(0)
