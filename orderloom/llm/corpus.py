"""Helpers to read documents, build document keys and join computed results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

KEY = ["doc", "variant"]
WORD = r"[^\x20\x09-\x0D]+"
_MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def held_out(n_folds: int, fold: int = 0) -> Column:
    """Flag documents whose id string hashes (CRC-32) to ``fold``. Null ids are always held out."""
    in_fold = crc32(col("doc_id").cast("string")) % n_folds == fold
    return coalesce(in_fold, lit(True)).alias("held_out")


def document_key() -> list[Column]:
    """Return the ``KEY`` columns: non-null, in document order, and equal only for duplicate rows."""
    return [expression.alias(name) for name, expression in _key_parts().items()]


def attach(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` on the document key and add the columns from ``build_columns``.

    ``results`` must have at most one row per document. ``build_columns`` receives that row as a
    struct, which is null for unmatched documents.
    """
    struct_col = temp_column_name()
    struct_df = results.select(F.struct("*").alias(struct_col))
    join_condition = [
        expression == col(struct_col)[name] for name, expression in _key_parts().items()
    ]
    return (
        docs.join(struct_df, join_condition, "left")
        .withColumns(dict(build_columns(col(struct_col))))
        .drop(struct_col)
    )


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and expand its fields into top-level columns."""
    struct_col = temp_column_name()
    df = docs.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _key_parts() -> dict[str, Column]:
    doc_id = col("doc_id").cast("long")
    return {
        "doc": coalesce(doc_id, lit(_MAX_DOC_ID)),
        "variant": xxhash64(doc_id.isNull(), text_or_empty()),
    }
