"""Profile raw, all-string tables without prior knowledge of their contents.

Column profiles take a mapping of table names to DataFrames, already projected to the columns of
interest, and label results with ``table_name`` and ``column_name``. Values are compared untrimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    inline,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    translate,
    zip_with,
)

from orderloom.functions.conversions import blank_to_null, convert
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.rules import first_match
from orderloom.sources.literals import literal_rows

Tables = Mapping[str, DataFrame]

COLUMN_KEY = ["table_name", "column_name"]

# Candidate types, narrowest first, each mapped to the SQL type used to test the cast.
CANDIDATE_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "decimal": "decimal(38,4)",
    "date": "date",
}


def unpivot_tables(tables: Tables) -> DataFrame:
    """Unpivot the tables to one ``raw_value`` per row, scanning each table once."""
    return union_all(
        df.withColumn("table_name", lit(table)).unpivot(
            "table_name", df.columns, "column_name", "raw_value"
        )
        for table, df in tables.items()
    )


def include_all_columns(tables: Tables, stats: DataFrame) -> DataFrame:
    """Add a row of nulls for each column missing from ``stats``, such as an empty table's."""
    column_keys = [
        {"table_name": table, "column_name": column}
        for table, df in tables.items()
        for column in df.columns
    ]
    columns_df = literal_rows(
        stats.sparkSession, "table_name string, column_name string", column_keys
    )
    return columns_df.join(stats, COLUMN_KEY, "left")


def table_counts(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.selectExpr(f"'{table}' AS table_name", "count(*) AS row_count")
        for table, df in tables.items()
    )


def preview(df: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows; each task keeps only its top ``n``, avoiding a full sort."""
    return df.orderBy(order_by).limit(n)


def value_counts(tables: Tables) -> DataFrame:
    """Return the ``row_count`` of each distinct value in each column, including null."""
    return (
        unpivot_tables(tables)
        .groupBy(*COLUMN_KEY, "raw_value")
        .agg(count("*").alias("row_count"))
    )


def repeated_values(tables: Tables) -> DataFrame:
    """Return duplicate non-empty values, most frequent first."""
    return (
        value_counts(tables)
        .filter("raw_value <> '' AND row_count > 1")
        .selectExpr(*COLUMN_KEY, "raw_value AS key_value", "row_count AS occurrences")
        .orderBy(desc("occurrences"))
    )


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose non-empty ``key`` occurs more than once."""
    duplicate_keys = df.filter(col(key) != "").groupBy(key).count().filter("count > 1")
    return lookup_join(df, duplicate_keys.select(key), key, "left_semi").select(
        df.columns
    )


def candidate_keys(tables: Tables) -> DataFrame:
    """Check whether each column could be a primary key, using its exact distinct count."""
    stats = (
        value_counts(tables)
        .groupBy(COLUMN_KEY)
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(IF(raw_value <> '', 0, row_count)) AS empty_count"),
            expr("count_if(raw_value <> '') AS distinct_count"),
            expr("max(length(raw_value)) FILTER (WHERE raw_value <> '') AS max_length"),
        )
    )
    return (
        include_all_columns(tables, stats)
        .fillna(0, ["row_count", "distinct_count"])
        .withColumn("is_candidate_key", expr("distinct_count = row_count"))
    )


def max_value_lengths(tables: Tables) -> DataFrame:
    """Return the ``max_length`` of each column in characters."""
    max_lengths = (
        unpivot_tables(tables)
        .groupBy(COLUMN_KEY)
        .agg(F.max(length("raw_value")).alias("max_length"))
    )
    return include_all_columns(tables, max_lengths)


def profile_value_patterns(tables: Tables) -> DataFrame:
    """Group values by pattern (``shape``), replacing each digit with 9 and each letter run with A.

    Values that differ only in their last 18 digits sort like the integer those digits form.
    Each task therefore tracks just a count and a numeric minimum per ``mask``. A string minimum
    would force it to buffer or sort the distinct values.
    """
    masks = (
        unpivot_tables(tables)
        .filter("raw_value IS NOT NULL")
        .withColumn("digits", regexp_replace("raw_value", "[^0-9]+", ""))
        .groupBy(
            *COLUMN_KEY,
            translate("raw_value", "012345678", "9" * 9).alias("mask"),
            expr("left(digits, length(digits) - 18)").alias("head"),
        )
        # The leading 1 preserves leading zeros.
        .agg(
            expr("count(*) AS row_count"),
            expr("min(bigint('1' || right(digits, 18))) tail"),
        )
    )
    digits = split(expr("head || substr(string(tail), 2)"), "")
    min_value_parts = zip_with(
        split("mask", "9"), digits, lambda prefix, digit: concat_ws("", prefix, digit)
    )
    return (
        masks.withColumn("example", array_join(min_value_parts, ""))
        .groupBy(*COLUMN_KEY, regexp_replace("mask", "[A-Za-z]+", "A").alias("shape"))
        .agg(F.sum("row_count").alias("row_count"), F.min("example").alias("example"))
    )


def suggested_types(tables: Tables, required_percent: int = 95) -> DataFrame:
    """Infer each column's narrowest type that fits ``required_percent`` of its non-blank values."""
    value = col("raw_value")
    is_blank = blank_to_null(value).isNull()
    castable_counts = [
        count(convert(value, type_)).alias(name)
        for name, type_ in CANDIDATE_TYPES.items()
    ]
    stats = (
        unpivot_tables(tables)
        .groupBy(COLUMN_KEY)
        .agg(
            count_if(is_blank).alias("blank_count"),
            count_if(~is_blank).alias("filled"),
            *castable_counts,
        )
    )
    type_checks = {
        name: expr(f"filled > 0 AND `{name}` * 100 >= filled * {required_percent:d}")
        for name in CANDIDATE_TYPES
    }
    suggested_type = first_match(
        ((check, name) for name, check in type_checks.items()), "string"
    )
    cast_failure_counts = [
        (check, col("filled") - col(name)) for name, check in type_checks.items()
    ]
    return (
        include_all_columns(tables, stats)
        .fillna(0)
        .select(
            *COLUMN_KEY,
            suggested_type.alias("suggested_type"),
            expr("blank_count > 0 AS is_nullable"),
            "blank_count",
            first_match(cast_failure_counts, 0).alias("misfit_count"),
        )
    )


def profile_join(
    left: DataFrame, left_key: Column, right: DataFrame, right_key: Column
) -> DataFrame:
    """Return one row of cardinality statistics for a left join without running it.

    Both sides are aggregated to a count per key, so the check stays cheap even when the join
    itself would cause a row explosion.
    """
    all_keys = left.select(
        left_key.alias("key"), lit(True).alias("is_left")
    ).unionByName(right.select(right_key.alias("key"), lit(False).alias("is_left")))
    key_counts = all_keys.groupBy("key").agg(
        expr("count_if(is_left) AS own"),
        expr("count_if(NOT is_left AND key IS NOT NULL) AS matches"),
    )
    return key_counts.selectExpr(
        "sum(own) AS left_rows",
        "sum(own * greatest(matches, 1)) AS joined_rows",
        "sum(own) FILTER (WHERE key IS NULL) AS keyless_rows",
        "sum(own) FILTER (WHERE key IS NOT NULL AND matches = 0) AS orphaned_rows",
        "count_if(key IS NOT NULL AND matches = 0) AS orphaned_keys",
        "sum(own) FILTER (WHERE matches > 1) AS multiplied_rows",
    ).fillna(0)


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count each rule's checked rows (condition is not null) and violations (condition is true)."""
    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count(is_violation).alias("checked_rows"),
            count_if(is_violation).alias("violation_count"),
        )
        for name, is_violation in rules.items()
    ]
    return df.agg(array(*rule_counts).alias("rules")).select(inline("rules"))
