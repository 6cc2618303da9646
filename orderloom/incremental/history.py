"""SCD Type 2 product dimension, and revenue by product attributes as of the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from orderloom.feeds import PRODUCTS
from orderloom.functions.dates import ceil_to_date
from orderloom.functions.money import revenue
from orderloom.incremental.changes import get_valid_changes
from orderloom.incremental.merge import quarantine_changes
from orderloom.operators.joins import as_of_join
from orderloom.operators.ranking import first_per_key
from orderloom.operators.slices import (
    assign_range_slices,
    running_totals,
    with_next,
    with_previous,
)
from orderloom.plans.product_rules import DEFAULT_PRODUCT_RULES, ProductRules
from orderloom.reports.revenue import order_year, sum_by_color
from orderloom.runtime.scratch import materialize
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import Table

TRACKED_COLUMNS = ("color", "product_category_name", "list_price")

PRODUCT_HISTORY = Table(
    "publish",
    "product_history",
    {
        "product_id": "bigint",
        "version_no": "int",
        **{name: PRODUCTS.types[name] for name in TRACKED_COLUMNS},
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)


def build_product_versions(
    dimension: DataFrame,
    changes: DataFrame,
    rules: ProductRules = DEFAULT_PRODUCT_RULES,
) -> DataFrame:
    """Return one row per contiguous period in which a product's ``TRACKED_COLUMNS`` are unchanged.

    ``valid_from`` is inclusive, and null for the initial state in ``dimension``. ``valid_to`` is
    exclusive, and null for the current version. No row covers a period when a product was deleted.
    Changes are processed in range slices, so a single product can have any number of them.
    """
    key_cols = ["product_id"]
    state = struct(*TRACKED_COLUMNS)
    deduplicated = first_per_key(
        get_valid_changes(changes, PRODUCTS),
        [*key_cols, "changed_at"],
        "change_seq DESC",
    )
    updated_states = rules.complete(rules.correct(deduplicated)).select(
        *key_cols,
        when(col("change_type") == "upsert", state).alias("state"),
        col("changed_at").alias("valid_from"),
    )
    initial_states = dimension.select(*key_cols, state.alias("state"))
    timeline = assign_range_slices(
        updated_states.unionByName(initial_states, allowMissingColumns=True),
        key_cols,
        ["valid_from"],
    )
    transitions = materialize(
        with_previous(timeline, key_cols, "valid_from", "state", "previous")
        .filter("state IS DISTINCT FROM previous")
        .drop("previous")
    )
    periods = with_next(transitions, key_cols, "valid_from", "valid_from", "valid_to")
    versions = running_totals(
        periods.filter("state IS NOT NULL"),
        key_cols,
        ["valid_from"],
        {"version_no": lit(1)},
    )
    return versions.select(
        *key_cols, col("version_no").cast("int"), "state.*", "valid_from", "valid_to"
    )


def publish_history(
    warehouse: Warehouse,
    dimension: DataFrame,
    changes: DataFrame,
    rules: ProductRules = DEFAULT_PRODUCT_RULES,
) -> DataFrame:
    """Write and return the result of ``build_product_versions``, quarantining invalid changes."""
    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                PRODUCT_HISTORY, build_product_versions(dimension, changes, rules)
            ),
            lambda: quarantine_changes(txn, PRODUCTS, changes),
        )
    return warehouse.read(PRODUCT_HISTORY)


def revenue_by_color_as_of_order(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Return line count and revenue by year and the color (if any) as of 00:00 on the order date.

    Versions that do not span a midnight can never match and are filtered out. This leaves at most
    one version per product and day, the same grain as the daily order line totals.
    """
    min_date = expr("DATE'0001-01-01'")
    effective_versions = versions.select(
        "product_id",
        coalesce(ceil_to_date(col("valid_from")), min_date).alias("order_date"),
        ceil_to_date(col("valid_to")).alias("expires"),
        "color",
    ).filter("expires IS NULL OR order_date < expires")
    daily_totals = orders.groupBy("product_id", "order_date").agg(
        count("*").alias("line_count"), revenue()
    )
    joined = as_of_join(daily_totals, effective_versions, ["product_id"], "order_date")
    color = expr("IF(order_date >= expires, NULL, color)")
    return sum_by_color(joined.withColumns({"year": order_year(), "color": color}))
