"""The five load steps. Each stages its table, then reconciles input and output row counts.

Each raw table is scanned twice: to cast and count its rows, and to fetch rejected rows' raw text.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from orderloom.feeds import ARRIVAL_METADATA_TYPES, HEADERS, LINES, PRODUCTS, Feed
from orderloom.functions.money import AMOUNT, line_amount
from orderloom.operators import constraints
from orderloom.operators.conform import validate_rows
from orderloom.operators.ranking import first_per_key
from orderloom.operators.sieve import split_by_bloom_filter
from orderloom.plans import sales
from orderloom.plans.product_rules import ProductRules
from orderloom.plans.quarantine import raw_to_quarantine_rows
from orderloom.runtime.scratch import materialize, materialize_measuring
from orderloom.runtime.threads import run_concurrently
from orderloom.sources.extracts import ByFeed, last_arrival
from orderloom.sources.warehouse import EMPTY_STAGED, Snapshot, Staged, Warehouse
from orderloom.tables import (
    HELD_LINE_TEXT,
    HELD_LINES,
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    REJECTED_ROWS,
    STORE_HEADERS,
    STORE_LINES,
    STORE_PRODUCTS,
    Table,
)


@dataclass(frozen=True)
class TypedRows:
    """A ``raw`` table and all its typed ``rows``, materialized with an ``is_valid`` flag."""

    raw: DataFrame
    rows: DataFrame
    row_count: int
    read_up_to: dict | None


@dataclass(frozen=True)
class LoadInput:
    """Step input: typed rows (store steps only), product rules and staged upstream tables."""

    typed: TypedRows | None
    rules: ProductRules
    draft: Snapshot


@dataclass(frozen=True)
class Written:
    """The rows staged for a table, and the valid order lines that were held back from it."""

    loaded: Staged
    held: Staged = EMPTY_STAGED


@dataclass(frozen=True)
class StepResult:
    """A step's output folders, keyed by table name, and its reconciled row counts."""

    folders: dict[str, list[str]]
    rows_in: int
    rows_superseded: int
    rows_quarantined: int
    row_count: int
    read_up_to: dict | None = None

    def __post_init__(self) -> None:
        if (
            self.rows_in
            != self.rows_superseded + self.rows_quarantined + self.row_count
        ):
            raise constraints.ConstraintError(f"Rows are unaccounted for: {self}")


@dataclass(frozen=True)
class Step(ABC):
    """A load of ``table``, derived from ``feed``; ``needs`` lists its upstream step numbers."""

    number: int
    table: Table
    feed: Feed
    write: Callable[[LoadInput], Written]
    needs: tuple[int, ...]

    def prepare(self, extract: ByFeed) -> TypedRows | None:
        """Run any preprocessing that does not depend on upstream steps."""
        return None

    @abstractmethod
    def account_for(self, given: LoadInput, written: Written) -> StepResult:
        """Quarantine the input rows that were not loaded, and reconcile the counts."""


@dataclass(frozen=True)
class StoreStep(Step):
    """A load from raw rows that enforces constraints by filtering and deduplicating them."""

    def prepare(self, extract: ByFeed) -> TypedRows:
        raw_df = extract[self.feed]
        passthrough_columns = [
            name for name in ARRIVAL_METADATA_TYPES if name in raw_df.columns
        ]
        if self.feed is PRODUCTS:
            passthrough_columns += ["productid", "productcategoryname"]
        typed_df, metrics = materialize_measuring(
            validate_rows(raw_df, self.feed).selectExpr(
                "typed.*", "isnull(column_name) is_valid", *passthrough_columns
            ),
            count=count("*"),
            last=last_arrival(raw_df),
        )
        return TypedRows(
            raw_df,
            typed_df,
            metrics["count"],
            metrics["last"] and metrics["last"].asDict(),
        )

    def account_for(self, given: LoadInput, written: Written) -> StepResult:
        warehouse = given.draft.warehouse
        typed = given.typed
        candidates_df = _candidate_rows(typed, self.feed)
        loaded_df = warehouse.scan(self.table, written.loaded.folders)
        quarantined_df = candidates_df.select("source_row").join(
            loaded_df, "source_row", "left_anti"
        )
        held_df = warehouse.scan(HELD_LINES, written.held.folders).select(
            "source_row", "reason"
        )
        quarantined_df = quarantined_df.join(held_df, "source_row", "left")
        if self.feed is LINES:
            overflow_df = loaded_df.filter(line_amount().isNull())
            quarantined_df = quarantined_df.union(
                overflow_df.selectExpr("source_row", "'amount_overflow'")
            )
        quarantined_df = materialize(quarantined_df)
        prefiltered_df, _ = split_by_bloom_filter(
            typed.raw, {"source_row": quarantined_df}
        )
        # Joining on the unique source_row avoids skew even if all rows share one business key.
        rejected, held_text = warehouse.stage_split(
            REJECTED_ROWS[self.feed],
            raw_to_quarantine_rows(
                prefiltered_df.join(quarantined_df, "source_row"), self.feed
            ),
            ~col("reason").isin("invalid_value", "duplicate_key"),
        )
        outputs = {self.table: written.loaded, REJECTED_ROWS[self.feed]: rejected}
        if self.feed is LINES:
            outputs |= {HELD_LINES: written.held, HELD_LINE_TEXT: held_text}
        return StepResult(
            _folders(outputs),
            rows_in=typed.row_count,
            rows_superseded=(
                typed.row_count - candidates_df.count() if self.feed is PRODUCTS else 0
            ),
            rows_quarantined=rejected.row_count + written.held.row_count,
            row_count=written.loaded.row_count,
            read_up_to=typed.read_up_to,
        )


@dataclass(frozen=True)
class PublishStep(Step):
    """A load from the store table ``source``, whose result is validated once it is written."""

    source: Table

    def account_for(self, given: LoadInput, written: Written) -> StepResult:
        warehouse = given.draft.warehouse
        loaded_df = warehouse.scan(self.table, written.loaded.folders)
        rows_in, _ = run_concurrently(
            warehouse.spark,
            given.draft.read(self.source).count,
            partial(validate_published, self.table, loaded_df, given.draft),
        )
        held_outputs = {HELD_LINES: written.held} if self.feed is LINES else {}
        return StepResult(
            _folders({self.table: written.loaded} | held_outputs),
            rows_in=rows_in,
            rows_superseded=0,
            rows_quarantined=written.held.row_count,
            row_count=written.loaded.row_count,
        )


def stage_lines(
    warehouse: Warehouse,
    lines_df: DataFrame,
    headers_df: DataFrame,
    products_df: DataFrame,
    superset_df: DataFrame | None = None,
) -> Written:
    """Stage typed order lines, holding back orphans whose order or product does not exist.

    Missing parents are found from the distinct foreign keys, and only possible orphans are joined.
    If given, ``superset_df`` supplies the keys: a superset of the lines that is cheaper to read.
    """
    key_source_df = lines_df if superset_df is None else superset_df
    missing_keys = {
        key: key_source_df.select(key).distinct().join(parent_df, key, "left_anti")
        for key, parent_df in ((HEADERS.key, headers_df), (PRODUCTS.key, products_df))
    }
    possible_orphans_df, matched_df = split_by_bloom_filter(lines_df, missing_keys)
    flagged_df = sales.flag_orphan_lines(possible_orphans_df, headers_df, products_df)
    flagged_df = flagged_df.unionByName(matched_df, allowMissingColumns=True)
    return Written(
        *warehouse.stage_split(STORE_LINES, flagged_df, expr("reason IS NOT NULL"))
    )


def stage_fact(
    warehouse: Warehouse, lines_df: DataFrame, headers_df: DataFrame
) -> Written:
    """Stage fact rows from stored order lines, holding back those whose amount overflows."""
    is_overflow = f"{AMOUNT} IS NULL"
    # Only held lines need a source_row, and the amount is cheaper to recompute than to shuffle.
    pruned_df = lines_df.withColumn(
        "source_row", when(line_amount().isNull(), col("source_row"))
    )
    priced_df = sales.enrich_order_lines(pruned_df, headers_df).withColumn(
        AMOUNT, line_amount()
    )
    fact_df = priced_df.selectExpr(
        *PUBLISH_ORDERS.columns,
        "source_row",
        f"IF({is_overflow}, 'amount_overflow', NULL) AS reason",
    )
    return Written(*warehouse.stage_split(PUBLISH_ORDERS, fact_df, expr(is_overflow)))


def validate_published(table: Table, rows: DataFrame, snapshot: Snapshot) -> None:
    """Check written rows against the table's required columns, primary key and foreign keys."""
    violations = {
        "required columns": constraints.rows_with_nulls(rows, table.required),
        "primary key": constraints.primary_key_violations(rows, table.key),
    }
    for parent in table.parents:
        foreign_keys_df = rows.select(parent.key).distinct()
        orphans_df = constraints.foreign_key_violations(
            foreign_keys_df, snapshot.read(parent), parent.key
        )
        violations[f"foreign key to {parent.name}"] = orphans_df
    constraints.enforce_constraints(table.name, violations)


def _folders(outputs: dict[Table, Staged]) -> dict[str, list[str]]:
    return {table.name: staged.folders for table, staged in outputs.items()}


def _candidate_rows(typed: TypedRows, feed: Feed) -> DataFrame:
    return (
        sales.deduplicate_raw_products(typed.rows) if feed is PRODUCTS else typed.rows
    )


def _deduplicate_valid_rows(typed: TypedRows, feed: Feed) -> DataFrame:
    valid_df = (
        _candidate_rows(typed, feed)
        .filter("is_valid")
        .select(*feed.types, "source_row")
    )
    return first_per_key(valid_df, [feed.key], "source_row")


def write_products(given: LoadInput) -> Written:
    products_df = given.rules.correct(_deduplicate_valid_rows(given.typed, PRODUCTS))
    return Written(given.draft.warehouse.stage(STORE_PRODUCTS, products_df))


def write_headers(given: LoadInput) -> Written:
    headers_df = _deduplicate_valid_rows(given.typed, HEADERS)
    return Written(given.draft.warehouse.stage(STORE_HEADERS, headers_df))


def write_lines(given: LoadInput) -> Written:
    lines_df = _deduplicate_valid_rows(given.typed, LINES)
    headers_df = given.draft.read(STORE_HEADERS)
    products_df = given.draft.read(STORE_PRODUCTS)
    return stage_lines(
        given.draft.warehouse, lines_df, headers_df, products_df, given.typed.rows
    )


def write_dimension(given: LoadInput) -> Written:
    dimension_df = sales.build_product_dimension(
        given.draft.read(STORE_PRODUCTS), given.rules
    )
    return Written(given.draft.warehouse.stage(PUBLISH_PRODUCT, dimension_df))


def write_fact(given: LoadInput) -> Written:
    draft = given.draft
    return stage_fact(
        draft.warehouse, draft.read(STORE_LINES), draft.read(STORE_HEADERS)
    )


STEPS = (
    StoreStep(1, STORE_PRODUCTS, PRODUCTS, write_products, needs=()),
    StoreStep(2, STORE_HEADERS, HEADERS, write_headers, needs=()),
    StoreStep(3, STORE_LINES, LINES, write_lines, needs=(1, 2)),
    PublishStep(
        4, PUBLISH_PRODUCT, PRODUCTS, write_dimension, needs=(1,), source=STORE_PRODUCTS
    ),
    PublishStep(
        5, PUBLISH_ORDERS, LINES, write_fact, needs=(1, 2, 3, 4), source=STORE_LINES
    ),
)


def resolve_steps(tables: Iterable[Table]) -> list[Step]:
    """Return the steps that write ``tables`` and their dependencies, in dependency order."""
    steps_by_table = {step.table: step for step in STEPS}
    step_numbers = {
        n
        for table in tables
        for n in (steps_by_table[table].number, *steps_by_table[table].needs)
    }
    return [step for step in STEPS if step.number in step_numbers]
