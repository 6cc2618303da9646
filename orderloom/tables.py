"""Warehouse table definitions, organized by layer.

``raw`` holds text as delivered, ``store`` typed and validated rows, and ``publish`` the star
schema. ``quarantine`` holds rejected data and ``control`` holds job state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.feeds import (
    CHANGE_METADATA_TYPES,
    DELIVERY_TYPES,
    FEEDS,
    HEADERS,
    LINES,
    PRODUCTS,
    to_ddl,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table's schema and constraints.

    Each entry in ``parents`` defines a foreign key on the column named by that parent's ``key``.
    ``month_of`` is the date column used when the warehouse is partitioned by month.
    """

    layer: str
    name: str
    types: dict[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    month_of: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return to_ddl(self.types)

    @property
    def removals(self) -> Table:
        """The tombstone table: deleted rows, each with the data ``file`` that still contains it."""
        return Table(
            self.layer,
            f"{self.name}_removed",
            self.types | {"file": "string"},
            self.key,
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order."""
        return df.selectExpr(*self.types)


# The raw row that a stored row came from; null once a change feed has replaced the row.
_LINEAGE_TYPES = {"source_row": "bigint"}
_REJECTION_TYPES = {"reason": "string", "column_name": "string", "raw_value": "string"}
FILE_POSITION_TYPES = {"file_id": "bigint", "record_no": "bigint"}

LANDED_TABLES = {
    feed: Table("raw", feed.raw_table, FILE_POSITION_TYPES | feed.raw_types)
    for feed in FEEDS
}
LANDED_FILES = Table(
    "raw",
    "landed_files",
    {"file_id": "bigint", "feed": "string", "file_name": "string", "status": "string"},
    key="file_id",
)

STORE_PRODUCTS = Table(
    "store", "store_products", PRODUCTS.types | _LINEAGE_TYPES, key=PRODUCTS.key
)
STORE_HEADERS = Table(
    "store", "store_sales_order_header", HEADERS.types | _LINEAGE_TYPES, key=HEADERS.key
)
STORE_LINES = Table(
    "store",
    "store_sales_order_detail",
    LINES.types | _LINEAGE_TYPES,
    key=LINES.key,
    parents=(STORE_HEADERS, STORE_PRODUCTS),
)

PUBLISH_PRODUCT = Table(
    "publish",
    "publish_product",
    PRODUCTS.types,
    key=PRODUCTS.key,
    required=(
        *(field.name for field in PRODUCTS.fields if not field.optional),
        "color",
        "product_category_name",
    ),
)

_FACT_TYPES = {
    "sales_order_detail_id": "bigint",
    "sales_order_id": "bigint",
    "order_qty": "int",
    "product_id": "bigint",
    "unit_price": "decimal(10,4)",
    "unit_price_discount": "decimal(5,4)",
    "order_date": "date",
    "ship_date": "date",
    "online_order_flag": "boolean",
    "account_number": "string",
    "customer_id": "bigint",
    "sales_person_id": "bigint",
    "total_order_freight": "decimal(10,4)",
    "lead_time_in_business_days": "int",
    "total_line_extended_price": "decimal(12,4)",
}
PUBLISH_ORDERS = Table(
    "publish",
    "publish_orders",
    _FACT_TYPES,
    key=LINES.key,
    required=tuple(name for name in _FACT_TYPES if name != "sales_person_id"),
    parents=(PUBLISH_PRODUCT,),
    month_of="order_date",
)

# The five tables built by a refresh, in load order.
SALES_TABLES = (
    STORE_PRODUCTS,
    STORE_HEADERS,
    STORE_LINES,
    PUBLISH_PRODUCT,
    PUBLISH_ORDERS,
)

REJECTED_FILES = Table(
    "quarantine", "rejected_files", DELIVERY_TYPES | {"status": "string"}
)
REJECTED_ROWS = {
    feed: Table(
        "quarantine",
        f"rejected_{feed.name}",
        _LINEAGE_TYPES | FILE_POSITION_TYPES | feed.raw_types | _REJECTION_TYPES,
        key="source_row",
    )
    for feed in FEEDS
}
REJECTED_CHANGES = {
    feed: Table(
        "quarantine",
        f"rejected_{feed.name}_changes",
        CHANGE_METADATA_TYPES | feed.raw_types | _REJECTION_TYPES,
    )
    for feed in FEEDS
}
# Valid lines that cannot be published yet. They are released when their parent arrives.
HELD_LINES = Table(
    "quarantine", "held_lines", STORE_LINES.types | {"reason": "string"}, key=LINES.key
)
# The raw text of lines held during a refresh, whether or not they are still held.
HELD_LINE_TEXT = Table("quarantine", "held_line_text", REJECTED_ROWS[LINES].types)

# The latest change applied to each key, including deletes, so that stale changes are ignored.
APPLIED_CHANGES = {
    feed: Table(
        "control",
        f"applied_{feed.name}_changes",
        feed.types | CHANGE_METADATA_TYPES,
        key=feed.key,
    )
    for feed in FEEDS
}
LOAD_AUDIT = Table(
    "control",
    "load_audit",
    {
        "run_id": "string",
        "step": "int",
        "table_name": "string",
        "loaded_in_attempt": "int",
        "rows_in": "bigint",
        "rows_superseded": "bigint",
        "rows_quarantined": "bigint",
        "row_count": "bigint",
        "committed": "boolean",
    },
)

# The tables that analysts may want to query.
QUERYABLE_TABLES = (
    *LANDED_TABLES.values(),
    *SALES_TABLES,
    *REJECTED_ROWS.values(),
    *REJECTED_CHANGES.values(),
    REJECTED_FILES,
    HELD_LINES,
    LOAD_AUDIT,
)

# Load bookkeeping for each store table, obsolete once that table is truncated.
AUXILIARY_TABLES = {
    STORE_PRODUCTS: (APPLIED_CHANGES[PRODUCTS], REJECTED_CHANGES[PRODUCTS]),
    STORE_HEADERS: (APPLIED_CHANGES[HEADERS], REJECTED_CHANGES[HEADERS]),
    STORE_LINES: (APPLIED_CHANGES[LINES], REJECTED_CHANGES[LINES], HELD_LINES),
}

# Commit metadata key for the high-water mark of loads from the raw tables.
LOAD_WATERMARK_KEY = "loaded_up_to"
# Commit metadata key for the tables of a strict refresh that published nothing.
REJECTED_RUN_KEY = "refused_run"


def with_dependents(table: Table) -> list[Table]:
    """Return ``table`` and every sales table that references it, directly or transitively."""
    children = [child for child in SALES_TABLES if table in child.parents]
    return list(
        dict.fromkeys(
            [table, *(t for child in children for t in with_dependents(child))]
        )
    )
