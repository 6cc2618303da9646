"""Schemas of the three source feeds: columns in file order and their target types.

These definitions drive ingestion, type conversion, validation and profiling.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A business column with its raw name, target name and target type.

    ``optional`` values are trimmed and may be blank; all others are required and not trimmed.
    ``width`` is the maximum string length. With ``repair_day``, a date without a day defaults
    to the first of the month.
    """

    raw: str
    name: str
    type: str
    width: int | None = None
    optional: bool = False
    repair_day: bool = False


@dataclass(frozen=True)
class Feed:
    """A record type delivered by the source system, with the typed column ``key`` as primary key."""

    name: str
    raw_table: str
    change_table: str
    key: str
    fields: tuple[Field, ...]

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw for field in self.fields]

    @property
    def raw_types(self) -> dict[str, str]:
        return dict.fromkeys(self.raw_columns, "string")

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def key_field(self) -> Field:
        return next(field for field in self.fields if field.name == self.key)


PRODUCTS = Feed(
    name="products",
    raw_table="raw_products",
    change_table="raw_product_changes",
    key="product_id",
    fields=(
        Field("productid", "product_id", "bigint"),
        Field("productdesc", "product_desc", "string", width=50),
        Field("productnumber", "product_number", "string", width=15),
        Field("makeflag", "make_flag", "boolean"),
        Field("color", "color", "string", width=50, optional=True),
        Field("safetystocklevel", "safety_stock_level", "int"),
        Field("reorderpoint", "reorder_point", "int"),
        Field("standardcost", "standard_cost", "decimal(10,4)"),
        Field("listprice", "list_price", "decimal(10,4)"),
        Field("size", "size", "string", width=5, optional=True),
        Field(
            "sizeunitmeasurecode",
            "size_unit_measure_code",
            "string",
            width=5,
            optional=True,
        ),
        Field("weight", "weight", "decimal(8,2)", optional=True),
        Field(
            "weightunitmeasurecode",
            "weight_unit_measure_code",
            "string",
            width=5,
            optional=True,
        ),
        Field(
            "productcategoryname",
            "product_category_name",
            "string",
            width=50,
            optional=True,
        ),
        Field(
            "productsubcategoryname", "product_sub_category_name", "string", width=50
        ),
    ),
)

HEADERS = Feed(
    name="sales_order_header",
    raw_table="raw_sales_order_header",
    change_table="raw_header_changes",
    key="sales_order_id",
    fields=(
        Field("salesorderid", "sales_order_id", "bigint"),
        Field("orderdate", "order_date", "date", repair_day=True),
        Field("shipdate", "ship_date", "date"),
        Field("onlineorderflag", "online_order_flag", "boolean"),
        Field("accountnumber", "account_number", "string", width=20),
        Field("customerid", "customer_id", "bigint"),
        Field("salespersonid", "sales_person_id", "bigint", optional=True),
        Field("freight", "freight", "decimal(10,4)"),
    ),
)

LINES = Feed(
    name="sales_order_detail",
    raw_table="raw_sales_order_detail",
    change_table="raw_detail_changes",
    key="sales_order_detail_id",
    fields=(
        Field("salesorderid", "sales_order_id", "bigint"),
        Field("salesorderdetailid", "sales_order_detail_id", "bigint"),
        Field("orderqty", "order_qty", "int"),
        Field("productid", "product_id", "bigint"),
        Field("unitprice", "unit_price", "decimal(10,4)"),
        Field("unitpricediscount", "unit_price_discount", "decimal(5,4)"),
    ),
)

FEEDS = (PRODUCTS, HEADERS, LINES)

# Metadata columns that precede the business columns in raw tables and change feeds.
ARRIVAL_METADATA_TYPES = {"source_row": "bigint", "loaded_at": "timestamp_ntz"}
CHANGE_METADATA_TYPES = {
    "change_seq": "bigint",
    "changed_at": "timestamp_ntz",
    "change_type": "string",
}

# Schema for delivered CSV files, one row per file.
DELIVERY_TYPES = {
    "file_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "content": "string",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
