"""Build small extract directories. All rows, valid or corrupted, are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.feeds import (
    ARRIVAL_METADATA_TYPES,
    CHANGE_METADATA_TYPES,
    DELIVERY_TYPES,
    HEADERS,
    LINES,
    PRODUCTS,
)

DEFAULT_LOADED_AT = datetime(2024, 1, 10, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def product(product_id, **values) -> dict:
    defaults = [product_id, "Plain glove", "G-1", "False", "Red", "4", "3", "5", "10"]
    return (
        dict(zip(PRODUCTS.raw_columns, defaults))
        | {"productsubcategoryname": "Gloves"}
        | values
    )


def header(order_id, **values) -> dict:
    defaults = [order_id, "2024-01-08", "2024-01-10", "True", "A-1", "100", None, "2"]
    return dict(zip(HEADERS.raw_columns, defaults)) | values


def line(line_id, order_id, product_id, **values) -> dict:
    return (
        dict(zip(LINES.raw_columns, [order_id, line_id, "1", product_id, "10", "0"]))
        | values
    )


def upsert(row: dict, day: int = 1, **metadata) -> dict:
    return (
        row | {"change_type": "upsert", "changed_at": datetime(2024, 2, day)} | metadata
    )


def delete(day: int = 1, **key) -> dict:
    return {"change_type": "delete", "changed_at": datetime(2024, 2, day)} | key


def write_extracts(
    folder: Path,
    *,
    products=(),
    headers=(),
    lines=(),
    product_changes=(),
    header_changes=(),
    line_changes=(),
    deliveries=(),
    closures=(),
) -> str:
    """Write all input tables. Row numbers default to each row's 1-based position."""
    folder.mkdir(parents=True, exist_ok=True)
    feeds = {
        PRODUCTS: (products, product_changes),
        HEADERS: (headers, header_changes),
        LINES: (lines, line_changes),
    }
    for feed, (rows, changes) in feeds.items():
        raw_rows = [
            {"source_row": n, "loaded_at": DEFAULT_LOADED_AT} | row
            for n, row in enumerate(rows, 1)
        ]
        _write(
            folder, feed.raw_table, ARRIVAL_METADATA_TYPES | feed.raw_types, raw_rows
        )
        change_rows = [
            {"change_seq": n} | change for n, change in enumerate(changes, 1)
        ]
        _write(
            folder,
            feed.change_table,
            CHANGE_METADATA_TYPES | feed.raw_types,
            change_rows,
        )
    files = [{"file_id": n} | delivery for n, delivery in enumerate(deliveries, 1)]
    _write(folder, "csv_files", DELIVERY_TYPES, files)
    closure_rows = [{"closure_date": day} for day in closures]
    _write(
        folder,
        "closure_days",
        {"closure_date": "date", "reason": "string"},
        closure_rows,
    )
    return str(folder)


def csv_text(feed, rows, line_ending: str = "\n") -> str:
    """Serialize the rows as valid CSV with a header, quoting every non-null value."""

    def quote_field(value) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    records = [
        ",".join(quote_field(row.get(name)) for name in feed.raw_columns)
        for row in rows
    ]
    return line_ending.join([",".join(feed.raw_columns), *records]) + line_ending


def write_dirty_skewed_dataset(folder: Path, seed: int = 7) -> str:
    """Write extracts with malformed data, extreme values, and hot keys on a third of the rows."""
    rng = random.Random(seed)
    product_ids = [-3, 0, 713, 884, 2**63 - 1, -(2**63), *range(60, 72)]
    order_ids = [-1, 2**40, *range(1, 90)]

    def skewed_choice(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def format_id(number: int) -> str:
        return rng.choice(["{}"] * 6 + [" {}", "{}\t", "{:+}", "{:04}"]).format(number)

    def random_timestamp() -> datetime:
        return datetime(2025, 6, 28) + timedelta(hours=12 * rng.randrange(12))

    def maybe_corrupt(row: dict) -> dict:
        if rng.random() < 0.12:
            bad_values = [
                None,
                "",
                "  ",
                "1.0",
                "2023-07",
                "\x017",
                "x" * 60,
                "７",
                "1e9",
                "9,5",
            ]
            row[rng.choice(list(row))] = rng.choice(bad_values)
        return row

    def random_product() -> dict:
        subcategories = [
            "Shirt",
            "Gloves",
            " Gloves",
            "Road Frames",
            "Subframes",
            "Locks",
            "Wheels",
            "",
        ]
        row = product(
            format_id(skewed_choice(60, product_ids)),
            productdesc=rng.choice(
                ["Jersey", 'A "b", c\r\nd', "\U0001f6b2" * 50, "y" * 50 + " "]
            ),
            color=rng.choice([None, " ", "Red", "red", " Red ", "N/A", "Crème"]),
            listprice=rng.choice(["10", "10.00005", "1.25E1"]),
            standardcost=rng.choice(["5", "-1", "999999.9999"]),
            weight=rng.choice([None, " ", ".455", "5."]),
            productcategoryname=rng.choice(
                [None, "", " ", "Bikes", "bikes", "\t", "Others"]
            ),
            productsubcategoryname=rng.choice(subcategories),
        )
        return maybe_corrupt(row)

    def random_header() -> dict:
        order_date = date(2022, 11, 1) + timedelta(days=9 * rng.randrange(125))
        ship_date = order_date + timedelta(days=rng.choice([-3, 0, 0, 1, 2, 5, 9, 400]))
        row = header(
            format_id(skewed_choice(1, order_ids)),
            orderdate=rng.choice(
                [str(order_date)] * 5 + [f" {order_date:%Y-%m} ", f"{order_date}\n"]
            ),
            shipdate=str(ship_date),
            onlineorderflag=rng.choice(["True", "0", " oN", "of", "YE"]),
            accountnumber=skewed_choice(
                "A-0", ["", " ", " A-1", *(f"A-{n}" for n in range(70))]
            ),
            customerid=format_id(skewed_choice(5, range(-2, 60))),
            salespersonid=rng.choice([None, " ", "1", "02", "3"]),
            freight=rng.choice(["0", "1.00005", "-7.77", "999999.9999", "0.0001"]),
        )
        return maybe_corrupt(row)

    def random_line() -> dict:
        row = line(
            format_id(skewed_choice(1, range(2, 1500))),
            format_id(skewed_choice(1, [*order_ids, 777])),
            format_id(skewed_choice(60, [*product_ids, 999])),
            orderqty=rng.choice(
                ["1"] * 5 + ["2", "0", "-1", "-2", "2147483647", "-2147483648"]
            ),
            unitprice=rng.choice(
                ["10"] * 5 + ["2", "50", "50.0001", "0", "-1", "0.01", "1e3"]
            ),
            unitpricediscount=rng.choice(
                ["0"] * 5 + ["-0.00001", "0.01", "9.9999", "9.99995"]
            ),
        )
        return maybe_corrupt(row)

    def generate_raw_rows(make_row, count: int) -> list[dict]:
        row_numbers = rng.sample(range(-count, 3 * count), count)
        return [
            make_row() | {"source_row": n, "loaded_at": random_timestamp()}
            for n in row_numbers
        ]

    def generate_changes(make_row, count: int) -> list[dict]:
        timestamps = [
            datetime(2023, 1, 3) + timedelta(hours=108 * n) for n in range(0, 200, 7)
        ]
        change_types = ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
        changes = [
            make_row()
            | {"change_seq": seq, "changed_at": rng.choice([None, *timestamps])}
            | {"change_type": rng.choice(change_types)}
            for seq in range(count)
        ]
        return rng.sample(changes + changes[::7], count + len(changes[::7]))

    row_factories = {
        PRODUCTS: random_product,
        HEADERS: random_header,
        LINES: random_line,
    }
    deliveries = [
        {
            "feed": feed.name,
            "content": mutate(
                csv_text(feed, [make_row() for _ in range(40)], line_ending)
            ),
        }
        for feed, make_row in row_factories.items()
        for line_ending in ("\n", "\r\n")
        for mutate in (
            str,
            "\ufeff{}".format,
            "{}\n".format,
            lambda text: text[:-4],
            str.rstrip,
        )
    ]
    deliveries += [
        {"feed": "products"},
        {"feed": "Products", "content": "a\n"},
        {"content": ""},
    ]
    file_ids = rng.sample(range(-(2**61), 2**61), len(deliveries))
    closures = [
        date(2023, 1, 1) + timedelta(days=rng.randrange(700)) for _ in range(150)
    ]
    return write_extracts(
        folder,
        products=generate_raw_rows(random_product, 90),
        headers=generate_raw_rows(random_header, 320),
        lines=generate_raw_rows(random_line, 1400),
        product_changes=generate_changes(random_product, 90),
        header_changes=generate_changes(random_header, 60),
        line_changes=generate_changes(random_line, 200),
        deliveries=[file | {"file_id": n} for file, n in zip(deliveries, file_ids)],
        closures=[None, *closures],
    )


def _write(folder: Path, name: str, types: dict[str, str], rows: list[dict]) -> None:
    def get_column_values(column: str) -> list:
        raw_values = [row.get(column) for row in rows]
        return [
            v if v is None or types[column] != "string" else str(v) for v in raw_values
        ]

    columns = {
        column: pa.array(get_column_values(column), _ARROW_TYPES[t])
        for column, t in types.items()
    }
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
