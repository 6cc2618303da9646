"""Test CSV ingestion against a character-level reference parser. Malformed files are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest

from orderloom.feeds import DELIVERY_TYPES, LINES, PRODUCTS, to_ddl
from orderloom.plans.job import load_files, read_deliveries
from orderloom.plans.landing import delivery_report, extract, read_landed_extract
from orderloom.plans.quarantine import quarantine_report_with_lineage
from orderloom.plans.refresh import refresh
from orderloom.sources.csv_folder import NamedFile, read_csv_folder
from orderloom.sources.deliveries import parse_whole_files
from orderloom.tables import LANDED_TABLES, REJECTED_FILES
from tests.builders import csv_text, line, product, write_extracts
from tests.support import assert_same_rows, collect_sorted_rows, settings

BOM = "\N{BYTE ORDER MARK}"
RECORD = "1,2,3,4,5,6"

EDGE_CASES = [
    *(BOM, "\n", "\n\n", "h", "h\r", f"\n{RECORD}", f'{BOM}"a\nb",c\r\n{RECORD}\r\n'),
    *(
        f"h\n{RECORD}{ending}"
        for ending in ("", "\n", "\r\n", "\r", "\n\n", "\n\r\n", ",", '"')
    ),
    *(f"{BOM}h\n{RECORD}\r", f"{BOM}h\n{RECORD}\r\n", f"{BOM}{BOM}h\n{BOM}{RECORD}"),
    'h\n,"",""""," a ",\\N,NULL\n#,\0,\uffff,"\r","\r\n\n","a"",""b"\n',
    *(f"{RECORD}\r\n" * 30 + ending for ending in ("", RECORD, f"{RECORD}\r", "\r\n")),
    "\n".join([*[RECORD] * 20, '1,2,3,4,5,"', *[RECORD] * 20, '"', *[RECORD] * 20]),
    *(
        f"h\n{field},2,3,4,5,6\n"
        for field in ('"a"b', 'a"b"', ' "a"', '"a', "a\rb", '"""')
    ),
]


def reference_parse_csv(content: str, num_columns: int) -> list[list] | None:
    """Return the records after the header, or None if the file is malformed."""
    text, pos, records = content.removeprefix(BOM), 0, [[]]
    while True:
        if text[pos : pos + 1] == '"':
            value, pos = "", pos + 1
            while text[pos : pos + 1] != '"' or text[pos : pos + 2] == '""':
                if pos >= len(text):
                    return None
                value, pos = value + text[pos], pos + 1 + (text[pos] == '"')
            pos += 1
        else:
            start = pos
            while pos < len(text) and text[pos] not in '",\r\n':
                pos += 1
            value = text[start:pos] or None
        records[-1].append(value)
        if text[pos:] in ("", "\n", "\r\n"):
            return (
                records[1:]
                if all(len(record) == num_columns for record in records[1:])
                else None
            )
        separator = next(
            (s for s in (",", "\n", "\r\n") if text.startswith(s, pos)), None
        )
        if separator is None:
            return None
        pos += len(separator)
        if separator != ",":
            records.append([])


def generate_random_files(count: int) -> list[str]:
    rng = random.Random(5)
    fields = ["", "7", " a ", "é", "\\"]
    fields += ['""', '"x"', '"a,b"', '"a""b"', '"\n"', '"a\r\n\nb"', '","']
    files = []
    for _ in range(count):
        records = [
            ",".join(rng.choices(fields, k=6)) for _ in range(rng.randrange(1, 12))
        ]
        text = "".join(record + rng.choice(["\n", "\r\n"]) for record in records)
        if rng.random() < 0.5:
            pos = rng.randrange(len(text))
            text = text[:pos] + rng.choice(['"', ",", "\n", "\r", ""]) + text[pos + 1 :]
        files.append(text)
    return files


def assert_matches_reference_parser(deliveries, contents: list[str]) -> None:
    parsed = {
        n: reference_parse_csv(content, len(LINES.fields))
        for n, content in enumerate(contents, 1)
    }
    expected_statuses = [
        (n, "malformed" if records is None else "landed")
        for n, records in parsed.items()
    ]
    assert (
        collect_sorted_rows(deliveries.files, "file_id", "status") == expected_statuses
    )
    expected_rows = [
        (n, i, *r)
        for n, records in parsed.items()
        for i, r in enumerate(records or [], 1)
    ]
    assert_same_rows(deliveries.rows(LINES).collect(), expected_rows)


def make_checked_deliveries(spark, files):
    return parse_whole_files(spark.createDataFrame(files, to_ddl(DELIVERY_TYPES)))


def test_packed_files_match_reference_parser(spark):
    contents = ["", *EDGE_CASES, *generate_random_files(600)]
    files = [(n, LINES.name, None, content) for n, content in enumerate(contents, 1)]
    assert_matches_reference_parser(make_checked_deliveries(spark, files), contents)


@pytest.mark.parametrize("split_bytes", ["96", "128m"])
def test_csv_folder_matches_reference_parser_at_any_split_size(
    spark, tmp_path, split_bytes
):
    contents = [*EDGE_CASES, *generate_random_files(40)]
    for index, content in enumerate(contents):
        (tmp_path / f"Sales-Order-Detail {index:03}.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        deliveries = read_csv_folder(spark, str(tmp_path))
    assert_matches_reference_parser(deliveries, contents)


def test_delivery_report_has_status_for_every_file(spark, warehouse, tmp_path):
    valid_csv = f"h\n{RECORD}\n".encode()
    files = {
        "_upload/sales_order_detail.csv": (valid_csv, "hidden", 0),
        "dealer [1] 50%/lines é.txt": (valid_csv, "landed", 1),
        "memo.csv": (b"a,b\n1,2\n", "unknown_feed", 0),
        "notes.txt": (b"not a delivery", "unknown_feed", 0),
        "sales_order_detail.csv": (
            "h\n1,2,3,4,5,é\n".encode("latin-1"),
            "malformed",
            0,
        ),
        "sales_order_detail_2.csv": (b"", "landed", 0),
        "sales_order_detail_3.csv.gz": (gzip.compress(valid_csv), "landed", 1),
        "sales_order_detail_old.csv": (valid_csv, "unknown_feed", 0),
    }
    input_dir = tmp_path / "inbox"
    for name, (content, *_) in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    snapshot = extract(
        warehouse, read_deliveries(spark, str(input_dir), {"dealer*/*.txt": LINES})
    )
    report = collect_sorted_rows(
        delivery_report(snapshot), "file_id", "status", "row_count"
    )
    assert report == [
        (n, *expected) for n, (_, *expected) in enumerate(files.values(), 1)
    ]


def test_mixing_standalone_and_packed_files_raises(spark, tmp_path):
    data_dir = write_extracts(tmp_path)
    (tmp_path / "products.csv").write_text("h\n")
    with pytest.raises(ValueError, match="products.csv"):
        read_deliveries(spark, data_dir)


def test_quarantined_rows_include_source_file_and_record_number(spark, warehouse):
    files = [
        (7, PRODUCTS.name, "first.csv", csv_text(PRODUCTS, [product(1), product(2)])),
        (
            9,
            PRODUCTS.name,
            "second.csv",
            csv_text(PRODUCTS, [product(3, makeflag="maybe")]),
        ),
        (12, LINES.name, "third.csv", csv_text(LINES, [line(1, 404, 1)])),
    ]
    refresh(
        warehouse,
        read_landed_extract(extract(warehouse, make_checked_deliveries(spark, files))),
    )
    report_df = quarantine_report_with_lineage(warehouse.snapshot())
    assert collect_sorted_rows(
        report_df, "source_row", "file_name", "record_no", "reason"
    ) == [
        (3, "second.csv", 1, "invalid_value"),
        (4, "third.csv", 1, "missing_order"),
    ]


def test_load_files_reports_file_and_record_outcomes(spark, warehouse, tmp_path):
    products = [product(1), product(1, productcategoryname="Bikes"), product("one")]
    contents = {
        -4: (PRODUCTS.name, csv_text(PRODUCTS, products)),
        2: (LINES.name, csv_text(LINES, [line(5, 404, 1)])),
        3: (LINES.name, ""),
        8: (LINES.name, "h\n1,2\n"),
        9: ("returns", "h\n"),
    }
    for file_id, (_, content) in contents.items():
        (tmp_path / str(file_id)).write_text(content)
    files = [
        NamedFile(n, str(tmp_path / str(n)), feed) for n, (feed, _) in contents.items()
    ]
    assert collect_sorted_rows(load_files(spark, files, warehouse.root)) == [
        (-4, 1, PRODUCTS.name, 1, "superseded"),
        (-4, 2, PRODUCTS.name, 1, "loaded"),
        (-4, 3, PRODUCTS.name, None, "invalid_value"),
        (2, 1, LINES.name, 5, "missing_order"),
        (3, 0, LINES.name, None, "empty"),
        (8, 0, LINES.name, None, "malformed"),
        (9, 0, "returns", None, "unknown_feed"),
    ]


def test_large_files_and_fields_do_not_cause_stack_overflow(spark):
    many_records = "h\n" + f"{RECORD}\n" * 200_000
    many_quotes = 'h\n1,2,3,4,5,"' + 'a""\n' * 200_000 + '"'
    files = [(1, LINES.name, None, many_records), (2, LINES.name, None, many_quotes)]
    lengths_df = (
        make_checked_deliveries(spark, files)
        .rows(LINES)
        .selectExpr("length(unitpricediscount) AS length")
    )
    assert collect_sorted_rows(lengths_df.groupBy("length").count()) == [
        (1, 200_000),
        (600_000, 1),
    ]


def test_extract_overwrites_landing_layer_and_retains_rejected_content(
    spark, warehouse
):
    valid_csv = csv_text(LINES, [line(1, 1, 1), line(1, 1, 1)])
    malformed_csv = f"h\n{RECORD}\n1,2\n"
    extract(
        warehouse,
        make_checked_deliveries(
            spark, [(9, PRODUCTS.name, "old", csv_text(PRODUCTS, [product(1)]))]
        ),
    )
    files = [
        (1, LINES.name, "a", valid_csv),
        (2, LINES.name, "b", malformed_csv),
        (3, None, "c", "memo"),
    ]
    snapshot = extract(warehouse, make_checked_deliveries(spark, files))
    assert collect_sorted_rows(
        delivery_report(snapshot), "file_id", "status", "row_count"
    ) == [
        (1, "landed", 2),
        (2, "malformed", 0),
        (3, "unknown_feed", 0),
    ]
    rejected_files = collect_sorted_rows(
        snapshot.read(REJECTED_FILES), "file_id", "content"
    )
    assert rejected_files == [(2, malformed_csv), (3, "memo")]
    assert snapshot.read(LANDED_TABLES[PRODUCTS]).isEmpty()


@pytest.mark.parametrize("file_ids", [(-4, 3, 5), (-(2**63), 0, 2**63 - 1)])
def test_source_rows_are_numbered_in_load_order(spark, warehouse, file_ids):
    files = [
        (
            file_id,
            LINES.name,
            None,
            csv_text(LINES, [line(3 * n + i, 1, 1) for i in range(3)]),
        )
        for n, file_id in enumerate(file_ids)
    ]
    raw_df = read_landed_extract(
        extract(warehouse, make_checked_deliveries(spark, files[::-1]))
    )[LINES]
    assert [
        row[1]
        for row in collect_sorted_rows(raw_df, "source_row", "salesorderdetailid")
    ] == list("012345678")
    assert collect_sorted_rows(raw_df, "source_row") == [(n,) for n in range(1, 10)]
