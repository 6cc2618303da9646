"""End-to-end job tests on a small synthetic dataset with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from orderloom.cli import main
from orderloom.plans.job import run_job
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import LOAD_AUDIT, PUBLISH_ORDERS, PUBLISH_PRODUCT, SALES_TABLES
from tests.builders import delete, header, line, product, write_extracts
from tests.support import assert_same_rows, collect_sorted_rows

INPUT_FILES = {
    "products.csv": """\
id,name,number,made,color,stock,reorder,cost,price,size,unit,weight,unit,category,subcategory
713,Team jersey,J-1,False,Red,4,3,20,50,S,,,,,Jerseys
713,Team jersey,J-1,False,Red,4,3,20,50,S,,,,Clothing,Shirt
1,"Plain shirt, L",S-1,False," Black ",4,3,5,10,L,,,,Clothing,Shirt
2,Glove,G-1,0,,4,3,5,10,"",,,,"",Gloves
3,Helmet,H-1,1,Blue,4,3,5,10,,,0.455,KG,,Helmets
3,Helmet again,H-2,1,Green,4,3,5,10,,,abc,,,Helmets
4,Frame,F-1,True,Black,4,3,50,100,58,CM,2.24,LB,"  ",Road Frames
5,Wheel,W-1,True,"  ",4,3,5,10,,,,,,Wheels
6,Padded name,G-2,False,Red,4,3,5,10,,,,,," Gloves"
7,Bike,B-1,True,Red,4,3,500,900,,,,,Bikes,Road Bikes
""",
    "sales-order-header.csv": """\
id,ordered,shipped,online,account,customer,seller,freight
10,2023-07,2023-07-05,True,A-10,100,,1.50005
11,2023-12-29,2024-01-02,False,A-11,101,279,2
12,2024-01-08,2024-01-08,True,A-12,102," ",3
13,2024-01-10,2024-01-08,True,A-13,103,,4
14,2024-02-26,2024-03-04,False,A-14,104,279,5
15,2024-03-09,2024-03-10,True,A-15,105,,6
16,2024-04-01,2024-04-02,True,A-16,106,,7
""",
    "sales-order-detail.csv": """\
order,id,quantity,product,price,discount
10,1,2,713,50.1,0.1
10,2,1,3,10,0
11,3,1,4,100,0
12,4,3,2,10,0.05
13,5,-1,1,10,0
14,6,2,5,10,0
15,7,1,6,10,0.4
""",
}

EXPECTED_REPORT_ROWS = [
    ("top_color", 2023, "Black", Decimal("100"), None),
    ("top_color", 2023, "Red", Decimal("100"), None),
    ("top_color", 2024, "N/A", Decimal("49.85"), None),
    ("avg_lead_time", None, "Components", None, 4.5),
    ("avg_lead_time", None, "Accessories", None, 3.0),
    ("avg_lead_time", None, "Clothing", None, 4 / 3),
    ("avg_lead_time", None, "Others", None, 0.0),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    inbox = tmp_path_factory.mktemp("inbox")
    root = str(tmp_path_factory.mktemp("warehouse"))
    for name, content in INPUT_FILES.items():
        (inbox / name).write_text(content)
    reports = run_job(spark, str(inbox), root).collect()
    return SimpleNamespace(
        inbox=str(inbox), warehouse=Warehouse(spark, root), reports=reports
    )


def test_reports(shop):
    assert_same_rows(shop.reports, EXPECTED_REPORT_ROWS)
    assert [row.label for row in shop.reports] == [
        label for _, _, label, *_ in EXPECTED_REPORT_ROWS
    ]


def test_product_dimension(shop):
    columns = ["color", "product_category_name", "product_sub_category_name", "weight"]
    assert collect_sorted_rows(
        shop.warehouse.read(PUBLISH_PRODUCT), "product_id", *columns
    ) == [
        (1, "Black", "Clothing", "Shirt", None),
        (2, "N/A", "Clothing", "Gloves", None),
        (3, "Blue", "Accessories", "Helmets", Decimal("0.46")),
        (4, "Black", "Components", "Road Frames", Decimal("2.24")),
        (5, "N/A", "Components", "Wheels", None),
        (6, "Red", "Others", " Gloves", None),
        (7, "Red", "Bikes", "Road Bikes", None),
        (713, "Red", "Clothing", "Jerseys", None),
    ]


def test_orders_fact(shop):
    derived_cols = [
        "lead_time_in_business_days",
        "total_line_extended_price",
        "total_order_freight",
    ]
    fact_df = shop.warehouse.read(PUBLISH_ORDERS)
    assert collect_sorted_rows(
        fact_df, "sales_order_detail_id", "order_date", *derived_cols
    ) == [
        (1, date(2023, 7, 1), 3, 100, Decimal("1.5001")),
        (2, date(2023, 7, 1), 3, 10, Decimal("1.5001")),
        (3, date(2023, 12, 29), 3, 100, 2),
        (4, date(2024, 1, 8), 1, Decimal("29.85"), 3),
        (5, date(2024, 1, 10), 0, -10, 4),
        (6, date(2024, 2, 26), 6, 20, 5),
        (7, date(2024, 3, 9), 0, Decimal("9.6"), 6),
    ]


def test_load_audit(shop):
    count_cols = ["rows_in", "rows_superseded", "row_count"]
    audit_rows = collect_sorted_rows(
        shop.warehouse.read(LOAD_AUDIT), "step", *count_cols
    )
    assert audit_rows == [
        (1, 10, 2, 8),
        (2, 7, 0, 7),
        (3, 7, 0, 7),
        (4, 8, 0, 8),
        (5, 7, 0, 7),
    ]


def test_tables_can_be_queried_in_sql(shop, capsys):
    from_clause = "publish.publish_orders JOIN store_products USING (product_id)"
    main(
        [
            "sql",
            shop.warehouse.root,
            f"SELECT sum(order_qty * standard_cost) FROM {from_clause}",
        ]
    )
    assert "|120.0000 " in capsys.readouterr().out


def test_cli_job_is_idempotent(spark, shop, tmp_path):
    inbox, warehouse = shop.inbox, shop.warehouse
    before = [collect_sorted_rows(warehouse.read(table)) for table in SALES_TABLES]
    main(["job", inbox, warehouse.root, "--output", str(tmp_path / "reports")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "reports")).collect(), EXPECTED_REPORT_ROWS
    )
    assert [
        collect_sorted_rows(warehouse.read(table)) for table in SALES_TABLES
    ] == before


def test_cli_reloads_merges_and_reports(warehouse, tmp_path, capsys):
    extract_dir = write_extracts(
        tmp_path / "extracts",
        products=[product(1)],
        headers=[header(1)],
        lines=[line(1, 1, 1), line(2, 1, 1, unitprice="7"), line(3, 9, 1)],
        line_changes=[delete(salesorderdetailid=1)],
    )
    with pytest.raises(SystemExit, match="Nothing was published"):
        main(["reload", extract_dir, warehouse.root, "--strict"])
    main(["violations", warehouse.root])
    assert "missing_order" in capsys.readouterr().out
    for command in ("reload", "merge", "append"):
        main([command, extract_dir, warehouse.root])
    main(["report", warehouse.root])
    assert "|7.0000" in capsys.readouterr().out
    main(["quarantine", warehouse.root])
    assert "missing_order" in capsys.readouterr().out


def test_cli_lands_and_profiles_file_matching_custom_pattern(
    spark, warehouse, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "items.txt").write_text(INPUT_FILES["products.csv"])
    main(
        ["land", str(tmp_path / "inbox"), warehouse.root, "--feed", "products=items.*"]
    )
    assert "items.txt|landed" in capsys.readouterr().out
    main(
        [
            "profile",
            warehouse.root,
            "duplicate_keys",
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "profile"))
    assert collect_sorted_rows(duplicates_df, "key_value", "occurrences") == [
        ("3", 2),
        ("713", 2),
    ]


def test_cli_lists_and_runs_queries(spark, sample_dir, capsys):
    main(["list"])
    assert "top_color_by_year" in capsys.readouterr().out
    main(["query", "raw_table_counts", sample_dir])
    assert "raw_sales_order_detail" in capsys.readouterr().out
