"""Test edge cases in reports, data mining and models using synthetic fact rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from orderloom.estimates import sketches
from orderloom.estimates.sampling import sample_by_key
from orderloom.models.anomalies import score_orders
from orderloom.models.categories import predict_categories
from orderloom.models.forecast import forecast_orders
from orderloom.models.lead_times import predict_lead_times
from orderloom.models.recommendations import find_product_families, recommend
from orderloom.models.segments import segment_customers
from orderloom.plans.sales import read_sales
from orderloom.reports import queries as reports
from orderloom.reports.orders import allocate_freight
from orderloom.runtime.scratch import materialize
from orderloom.tables import PUBLISH_ORDERS
from tests.costs import count_shuffled_rows
from tests.expectations import CHECKS, HOLDOUT_START, assert_proportional_allocation
from tests.support import assert_matches_definition, collect_sorted_rows


def make_fact_row(order: int, product: int = 1, **values) -> dict:
    order_date = values.get("order_date", date(2024, 1, 8))
    return {
        "sales_order_id": order,
        "product_id": product,
        "order_qty": 1,
        "unit_price": Decimal(10),
        "unit_price_discount": Decimal(0),
        "order_date": order_date,
        "ship_date": order_date + timedelta(2),
        "online_order_flag": True,
        "customer_id": order,
        "total_order_freight": Decimal(1),
        "total_line_extended_price": Decimal(10),
    } | values


def make_fact_df(spark, lines: list[dict]):
    for line_id, row in enumerate(lines):
        row["sales_order_detail_id"] = line_id
    return spark.createDataFrame(lines, PUBLISH_ORDERS.schema)


def items(spark, baskets):
    rows = [
        (order, product)
        for order, basket in enumerate(baskets)
        for product in set(basket)
    ]
    return spark.createDataFrame(rows, "sales_order_id long, product_id long")


@pytest.fixture
def one_product(spark):
    return spark.sql(
        "SELECT 1L AS product_id, 'Bikes' AS product_category_name, 10 AS list_price"
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.product_abc_classes,
        reports.sales_person_ranking,
        reports.revenue_by_year_color,
    ],
)
def test_rankings_are_independent_of_partitioning(
    spark, awkward_dir, many_partitions, query
):
    assert_matches_definition(query(spark, awkward_dir), awkward_dir, query.__name__)


def test_freight_allocation_preserves_totals_when_large_orders_are_split(spark):
    rng = random.Random(1)
    amounts = [Decimal(text) for text in ("0", "0.0001", "-3", "7", "99999999.9999")]
    lines = [
        make_fact_row(
            order,
            total_order_freight=Decimal(freight),
            total_line_extended_price=rng.choice(amounts) if order % 2 else Decimal(0),
        )
        for order, freight in enumerate(
            ["1", "-1.0001", "0", "999999.9999", "0.0001"] * 2
        )
        for _ in range(rng.choice([1, 3, 200]))
    ]
    allocated_df = allocate_freight(make_fact_df(spark, lines), lines_per_task=7)
    assert_proportional_allocation(allocated_df.collect(), lines)
    repartitioned_df = allocate_freight(
        make_fact_df(spark, lines).repartition(5), lines_per_task=7
    )
    assert (
        collect_sorted_rows(repartitioned_df)
        == collect_sorted_rows(allocated_df)
        == collect_sorted_rows(allocate_freight(make_fact_df(spark, lines)))
    )


def test_high_cardinality_sketches_merge_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    key_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 100 = 1 THEN 'heavy'
                    WHEN id % 250 = 2 THEN 'light' ELSE CAST(id AS string) END AS key"""
    tables = {"wide": spark.range(0, 300_000, 1, 12).selectExpr(key_expr)}
    (heavy_hitter,) = sketches.find_heavy_hitters(tables).collect()
    assert (
        heavy_hitter.key_value == "heavy"
        and abs(heavy_hitter.approx_count - 2000) <= 300
    )
    (profile,) = sketches.column_profile(tables).collect()
    assert (profile.row_count, profile.empty_count) == (300_000, 100_000)
    assert profile.approx_distinct == pytest.approx(200_000 - 2000 - 800 + 2, rel=0.05)


def test_sample_by_key_is_stable_when_keys_are_added(spark):
    small_sample = collect_sorted_rows(sample_by_key(spark.range(1000), "id", 0.1))
    large_sample = collect_sorted_rows(
        sample_by_key(spark.range(2000).repartition(3), "id", 0.1)
    )
    assert (
        small_sample
        == large_sample[: len(small_sample)]
        != collect_sorted_rows(sample_by_key(spark.range(1000), "id", 0.1, seed=1))
    )


def test_holdout_labels_and_ship_dates_do_not_leak_into_models(spark, sample_dir):
    sales = read_sales(spark, sample_dir)
    relabelled_df = sales.stored_products.selectExpr(
        "* EXCEPT (product_category_name)",
        "IF(product_id % 5 = 0, 'Leak', product_category_name) AS product_category_name",
    )
    baseline, perturbed = (
        collect_sorted_rows(
            predict_categories(products_df), "product_id", "predicted_category"
        )
        for products_df in (sales.stored_products, relabelled_df)
    )
    assert baseline == perturbed

    delayed_df = sales.headers.repartition(5).selectExpr(
        "* EXCEPT (ship_date)",
        f"IF(order_date < '{HOLDOUT_START}', ship_date, ship_date + 90) AS ship_date",
    )
    baseline, perturbed = (
        collect_sorted_rows(
            predict_lead_times(headers_df, sales.orders, HOLDOUT_START).drop(
                "actual_lead_time"
            )
        )
        for headers_df in (sales.headers, delayed_df)
    )
    assert baseline == perturbed


def test_forecast_extrapolates_trend_and_ignores_future_data(spark, one_product):
    monthly_counts = {(2021, 12): 1, (2025, 1): 500} | {
        (year, month): (year - 2021) * (30 if month == 6 else 10)
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    }
    order_dates = [
        date(*month, 1) for month, count in monthly_counts.items() for _ in range(count)
    ]
    orders_df = make_fact_df(
        spark, [make_fact_row(n, order_date=day) for n, day in enumerate(order_dates)]
    )
    forecast = (
        forecast_orders(orders_df, one_product, 2025).orderBy("order_month").collect()
    )
    assert [row.actual_orders for row in forecast] == [500] + [0] * 11
    expected = [120 if month == 6 else 40 for month in range(1, 13)]
    assert [row.forecast_orders for row in forecast] == pytest.approx(
        expected, rel=0.02
    )

    one_quarter_df = orders_df.filter("order_date >= '2024-10-01'")
    flat_forecast_df = forecast_orders(one_quarter_df, one_product, 2025)
    assert collect_sorted_rows(flat_forecast_df, "forecast_orders") == [(30.0,)] * 12


def test_forecast_is_robust_to_outlier_order_dates(spark, sample_dir):
    sales = read_sales(spark, sample_dir)
    orders_df = materialize(sales.orders)
    products_df = materialize(sales.products)
    for year in (1900, 1970, 2000):
        outlier_df = make_fact_df(
            spark,
            [
                make_fact_row(
                    -1, orders_df.first().product_id, order_date=date(year, 1, 1)
                )
            ],
        )
        forecast = forecast_orders(
            orders_df.unionByName(outlier_df), products_df, 2025
        ).collect()
        assert CHECKS["forecast_monthly_orders"](forecast, sample_dir) < 0.4


def test_lead_time_model_handles_single_order_and_large_quantities(spark):
    def predict(lines: list[dict]) -> list[float]:
        orders_df = make_fact_df(spark, lines)
        predictions_df = predict_lead_times(
            orders_df.dropDuplicates(["sales_order_id"]), orders_df, HOLDOUT_START
        )
        return [
            days
            for _, days in collect_sorted_rows(
                predictions_df, "sales_order_id", "predicted_lead_time"
            )
        ]

    assert predict([make_fact_row(1), make_fact_row(2, order_date=HOLDOUT_START)]) == [
        pytest.approx(3)
    ]
    slow_order = {"order_qty": 10**6, "ship_date": date(2024, 1, 19)}
    training_rows = [
        make_fact_row(n, **(slow_order if n % 2 else {"order_qty": 10**4}))
        for n in range(80)
    ]
    holdout_rows = [
        make_fact_row(100 + n, order_qty=10**n, order_date=HOLDOUT_START)
        for n in (4, 6)
    ]
    assert predict(training_rows + holdout_rows) == pytest.approx([3, 10])


def test_recommendations_rank_co_purchased_products_first(spark):
    baskets = [[1]] * 25 + [[n, n + 1, n + 2] for n in range(10, 100, 10)] * 15 + [[50]]
    lines = [
        make_fact_row(order, item)
        for order, basket in enumerate(baskets)
        for item in basket
    ]
    orders_df = make_fact_df(spark, lines)
    assert collect_sorted_rows(find_product_families(orders_df)) == [
        (n + i, n) for n in range(10, 100, 10) for i in range(3)
    ]
    last_customer_df = recommend(orders_df, HOLDOUT_START).filter(
        f"customer_id = {len(baskets) - 1}"
    )
    assert [
        item
        for _, item in collect_sorted_rows(
            last_customer_df, "list_position", "product_id"
        )
    ] == [51, 52, 1, 10, 11]


def test_recommends_unpurchased_products_when_few_remain(spark):
    purchases = {
        1: range(300),
        2: range(298),
        3: [n for n in range(300) if n % 50],
        4: [0],
    }
    lines = [
        make_fact_row(customer, product)
        for customer in purchases
        for product in purchases[customer]
    ]
    lines += [
        make_fact_row(5, 900, order_date=HOLDOUT_START),
        make_fact_row(6, 901, order_qty=-1),
    ]
    recommendations = recommend(make_fact_df(spark, lines), HOLDOUT_START).collect()
    assert Counter(row.customer_id for row in recommendations) == {2: 2, 3: 5, 4: 5}
    assert all(
        r.product_id < 300 and r.product_id not in purchases[r.customer_id]
        for r in recommendations
    )


def test_recommendations_are_exact_and_shuffle_each_candidate_once(spark, tmp_path):
    rng, top_k = random.Random(3), 20
    family_by_item = {item: item // 3 for item in range(30)}
    baskets = [[n, n + 1, n + 2] for n in range(0, 30, 3)] * 20
    baskets += [[rng.randrange(200)] for _ in range(600)] + [
        [n for n in range(190) if n % 40]
    ]
    orders_df = make_fact_df(
        spark,
        [make_fact_row(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    family_counts = Counter(family_by_item.get(item) for item in item_counts.elements())

    def get_top_items(basket: list[int]) -> list[int]:
        basket_family_counts = Counter(
            family_by_item[item] for item in basket if item in family_by_item
        )

        def score_item(item: int) -> float:
            family = family_by_item.get(item)
            family_score = (
                item_counts[item]
                / family_counts[family]
                * basket_family_counts[family]
                / len(basket)
            )
            return 0.25 * family_score + 0.75 * (
                item_counts[item] / family_counts.total()
            )

        return sorted(
            set(item_counts) - set(basket), key=lambda item: (-score_item(item), item)
        )[:top_k]

    expected = [
        (n, *entry)
        for n, basket in enumerate(baskets)
        for entry in enumerate(get_top_items(basket), 1)
    ]

    def check_recommendations():
        assert (
            collect_sorted_rows(recommend(orders_df, HOLDOUT_START, top_k)) == expected
        )

    assert count_shuffled_rows(spark, tmp_path, check_recommendations) < 3 * len(
        expected
    )


@pytest.mark.parametrize("all_measures_vary", [False, True])
def test_segments_are_ordered_by_revenue_with_few_distinct_customers(
    spark, all_measures_vary
):
    amounts = [Decimal(amount) for amount in (-5, 0, 10, 10, 9000)]
    lines = [
        make_fact_row(n, total_line_extended_price=amount)
        for n, amount in enumerate(amounts)
    ]
    if all_measures_vary:
        lines.append(make_fact_row(9, customer_id=4, order_date=date(2024, 5, 1)))
    segments = collect_sorted_rows(
        segment_customers(make_fact_df(spark, lines)), "customer_id", "segment"
    )
    assert [segment for _, segment in segments] == [0, 0, 1, 1, 2]


def test_multivariate_outlier_is_flagged_as_anomaly(spark, one_product):
    def make_order(order_id: int, units: int, freight: int) -> dict:
        amounts = {
            "total_line_extended_price": 10 * units,
            "total_order_freight": freight,
        }
        return make_fact_row(
            order_id, order_qty=units, **{k: Decimal(v) for k, v in amounts.items()}
        )

    normal_orders = [
        make_order(n, units=1 + n % 60, freight=2 + n % 60 + n % 2) for n in range(600)
    ]
    scored_df = score_orders(
        make_fact_df(spark, [*normal_orders, make_order(999, units=2, freight=55)]),
        one_product,
    )
    assert collect_sorted_rows(scored_df.filter("is_anomaly"), "sales_order_id") == [
        (999,)
    ]
