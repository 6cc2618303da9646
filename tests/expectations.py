"""Brute-force checks against a data directory for queries that cannot be expressed in SQL.

Each check returns the metric it measured, if any.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from functools import cache
from itertools import islice, permutations

import numpy as np

from orderloom.definitions import statement
from orderloom.plans.layers import LAYERED_TABLES
from tests.support import SPARK_TYPES, assert_same_rows, database, run_sql_definition

HOLDOUT_START = date(2025, 1, 1)


@cache
def lines_of(data_dir: str) -> list[dict]:
    return run_sql_definition(data_dir, "described_lines")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def assert_estimate(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0), (
        estimate,
        exact,
    )


def assert_proportional_allocation(rows, lines) -> None:
    allocated = {row["sales_order_detail_id"]: row for row in rows}
    assert len(allocated) == len(rows) == len(lines)
    for order in group_rows(lines, "sales_order_id").values():
        freight = order[0]["total_order_freight"]
        weights = [abs(Fraction(line["total_line_extended_price"])) for line in order]
        weights = weights if any(weights) else [1] * len(order)
        actual, total = [
            allocated[line["sales_order_detail_id"]] for line in order
        ], sum(weights)
        assert sum(row["allocated_freight"] for row in actual) == freight
        for row, weight in zip(actual, weights):
            share = Fraction(freight) * weight / total
            assert math.isclose(row["exact_share"], share, rel_tol=1e-12)
            assert abs(Fraction(row["allocated_freight"]) - share) < Fraction(1, 10000)


def assert_page_rank(rows, baskets) -> float:
    edges = Counter(pair for basket in baskets for pair in permutations(set(basket), 2))
    neighbor_counts = Counter(source for source, _ in edges)
    assert {row["product_id"]: row["neighbor_count"] for row in rows} == neighbor_counts
    if not rows:
        return 0.0
    node_index = {row["product_id"]: index for index, row in enumerate(rows)}
    sources, targets = (
        np.array([node_index[pair[end]] for pair in edges]) for end in (0, 1)
    )
    weights = np.array(list(edges.values()), dtype=float)
    transition_probs = weights / np.bincount(sources, weights)[sources]
    scores = np.full(len(rows), 1 / len(rows))
    for _ in range(150):
        scores = 0.15 / len(rows) + 0.85 * np.bincount(
            targets, scores[sources] * transition_probs
        )
    error = np.max(np.abs(np.array([row["score"] for row in rows]) / scores - 1))
    assert error < 1e-3
    return error


def freight_allocation(rows, data_dir):
    assert_proportional_allocation(rows, lines_of(data_dir))


def product_copurchase_rank(rows, data_dir):
    orders = group_rows(
        (r for r in lines_of(data_dir) if r["order_qty"] > 0), "sales_order_id"
    )
    return assert_page_rank(
        rows, [[r["product_id"] for r in order] for order in orders.values()]
    )


def approx_column_profile(rows, data_dir):
    exact = group_rows(
        run_sql_definition(data_dir, "column_profile"), "table_name", "column_name"
    )
    assert len(rows) == len(exact) == 29
    for row in rows:
        (expected,) = exact[row["table_name"], row["column_name"]]
        assert row["row_count"] == expected["row_count"]
        assert row["empty_count"] == expected["empty_count"]
        assert_estimate(row["approx_distinct"], expected["distinct_count"])


def approx_heavy_keys(rows, data_dir):
    cells = group_rows(
        run_sql_definition(data_dir, "raw_cells"), "table_name", "column_name"
    )
    reported = group_rows(rows, "table_name", "column_name")
    key_columns = {
        ("raw_sales_order_detail", "productid"),
        ("raw_sales_order_detail", "salesorderid"),
        ("raw_sales_order_header", "customerid"),
    }
    assert set(reported) <= key_columns
    for column in key_columns:
        total = len(cells[column])
        counts = Counter(
            cell["raw_value"] for cell in cells[column] if cell["raw_value"]
        )
        heavy_hitters = {
            value for value, count in counts.items() if count >= 0.005 * total
        }
        assert heavy_hitters <= {row["key_value"] for row in reported[column]}
        for row in reported[column]:
            assert row["table_rows"] == total
            assert counts[row["key_value"]] >= 0.003 * total
            assert abs(row["approx_count"] - counts[row["key_value"]]) <= 0.001 * total


def approx_customers_by_period(rows, data_dir):
    periods = defaultdict(list)
    for line in lines_of(data_dir):
        day = line["order_date"].isoformat()
        for period in (day[:7], day[:4], "all"):
            periods[line["product_category_name"], period].append(line["customer_id"])
    assert sorted(
        (row["product_category_name"], row["period"]) for row in rows
    ) == sorted(periods)
    for row in rows:
        customers = periods[row["product_category_name"], row["period"]]
        assert row["line_count"] == len(customers)
        assert_estimate(row["approx_customers"], len(set(customers)))


def approx_amount_quantiles(rows, data_dir):
    groups = group_rows(lines_of(data_dir), "year", "product_category_name")
    assert len(rows) == len(groups)
    for row in rows:
        amounts = sorted(
            r["amount"] for r in groups[row["year"], row["product_category_name"]]
        )
        count = len(amounts)
        assert row["line_count"] == count and row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = amounts.index(row[name]) + 1
            max_rank = min_rank + amounts.count(row[name]) - 1
            tolerance = 0.002 * count + 1
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def sample_whole_orders(rows, data_dir):
    fact = run_sql_definition(data_dir, "publish_orders")
    sampled_ids = {row["sales_order_id"] for row in rows}
    assert_same_rows(
        rows, [line.values() for line in fact if line["sales_order_id"] in sampled_ids]
    )
    lines = lines_of(data_dir)
    for stratum in [lines, *group_rows(lines, "year", "online_order_flag").values()]:
        orders = {line["sales_order_id"] for line in stratum}
        assert (
            abs(len(orders & sampled_ids) - len(orders) / 10)
            <= 1.5 * math.sqrt(len(orders)) + 1
        )


def predict_missing_category(rows, data_dir):
    products = run_sql_definition(data_dir, "store_products")
    labels = {
        product["product_id"]: product["product_category_name"] for product in products
    }
    assert_same_rows(
        [(r["product_id"], r["source_category"]) for r in rows], labels.items()
    )
    splits = group_rows(rows, "data_split")
    assert all(row["source_category"] is None for row in splits["unlabelled"])
    assert all(
        row["source_category"] and row["product_id"] % 5 == 0 for row in splits["test"]
    )
    assert all(
        row["source_category"] and row["product_id"] % 5 for row in splits["train"]
    )
    train_counts = Counter(row["source_category"] for row in splits["train"])
    assert {row["predicted_category"] for row in rows} <= (set(train_counts) or {None})
    if len(splits["test"]) < 100:
        return None
    errors = sum(
        row["predicted_category"] != row["source_category"] for row in splits["test"]
    )
    baseline_errors = sum(
        row["source_category"] != train_counts.most_common(1)[0][0]
        for row in splits["test"]
    )
    assert errors <= baseline_errors / 2
    return errors / baseline_errors


def predict_lead_time(rows, data_dir):
    lead_times = {
        row["sales_order_id"]: row["lead_time_in_business_days"]
        for row in run_sql_definition(data_dir, "lead_time_with_closures")
    }
    headers = run_sql_definition(data_dir, "store_sales_order_header")
    train_labels = [
        lead_times.pop(h["sales_order_id"])
        for h in headers
        if h["order_date"] < HOLDOUT_START
    ]
    assert_same_rows(
        [(r["sales_order_id"], r["actual_lead_time"]) for r in rows], lead_times.items()
    )
    predictions = [row["predicted_lead_time"] for row in rows]
    assert all(
        0 <= value < math.inf if train_labels else value is None
        for value in predictions
    )
    if min(len(train_labels), len(rows)) < 1000:
        return None
    mean = sum(train_labels) / len(train_labels)
    error = sum(
        abs(row["predicted_lead_time"] - row["actual_lead_time"]) for row in rows
    )
    baseline_error = sum(abs(mean - days) for days in lead_times.values())
    assert error <= 0.8 * baseline_error
    return error / baseline_error


def forecast_monthly_orders(rows, data_dir):
    orders = defaultdict(set)
    for line in lines_of(data_dir):
        month = line["order_date"].replace(day=1)
        orders[line["product_category_name"], month].add(line["sales_order_id"])
    counts = Counter({key: len(ids) for key, ids in orders.items()})
    categories = {category for category, month in counts if month < HOLDOUT_START}
    months = [HOLDOUT_START.replace(month=number) for number in range(1, 13)]
    expected = [
        (name, month, counts[name, month]) for name in categories for month in months
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row["forecast_orders"] < math.inf for row in rows)
    if sum(row["actual_orders"] for row in rows) < 2000:
        return None
    baseline = {
        c: sum(counts[c, m.replace(year=2024)] for m in months) / 12 for c in categories
    }
    error = sum(abs(row["forecast_orders"] - row["actual_orders"]) for row in rows)
    baseline_error = sum(
        abs(baseline[row["product_category_name"]] - row["actual_orders"])
        for row in rows
    )
    assert error <= 0.75 * baseline_error
    return error / baseline_error


def customer_segments(rows, data_dir):
    lines_by_customer = group_rows(lines_of(data_dir), "customer_id")
    as_of_date = max((line["order_date"] for line in lines_of(data_dir)), default=None)
    expected = [
        (
            customer,
            (as_of_date - max(line["order_date"] for line in customer_lines)).days,
            len({line["sales_order_id"] for line in customer_lines}),
            sum(line["amount"] for line in customer_lines),
        )
        for customer, customer_lines in lines_by_customer.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row["segment"] for row in rows} <= set(range(5))
    log_features = [
        tuple(math.log1p(max(value, 0)) for value in row[1:4]) for row in rows
    ]
    assert len(set(log_features)) == len(
        set(zip(log_features, (row["segment"] for row in rows)))
    )
    if len(set(log_features)) < 100:
        return None
    points = (np.array(log_features) - np.mean(log_features, axis=0)) / np.std(
        log_features, axis=0
    )
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    nearest_centroid_rate = np.mean(distances.argmin(axis=1) == segments)
    unexplained_variance = (
        distances[np.arange(len(rows)), segments].sum() / (points**2).sum()
    )
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.5
    return nearest_centroid_rate, unexplained_variance


def recommend_products(rows, data_dir):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for line in lines_of(data_dir):
        if line["order_qty"] > 0:
            purchases = (
                train_purchases
                if line["order_date"] < HOLDOUT_START
                else holdout_purchases
            )
            purchases[line["customer_id"]].add(line["product_id"])
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = group_rows(rows, "customer_id")
    assert set(recommendations) <= set(train_purchases)
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        popular = set(
            islice((product for product in by_popularity if product not in products), 5)
        )
        recommended = {row["product_id"] for row in recommendations[customer]}
        positions = sorted(row["list_position"] for row in recommendations[customer])
        assert positions == list(range(1, len(popular) + 1)) and len(
            recommended
        ) == len(popular)
        assert all(
            product in buyer_counts and product not in products
            for product in recommended
        )
        hits += bool(recommended & holdout_purchases[customer])
        baseline_hits += bool(popular & holdout_purchases[customer])
    assert len(train_purchases) < 1000 or hits > baseline_hits
    return hits, baseline_hits


def order_anomaly_scores(rows, data_dir):
    orders = {line["sales_order_id"] for line in lines_of(data_dir)}
    assert sorted(row["sales_order_id"] for row in rows) == sorted(orders)
    assert all(0 <= row["anomaly_score"] < math.inf for row in rows)
    if len(orders) < 1000:
        return None
    flagged = {row["sales_order_id"] for row in rows if row["is_anomaly"]}
    outlier_line_ids = {
        row["sales_order_detail_id"]
        for row in run_sql_definition(data_dir, "price_outliers")
    }
    expected = {
        r["sales_order_id"]
        for r in lines_of(data_dir)
        if r["sales_order_detail_id"] in outlier_line_ids
    } & {row["sales_order_id"] for row in rows if row["passes_fixed_rules"]}
    assert len(flagged) <= 0.02 * len(orders) and len(expected & flagged) >= 0.9 * len(
        expected
    )
    return len(flagged) / len(orders), Counter(
        r["main_factor"] for r in rows if r["is_anomaly"]
    )


def layer_catalog(rows, data_dir):
    expected = []
    for table in LAYERED_TABLES:
        raw_query = f"SELECT * EXCLUDE (source_row, loaded_at) FROM {table.name}"
        relation = database(data_dir).sql(
            raw_query if table.layer == "raw" else statement(table.name)
        )
        row_count, *non_null_counts = relation.aggregate(
            "count(*), count(COLUMNS(*))"
        ).fetchall()[0]
        types = (
            SPARK_TYPES.get(name, name)
            for name in (str(t).lower() for t in relation.types)
        )
        expected += [
            (
                table.layer,
                table.name,
                column,
                position,
                dtype,
                row_count,
                row_count - non_null,
            )
            for position, (column, dtype, non_null) in enumerate(
                zip(relation.columns, types, non_null_counts), 1
            )
        ]
    assert len(expected) == 88
    assert_same_rows(rows, expected)


def compact_fact(rows, data_dir):
    expected = [
        tuple(row.values()) for row in run_sql_definition(data_dir, "monthly_loads")
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row["files_before"] >= row["load_months"] for row in rows)
    assert all(row["files_after"] == 1 and row["bytes_after"] > 0 for row in rows)


CHECKS = {
    check.__name__: check
    for check in (
        layer_catalog,
        compact_fact,
        freight_allocation,
        product_copurchase_rank,
        approx_column_profile,
        approx_heavy_keys,
        approx_customers_by_period,
        approx_amount_quantiles,
        sample_whole_orders,
        predict_missing_category,
        predict_lead_time,
        forecast_monthly_orders,
        customer_segments,
        recommend_products,
        order_anomaly_scores,
    )
}
