"""Recommend the most popular products in the product families a customer buys from.

Families are learned from the orders: two products are linked if they co-occur on consecutive order
lines significantly more often than expected by chance. All purchases are treated uniformly, and
the cost scales with the purchase history, not with product pairs or customer-product pairs.

The ``shelf`` column identifies a popularity ranking: 'shop' for the global one, or a family ID.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    sort_array,
    struct,
)

from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import first_n_per_key
from orderloom.operators.sieve import filter_by_keys
from orderloom.operators.slices import (
    SLICE_COLUMN,
    assign_range_slices,
    running_totals,
    with_next,
)
from orderloom.runtime.scratch import materialize, materialize_measuring

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
# Probability that the next purchase is drawn from a past purchase's family, not the full catalog.
_FAMILY_AFFINITY = 0.25
# Rankings are paginated so that a customer's purchases on one page fit in a bigint bitmask.
_PAGE_SIZE = 64
# Every customer joins to the global ranking's first page, so salt that hot key to avoid skew.
_REPLICATION_FACTOR = 256


def recommend(orders: DataFrame, cutoff_date: date, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` unpurchased products each customer is most likely to buy next.

    The next purchase is modeled as a draw from either the full catalog or the family of one of the
    customer's products, weighted by buyer count in both cases. Results are exact for that model,
    and a list is shorter than ``top_n`` only if no other product has any purchases.
    """
    purchases = materialize(
        orders.filter(
            (col("order_qty") > 0) & (col("order_date") < cutoff_date)
        ).select(*_CUSTOMER_PRODUCT_KEY, "sales_order_id", "sales_order_detail_id")
    )
    history, metrics = materialize_measuring(
        purchases.select(_CUSTOMER_PRODUCT_KEY).distinct(), total=count("*")
    )
    rankings = _build_popularity_ranking(
        history, find_product_families(purchases), metrics["total"]
    )
    family_prob = "IF(shelf = 'shop', 0, share * owned / all_owned)"
    candidates = _top_unpurchased_products(
        _select_candidate_pages(history, rankings, top_n), rankings, top_n
    ).selectExpr(
        *_CUSTOMER_PRODUCT_KEY,
        f"{_FAMILY_AFFINITY}D * {family_prob} + {1 - _FAMILY_AFFINITY}D * shop_share AS chance",
    )
    # A product appears in at most two rankings, so 2 * top_n rows suffice before deduplication.
    customer_key = ["customer_id"]
    order_by = "chance DESC, product_id"
    top_candidates = (
        first_n_per_key(candidates, customer_key, order_by, 2 * top_n, "position")
        .groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg(F.max("chance").alias("chance"))
    )
    return first_n_per_key(
        top_candidates, customer_key, order_by, top_n, "list_position"
    ).select("customer_id", "list_position", "product_id")


def find_product_families(purchases: DataFrame) -> DataFrame:
    """Return ``(product_id, family)`` for products that co-occur significantly with another.

    An edge is significant if, under a Poisson model, its count would be reached by chance less
    than once across all edges.
    """
    order_key = "sales_order_id"
    line_key = "sales_order_detail_id"
    sliced = assign_range_slices(
        purchases.select(order_key, line_key, "product_id"), [order_key], [line_key]
    )
    edges, metrics = materialize_measuring(
        with_next(sliced, [order_key], line_key, "product_id", "next")
        .filter("next <> product_id")
        .selectExpr(
            "least(product_id, next) AS one", "greatest(product_id, next) AS other"
        )
        .groupBy("one", "other")
        .count(),
        total=2 * F.sum("count"),
    )
    total_degree = metrics["total"] or 1
    endpoints = edges.selectExpr("explode(array(one, other)) AS product_id", "count")
    degrees = materialize(
        endpoints.groupBy("product_id").agg(expr("double(sum(count)) AS links"))
    )
    # Expected counts are at least 1 / total_degree, so an edge observed once is never significant.
    edges = edges.filter("count > 1")
    for endpoint in ("one", "other"):
        edges = lookup_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_links"), endpoint
        )
    observed = col("count")
    expected = col("one_links") * col("other_links") / total_degree
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    significant = edges.filter(
        (observed > expected) & (log_likelihood_ratio > math.log(total_degree))
    )
    components = find_connected_components(significant, "one", "other")
    return components.selectExpr(
        "explode(array(node, root)) AS product_id", "root AS family"
    ).distinct()


def _build_popularity_ranking(
    history: DataFrame, families: DataFrame, history_count: int
) -> DataFrame:
    """Return each product's ``page``, ``slot`` and ``share`` of buyers in each of its rankings."""
    # Every product is ranked globally, and also within its family if it has one.
    ranking_ids = expr("array_compact(array('shop', CAST(family AS string)))")
    buyer_counts = lookup_join(
        history.groupBy("product_id").count(), families, "product_id", "left"
    ).select(explode(ranking_ids).alias("shelf"), "product_id", "count")
    order_by = [desc("count"), asc("product_id")]
    sums = {"reached": col("count"), "place": lit(1)}
    ranked = running_totals(
        assign_range_slices(buyer_counts, ["shelf"], order_by),
        ["shelf"],
        order_by,
        sums,
        "all",
    )
    return materialize(
        ranked.selectExpr(
            "shelf",
            "product_id",
            f"(place - 1) DIV {_PAGE_SIZE} AS page",
            f"int((place - 1) % {_PAGE_SIZE}) AS slot",
            "count / `all` AS share",
            f"count / {history_count:d} AS shop_share",
        )
    )


def _select_candidate_pages(
    history: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Select the pages containing the ``top_n`` unpurchased products per customer and ranking.

    ``taken`` is a bitmask of purchased slots. If the first page has too few unpurchased products,
    the rest are within the first ``owned + top_n`` positions of the ranking.
    """
    group_keys = ["customer_id", "shelf"]
    slot_mask = "shiftleft(1L, slot)"
    purchase_stats = materialize(
        lookup_join(history, rankings, "product_id")
        .groupBy(group_keys)
        .agg(
            count("*").alias("owned"),
            expr(f"bit_or(IF(page = 0, {slot_mask}, 0)) AS taken"),
        )
    )
    needs_more_pages = purchase_stats.filter(
        f"bit_count(taken) + {top_n:d} > {_PAGE_SIZE}"
    ).drop("taken")
    page_numbers = expr(
        f"explode(sequence(1, (owned + {top_n:d} - 1) DIV {_PAGE_SIZE}))"
    )
    purchased_masks = (
        lookup_join(
            filter_by_keys(history, needs_more_pages, "customer_id"),
            rankings,
            "product_id",
        )
        .groupBy(*group_keys, "page")
        .agg(expr(f"bit_or({slot_mask}) AS taken"))
    )
    extra_pages = lookup_join(
        needs_more_pages.withColumn("page", page_numbers),
        purchased_masks,
        [*group_keys, "page"],
        "left",
    )
    pages = purchase_stats.withColumn("page", lit(0)).unionByName(
        extra_pages.fillna(0, "taken")
    )
    customer_totals = purchase_stats.filter("shelf = 'shop'").selectExpr(
        "customer_id", "owned AS all_owned"
    )
    return lookup_join(pages, customer_totals, "customer_id")


def _top_unpurchased_products(
    customer_pages: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` unpurchased products for each customer and candidate page."""
    num_salts = f"IF(shelf = 'shop' AND page = 0, {_REPLICATION_FACTOR}, 1)"
    entry = struct("slot", "product_id", "share", "shop_share")
    salted_pages = (
        rankings.groupBy("shelf", "page")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumn("copy", expr(f"explode(sequence(0, {num_salts} - 1))"))
    )
    customer_pages = customer_pages.withColumn(
        "copy", expr(f"pmod(hash(customer_id), {num_salts})")
    )
    top_entries = f"slice(entries, 1, bit_count(taken) + {top_n:d})"
    unpurchased = f"slice(filter({top_entries}, entry -> bit_get(taken, entry.slot) = 0), 1, {top_n:d})"
    return lookup_join(
        customer_pages, salted_pages, ["shelf", "page", "copy"]
    ).selectExpr("customer_id", "shelf", "owned", "all_owned", f"inline({unpurchased})")
