"""Billing groups: customers linked directly or transitively by shared account numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from orderloom.functions.conversions import blank_to_null
from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import lookup_join
from orderloom.runtime.scratch import materialize


def billing_groups(headers: DataFrame) -> DataFrame:
    """Return each customer's billing group with the group's customer and order counts.

    A group is a connected component, identified by its minimum customer id. An account's customers
    are linked to its minimum customer id rather than pairwise, so an account with n customers adds
    n edges. Blank account numbers add no edges.
    """
    account = blank_to_null(col("account_number")).alias("account")
    order_counts = materialize(
        headers.groupBy("customer_id", account).agg(count("*").alias("orders"))
    )
    valid_accounts = order_counts.filter("account IS NOT NULL")
    min_customers = valid_accounts.groupBy("account").agg(
        F.min("customer_id").alias("holder")
    )
    components = find_connected_components(
        lookup_join(valid_accounts, min_customers, "account"), "customer_id", "holder"
    )
    members = (
        order_counts.groupBy("customer_id")
        .agg(F.sum("orders").alias("orders"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("group_id", coalesce("root", "customer_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("orders").alias("group_orders")
    )
    return lookup_join(members, groups, "group_id").select(
        "customer_id", *groups.columns
    )
