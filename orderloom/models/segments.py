"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from orderloom.functions.money import revenue
from orderloom.runtime.scratch import materialize_measuring

RFM_FEATURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on the log-transformed, standardized ``RFM_FEATURES``.

    Segments are numbered from 0 by ascending revenue, so labels are comparable across runs.
    Recency is measured from the latest order date in the dataset.
    """
    customer_totals, metrics = materialize_measuring(
        orders.groupBy("customer_id").agg(
            unix_date(F.max("order_date")).alias("last_day"),
            count_distinct("sales_order_id").alias("order_count"),
            revenue(),
        ),
        today=F.max("last_day"),
    )
    recency = (lit(metrics["today"]) - F.col("last_day")).cast("int")
    customers = customer_totals.withColumn("recency_days", recency).select(
        "customer_id", *RFM_FEATURES
    )
    if metrics["today"] is None:
        return customers.withColumn("segment", lit(0))

    features_df = customers.withColumn("features", _standardized_features(customers))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.005, solver="row").fit(
        features_df
    )
    centroid_revenues = [
        center[RFM_FEATURES.index("revenue")] for center in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = array_position(lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def _standardized_features(customers: DataFrame) -> Column:
    log_features = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]
    stats = customers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
    ]
    return array_to_vector(array(*scaled))
