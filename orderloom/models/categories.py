"""Predict missing product categories with a model trained on labelled products.

The model is a decision list (Yarowsky, 1994): each feature of a product's name and subcategory
predicts its most frequent category, and the feature with the highest confidence is used. It is
stored as a human-readable table with one row per feature (``clue``), so it scales to any
vocabulary size or number of categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    struct,
    trim,
)

from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import first_per_key
from orderloom.reports.revenue import CATEGORY, SUBCATEGORY
from orderloom.runtime.scratch import materialize_measuring

_WILSON_Z_SCORE = 2.0
_PRODUCTS_PER_TASK = 50_000


def fit_category_model(labelled_df: DataFrame) -> DataFrame:
    """Return each feature's most frequent category as ``predicted_category``, with a confidence."""
    category_counts = _extract_features(labelled_df).groupBy("clue", CATEGORY).count()
    top_category = F.min(struct((-col("count")).alias("lack"), CATEGORY))[CATEGORY]
    return category_counts.groupBy("clue").agg(
        top_category.alias("predicted_category"),
        _wilson_lower_bound(F.max("count"), F.sum("count")).alias("confidence"),
    )


def apply_category_model(products: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each product's ``predicted_category``, top feature (``clue``) and ``confidence``."""
    matched_df = lookup_join(
        _extract_features(products).select("product_id", "clue"), model_df, "clue"
    )
    return first_per_key(matched_df, ["product_id"], "confidence DESC, clue")


def predict_categories(stored_products: DataFrame, test_every: int = 5) -> DataFrame:
    """Predict a category for every product, holding out a labelled test split from training."""
    split_expr = f"""CASE WHEN {CATEGORY} IS NULL THEN 'unlabelled'
                     WHEN product_id % {test_every:d} = 0 THEN 'test' ELSE 'train' END"""
    products, metrics = materialize_measuring(
        stored_products.selectExpr(
            "product_id",
            "product_desc",
            SUBCATEGORY,
            CATEGORY,
            f"{split_expr} AS data_split",
        ),
        size=count("*"),
    )
    # Names compress so well that, without repartitioning, one task would get millions of products.
    products = products.repartition(
        metrics["size"] // _PRODUCTS_PER_TASK + 1, "product_id"
    )
    predictions = apply_category_model(
        products, fit_category_model(products.filter("data_split = 'train'"))
    )
    return products.join(predictions, "product_id", "left").selectExpr(
        "product_id",
        "data_split",
        f"{CATEGORY} AS source_category",
        "predicted_category",
    )


def _extract_features(products: DataFrame) -> DataFrame:
    """Emit a row per feature: the subcategory, name and subcategory words, and a shared fallback."""
    text = lower(concat_ws(" ", "product_desc", SUBCATEGORY))
    words = regexp_extract_all(text, lit(r"(\p{L}+)"))
    subcategory_feature = concat_ws(":", lit("subcategory"), lower(trim(SUBCATEGORY)))
    features = array_union(words, array(subcategory_feature, lit("any product")))
    return products.withColumn("clue", explode(features))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which discounts rare features."""
    z = _WILSON_Z_SCORE
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
