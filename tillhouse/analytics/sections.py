"""Imputation of missing product categories (menu sections).

The model is a naive Bayes classifier stored as a table of counts. Training is an aggregation and
prediction is a join, so neither the vocabulary nor the category list has to fit on one machine. Sales
are first reduced to distinct descriptions, so text is processed only once per description.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import finite_or_null
from tillhouse.functions.text import (
    content_key,
    distinct_words,
    is_blank,
    normalize_text,
)
from tillhouse.operators.joins import lookup
from tillhouse.schemas import ROW_ORDER_COLUMN
from tillhouse.scratch import materialize_with_totals

_FEATURE_COLUMNS = ("product_type", "product_detail", "price_band")

# Prices are far less predictive than names, so they are down-weighted and matter mainly when text is missing.
_PRICE_WEIGHT = 0.2
_PRICE_BANDS_PER_DOUBLING = 8


def predict_missing_categories(sales: DataFrame) -> DataFrame:
    """Return a `predicted_category` for every sale whose `product_category` is null or blank.

    Categories are compared after normalizing case and whitespace. The only features are product
    type, name and price. Sales with no known features fall back to the most frequent category, or to
    null if no sale has a category.
    """
    banded = sales.withColumn(
        "price_band",
        F.floor(
            F.log2(finite_or_null(F.col("unit_price"))) * _PRICE_BANDS_PER_DOUBLING
        ),
    )
    category = F.col("product_category")
    description_key = content_key([F.col(name) for name in _FEATURE_COLUMNS])
    descriptions, totals = materialize_with_totals(
        banded.groupBy(*_FEATURE_COLUMNS, category)
        .agg(F.count("*").alias("n"))
        .withColumn("section", normalize_text(category)),
        "descriptions",
        n_known=F.sum(F.when(F.isnotnull("section"), F.col("n"))),
    )
    training_data = descriptions.filter(F.isnotnull("section"))
    priors = training_data.groupBy("section").agg(
        (F.sum("n") / F.lit(totals["n_known"])).alias("prior")
    )
    fallback_category = priors.agg(
        F.max_by("section", F.struct("prior", "section"))
    ).first()[0]

    uncategorized = (
        descriptions.filter(F.isnull("section"))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(F.sum("n").alias("n_sales"))
    )
    features = uncategorized.select(
        description_key.alias("description"), "n_sales", _explode_features()
    )
    scores = (
        lookup(
            features,
            _compute_feature_scores(training_data, priors),
            ["feature"],
            weight="n",
        )
        .groupBy("description", "n_sales", "section", "prior")
        .agg(
            F.sum(_to_fixed_point(F.col("weight") * F.col("evidence"))).alias(
                "evidence"
            )
        )
    )
    score = F.col("evidence") + _to_fixed_point(F.log("prior"))
    predictions = scores.groupBy("description", "n_sales").agg(
        F.max_by("section", F.struct(score, "section")).alias("section")
    )

    sales_to_impute = banded.filter(is_blank(category)).select(
        ROW_ORDER_COLUMN, description_key.alias("description")
    )
    return lookup(
        sales_to_impute, predictions, ["description"], weight="n_sales", how="left"
    ).select(
        ROW_ORDER_COLUMN,
        F.coalesce("section", F.lit(fallback_category)).alias("predicted_category"),
    )


def _compute_feature_scores(training_data: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute a log-likelihood score for each observed (feature, category) pair.

    Counts are smoothed in proportion to the prior, so unseen pairs contribute equally to every
    category and can be omitted.
    """
    counts = (
        training_data.select("section", "n", _explode_features())
        .groupBy("feature", "section")
        .agg(F.sum("n").alias("n"))
    )
    counts_with_priors = lookup(counts, priors, ["section"], weight="prior")
    return counts_with_priors.withColumn(
        "evidence", F.log1p(F.col("n") / F.col("prior"))
    )


def _explode_features() -> Column:
    """Return a generator column that emits (`feature`, `weight`) rows.

    A text field's weight is split evenly across its words, so long text cannot dominate the score.
    """

    def hash_features(namespace: str, values: Column, weight: float = 1.0) -> Column:
        features = F.transform(
            values, lambda value: F.xxhash64(F.lit(namespace), value)
        )
        weights = F.array_repeat(
            F.try_divide(F.lit(weight), F.size(values)), F.size(values)
        )
        return F.arrays_zip(features.alias("feature"), weights.alias("weight"))

    feature_arrays = [
        hash_features("price", F.array_compact(F.array("price_band")), _PRICE_WEIGHT)
    ]
    for name in ("product_type", "product_detail"):
        feature_arrays.append(
            hash_features(name, F.array_compact(F.array(normalize_text(F.col(name)))))
        )
        feature_arrays.append(
            hash_features(f"{name} word", distinct_words(F.col(name)))
        )
    return F.inline(F.concat(*feature_arrays))


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to fixed point. Integer sums are order-independent, so predictions are deterministic."""
    return (score * 1e6).cast("bigint")
