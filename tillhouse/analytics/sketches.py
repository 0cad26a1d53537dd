"""Single-pass, fixed-memory approximate aggregations for data too large to aggregate exactly at reasonable cost."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.columns import stack
from tillhouse.operators.screening import filter_dated_sales

# 2^15 registers give distinct counts a standard error of about 0.6%.
_HLL_LOG_REGISTERS = 15

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_quantiles(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    percentiles: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return an `estimate` per key, measure and percentile, with a relative rank error of at most `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(2 / rank_error)
    aggregations = {
        name: {
            "n_values": F.count(name),
            "estimates": F.percentile_approx(name, probabilities, accuracy),
        }
        for name in measures
    }
    values = df.select(
        key,
        *(finite_or_null(measure).alias(name) for name, measure in measures.items())
    )
    return (
        values.groupBy(key)
        .agg(stack("measure", aggregations))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            key,
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "n_values",
            "estimate",
        )
    )


def approx_distinct_transactions(sales: DataFrame) -> DataFrame:
    """Estimate distinct transaction counts per day, per month and overall by merging daily HyperLogLog sketches."""
    daily_sketches = (
        filter_dated_sales(sales.filter(F.isnotnull("transaction_id")))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("transaction_id", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    day = F.col("sale_date").cast("string")
    periods = {
        "day": {"period": day},
        "month": {"period": F.substring(day, 1, 7)},
        "all": {"period": F.lit("all")},
    }
    return (
        daily_sketches.select(stack("grain", periods), "n_rows", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_transactions"
            ),
        )
    )


def approx_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return strings that make up at least `min_share` of the non-empty values in `column`, with estimated counts.

    Counts are accurate to within `error` times the total. The result may include false positives
    whose share is up to `2 * error` below `min_share`.
    """
    # A frequent-items sketch that tracks m values has a maximum count error of about 2.7 / m of the rows.
    max_tracked = F.lit(math.ceil(4 / error))
    top_k = F.lit(math.ceil(1 / (min_share - 2 * error)))
    sketches = (
        df.filter(F.col(column) != "")
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.count("*").alias("n"),
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows, as there would be no sketch to estimate from.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    return (
        merged.select(
            "total_rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= F.col("total_rows") * (min_share - error))
        .select(
            F.col("item").alias(column),
            F.col("count").alias("approx_rows"),
            "total_rows",
        )
    )
