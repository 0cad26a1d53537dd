"""Per-store outlier detection and trimming based on the interquartile range (IQR)."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.stores import daily_store_revenue
from tillhouse.config import ETL, IQR_MULTIPLIER
from tillhouse.functions.dates import is_weekend
from tillhouse.functions.measures import line_amount
from tillhouse.kernels.trimming import trim_histogram
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.quantiles import iqr_bounds, grouped_quantiles, value_histogram
from tillhouse.operators.signals import aggregate_daily_signal, join_by_day
from tillhouse.scratch import materialize, materialize_with_totals

MAX_AMOUNTS_PER_TASK = 2_000_000

_STORE_KEY = ["store_id"]
_TRIMMED_SCHEMA = "store_id bigint, n_values bigint, n_rounds int, n_kept bigint, min_kept double, max_kept double, mean_kept double"


def find_outlier_store_days(
    sales: DataFrame, readings: DataFrame, width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the days on which a store's revenue is outside its IQR bounds, with that day's search interest.

    Weekends and weekdays have separate bounds. Each store has only one value per day, so its
    quartiles can be computed in a single task regardless of sales volume.
    """
    day_type_window = Window.partitionBy("store_id", is_weekend(F.col("sale_date")))
    lower_bound, upper_bound = iqr_bounds(
        F.col("quartiles")[0], F.col("quartiles")[1], width
    )
    outliers = (
        daily_store_revenue(sales)
        .withColumn(
            "quartiles", F.percentile("revenue", [0.25, 0.75]).over(day_type_window)
        )
        .withColumns({"low_fence": lower_bound, "high_fence": upper_bound})
        .filter(~F.col("revenue").between(lower_bound, upper_bound))
    )
    return join_by_day(outliers, aggregate_daily_signal(readings, ETL)).select(
        "store_id", "sale_date", "revenue", "low_fence", "high_fence", "trend_avg"
    )


def trim_outliers_iteratively(
    sales: DataFrame,
    width: float = IQR_MULTIPLIER,
    max_amounts_per_task: int = MAX_AMOUNTS_PER_TASK,
) -> DataFrame:
    """Remove IQR outliers from each store's sale amounts until convergence, and summarize the remainder.

    Sales are scanned once to build a histogram of amounts. Stores with at most `max_amounts_per_task`
    distinct amounts are each trimmed in a single task; larger stores use distributed passes, which
    give the same result.
    """
    histogram = materialize(
        value_histogram(sales, _STORE_KEY, line_amount()), "amounts"
    )
    store_sizes = histogram.groupBy(*_STORE_KEY).agg(
        F.count("*").alias("n_amounts"), F.sum("n").alias("n_values")
    )
    large_stores, totals = materialize_with_totals(
        store_sizes.filter(F.col("n_amounts") > max_amounts_per_task).drop("n_amounts"),
        "large-stores",
        n=F.count("*"),
    )

    def trim(amounts: pa.Table) -> pa.Table:
        return trim_histogram(amounts, "store_id", width)

    if not totals["n"]:
        return histogram.groupBy(*_STORE_KEY).applyInArrow(trim, _TRIMMED_SCHEMA)
    small_store_stats = (
        join_null_safe(histogram, large_stores, _STORE_KEY, "left_anti")
        .groupBy(*_STORE_KEY)
        .applyInArrow(trim, _TRIMMED_SCHEMA)
    )
    return small_store_stats.unionByName(
        _trim_in_passes(histogram, large_stores, width)
    )


def _trim_in_passes(histogram: DataFrame, stores: DataFrame, width: float) -> DataFrame:
    """Trim outliers in distributed passes until every store converges.

    A store's retained amounts always form a single range, so each pass materializes only one row per store.
    """
    value, n = F.col("value"), F.col("n")
    in_bounds = value.between(*iqr_bounds(F.col("q1"), F.col("q3"), width))
    retained = join_null_safe(histogram, stores, _STORE_KEY)
    converged_stats = []
    for iteration in itertools.count():
        quartiles = materialize(
            grouped_quantiles(retained, _STORE_KEY, {"q1": 0.25, "q3": 0.75}),
            "quartiles",
        )
        stats = (
            join_null_safe(retained, quartiles, _STORE_KEY)
            .groupBy(*_STORE_KEY, "n_values")
            .agg(
                F.lit(iteration).alias("n_rounds"),
                F.sum(n).alias("n_kept"),
                F.min(F.when(in_bounds, value)).alias("min_kept"),
                F.max(F.when(in_bounds, value)).alias("max_kept"),
                (F.sum(value * n) / F.sum(n)).alias("mean_kept"),
                F.bool_and(in_bounds).alias("stable"),
            )
        )
        stats, totals = materialize_with_totals(
            stats, "trimmed", n_open=F.count_if(~F.col("stable"))
        )
        converged_stats.append(stats.filter("stable").drop("stable"))
        if not totals["n_open"]:
            return union_all(converged_stats)
        ranges = stats.filter(~F.col("stable")).select(
            *_STORE_KEY, "n_values", "min_kept", "max_kept"
        )
        retained = join_null_safe(histogram, ranges, _STORE_KEY).filter(
            value.between(F.col("min_kept"), F.col("max_kept"))
        )
