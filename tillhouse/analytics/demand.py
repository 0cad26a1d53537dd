"""Correlation and regression analysis of revenue against search interest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ELT, Conventions
from tillhouse.functions.dates import is_weekend
from tillhouse.functions.measures import select_by_label
from tillhouse.operators.facts import build_priced_sales, summarize_sales
from tillhouse.operators.signals import aggregate_daily_signal, join_by_day
from tillhouse.schemas import LABEL_COLUMN


def lagged_correlation(
    sales: DataFrame,
    readings: DataFrame,
    max_lag_days: int = 7,
    conventions: Conventions = ELT,
) -> DataFrame:
    """Compute the correlation between daily revenue and lagged search interest per label and lag.

    Days without a reading are excluded. The correlation is null if either series is constant.
    """
    lagged = (
        _daily_revenue(summarize_sales(sales, conventions))
        .withColumn("lag_days", F.explode(F.lit(list(range(max_lag_days + 1)))))
        .withColumn("signal_date", F.date_sub("sale_date", "lag_days"))
    )
    pairs = _join_search_interest(lagged, readings, conventions, "signal_date")
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return pairs.groupBy(LABEL_COLUMN, "lag_days").agg(
        F.count("x").alias("n_days"),
        F.when(_varies("x") & _varies("y"), correlation).alias("correlation"),
    )


def fit_revenue_on_signal(
    sales: DataFrame, readings: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Fit an OLS regression of daily revenue on search interest and a weekend flag per store and label.

    With a single binary flag, the model has one shared slope through the weekday and weekend means.
    It can therefore be computed from centred sums, which are numerically stable in Spark. The
    solution is unique if and only if both day types occur and search interest varies within at
    least one of them. Otherwise the fit is null.
    """
    daily = _daily_revenue(
        build_priced_sales(sales.filter(F.isnotnull("store_id")), conventions),
        "store_id",
    )
    n = F.count("x")
    day_type_stats = (
        _join_search_interest(daily, readings, conventions, "sale_date")
        .groupBy(
            "store_id", LABEL_COLUMN, is_weekend(F.col("sale_date")).alias("is_weekend")
        )
        .agg(
            n.alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            (F.var_pop("x") * n).alias("xx"),
            (F.covar_pop("x", "y") * n).alias("xy"),
            (F.var_pop("y") * n).alias("yy"),
            _varies("x").alias("x_varies"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )

    def get_stat(weekend_flag: int, column: str) -> Column:
        return F.max(F.when(F.col("is_weekend") == weekend_flag, F.col(column)))

    has_unique_solution = (F.count_if(F.col("n") > 0) == 2) & F.bool_or("x_varies")
    slope = F.when(has_unique_solution, F.try_divide(F.sum("xy"), F.sum("xx")))
    weekend_diff = get_stat(1, "mean_y") - get_stat(0, "mean_y")
    ss_total = F.sum("yy") + F.try_divide(
        weekend_diff * weekend_diff * get_stat(0, "n") * get_stat(1, "n"), F.sum("n")
    )
    residual_ratio = F.try_divide(F.sum("yy") - slope * F.sum("xy"), ss_total)
    return day_type_stats.groupBy("store_id", LABEL_COLUMN).agg(
        F.sum("n").alias("n_days"),
        (get_stat(0, "mean_y") - slope * get_stat(0, "mean_x")).alias("intercept"),
        slope.alias("signal_coef"),
        (weekend_diff - slope * (get_stat(1, "mean_x") - get_stat(0, "mean_x"))).alias(
            "weekend_coef"
        ),
        F.when(F.min("min_y") < F.max("max_y"), 1 - residual_ratio).alias("r_squared"),
    )


def _daily_revenue(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys, LABEL_COLUMN, "sale_date").agg(
        F.sum("gross_revenue").alias("revenue")
    )


def _join_search_interest(
    daily: DataFrame, readings: DataFrame, conventions: Conventions, date_column: str
) -> DataFrame:
    """Add the label's search interest as `x` and revenue as `y`. Both are null if there is no reading."""
    interest = select_by_label(F.col(LABEL_COLUMN), conventions.keywords)
    joined = join_by_day(
        daily, aggregate_daily_signal(readings, conventions), date_column
    )
    return joined.withColumns(
        {"x": interest, "y": F.when(interest.isNotNull(), F.col("revenue"))}
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)
