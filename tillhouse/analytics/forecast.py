"""Daily revenue forecasting per store.

A forecast is the store's recent revenue level multiplied by a daily demand index. The index is
estimated from chain-wide history: a day-of-week factor, adjusted for the deviation of search interest
from its average. The level is a median, which minimizes absolute error and is robust to bulk orders
and mistyped prices.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.stores import daily_store_revenue, fill_missing_days
from tillhouse.config import ETL
from tillhouse.functions.dates import is_weekend
from tillhouse.functions.measures import zero_if_null
from tillhouse.functions.numbers import clamp, round_scaled
from tillhouse.operators.signals import aggregate_daily_signal, join_by_day
from tillhouse.scratch import materialize, materialize_with_totals
from tillhouse.sources.lake import Lake
from tillhouse.specs import TableSpec

HORIZON_DAYS = 28
LEVEL_WINDOW_DAYS = 84
CLOSED_AFTER_DAYS = 14
MAX_LIFT = 0.5

BACKTEST = "forecast_backtest"


def forecast_revenue(
    daily: DataFrame,
    readings: DataFrame,
    cutoff_date: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return `predicted_revenue` for the `horizon` days after `cutoff_date` for each store with sales by then.

    Args:
        daily: Output of `daily_store_revenue`. Rows after `cutoff_date` are ignored.
    """
    cutoff = F.lit(cutoff_date)
    history = daily.filter(F.col("sale_date") <= cutoff)
    demand_index = materialize(
        _demand_index(history, readings, cutoff, horizon), "demand-index"
    )
    age_days = F.datediff(cutoff, "sale_date")
    weekend = is_weekend(F.col("sale_date")) == 1
    adjusted_revenue = F.col("revenue") / F.col("index")
    # Dates before the window only show that a store existed, so collapse them into one before filling gaps.
    clamped_date = F.greatest("sale_date", F.date_sub(cutoff, LEVEL_WINDOW_DAYS)).alias(
        "sale_date"
    )
    recent = history.groupBy("store_id", clamped_date).agg(
        F.sum("revenue").alias("revenue")
    )
    levels = (
        join_by_day(
            fill_missing_days(recent, until=cutoff).filter(
                age_days < LEVEL_WINDOW_DAYS
            ),
            demand_index,
        )
        .groupBy("store_id")
        .agg(
            F.median(F.when(~weekend, adjusted_revenue)).alias("weekday_level"),
            F.median(F.when(weekend, adjusted_revenue)).alias("weekend_level"),
            F.bool_or((age_days < CLOSED_AFTER_DAYS) & (F.col("revenue") != 0)).alias(
                "is_open"
            ),
        )
    )
    level = F.coalesce(
        F.when(weekend, F.col("weekend_level")), "weekday_level", "weekend_level"
    )
    predicted = F.when(
        F.col("is_open"), F.greatest(round_scaled(level * F.col("index")), F.lit(0.0))
    ).otherwise(0.0)
    future = levels.withColumn("sale_date", F.explode(_date_range(cutoff, 1, horizon)))
    return join_by_day(future, demand_index).select(
        "store_id", "sale_date", predicted.alias("predicted_revenue")
    )


def backtest(
    lake: Lake, sales: DataFrame, readings: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Hold out the last `horizon` days, forecast them from earlier data, and publish predictions with actuals.

    The seasonal naive baseline repeats the last week before the cutoff. The total absolute errors of
    the forecast and the baseline are written to the run log.
    """
    with lake.log.stage("forecast") as record:
        daily, totals = materialize_with_totals(
            daily_store_revenue(sales), "store-days", last_day=F.max("sale_date")
        )
        cutoff_date = (totals["last_day"] or date.today()) - timedelta(days=horizon)
        days_ahead = F.datediff("sale_date", F.lit(cutoff_date))
        actual = daily.withColumnRenamed("revenue", "actual_revenue").filter(
            days_ahead > 0
        )
        baseline = daily.filter(days_ahead.between(-6, 0)).select(
            "store_id",
            F.weekday("sale_date").alias("weekday"),
            F.col("revenue").alias("baseline_revenue"),
        )
        results = (
            forecast_revenue(daily, readings, cutoff_date, horizon)
            .withColumn("weekday", F.weekday("sale_date"))
            .join(actual, ["store_id", "sale_date"], "left")
            .join(baseline, ["store_id", "weekday"], "left")
            .select(
                "store_id",
                "sale_date",
                "actual_revenue",
                "baseline_revenue",
                "predicted_revenue",
            )
            .fillna(0.0, ["actual_revenue", "baseline_revenue"])
        )
        stored = lake.curated.replace(TableSpec.like(BACKTEST, results), results)
        record.update(forecast_errors(stored).first().asDict())
    return stored


def forecast_errors(results: DataFrame) -> DataFrame:
    """Summarize `backtest` results as one row: row count and total absolute forecast and baseline errors."""
    actual = F.col("actual_revenue")
    return results.agg(
        F.count("*").alias("rows"),
        F.sum(F.abs(F.col("predicted_revenue") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline_revenue") - actual)).alias("baseline_error"),
    )


def _date_range(base_date: Column, start_offset: int, end_offset: int) -> Column:
    return F.transform(
        F.sequence(F.lit(start_offset), F.lit(end_offset)),
        lambda offset: F.date_add(base_date, offset),
    )


def _demand_index(
    history: DataFrame, readings: DataFrame, cutoff: Column, horizon: int
) -> DataFrame:
    """Compute the demand `index` for each past and future `trend_date`. Windows process only one row per day."""
    date_spine = history.sparkSession.range(1, numPartitions=1).select(
        F.explode(_date_range(cutoff, 1 - LEVEL_WINDOW_DAYS, horizon)).alias(
            "sale_date"
        )
    )
    padded_history = history.unionByName(date_spine, allowMissingColumns=True)
    daily_average = padded_history.groupBy("sale_date").agg(
        F.avg("revenue").alias("revenue")
    )
    date_window = Window.orderBy(F.unix_date("sale_date"))
    season_window = date_window.rangeBetween(-LEVEL_WINDOW_DAYS, LEVEL_WINDOW_DAYS)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekday_window = Window.partitionBy(F.weekday("sale_date"))

    # Effects are on a log scale. The median and the clamped lift make them robust to a single outlier day.
    lift = F.col("lift")
    interest = F.col("interest")
    weekday_effect = F.col("weekday_effect")
    sensitivity = F.try_divide(
        F.sum(lift * interest).over(full_window),
        F.sum(F.when(lift.isNotNull(), interest**2)).over(full_window),
    )
    return (
        join_by_day(daily_average, aggregate_daily_signal(readings, ETL))
        .withColumn(
            "above_season",
            F.log("revenue") - F.avg(F.log("revenue")).over(season_window),
        )
        .withColumn("weekday_effect", F.median("above_season").over(weekday_window))
        .withColumn(
            "lift", clamp(F.col("above_season") - weekday_effect, -MAX_LIFT, MAX_LIFT)
        )
        .withColumn(
            "interest",
            F.log("trend_avg") - F.avg(F.log("trend_avg")).over(weekday_window),
        )
        .withColumn(
            "effect",
            zero_if_null(weekday_effect)
            + clamp(zero_if_null(sensitivity * interest), -MAX_LIFT, MAX_LIFT),
        )
        .select(F.col("sale_date").alias("trend_date"), F.exp("effect").alias("index"))
    )
