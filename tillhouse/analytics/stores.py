"""Store-level sales metrics over time.

Sales are aggregated before any window function, so window partitions hold only a store's daily, hourly
or monthly aggregates, and high-volume stores do not cause data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_hour, is_weekend
from tillhouse.functions.numbers import round_scaled
from tillhouse.operators.facts import build_priced_sales, build_store_sales
from tillhouse.schemas import LABEL_COLUMN


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate `revenue` by store and date. Dates without sales are omitted."""
    return (
        build_store_sales(sales)
        .groupBy("store_id", "sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )


def fill_missing_days(daily: DataFrame, until: Column | None = None) -> DataFrame:
    """Fill each store's date gaps with zero revenue, extending the series through `until` if given."""
    day = F.col("sale_date")
    day_before_next = F.date_sub(
        F.lead(day).over(Window.partitionBy("store_id").orderBy(day)), 1
    )
    return (
        daily.withColumn(
            "covers_until", F.coalesce(day_before_next, day if until is None else until)
        )
        .withColumn(
            "covered",
            F.explode(F.sequence(F.unix_date(day), F.unix_date("covers_until"))),
        )
        .select(
            "store_id",
            F.date_from_unix_date("covered").alias("sale_date"),
            F.when(F.col("covered") == F.unix_date(day), F.col("revenue"))
            .otherwise(0.0)
            .alias("revenue"),
        )
    )


def rolling_revenue(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per store, with rolling 7-day, rolling 28-day and cumulative totals."""
    window = Window.partitionBy("store_id").orderBy("sale_date")
    offsets = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "revenue_to_date": Window.unboundedPreceding,
    }
    return fill_missing_days(daily_store_revenue(sales)).withColumns(
        {
            name: F.sum("revenue").over(window.rowsBetween(start, Window.currentRow))
            for name, start in offsets.items()
        }
    )


def category_shares(sales: DataFrame) -> DataFrame:
    """Compute each label's share of monthly store revenue and its month-over-month revenue growth."""
    revenue = F.col("revenue")
    period = F.col("year") * 12 + F.col("month")
    monthly_total = F.sum(revenue).over(Window.partitionBy("store_id", "year", "month"))
    previous = F.sum(revenue).over(
        Window.partitionBy("store_id", LABEL_COLUMN)
        .orderBy(period)
        .rangeBetween(-1, -1)
    )
    return (
        build_priced_sales(sales)
        .groupBy("store_id", "year", "month", LABEL_COLUMN)
        .agg(F.sum("gross_revenue").alias("revenue"))
        .repartition("store_id")
        .withColumn("share", F.try_divide(revenue, monthly_total))
        .withColumn("growth", F.when(previous > 0, F.try_divide(revenue, previous) - 1))
    )


def hourly_profile(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store, weekend flag and hour of day. Unparseable times are grouped under a null hour."""
    weekend = is_weekend(F.col("sale_date"))
    hour = parse_hour(F.col("transaction_time"))
    total_transactions = F.sum("n_transactions").over(
        Window.partitionBy("store_id", "is_weekend")
    )
    return (
        build_store_sales(sales)
        .groupBy("store_id", weekend.alias("is_weekend"), hour.alias("sale_hour"))
        .agg(F.count("*").alias("n_transactions"), F.sum("revenue").alias("revenue"))
        .withColumn("share", F.col("n_transactions") / total_transactions)
    )


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by revenue per store and month, breaking ties by lowest product ID."""
    rank_window = Window.partitionBy("store_id", "year", "month").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        build_store_sales(sales.filter(F.isnotnull("product_id")))
        .groupBy(
            "store_id",
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
            "product_id",
        )
        .agg(
            F.count("*").alias("n_transactions"),
            round_scaled(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .select(
            "store_id",
            "year",
            "month",
            "place",
            "product_id",
            "n_transactions",
            "revenue",
        )
    )
