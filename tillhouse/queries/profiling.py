"""Exact and approximate profiling queries for the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import sketches
from tillhouse.config import ELT
from tillhouse.functions.measures import line_amount
from tillhouse.operators import profiling
from tillhouse.operators.screening import filter_accepted_sales, preaggregate_sales
from tillhouse.operators.signals import aggregate_daily_signal
from tillhouse.queries.inputs import read_signal, sales, read_table


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each raw sales column."""
    return profiling.profile_columns(sales(spark, data_dir))


def sales_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each of the three raw sales columns that daily revenue depends on."""
    columns_by_alias = {
        "null_date": "transaction_date",
        "null_price": "unit_price",
        "null_qty": "transaction_qty",
    }
    return profiling.null_counts(sales(spark, data_dir), columns_by_alias)


def date_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse success rate and range of the sale dates."""
    return profiling.profile_date_parsing(sales(spark, data_dir), "transaction_date")


def date_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per raw date string."""
    return profiling.date_value_counts(sales(spark, data_dir), "transaction_date")


def daily_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date coverage of the sales and search interest data."""
    return profiling.profile_date_coverage(
        {
            "sales": filter_accepted_sales(
                preaggregate_sales(sales(spark, data_dir))
            ).select("sale_date"),
            "signal": aggregate_daily_signal(read_signal(spark, data_dir), ELT).select(
                "trend_date"
            ),
        }
    )


def exact_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and 99th percentiles of price, quantity, line revenue and staged revenue."""
    staged_quantiles_df = profiling.profile_quantiles(
        read_table(spark, data_dir, "staged_sales"),
        {"staged_revenue": F.col("gross_revenue")},
    )
    return profiling.profile_quantiles(
        sales(spark, data_dir), _get_sale_measures()
    ).unionByName(staged_quantiles_df)


def preview_first_and_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ten rows of the sales file."""
    return profiling.head_and_tail(sales(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and 99th percentiles of price, quantity and line revenue per store."""
    return sketches.approx_quantiles(
        sales(spark, data_dir), "store_id", _get_sale_measures()
    )


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transaction IDs per day, per month and overall."""
    return sketches.approx_distinct_transactions(sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names that appear in at least 0.5% of sales, with approximate counts."""
    return sketches.approx_frequent_values(sales(spark, data_dir), "product_detail")


def _get_sale_measures() -> dict[str, Column]:
    return {
        "unit_price": F.col("unit_price"),
        "transaction_qty": F.col("transaction_qty"),
        "line_revenue": line_amount(),
    }
