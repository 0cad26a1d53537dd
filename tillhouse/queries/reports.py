"""Standard reports computed directly from the raw tables using the ELT pipeline's conventions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import reports
from tillhouse.operators.facts import summarize_sales
from tillhouse.plans import elt_star
from tillhouse.queries.elt import elt_daily_category_mart
from tillhouse.queries.inputs import (
    read_signal,
    sales,
    build_wide_rows,
    build_wide_summary,
)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of all accepted sales."""
    return reports.total_revenue(summarize_sales(sales(spark, data_dir)))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and revenue per month."""
    return reports.revenue_by_month(summarize_sales(sales(spark, data_dir)))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, revenue and average transaction value per category."""
    return reports.revenue_by_category(summarize_sales(sales(spark, data_dir)))


def unit_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per unit for each category."""
    return reports.unit_revenue_by_category(summarize_sales(sales(spark, data_dir)))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday sales."""
    return reports.weekend_vs_weekday(summarize_sales(sales(spark, data_dir)))


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the highest revenue."""
    return reports.top_revenue_days(summarize_sales(sales(spark, data_dir)))


def daily_signal_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and the average search interest for the products sold."""
    return reports.daily_signal_vs_revenue(
        build_wide_rows(spark, data_dir), F.count_distinct("transaction_id")
    )


def category_signal_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and average search interest per category."""
    return reports.category_signal_vs_revenue(build_wide_summary(spark, data_dir))


def join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched fact rows for each dimension of the star schema."""
    return elt_star.model_star(
        sales(spark, data_dir), read_signal(spark, data_dir)
    ).join_integrity()


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month and category, deduplicating by transaction ID as the star schema does."""
    return reports.monthly_category_revenue(
        elt_star.deduplicate_accepted_sales(sales(spark, data_dir))
    )


def daily_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily dashboard metrics per category from the materialized mart."""
    return reports.daily_category_report(elt_daily_category_mart(spark, data_dir))
