"""Operators that aggregate the search-interest series to a daily grain and join it to sales."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import Conventions
from tillhouse.functions.measures import (
    zero_if_null,
    select_by_label,
    row_max,
    row_mean,
)
from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.columns import require_columns, resolve_date_column
from tillhouse.operators.joins import MaterializedTable, materialize_with_stats
from tillhouse.schemas import LABEL_COLUMN


def aggregate_daily_signal(readings: DataFrame, conventions: Conventions) -> DataFrame:
    """Average each keyword per `trend_date`, and add `trend_avg` and `trend_max` across the keywords.

    Readings without a valid date are dropped. Duplicate and partial readings are included.
    """
    keywords = conventions.keywords
    null_as_zero = conventions.missing_signal_is_zero
    keyword_means = [F.col(keyword) for keyword in keywords]
    return (
        resolve_date_column(
            require_columns(readings, keywords, "the search-interest series")
        )
        .filter(F.isnotnull("trend_date"))
        .groupBy("trend_date")
        .agg(
            *(
                F.avg(finite_or_null(F.col(keyword).try_cast("double"))).alias(keyword)
                for keyword in keywords
            )
        )
        .withColumn("trend_avg", row_mean(keyword_means, null_as_zero=null_as_zero))
        .withColumn("trend_max", row_max(keyword_means, null_as_zero=null_as_zero))
    )


def join_by_day(
    df: DataFrame,
    daily_table: DataFrame | MaterializedTable,
    date_column: str = "sale_date",
) -> DataFrame:
    """Left join a table that has one row per `trend_date`. Its columns are null for unmatched dates.

    The table is materialized with size statistics, unless it already is. A century of data takes about
    3 MB, so it is normally broadcast and a high-volume day cannot skew the join.
    """
    materialized = (
        daily_table
        if isinstance(daily_table, MaterializedTable)
        else materialize_with_stats(daily_table, "days")
    )
    return replace(
        materialized,
        rows=materialized.rows.withColumnRenamed("trend_date", date_column),
    ).lookup(df, [date_column], "left")


def with_signal(
    sales: DataFrame,
    daily_signal: DataFrame | MaterializedTable,
    conventions: Conventions,
) -> DataFrame:
    """Join the daily signals to labelled sales, and add the signal for each sale's label as `trend_for_product`."""
    product_signal = select_by_label(F.col(LABEL_COLUMN), conventions.keywords)
    if not conventions.missing_signal_is_zero:
        product_signal = F.coalesce(product_signal, "trend_avg")
    return join_by_day(sales, daily_signal).withColumn(
        "trend_for_product", zero_if_null(product_signal)
    )
