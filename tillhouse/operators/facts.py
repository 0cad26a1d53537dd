"""Fact builders for raw sales. Row-level transforms need no shuffle, so they also support streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ELT, Conventions
from tillhouse.functions.dates import calendar_columns
from tillhouse.functions.measures import line_revenue, revenue_per_unit
from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.columns import require_columns
from tillhouse.operators.joins import MaterializedTable
from tillhouse.operators.screening import (
    filter_accepted_sales,
    filter_dated_sales,
    preaggregate_sales,
)
from tillhouse.operators.signals import with_signal
from tillhouse.schemas import TRANSACTION_KEY, SALES_COUNT_COLUMN


def with_fact_columns(sales: DataFrame, conventions: Conventions = ELT) -> DataFrame:
    """Add the string transaction key, calendar columns and revenue measures to sales with a `sale_date`."""
    require_columns(sales, ["transaction_id"], "the sales source")
    return sales.withColumns(
        {
            TRANSACTION_KEY: F.col("transaction_id").cast("string"),
            **calendar_columns(F.col("sale_date"), conventions.week_start),
            **_revenue_measures(sales, conventions),
            "unit_price": finite_or_null(F.col("unit_price")),
            "transaction_qty": finite_or_null(F.col("transaction_qty")),
        }
    )


def build_priced_sales(sales: DataFrame, conventions: Conventions = ELT) -> DataFrame:
    """Filter to accepted sales and add the fact columns, keeping duplicates and source columns."""
    return with_fact_columns(filter_accepted_sales(sales, conventions), conventions)


def build_wide_sales(
    sales: DataFrame,
    daily_signal: DataFrame | MaterializedTable,
    conventions: Conventions = ELT,
) -> DataFrame:
    """Build all wide fact columns by enriching `build_priced_sales` output with daily search interest."""
    return with_signal(
        build_priced_sales(sales, conventions), daily_signal, conventions
    )


def summarize_sales(sales: DataFrame, conventions: Conventions = ELT) -> DataFrame:
    """Compute `build_priced_sales` totals as a few rows per day and label, without building row-level facts."""
    totals = {
        name: F.sum(measure)
        for name, measure in _revenue_measures(sales, conventions).items()
    }
    accepted_sales = filter_accepted_sales(
        preaggregate_sales(sales, conventions, **totals), conventions
    )
    return accepted_sales.withColumns(
        calendar_columns(F.col("sale_date"), conventions.week_start)
    )


def summarize_wide_sales(
    sales: DataFrame, daily_signal: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Add daily search interest to `summarize_sales` output. `trend_for_product` is a sum, like the other measures."""
    summary = with_signal(
        summarize_sales(sales, conventions), daily_signal, conventions
    )
    return summary.withColumn(
        "trend_for_product", F.col("trend_for_product") * F.col(SALES_COUNT_COLUMN)
    )


def build_store_sales(sales: DataFrame) -> DataFrame:
    """Filter to sales with a store ID and date and add `revenue`, keeping merchandise and duplicates."""
    return filter_dated_sales(sales.filter(F.isnotnull("store_id"))).withColumn(
        "revenue", line_revenue()
    )


def _revenue_measures(sales: DataFrame, conventions: Conventions) -> dict[str, Column]:
    require_columns(sales, ["unit_price", "transaction_qty"], "the sales source")
    revenue = line_revenue()
    quantity = finite_or_null(F.col("transaction_qty"))
    unit_revenue = revenue_per_unit(
        revenue, quantity, include_refunds=conventions.refunds_have_unit_revenue
    )
    return {"gross_revenue": revenue, "rev_per_unit": unit_revenue}
