"""Standard sales reports.

Each report accepts either fact rows or a much smaller pre-aggregated summary from `summarize` or
`facts.summarize_sales`, so a job that runs several reports only needs to scan the fact table once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_scaled
from tillhouse.operators.columns import stack, union_all
from tillhouse.schemas import FACT_MEASURES, LABEL_COLUMN, SALES_COUNT_COLUMN

# Key columns that uniquely identify a row in each report.
REPORT_KEYS = {
    "total_revenue": (),
    "revenue_by_month": ("year", "month"),
    "revenue_by_category": (LABEL_COLUMN,),
    "unit_revenue_by_category": (LABEL_COLUMN,),
    "weekend_vs_weekday": ("is_weekend",),
    "top_revenue_days": ("sale_date",),
    "daily_signal_vs_revenue": ("sale_date",),
    "category_signal_vs_revenue": (LABEL_COLUMN,),
    "join_integrity": (),
    "monthly_category_revenue": ("year", "month", LABEL_COLUMN),
    "daily_category_report": ("sale_date", "product_category"),
}


def summarize(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the fact table to a row count and measure sums per key. Fact measures are never null."""
    sums = [F.sum(measure).alias(measure) for measure in FACT_MEASURES]
    return fact_df.groupBy(*keys).agg(F.count("*").alias(SALES_COUNT_COLUMN), *sums)


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return the total revenue, which is null if there are no sales."""
    return sales.agg(_revenue_sum("total_revenue"))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return the transaction count and revenue per calendar month, in chronological order."""
    return (
        sales.groupBy("year", "month")
        .agg(_transaction_count(sales), _revenue_sum())
        .orderBy("year", "month")
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Return the transaction count, revenue and average transaction value per label, highest revenue first."""
    return _aggregate_sales_by(sales, LABEL_COLUMN).orderBy(
        F.desc("revenue"), LABEL_COLUMN
    )


def unit_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Return each label's average revenue per unit, not weighted by quantity, highest first."""
    avg_unit_revenue = round_scaled(_mean(sales, "rev_per_unit"), 3).alias(
        "avg_rev_per_unit"
    )
    return (
        sales.groupBy(LABEL_COLUMN)
        .agg(avg_unit_revenue)
        .orderBy(F.desc("avg_rev_per_unit"), LABEL_COLUMN)
    )


def weekend_vs_weekday(sales: DataFrame) -> DataFrame:
    """Return the transaction count, revenue and average transaction value for weekdays and weekends."""
    return _aggregate_sales_by(sales, "is_weekend").orderBy("is_weekend")


def top_revenue_days(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` days by rounded revenue, breaking ties by earliest date."""
    return (
        sales.groupBy("sale_date")
        .agg(_revenue_sum())
        .orderBy(F.desc("revenue"), "sale_date")
        .limit(k)
    )


def daily_signal_vs_revenue(
    sales: DataFrame, distinct_count: Column | None = None
) -> DataFrame:
    """Return daily revenue and the average search interest for the products sold, ordered by date.

    Args:
        distinct_count: optional aggregate expression that counts distinct transactions, output as `n_unique_tx`.
    """
    counts = (
        [_transaction_count(sales)]
        if distinct_count is None
        else [_transaction_count(sales), distinct_count.alias("n_unique_tx")]
    )
    return (
        sales.groupBy("sale_date")
        .agg(*counts, _revenue_sum("daily_revenue"), _avg_search_interest(sales))
        .orderBy("sale_date")
    )


def category_signal_vs_revenue(sales: DataFrame) -> DataFrame:
    """Return each label's search interest (averaged over its sales) and revenue, highest interest first."""
    return (
        sales.groupBy(LABEL_COLUMN)
        .agg(_avg_search_interest(sales), _revenue_sum())
        .orderBy(F.desc("avg_trend_for_product"), LABEL_COLUMN)
    )


def monthly_category_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per month and label, highest revenue first within each month."""
    return (
        sales.groupBy("year", "month", LABEL_COLUMN)
        .agg(_revenue_sum())
        .orderBy("year", "month", F.desc("revenue"), LABEL_COLUMN)
    )


def daily_category_report(mart_df: DataFrame) -> DataFrame:
    """Select the dashboard columns from a daily category mart, ordered by date and label."""
    keys = REPORT_KEYS["daily_category_report"]
    metric_columns = (
        "n_transactions",
        "total_qty",
        "daily_revenue",
        "avg_revenue_per_tx",
        "avg_trend_for_product",
    )
    return mart_df.select(
        *keys, *metric_columns, "is_weekend", "year", "month", "day_of_week"
    ).orderBy(*keys)


def unpivot_reports(
    reports: Mapping[str, DataFrame],
    keys_by_report: Mapping[str, Sequence[str]] = REPORT_KEYS,
) -> DataFrame:
    """Unpivot reports into one table of `report`, `row_key`, `measure` and `value`, for comparing runs."""

    def unpivot_report(name: str, report_df: DataFrame) -> DataFrame:
        keys = keys_by_report[name]
        row_key = F.concat_ws("|", *(F.col(key).cast("string") for key in keys))
        values = {
            column: {"value": F.col(column).cast("double")}
            for column in report_df.columns
            if column not in keys
        }
        return report_df.select(
            F.lit(name).alias("report"),
            row_key.alias("row_key"),
            stack("measure", values),
        )

    return union_all(
        unpivot_report(name, report_df) for name, report_df in reports.items()
    )


def row_count(sales: DataFrame) -> Column:
    """Return an aggregate expression that counts fact rows, whether or not `sales` is pre-aggregated."""
    return (
        F.sum(SALES_COUNT_COLUMN)
        if SALES_COUNT_COLUMN in sales.columns
        else F.count("*")
    )


def _aggregate_sales_by(sales: DataFrame, key: str) -> DataFrame:
    avg_revenue_per_tx = round_scaled(_mean(sales, "gross_revenue")).alias(
        "avg_revenue_per_tx"
    )
    return sales.groupBy(key).agg(
        _transaction_count(sales), _revenue_sum(), avg_revenue_per_tx
    )


def _transaction_count(sales: DataFrame) -> Column:
    return row_count(sales).alias("n_transactions")


def _revenue_sum(alias: str = "revenue") -> Column:
    return round_scaled(F.sum("gross_revenue")).alias(alias)


def _avg_search_interest(sales: DataFrame) -> Column:
    return round_scaled(_mean(sales, "trend_for_product")).alias(
        "avg_trend_for_product"
    )


def _mean(sales: DataFrame, measure: str) -> Column:
    return F.sum(measure) / row_count(sales)
