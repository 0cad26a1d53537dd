"""Star schema dimension builders and surrogate key lookups for fact tables.

Each dimension has at most one row per calendar day or label, regardless of sales volume, so surrogate
keys can safely be assigned in a single task. A dimension's size is checked before it is broadcast.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.config import ETL, OTHER_LABEL, Conventions, WeekStart
from tillhouse.functions.dates import calendar_columns, date_from_key
from tillhouse.operators.joins import (
    LookupJoinType,
    MaterializedTable,
    materialize_with_stats,
)
from tillhouse.operators.screening import filter_candidate_sales, preaggregate_sales
from tillhouse.operators.signals import join_by_day
from tillhouse.schemas import CALENDAR_COLUMNS, LABEL_COLUMN, ROW_ORDER_COLUMN
from tillhouse.scratch import materialize

DEFAULT_TREND_ID = 1


def sale_days(sales: DataFrame, conventions: Conventions) -> DataFrame:
    """Materialize the distinct (date, label) pairs of raw non-merchandise sales for the date and category dimensions."""
    date_labels = (
        filter_candidate_sales(preaggregate_sales(sales, conventions), conventions)
        .select("sale_date", LABEL_COLUMN)
        .distinct()
    )
    return materialize(date_labels, "sale-days").coalesce(1)


def with_surrogate_keys(
    dimension: DataFrame, id_column: str, order_by: str
) -> DataFrame:
    """Prepend a column of deterministic, consecutive surrogate keys starting at 1."""
    return dimension.select(
        F.row_number().over(Window.orderBy(order_by)).cast("bigint").alias(id_column),
        "*",
    )


def date_dimension(sales: DataFrame, week_start: WeekStart) -> DataFrame:
    """Build one row per distinct `sale_date`, with its date key and calendar columns. Gaps are not filled."""
    dates = sales.select("sale_date").distinct()
    return dates.withColumns(calendar_columns(F.col("sale_date"), week_start)).select(
        "date_key", "sale_date", *CALENDAR_COLUMNS
    )


def build_category_dimension(sales: DataFrame) -> DataFrame:
    """Assign surrogate keys to the distinct labels in alphabetical order. Null labels map to 'other'."""
    labels = sales.select(LABEL_COLUMN).fillna(OTHER_LABEL).distinct()
    return with_surrogate_keys(labels, "product_category_id", LABEL_COLUMN)


def build_signal_day_dimension(daily_signal: DataFrame) -> DataFrame:
    """Assign surrogate keys to the daily signal in date order."""
    return with_surrogate_keys(daily_signal, "trend_id", "trend_date")


def build_signal_value_dimension(
    sales: DataFrame, signal_columns: Sequence[str]
) -> DataFrame:
    """Assign surrogate keys to the distinct combinations of daily signal values, in order of first appearance."""
    combinations = sales.groupBy(*signal_columns).agg(
        F.min(ROW_ORDER_COLUMN).alias(ROW_ORDER_COLUMN)
    )
    return with_surrogate_keys(combinations, "trend_id", ROW_ORDER_COLUMN).drop(
        ROW_ORDER_COLUMN
    )


def with_category_id(
    sales: DataFrame, categories: MaterializedTable, how: LookupJoinType = "left"
) -> DataFrame:
    """Add `product_category_id` by joining to the category dimension on the label."""
    return categories.lookup(sales, [LABEL_COLUMN], how)


def with_signal_id_by_value(sales: DataFrame, signals: MaterializedTable) -> DataFrame:
    """Add `trend_id` from a `build_signal_value_dimension` table, using a null-safe join on the signal values."""
    join_key = F.struct(*signals.rows.drop("trend_id").columns).alias("_signal_values")
    signal_lookup = replace(signals, rows=signals.rows.select(join_key, "trend_id"))
    return signal_lookup.lookup(
        sales.select("*", join_key), ["_signal_values"], "left"
    ).drop("_signal_values")


def with_signal_id_by_date(sales: DataFrame, signals: DataFrame) -> DataFrame:
    """Add `trend_id` from a `build_signal_day_dimension` table by sale date. Unmatched dates get null."""
    return join_by_day(sales, signals.select("trend_id", "trend_date"))


def resolve_foreign_keys(
    staged: DataFrame, signals: DataFrame, labels: Sequence[str] = ETL.labels
) -> DataFrame:
    """Resolve dimension keys for sales from an external source, flagging rows that fall back to a default.

    Labels not in `labels` default to the ID of 'other', or to the smallest ID if no sale is
    'other'. Dates missing from the daily signal dimension default to its first row.
    """
    sales = staged.withColumns(
        {
            LABEL_COLUMN: F.col("product_category"),
            "sale_date": date_from_key(F.col("date_key")),
        }
    )
    known_label_sales = sales.filter(
        F.isnull(LABEL_COLUMN) | F.col(LABEL_COLUMN).isin(*labels, OTHER_LABEL)
    )
    category_id = F.col("product_category_id")
    categories = materialize_with_stats(
        build_category_dimension(known_label_sales),
        "categories",
        default_id=F.coalesce(
            F.min(F.when(F.col(LABEL_COLUMN) == OTHER_LABEL, category_id)),
            F.min(category_id),
        ),
    )
    return with_signal_id_by_date(with_category_id(sales, categories), signals).select(
        ROW_ORDER_COLUMN,
        "sale_date",
        F.coalesce(category_id, F.lit(categories.totals["default_id"])).alias(
            "product_category_id"
        ),
        F.isnull(category_id).alias("category_defaulted"),
        F.coalesce("trend_id", F.lit(DEFAULT_TREND_ID)).alias("trend_id"),
        F.isnull("trend_id").alias("trend_defaulted"),
    )
