"""Load enriched sales into the ETL star schema and its dashboard mart."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ETL, OTHER_LABEL, Conventions
from tillhouse.operators import dimensions
from tillhouse.operators.columns import add_missing_columns, require_columns
from tillhouse.operators.dedup import with_transaction_key
from tillhouse.operators.marts import build_etl_category_mart
from tillhouse.plans import tables
from tillhouse.plans.star import StarSchema, materialize_dimensions, store_star
from tillhouse.schemas import (
    CALENDAR_COLUMNS,
    FACT_MEASURES,
    LABEL_COLUMN,
    ROW_ORDER_COLUMN,
)
from tillhouse.scratch import materialize
from tillhouse.sources.lake import Lake


def load_star(
    lake: Lake, enriched_sales: DataFrame, conventions: Conventions = ETL
) -> DataFrame:
    """Atomically overwrite the three dimensions, the fact table and the mart, and return the stored fact table.

    Sales are scanned twice: once to aggregate by day and label for the mart and all dimensions, and once
    for the fact table. Key constraints are validated on the written files. A load that violates one is
    logged and publishes nothing.
    """
    dimension_specs = [
        tables.DIM_DATE,
        tables.DIM_CATEGORY,
        tables.build_dim_signal_values_spec(conventions),
    ]
    # Signals are constant within a day, so min() returns that day's value.
    dimension_aggs = [
        F.min(name).alias(name)
        for name in (ROW_ORDER_COLUMN, *conventions.signal_columns)
    ]
    with lake.loading("load") as release:
        sales = _with_defaults(enriched_sales, conventions)
        daily_sales = materialize(
            build_etl_category_mart(sales, *dimension_aggs), "sale-days"
        ).coalesce(1)
        star = _model_star(
            sales,
            daily_sales.withColumnRenamed("product_category", LABEL_COLUMN),
            conventions,
        )
        store_star(
            release,
            star,
            tables.ETL_FACT,
            dimension_specs,
            marts=[(tables.ETL_MART, daily_sales)],
        )
    return release.read(tables.ETL_FACT.name)


def publish_mart(lake: Lake, enriched_sales: DataFrame) -> DataFrame:
    """Overwrite only the dashboard mart, export it as CSV, and return the stored mart."""
    mart = lake.warehouse.replace(
        tables.ETL_MART, build_etl_category_mart(enriched_sales)
    )
    export_mart(lake)
    return mart


def export_mart(lake: Lake) -> None:
    """Export the stored mart as CSV, sorted by date and category."""
    mart = lake.warehouse.read(tables.ETL_MART.name).orderBy(
        "sale_date", "product_category"
    )
    lake.exports.replace(replace(tables.ETL_MART, file_format="csv"), mart)


def _model_star(
    sales: DataFrame, days: DataFrame, conventions: Conventions
) -> StarSchema:
    dim_category, dim_signal = materialize_dimensions(
        dimensions.build_category_dimension(days),
        dimensions.build_signal_value_dimension(days, conventions.signal_columns),
    )
    return StarSchema(
        fact=dimensions.with_signal_id_by_value(
            dimensions.with_category_id(sales, dim_category), dim_signal
        ),
        dimensions={
            "date_key": dimensions.date_dimension(days, conventions.week_start),
            "product_category_id": dim_category.rows,
            "trend_id": dim_signal.rows,
        },
    )


def _with_defaults(enriched_sales: DataFrame, conventions: Conventions) -> DataFrame:
    """Derive the transaction key and default missing columns: 0 for measures, null for signals and quantity."""
    require_columns(
        enriched_sales,
        [ROW_ORDER_COLUMN, "sale_date", "date_key", *CALENDAR_COLUMNS],
        "the enriched sales",
    )
    null_defaults = dict.fromkeys(
        ["transaction_qty", *conventions.signal_columns], F.lit(None).cast("double")
    )
    defaults = {
        **dict.fromkeys(FACT_MEASURES, 0.0),
        **null_defaults,
        LABEL_COLUMN: OTHER_LABEL,
    }
    return add_missing_columns(with_transaction_key(enriched_sales), defaults).fillna(
        {LABEL_COLUMN: OTHER_LABEL}
    )
