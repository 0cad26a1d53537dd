"""Table specs for the three warehouses. Tables with signal columns derive them from the conventions."""

from dataclasses import replace

from tillhouse.config import Conventions
from tillhouse.schemas import (
    CALENDAR_COLUMNS,
    FACT_MEASURES,
    TRANSACTION_KEY,
    LABEL_COLUMN,
)
from tillhouse.specs import MergeRule, PartitionColumn, TableSpec

# Fact tables are partitioned by month (yyyyMM) so refreshes and date-bounded reports can prune partitions.
# The partition value is exposed to SQL as `month_key`.
MONTH_PARTITION_EXPR = "date_key div 100"
MONTH_KEY = "month_key"

_CALENDAR_SCHEMA = dict.fromkeys(CALENDAR_COLUMNS, "int")
_MEASURES_SCHEMA = dict.fromkeys(FACT_MEASURES, "double")
_PRICE_AND_QUANTITY_SCHEMA = {"unit_price": "double", "transaction_qty": "double"}
_STAR_KEYS_SCHEMA = {
    TRANSACTION_KEY: "string",
    "date_key": "bigint",
    "product_category_id": "bigint",
    "trend_id": "bigint",
}


def _build_signal_schema(conventions: Conventions) -> dict[str, str]:
    return dict.fromkeys(conventions.signal_columns, "double")


DIM_DATE = TableSpec(
    "dim_date",
    {"date_key": "bigint", "sale_date": "date", **_CALENDAR_SCHEMA},
    primary_key=("date_key",),
    not_null=("sale_date", *CALENDAR_COLUMNS),
)
DIM_CATEGORY = TableSpec(
    "dim_product_category",
    {"product_category_id": "bigint", LABEL_COLUMN: "string"},
    primary_key=("product_category_id",),
    unique=((LABEL_COLUMN,),),
    not_null=(LABEL_COLUMN,),
)

ETL_FACT = TableSpec(
    "fact_sales",
    {**_STAR_KEYS_SCHEMA, **_MEASURES_SCHEMA},
    partition_by=MONTH_PARTITION_EXPR,
    partition_column=PartitionColumn(MONTH_KEY),
    primary_key=(TRANSACTION_KEY,),
    not_null=("date_key", "product_category_id", "trend_id"),
    foreign_keys={
        "date_key": DIM_DATE.name,
        "product_category_id": DIM_CATEGORY.name,
        "trend_id": "dim_trend",
    },
)
ETL_MART = TableSpec(
    "mart_daily_category_sales",
    {
        "sale_date": "date",
        "product_category": "string",
        **_CALENDAR_SCHEMA,
        "n_transactions": "bigint",
        "total_qty": "double",
        "daily_revenue": "double",
        "avg_revenue_per_tx": "double",
        "avg_trend_for_product": "double",
        "trend_avg_overall": "double",
        "trend_max_overall": "double",
    },
)

ELT_FACT = replace(
    ETL_FACT,
    columns={**_STAR_KEYS_SCHEMA, **_PRICE_AND_QUANTITY_SCHEMA, **_MEASURES_SCHEMA},
    merge_rule=MergeRule([TRANSACTION_KEY], deleted_if="product_category_id IS NULL"),
    not_null=("date_key", "product_category_id"),
    foreign_keys={**ETL_FACT.foreign_keys, "trend_id": "dim_trend_daily"},
)

WIDE_FACT_NAME = "elt_fact_sales"
WIDE_DIM_SIGNAL_NAME = "elt_dim_trend_daily"
WIDE_DIM_DATE = TableSpec("elt_dim_date", DIM_DATE.columns)
WIDE_DIM_CATEGORY = TableSpec("elt_dim_product_category", {LABEL_COLUMN: "string"})
WIDE_DAILY_MART = TableSpec(
    "elt_daily_sales_trend",
    {
        "sale_date": "date",
        "n_transactions": "bigint",
        "daily_revenue": "double",
        "avg_trend_for_product": "double",
    },
    merge_rule=MergeRule(["sale_date"]),
)
WIDE_CATEGORY_MART = TableSpec(
    "elt_daily_category_sales_trend",
    ETL_MART.columns,
    merge_rule=MergeRule(["sale_date", "product_category"]),
)


def build_dim_signal_values_spec(conventions: Conventions) -> TableSpec:
    """Build the spec for the ETL star schema's search-interest dimension, unique by signal values with no date."""
    return TableSpec(
        ETL_FACT.foreign_keys["trend_id"],
        {"trend_id": "bigint", **_build_signal_schema(conventions)},
        primary_key=("trend_id",),
        unique=(conventions.signal_columns,),
    )


def build_dim_signal_daily_spec(conventions: Conventions) -> TableSpec:
    """Build the spec for the ELT star schema's search-interest dimension, with one row per day."""
    return TableSpec(
        ELT_FACT.foreign_keys["trend_id"],
        {
            "trend_id": "bigint",
            "trend_date": "date",
            **_build_signal_schema(conventions),
        },
        primary_key=("trend_id",),
        unique=(("trend_date",),),
        not_null=("trend_date",),
    )


def build_wide_dim_signal_spec(conventions: Conventions) -> TableSpec:
    """Build the spec for the wide warehouse's daily search-interest dimension."""
    return TableSpec(
        WIDE_DIM_SIGNAL_NAME,
        {"trend_date": "date", **_build_signal_schema(conventions)},
    )


def build_wide_fact_spec(conventions: Conventions) -> TableSpec:
    """Build the spec for the denormalised fact table, which reports query without joins."""
    columns = {
        TRANSACTION_KEY: "string",
        "sale_date": "date",
        "date_key": "bigint",
        **_CALENDAR_SCHEMA,
        LABEL_COLUMN: "string",
        **_PRICE_AND_QUANTITY_SCHEMA,
        "gross_revenue": "double",
        "rev_per_unit": "double",
        **_build_signal_schema(conventions),
        "trend_for_product": "double",
    }
    month_column = PartitionColumn(
        MONTH_KEY, {"year": f"{MONTH_KEY} div 100", "month": f"{MONTH_KEY} % 100"}
    )
    return TableSpec(
        WIDE_FACT_NAME,
        columns,
        partition_by=MONTH_PARTITION_EXPR,
        partition_column=month_column,
    )
