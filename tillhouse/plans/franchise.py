"""Load franchise sales, which may lack a key and most columns, into an ETL star schema."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ETL, OTHER_LABEL, Conventions
from tillhouse.functions.dates import date_from_key
from tillhouse.operators import dimensions
from tillhouse.operators.columns import (
    conform_to_schema,
    add_missing_columns,
    require_columns,
    union_all,
)
from tillhouse.operators.dedup import first_per_key, key_source, with_transaction_key
from tillhouse.operators.joins import lookup
from tillhouse.plans import tables
from tillhouse.plans.star import StarSchema, materialize_dimensions, store_star
from tillhouse.plans.validation import repair_staged_sales
from tillhouse.schemas import (
    CALENDAR_COLUMNS,
    FACT_MEASURES,
    TRANSACTION_KEY,
    LABEL_COLUMN,
    ROW_ORDER_COLUMN,
)
from tillhouse.sources.lake import Lake

# A source date key may not be a valid date. Those sales are retained with a null date in partition 0.
DIM_DATE = replace(tables.DIM_DATE, not_null=CALENDAR_COLUMNS)
FACT = replace(
    tables.ETL_FACT,
    partition_by="if(date_key BETWEEN 1e7 AND 1e8 AND date_key % 10000 BETWEEN 101 AND 1231, date_key div 100, 0)",
)


def load_franchise_sales(
    lake: Lake, deliveries: Sequence[DataFrame], conventions: Conventions = ETL
) -> DataFrame:
    """Assign transaction keys, union the deliveries, apply data quality repairs, and overwrite the star schema.

    Each delivery is keyed by `transaction_id`, falling back to `transaction_sk` and then to row content.
    It must have `row_seq` (numbered across all deliveries), `transaction_date` and `date_key`. Missing calendar
    columns and measures default to 0 and missing signals to null. The source `product_category` is the label.

    Returns the stored fact table with its dimension attributes and each row's `row_seq` and `key_source`.
    """
    dimension_specs = [
        DIM_DATE,
        tables.DIM_CATEGORY,
        tables.build_dim_signal_values_spec(conventions),
    ]
    with lake.loading("load") as release:
        repaired = repair_staged_sales(
            lake,
            union_all(
                _conform_delivery(delivery, conventions) for delivery in deliveries
            ),
        )
        store_star(
            release, _build_star_schema(repaired, conventions), FACT, dimension_specs
        )
    fact = release.read(FACT.name).join(
        repaired.select(TRANSACTION_KEY, ROW_ORDER_COLUMN, "key_source"),
        TRANSACTION_KEY,
    )
    fact_with_dates = lookup(fact, release.read(DIM_DATE.name), ["date_key"])
    return lookup(
        fact_with_dates, release.read(tables.DIM_CATEGORY.name), ["product_category_id"]
    ).select(
        ROW_ORDER_COLUMN,
        "key_source",
        TRANSACTION_KEY,
        *DIM_DATE.columns,
        *tables.DIM_CATEGORY.columns,
        "trend_id",
        *FACT_MEASURES
    )


def _conform_delivery(delivery: DataFrame, conventions: Conventions) -> DataFrame:
    required_columns = {
        ROW_ORDER_COLUMN: "bigint",
        "transaction_date": "timestamp_ntz",
        "date_key": "string",
    }
    zero_default_columns = {
        **dict.fromkeys(CALENDAR_COLUMNS, "int"),
        **dict.fromkeys(FACT_MEASURES, "double"),
    }
    null_default_columns = {
        "product_category": "string",
        **dict.fromkeys(conventions.signal_columns, "double"),
    }
    keyed_sales = with_transaction_key(
        require_columns(delivery, required_columns, "a franchise delivery")
    )
    sales_with_defaults = add_missing_columns(
        keyed_sales,
        {
            **dict.fromkeys(zero_default_columns, 0),
            **dict.fromkeys(null_default_columns),
        },
    )
    schema = {
        TRANSACTION_KEY: "string",
        "key_source": "string",
        **required_columns,
        **zero_default_columns,
        **null_default_columns,
    }
    return conform_to_schema(
        sales_with_defaults.withColumn("key_source", F.lit(key_source(delivery))),
        schema,
    )


def _build_star_schema(repaired: DataFrame, conventions: Conventions) -> StarSchema:
    sales = repaired.withColumn(
        LABEL_COLUMN, F.coalesce("product_category", F.lit(OTHER_LABEL))
    )
    dim_category, dim_signal = materialize_dimensions(
        dimensions.build_category_dimension(sales),
        dimensions.build_signal_value_dimension(sales, conventions.signal_columns),
    )
    dim_date = first_per_key(sales, ["date_key"]).withColumn(
        "sale_date", date_from_key(F.col("date_key"))
    )
    return StarSchema(
        fact=dimensions.with_signal_id_by_value(
            dimensions.with_category_id(sales, dim_category), dim_signal
        ),
        dimensions={
            "date_key": dim_date,
            "product_category_id": dim_category.rows,
            "trend_id": dim_signal.rows,
        },
    )
