"""Incrementally update stored tables with late-arriving data.

Each job writes roughly as many rows as its delivery contains and publishes atomically, so an interrupted
job leaves its tables intact. Each table tracks the names of applied deliveries, so jobs are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ELT, Conventions
from tillhouse.functions.dates import date_key
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.dimensions import date_dimension
from tillhouse.operators.facts import build_wide_sales
from tillhouse.operators.grouping import reduce_by_key
from tillhouse.operators.marts import build_daily_mart, build_elt_category_mart
from tillhouse.plans import tables
from tillhouse.plans.extract import RAW_SALES
from tillhouse.schemas import (
    LABEL_COLUMN,
    RAW_SALE_SCHEMA,
    ROW_ORDER_COLUMN,
    SALE_SCHEMA,
    SALE_DETAILS_SCHEMA,
)
from tillhouse.scratch import write_copy
from tillhouse.sources.lake import Lake
from tillhouse.sources.merge import combined
from tillhouse.sources.store import Release
from tillhouse.specs import MergeRule, TableSpec, to_ddl

KEYED_SALES = "keyed_sales"
SALES_WITHOUT_ID = TableSpec(
    "quarantine_sales_without_id", {**RAW_SALE_SCHEMA, "delivered_at": "timestamp_ntz"}
)
CURRENT_SIGNAL = "current_signal"

# Rows from the initial load have a null `delivered_at`. Updates preserve the initial values in `original`.
_SALE_DETAILS_SQL = ", ".join(SALE_DETAILS_SCHEMA)
_KEYED_SALES_SPEC = TableSpec(
    KEYED_SALES,
    {**SALES_WITHOUT_ID.columns, "original": f"struct<{to_ddl(SALE_DETAILS_SCHEMA)}>"},
    merge_rule=MergeRule(
        ["transaction_id"],
        precedence=f"struct(delivered_at, {ROW_ORDER_COLUMN}, {_SALE_DETAILS_SQL})",
        totals={
            "original": f"max(if(delivered_at IS NULL, struct({_SALE_DETAILS_SQL}), original))"
        },
    ),
)
_CURRENT_SIGNAL_MERGE_RULE = MergeRule(
    ["geo", "trend_date"], precedence="struct(ispartial <=> false, pulled_at, pull_id)"
)


def get_latest_records(delivery: DataFrame) -> DataFrame:
    """Return the latest record per ID, by delivery time and then file order. Rows with a null ID are dropped."""
    return _deduplicate_by_id(
        delivery, F.desc("delivered_at"), F.desc(ROW_ORDER_COLUMN)
    )


def append_delivery(
    lake: Lake, delivery: DataFrame, delivery_name: str, table_name: str = RAW_SALES
) -> DataFrame:
    """Idempotently append a delivery by column name and return the table. An unknown column fails the load."""
    with lake.loading("load", delivery=delivery_name) as release:
        if release.claim(table_name, delivery_name):
            release.append(table_name, delivery)
    return release.read(table_name)


def initialize_keyed_sales(lake: Lake, sales: DataFrame) -> None:
    """Initialize the merge target for corrections with the first record per ID."""
    initial_sales = sales.withColumns(
        {"delivered_at": F.lit(None), "original": F.lit(None)}
    )
    deduplicated = _deduplicate_by_id(initial_sales, ROW_ORDER_COLUMN)
    with lake.loading("load") as release:
        release.replace_all(
            [
                (_KEYED_SALES_SPEC, deduplicated),
                (SALES_WITHOUT_ID, initial_sales.filter(F.isnull("transaction_id"))),
            ]
        )


def merge_corrections(lake: Lake, delivery: DataFrame, delivery_name: str) -> DataFrame:
    """Upsert late and corrected sales into the keyed table and return it.

    The latest record by delivery time and then file order takes precedence, regardless of the order
    in which deliveries are merged. `change_kind` compares each row with the initial load.
    """
    corrections = delivery.select(*SALES_WITHOUT_ID.columns)
    with lake.loading("merge", delivery=delivery_name) as release:
        if release.claim(KEYED_SALES, delivery_name):
            null_id_sales = corrections.filter(F.isnull("transaction_id"))
            release.append_all(
                {
                    KEYED_SALES: get_latest_records(corrections),
                    SALES_WITHOUT_ID.name: null_id_sales,
                }
            )

    change_kind = (
        F.when(
            F.isnull("delivered_at")
            | F.equal_null("original", F.struct(*SALE_DETAILS_SCHEMA)),
            "unchanged",
        )
        .when(F.isnull("original"), "inserted")
        .otherwise("updated")
    )
    return release.read(KEYED_SALES).select(
        *SALE_SCHEMA, change_kind.alias("change_kind")
    )


def merge_signal_pulls(lake: Lake, signal_pulls: DataFrame) -> DataFrame:
    """Upsert downloads into the current signal table, keyed by region and day, and return it.

    A reading for a complete day takes precedence, followed by the latest download. Rows are replaced in full.
    """
    merge_keys = _CURRENT_SIGNAL_MERGE_RULE.keys
    changes = combined(
        signal_pulls.filter(F.isnotnull("geo")).select(
            *merge_keys, *signal_pulls.drop(*merge_keys).columns
        ),
        _CURRENT_SIGNAL_MERGE_RULE,
    )
    with lake.loading("merge") as release:
        release.create_if_absent(
            TableSpec.like(
                CURRENT_SIGNAL, changes, merge_rule=_CURRENT_SIGNAL_MERGE_RULE
            )
        )
        release.append(CURRENT_SIGNAL, changes)
    return release.read(CURRENT_SIGNAL)


def refresh_wide_warehouse(
    lake: Lake,
    late_sales: DataFrame,
    delivery_name: str,
    conventions: Conventions = ELT,
) -> DataFrame:
    """Idempotently add late sales to the wide warehouse, with the same result as a full rebuild.

    The raw sales, fact table, dimensions and marts are updated in one release; tables missing from the
    lake are skipped. Distinct counts and rounded means are non-additive, so mart rows for the affected
    dates are recomputed from the fact table, reading only the affected month partitions.

    Returns the category mart, with the affected dates flagged as `refreshed`.
    """
    with lake.loading("refresh", delivery=delivery_name) as release:
        valid_sales = build_wide_sales(
            late_sales, release.read(tables.WIDE_DIM_SIGNAL_NAME), conventions
        )
        fact_rows = valid_sales.select(
            *tables.build_wide_fact_spec(conventions).columns
        )
        staged = write_copy(fact_rows, "late-sales", days=F.collect_set("date_key"))
        date_keys = list(staged.totals["days"])
        if release.claim(tables.WIDE_FACT_NAME, delivery_name):
            raw_sales = late_sales.drop("delivered_at")
            _append_to_existing_tables(
                release, {tables.WIDE_FACT_NAME: staged.rows, RAW_SALES: raw_sales}
            )
            _refresh_days(release, date_keys, conventions)
        staged.discard()
    return release.read(tables.WIDE_CATEGORY_MART.name).withColumn(
        "refreshed", date_key(F.col("sale_date")).isin(date_keys)
    )


def _deduplicate_by_id(sales: DataFrame, *order_by: str | Column) -> DataFrame:
    sales_with_id = sales.filter(F.isnotnull("transaction_id"))
    keys = ["transaction_id"]
    return reduce_by_key(
        sales_with_id, keys, lambda df: first_per_key(df, keys, order_by)
    )


def _refresh_days(
    release: Release, date_keys: list[int], conventions: Conventions
) -> None:
    fact = release.read(
        tables.WIDE_FACT_NAME, {key // 100 for key in date_keys}
    ).filter(F.col("date_key").isin(date_keys))
    rows_by_table = {
        tables.WIDE_DAILY_MART.name: build_daily_mart(fact),
        tables.WIDE_CATEGORY_MART.name: build_elt_category_mart(fact),
    }
    dimensions = {
        tables.WIDE_DIM_DATE.name: date_dimension(fact, conventions.week_start),
        tables.WIDE_DIM_CATEGORY.name: fact.select(LABEL_COLUMN).distinct(),
    }
    for name in dimensions.keys() & release.table_names():
        rows_by_table[name] = dimensions[name].subtract(release.read(name))
    _append_to_existing_tables(release, rows_by_table)


def _append_to_existing_tables(
    release: Release, rows_by_table: dict[str, DataFrame]
) -> None:
    release.append_all(
        {
            name: df
            for name, df in rows_by_table.items()
            if name in release.table_names()
        }
    )
