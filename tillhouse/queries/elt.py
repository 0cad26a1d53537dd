"""Per-stage and end-to-end queries for the two ELT warehouses: wide table and star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import ELT
from tillhouse.operators import dimensions, marts
from tillhouse.operators.columns import create_summary_df
from tillhouse.operators.reports import unpivot_reports
from tillhouse.operators.screening import (
    filter_accepted_sales,
    filter_dated_sales,
    preaggregate_sales,
    exclude_merchandise,
)
from tillhouse.operators.signals import aggregate_daily_signal
from tillhouse.plans import elt_star, elt_wide, exports, flows, tables, validation
from tillhouse.queries.inputs import (
    read_signal,
    sales,
    get_sources,
    build_wide_rows,
    build_wide_summary,
)
from tillhouse.sources.lake import Lake


def elt_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources as raw tables, and return their manifest."""
    lake = Lake.temporary(spark)
    sources = get_sources(data_dir)
    elt_wide.load_raw(lake, sources.sales(spark), sources.signal(spark))
    return flows.warehouse_manifest(lake)


def elt_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalised fact table."""
    return elt_wide.build_fact(
        Lake.temporary(spark), sales(spark, data_dir), read_signal(spark, data_dir)
    )


def elt_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily revenue and search-interest mart."""
    mart_df = marts.build_daily_mart(build_wide_summary(spark, data_dir))
    return Lake.temporary(spark).warehouse.replace(tables.WIDE_DAILY_MART, mart_df)


def elt_daily_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard mart, aggregated by day and category label."""
    mart_df = marts.build_elt_category_mart(build_wide_rows(spark, data_dir))
    return Lake.temporary(spark).warehouse.replace(tables.WIDE_CATEGORY_MART, mart_df)


def elt_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide warehouse's date dimension, limited to dates that have fact rows."""
    dim_date_df = dimensions.date_dimension(
        filter_accepted_sales(preaggregate_sales(sales(spark, data_dir))),
        ELT.week_start,
    )
    return Lake.temporary(spark).warehouse.replace(tables.WIDE_DIM_DATE, dim_date_df)


def elt_wide_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide warehouse end to end, and return its manifest."""
    return flows.run_elt_wide(
        get_sources(data_dir), Lake.temporary(spark), report_format=None
    ).drop("column_names")


def elt_export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide fact table and its marts, export their nine reports, and return the reports unpivoted."""
    lake = Lake.temporary(spark)
    elt_wide.build_fact(lake, sales(spark, data_dir), read_signal(spark, data_dir))
    elt_wide.build_marts(lake)
    return unpivot_reports(exports.export_reports(lake, exports.wide_reports))


def elt_dim_signal_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema's daily search-interest dimension."""
    dim_signal_df = dimensions.build_signal_day_dimension(
        aggregate_daily_signal(read_signal(spark, data_dir), ELT)
    )
    return Lake.temporary(spark).warehouse.replace(
        tables.build_dim_signal_daily_spec(ELT), dim_signal_df
    )


def elt_star_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema's date dimension, which is derived before products are labelled."""
    non_merchandise_df = exclude_merchandise(
        preaggregate_sales(sales(spark, data_dir)), ELT
    )
    dim_date_df = dimensions.date_dimension(
        filter_dated_sales(non_merchandise_df), ELT.week_start
    )
    return Lake.temporary(spark).warehouse.replace(tables.DIM_DATE, dim_date_df)


def elt_star_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema's category dimension."""
    dim_category_df = dimensions.build_category_dimension(
        filter_accepted_sales(preaggregate_sales(sales(spark, data_dir)))
    )
    return Lake.temporary(spark).warehouse.replace(tables.DIM_CATEGORY, dim_category_df)


def elt_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, keeping the first row per transaction ID, and return the stored fact table."""
    return elt_star.build_star(
        Lake.temporary(spark), sales(spark, data_dir), read_signal(spark, data_dir)
    )


def elt_star_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to load the star schema without deduplicating, and return a one-row summary of the attempt."""
    attempt = elt_star.attempt_strict_load(
        Lake.temporary(spark), sales(spark, data_dir), read_signal(spark, data_dir)
    )
    return create_summary_df(spark, [attempt], elt_star.ATTEMPT_COLUMNS)


def elt_star_export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, export its ten reports, and return the reports unpivoted."""
    lake = Lake.temporary(spark)
    elt_star.build_star(lake, sales(spark, data_dir), read_signal(spark, data_dir))
    return unpivot_reports(exports.export_reports(lake, exports.elt_star_reports))


def elt_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw sales excluded from the fact table."""
    return validation.quarantine_rejected_sales(
        Lake.temporary(spark), sales(spark, data_dir)
    )
