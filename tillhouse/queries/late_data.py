"""Queries that load a table and then update it incrementally with late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import elt_star, elt_wide, late_data, star_corrections
from tillhouse.plans.extract import RAW_SALES
from tillhouse.queries.inputs import read_signal, sales, get_sources, read_table
from tillhouse.sources.lake import Lake
from tillhouse.specs import TableSpec

_LATE_SALES_TABLE = "late_sales"


def append_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving sales to the raw sales table and return the updated table."""
    lake = Lake.temporary(spark)
    raw_df = get_sources(data_dir).sales(spark)
    lake.warehouse.replace(TableSpec.like(RAW_SALES, raw_df), raw_df)
    return late_data.append_delivery(
        lake,
        read_table(spark, data_dir, _LATE_SALES_TABLE).drop("delivered_at"),
        _LATE_SALES_TABLE,
    )


def upsert_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving sales into the keyed sales table and return each row with its change type."""
    lake = Lake.temporary(spark)
    late_data.initialize_keyed_sales(lake, sales(spark, data_dir))
    return late_data.merge_corrections(
        lake, read_table(spark, data_dir, _LATE_SALES_TABLE), _LATE_SALES_TABLE
    )


def refresh_daily_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category mart after recomputing the dates affected by late-arriving sales."""
    lake = Lake.temporary(spark)
    elt_wide.build_fact(lake, sales(spark, data_dir), read_signal(spark, data_dir))
    elt_wide.build_marts(lake)
    return late_data.refresh_wide_warehouse(
        lake, read_table(spark, data_dir, _LATE_SALES_TABLE), _LATE_SALES_TABLE
    )


def elt_star_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ELT star schema's fact table after late inserts, updates and deletes, with each row's change type."""
    lake = Lake.temporary(spark)
    elt_star.build_star(lake, sales(spark, data_dir), read_signal(spark, data_dir))
    star_corrections.apply_corrections(
        lake, read_table(spark, data_dir, _LATE_SALES_TABLE), _LATE_SALES_TABLE
    )
    return star_corrections.read_corrected_fact(lake, _LATE_SALES_TABLE)


def upsert_signal_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last 90 days of pulls into the earlier ones and return the current reading per region and day."""
    lake = Lake.temporary(spark)
    pulls_df = read_table(spark, data_dir, "trend_pulls")
    pull_epoch_day = F.unix_date(F.col("pulled_at").cast("date"))
    is_recent = pull_epoch_day > F.lit(
        pulls_df.agg(F.max(pull_epoch_day) - 90).first()[0]
    )
    late_data.merge_signal_pulls(lake, pulls_df.filter(~is_recent))
    return late_data.merge_signal_pulls(lake, pulls_df.filter(is_recent))
