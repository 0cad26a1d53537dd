"""Readers for the input tables in a data directory, and two derived views shared by many queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import ELT
from tillhouse.operators.facts import summarize_wide_sales, build_wide_sales
from tillhouse.operators.signals import aggregate_daily_signal
from tillhouse.sources.inputs import Sources


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales."""
    return read_table(spark, data_dir, "raw_sales")


def read_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved search-interest time series."""
    return read_table(spark, data_dir, "raw_trends")


def get_sources(data_dir: str) -> Sources:
    """Return the raw sales and saved search-interest sources for an end-to-end run."""
    return Sources(
        get_table_path(data_dir, "raw_sales"), get_table_path(data_dir, "raw_trends")
    )


def build_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide fact rows without materialising them, for queries that need only a few columns."""
    return build_wide_sales(
        sales(spark, data_dir),
        aggregate_daily_signal(read_signal(spark, data_dir), ELT),
    )


def build_wide_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide fact aggregates, for queries that do not need row-level data."""
    return summarize_wide_sales(
        sales(spark, data_dir),
        aggregate_daily_signal(read_signal(spark, data_dir), ELT),
    )
