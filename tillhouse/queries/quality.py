"""Data quality queries for validating staged sales and analyzing resent records."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.resends import link_resends
from tillhouse.config import ELT
from tillhouse.operators import dimensions
from tillhouse.operators.dedup import find_key_conflicts
from tillhouse.operators.quality import BASIC_RULES
from tillhouse.operators.signals import aggregate_daily_signal
from tillhouse.plans import validation
from tillhouse.queries.inputs import read_signal, sales, read_table
from tillhouse.schemas import SALE_DETAILS_SCHEMA
from tillhouse.sources.lake import Lake


def quality_suite_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair staged sales with two passes of the six data quality rules."""
    return validation.repair_staged_sales(
        Lake.temporary(spark), _read_staged_sales(spark, data_dir)
    )


def quality_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of the six data quality rules for both passes over the staged sales."""
    return validation.assess_staged_sales(
        Lake.temporary(spark), _read_staged_sales(spark, data_dir)
    )


def quality_basic_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair staged sales with one pass of the three basic rules, which retain a row with a null key."""
    return validation.repair_staged_sales(
        Lake.temporary(spark),
        _read_staged_sales(spark, data_dir),
        BASIC_RULES,
        passes=1,
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged sales against the star schema's key constraints and quarantine each violation."""
    return validation.quarantine_violations(
        Lake.temporary(spark),
        _read_staged_sales(spark, data_dir),
        sales(spark, data_dir),
    )


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up dimension keys for the staged sales, using defaults for unmatched rows."""
    signal_dim_df = dimensions.build_signal_day_dimension(
        aggregate_daily_signal(read_signal(spark, data_dir), ELT)
    )
    return dimensions.resolve_foreign_keys(
        _read_staged_sales(spark, data_dir), signal_dim_df
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction IDs and the columns with conflicting values."""
    return find_key_conflicts(
        sales(spark, data_dir), "transaction_id", list(SALE_DETAILS_SCHEMA)
    )


def link_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each sales record to the group of records that are versions of the same sale."""
    return link_resends(sales(spark, data_dir))


def _read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_sales")
