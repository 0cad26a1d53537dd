"""Queries over the run logs collected from all sites."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import run_history
from tillhouse.plans.ingest import ingest_run_log
from tillhouse.queries.inputs import read_table
from tillhouse.sources.lake import Lake


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log lines as a typed audit table."""
    return ingest_run_log(
        Lake.temporary(spark), read_table(spark, data_dir, "run_log_lines")
    )


def run_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run durations, failure counts and the latest status per site and stage."""
    return run_history.stage_summary(read_table(spark, data_dir, "run_log_lines"))


def quality_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each data quality rule per site."""
    return run_history.rule_history(read_table(spark, data_dir, "run_log_lines"))
