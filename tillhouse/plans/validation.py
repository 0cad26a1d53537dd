"""Validate sales before loading and quarantine rejected rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ELT, Conventions
from tillhouse.functions.dates import date_key
from tillhouse.operators.columns import create_summary_df
from tillhouse.operators.constraints import ForeignKey, list_violations
from tillhouse.operators.dimensions import sale_days
from tillhouse.operators.quality import (
    REPORT_COLUMNS,
    SALES_RULES,
    Rule,
    WholeNumber,
    check_and_repair,
)
from tillhouse.operators.screening import get_rejected_sales, with_rejection_reason
from tillhouse.schemas import TRANSACTION_KEY, LABEL_COLUMN
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.specs import TableSpec

REPAIRED_SALES = "repaired_sales"
REJECTED_SALES = "quarantine_rejected_sales"
VIOLATIONS = "quarantine_violations"


def repair_staged_sales(
    lake: Lake,
    staged_df: DataFrame,
    rules: Sequence[Rule] = SALES_RULES,
    passes: int = 2,
) -> DataFrame:
    """Repair and publish staged sales, logging the result of each data quality rule in each pass.

    The stored `date_key` is numeric even if no rule checks its type.
    """
    with lake.log.stage("validate") as log_record, lake.curated.release() as release:
        dq_result = check_and_repair(staged_df, rules, passes)
        repaired_df = dq_result.rows.withColumns(
            dict(WholeNumber("date_key").examine(dq_result.rows).repairs)
        )
        write_repaired = partial(
            release.replace, TableSpec.like(REPAIRED_SALES, repaired_df), repaired_df
        )
        write_result, log_record["dq_rules"] = run_concurrently(
            lake.spark, [write_repaired, dq_result.report]
        )
        log_record.update(
            output_file=write_result.folder.path, rows=write_result.n_rows
        )
    return release.read(REPAIRED_SALES)


def assess_staged_sales(
    lake: Lake,
    staged_df: DataFrame,
    rules: Sequence[Rule] = SALES_RULES,
    passes: int = 2,
) -> DataFrame:
    """Dry-run `repair_staged_sales`: log and return the data quality report without publishing any rows."""
    with lake.log.stage("validate") as log_record:
        log_record["dq_rules"] = check_and_repair(staged_df, rules, passes).report()
    return create_summary_df(lake.spark, log_record["dq_rules"], REPORT_COLUMNS)


def quarantine_violations(
    lake: Lake,
    staged_df: DataFrame,
    sales_df: DataFrame,
    conventions: Conventions = ELT,
) -> DataFrame:
    """Publish the key constraint violations of unrepaired staged sales against the star schema built from `sales_df`."""
    sale_days_df = sale_days(sales_df, conventions)
    foreign_keys = {
        "date": ForeignKey(
            "date_key",
            sale_days_df.select(date_key(F.col("sale_date")).cast("string")).distinct(),
        ),
        "category": ForeignKey(
            "product_category", sale_days_df.select(LABEL_COLUMN).distinct()
        ),
    }
    violations_df = list_violations(staged_df, TRANSACTION_KEY, foreign_keys)
    return lake.warehouse.replace(
        TableSpec.like(VIOLATIONS, violations_df), violations_df
    )


def quarantine_rejected_sales(
    lake: Lake, sales_df: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Publish the raw sales excluded from the fact table, with the rejection reason and lost revenue."""
    rejected_df = get_rejected_sales(with_rejection_reason(sales_df, conventions))
    return lake.warehouse.replace(
        TableSpec.like(REJECTED_SALES, rejected_df), rejected_df
    )
