"""Run report sets against the warehouse and export one dataset per report."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import reports
from tillhouse.plans import tables
from tillhouse.plans.star import StarSchema, read_star_schema
from tillhouse.schemas import TRANSACTION_KEY, LABEL_COLUMN
from tillhouse.scratch import materialize
from tillhouse.sources.lake import Lake
from tillhouse.specs import FileFormat, TableSpec

# Temp views are session-scoped, so jobs on different lakes must not resolve table names concurrently.
_TEMP_VIEW_LOCK = threading.Lock()

_COMMON_REPORTS = {
    "total_revenue": reports.total_revenue,
    "revenue_by_month": reports.revenue_by_month,
    "revenue_by_category": reports.revenue_by_category,
    "unit_revenue_by_category": reports.unit_revenue_by_category,
    "weekend_vs_weekday": reports.weekend_vs_weekday,
    "top_revenue_days": reports.top_revenue_days,
    "category_signal_vs_revenue": reports.category_signal_vs_revenue,
}


def star_reports(star: StarSchema, *, count_unique: bool) -> dict[str, DataFrame]:
    """Build the ten star schema reports. The primary key is unique, so each fact row is a distinct transaction."""
    summary = _materialize_summary(star.summary())
    n_unique = reports.row_count(summary) if count_unique else None
    return {
        **{
            name: build_report(summary)
            for name, build_report in _COMMON_REPORTS.items()
        },
        "daily_signal_vs_revenue": reports.daily_signal_vs_revenue(summary, n_unique),
        "monthly_category_revenue": reports.monthly_category_revenue(summary),
        "join_integrity": star.join_integrity(),
    }


def etl_star_reports(lake: Lake) -> dict[str, DataFrame]:
    """Build the ten reports for a lake's ETL star schema."""
    return star_reports(
        read_star_schema(lake.warehouse.current(), tables.ETL_FACT), count_unique=True
    )


def elt_star_reports(lake: Lake) -> dict[str, DataFrame]:
    """Build the ten reports for a lake's ELT star schema."""
    return star_reports(
        read_star_schema(lake.warehouse.current(), tables.ELT_FACT), count_unique=False
    )


def wide_reports(lake: Lake) -> dict[str, DataFrame]:
    """Build the nine reports for a lake's wide fact table and category mart."""
    release = lake.warehouse.current()
    fact = release.read(tables.WIDE_FACT_NAME)
    summary = _materialize_summary(
        reports.summarize(
            fact, ["sale_date", "year", "month", "is_weekend", LABEL_COLUMN]
        )
    )
    return {
        # An ID can appear under multiple labels on the same day, so the distinct count must use the fact table.
        "daily_signal_vs_revenue": reports.daily_signal_vs_revenue(
            fact, F.count_distinct(TRANSACTION_KEY)
        ),
        **{
            name: build_report(summary)
            for name, build_report in _COMMON_REPORTS.items()
        },
        "daily_category_report": reports.daily_category_report(
            release.read(tables.WIDE_CATEGORY_MART.name)
        ),
    }


def sql_reports(lake: Lake, statements: Mapping[str, str]) -> dict[str, DataFrame]:
    """Run named SQL queries against the warehouse. Filtering a fact table on `month_key` prunes partitions."""
    with _TEMP_VIEW_LOCK:
        lake.warehouse.register_views()
        return {
            name: lake.spark.sql(statement) for name, statement in statements.items()
        }


def export_reports(
    lake: Lake,
    build_reports: Callable[[Lake], Mapping[str, DataFrame]],
    file_format: FileFormat = "parquet",
) -> dict[str, DataFrame]:
    """Run a report set, atomically overwrite its datasets, and return them. Each report's row order is preserved."""
    with lake.log.stage(
        "export", output_file=lake.exports.root.path
    ) as log_record, lake.exports.release() as release:
        write_results = release.replace_all(
            (TableSpec.like(name, report, file_format=file_format), report)
            for name, report in build_reports(lake).items()
        )
        log_record["reports"] = {
            name: result.n_rows for name, result in write_results.items()
        }
    return {name: release.read(name) for name in write_results}


def _materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize the shared summary. With one row per day and label, each report runs as one task without a shuffle."""
    return materialize(summary, "report-summary").coalesce(1)
