"""The wide ELT warehouse: raw tables, one denormalized fact table, its dimensions and two marts."""

from pyspark.sql import DataFrame

from tillhouse.config import ELT, Conventions
from tillhouse.operators.dimensions import date_dimension
from tillhouse.operators.facts import build_wide_sales
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.operators.marts import build_daily_mart, build_elt_category_mart
from tillhouse.operators.signals import aggregate_daily_signal
from tillhouse.plans import tables
from tillhouse.plans.extract import RAW_SALES, RAW_SIGNAL
from tillhouse.schemas import LABEL_COLUMN
from tillhouse.sources.lake import Lake
from tillhouse.sources.store import Release
from tillhouse.specs import TableSpec

DERIVED_TABLES = (
    tables.WIDE_DIM_SIGNAL_NAME,
    tables.WIDE_FACT_NAME,
    tables.WIDE_DIM_DATE.name,
    tables.WIDE_DIM_CATEGORY.name,
    tables.WIDE_DAILY_MART.name,
    tables.WIDE_CATEGORY_MART.name,
)


def load_raw(
    lake: Lake, sales: DataFrame, readings: DataFrame, *, drop_derived: bool = True
) -> None:
    """Overwrite the warehouse's two raw tables with the unmodified source data.

    Args:
        drop_derived: drop the tables derived from the previous load. Disable this when the same run
            rebuilds them, so that readers can query the old versions in the meantime.
    """
    sources = {RAW_SALES: sales, RAW_SIGNAL: readings}
    with lake.log.stage(
        "extract_load_raw", db_path=lake.warehouse.root.path
    ) as log_record:
        with lake.warehouse.release() as release:
            for name in DERIVED_TABLES if drop_derived else ():
                release.drop(name)
            write_results = release.replace_all(
                (TableSpec.like(name, df), df) for name, df in sources.items()
            )
        log_record["tables"] = {
            name: {
                "rows": write_results[name].n_rows,
                "cols": len(df.columns),
                "columns": df.columns,
            }
            for name, df in sources.items()
        }
        log_record["db_size_bytes"] = sum(
            result.folder.size_bytes() for result in write_results.values()
        )


def build_fact(
    lake: Lake, sales: DataFrame, readings: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Rebuild only the wide fact and daily signal tables directly from the sources, and return the stored fact table."""
    with lake.loading("build_wide_fact") as release:
        return _replace_fact(release, sales, readings, conventions)


def build_fact_and_dimensions(lake: Lake, conventions: Conventions = ELT) -> None:
    """Rebuild the wide fact table and its three dimensions from the raw tables in one release."""
    with lake.loading("build_wide_fact") as release:
        fact_df = _replace_fact(
            release, release.read(RAW_SALES), release.read(RAW_SIGNAL), conventions
        )
        release.replace_all(
            [
                (tables.WIDE_DIM_DATE, date_dimension(fact_df, conventions.week_start)),
                (tables.WIDE_DIM_CATEGORY, fact_df.select(LABEL_COLUMN).distinct()),
            ]
        )


def build_marts(lake: Lake) -> None:
    """Rebuild both marts from the stored wide fact table in one release."""
    with lake.loading("build_marts") as release:
        fact_df = release.read(tables.WIDE_FACT_NAME)
        release.replace_all(
            [
                (tables.WIDE_DAILY_MART, build_daily_mart(fact_df)),
                (tables.WIDE_CATEGORY_MART, build_elt_category_mart(fact_df)),
            ]
        )


def _replace_fact(
    release: Release, sales: DataFrame, readings: DataFrame, conventions: Conventions
) -> DataFrame:
    daily_signal = materialize_with_stats(
        aggregate_daily_signal(readings, conventions), "days"
    )
    fact_df = build_wide_sales(sales, daily_signal, conventions)
    release.replace_all(
        [
            (tables.build_wide_dim_signal_spec(conventions), daily_signal.rows),
            (tables.build_wide_fact_spec(conventions), fact_df),
        ]
    )
    return release.read(tables.WIDE_FACT_NAME)
