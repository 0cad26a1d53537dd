"""The three end-to-end pipelines that load source files into a lake.

Every stage publishes its tables atomically, so an interrupted run is safe to retry. Retrying with
the same `run_id` also skips completed stages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from tillhouse.config import ELT, ETL, Conventions
from tillhouse.operators.profiling import build_table_manifest
from tillhouse.plans import elt_star, elt_wide, etl_star, exports
from tillhouse.plans.etl_transform import ENRICHED_SALES, transform
from tillhouse.plans.extract import RAW_SALES, RAW_SIGNAL, land_dataset
from tillhouse.sources.csv_files import QuarantineWriter
from tillhouse.sources.inputs import Sources
from tillhouse.sources.lake import Lake
from tillhouse.specs import FileFormat

Result = TypeVar("Result")


@dataclass(frozen=True)
class _PipelineRun:
    lake: Lake
    run_id: str | None

    def stage(self, name: str, action: Callable[[], Result]) -> Result | None:
        """Run a stage and return its result, or return None if this run has already completed it."""
        if self.run_id is None:
            return action()
        checkpoint_dir = self.lake.checkpoints / "runs" / self.run_id
        if name in checkpoint_dir.names():
            return None
        result = action()
        checkpoint_dir.create_text(name, "")
        return result


def run_etl(
    sources: Sources,
    lake: Lake,
    conventions: Conventions = ETL,
    *,
    run_id: str | None = None,
    report_format: FileFormat | None = "parquet",
) -> DataFrame:
    """Land the sources, transform the raw files, load the star schema and export its reports.

    Returns the warehouse manifest. If `report_format` is None, no reports are exported.
    """
    run = _PipelineRun(lake, run_id)
    run.stage(
        "land_sales",
        lambda: land_dataset(
            lake, RAW_SALES, _read_sales(sources, lake), sources.sales_path
        ),
    )
    run.stage(
        "land_signal",
        lambda: land_dataset(
            lake, RAW_SIGNAL, _read_signal(sources, lake), sources.signal_path
        ),
    )
    raw_release = lake.raw.current()
    enriched_sales = run.stage(
        "transform",
        lambda: transform(
            lake, raw_release.read(RAW_SALES), raw_release.read(RAW_SIGNAL), conventions
        ),
    )
    if enriched_sales is None:
        enriched_sales = lake.curated.read(ENRICHED_SALES)
    run.stage(
        "load_star", lambda: etl_star.load_star(lake, enriched_sales, conventions)
    )
    if report_format:
        run.stage("export_mart", lambda: etl_star.export_mart(lake))
        run.stage(
            "export",
            lambda: exports.export_reports(
                lake, exports.etl_star_reports, report_format
            ),
        )
    return warehouse_manifest(lake)


def run_elt_wide(
    sources: Sources,
    lake: Lake,
    conventions: Conventions = ELT,
    *,
    run_id: str | None = None,
    report_format: FileFormat | None = "parquet",
) -> DataFrame:
    """Load the raw tables, build the wide fact table with its dimensions and marts, and export the reports."""
    run = _PipelineRun(lake, run_id)
    run.stage("load_raw", lambda: _load_raw(sources, lake))
    run.stage(
        "build_fact", lambda: elt_wide.build_fact_and_dimensions(lake, conventions)
    )
    run.stage("build_marts", lambda: elt_wide.build_marts(lake))
    if report_format:
        run.stage(
            "export",
            lambda: exports.export_reports(lake, exports.wide_reports, report_format),
        )
    return warehouse_manifest(lake)


def run_elt_star(
    sources: Sources,
    lake: Lake,
    conventions: Conventions = ELT,
    *,
    run_id: str | None = None,
    report_format: FileFormat | None = "parquet",
) -> DataFrame:
    """Load the raw tables, build the keyed star schema from them and export its reports."""
    run = _PipelineRun(lake, run_id)
    run.stage("load_raw", lambda: _load_raw(sources, lake))
    raw_release = lake.warehouse.current()
    run.stage(
        "build_star",
        lambda: elt_star.build_star(
            lake, raw_release.read(RAW_SALES), raw_release.read(RAW_SIGNAL), conventions
        ),
    )
    if report_format:
        run.stage(
            "export",
            lambda: exports.export_reports(
                lake, exports.elt_star_reports, report_format
            ),
        )
    return warehouse_manifest(lake)


def warehouse_manifest(lake: Lake) -> DataFrame:
    """Return one row per published warehouse table, with its stored row count and columns."""
    return build_table_manifest(lake.warehouse.read_all())


def _load_raw(sources: Sources, lake: Lake) -> None:
    elt_wide.load_raw(
        lake,
        _read_sales(sources, lake),
        _read_signal(sources, lake),
        drop_derived=False,
    )


def _read_sales(sources: Sources, lake: Lake) -> DataFrame:
    return sources.sales(
        lake.spark,
        _make_quarantine_writer(lake, RAW_SALES) if sources.skip_damaged else None,
    )


def _read_signal(sources: Sources, lake: Lake) -> DataFrame:
    return sources.signal(
        lake.spark,
        _make_quarantine_writer(lake, RAW_SIGNAL) if sources.skip_damaged else None,
    )


def _make_quarantine_writer(lake: Lake, name: str) -> QuarantineWriter:
    return lambda corrupt_records: land_dataset(
        lake, f"quarantine_{name}", corrupt_records, f"damaged records of {name}"
    )
