"""Shared helpers for reading and atomically writing the ETL and ELT star schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import enforce_constraints, count_orphans
from tillhouse.operators.joins import MaterializedTable, materialize_with_stats
from tillhouse.operators.reports import summarize
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Release
from tillhouse.specs import TableSpec

_MISSING_KEY_COLUMNS = {
    "date_key": "missing_date_fk",
    "product_category_id": "missing_category_fk",
    "trend_id": "missing_trend_fk",
}


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions, keyed by foreign key column name."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Aggregate the fact table by date and category before joining those two dimensions."""
        join_keys = ("date_key", "product_category_id")
        summary = summarize(self.fact, join_keys)
        for key in join_keys:
            summary = summary.join(self.dimensions[key], key)
        return summary

    def join_integrity(self) -> DataFrame:
        """Return one row with the count of orphaned fact rows for each dimension. Null keys count as orphans."""
        return count_orphans(self.fact, self.dimensions).withColumnsRenamed(
            _MISSING_KEY_COLUMNS
        )


def materialize_dimensions(*dimensions: DataFrame) -> list[MaterializedTable]:
    """Materialize dimensions concurrently, so each is computed once and its size determines the join strategy."""
    return run_concurrently(
        dimensions[0].sparkSession,
        [partial(materialize_with_stats, df, "dimension") for df in dimensions],
    )


def store_star(
    release: Release,
    star: StarSchema,
    fact_spec: TableSpec,
    dimension_specs: Sequence[TableSpec],
    marts: Sequence[tuple[TableSpec, DataFrame]] = (),
) -> None:
    """Overwrite the star schema's tables using their declared schemas, then enforce key constraints on the written data."""
    dimension_tables = [
        (spec, star.dimensions[spec.primary_key[0]]) for spec in dimension_specs
    ]
    release.replace_all([(fact_spec, star.fact), *dimension_tables, *marts])
    enforce_constraints([fact_spec, *dimension_specs], release.read)


def read_star_schema(release: Release, fact_spec: TableSpec) -> StarSchema:
    """Read a fact table and the dimensions referenced by its foreign keys."""
    return StarSchema(
        release.read(fact_spec.name),
        {
            key: release.read(table_name)
            for key, table_name in fact_spec.foreign_keys.items()
        },
    )
