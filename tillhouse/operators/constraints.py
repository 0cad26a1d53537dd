"""Checks for primary key, unique, not-null and foreign key constraints, which file storage does not enforce."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConstraintError
from tillhouse.functions.logic import any_of
from tillhouse.operators.columns import stack, union_all
from tillhouse.operators.joins import lookup
from tillhouse.schemas import ROW_ORDER_COLUMN
from tillhouse.session import run_concurrently
from tillhouse.specs import TableSpec


class ForeignKey(NamedTuple):
    """A string column and a single-column DataFrame of the distinct dimension values it may reference."""

    column: str
    allowed: DataFrame


def profile_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row of `n_rows`, `n_null_keys`, `n_repeated_keys` and `n_surplus_rows` (duplicates after the first)."""
    key_count = F.col("count")
    is_duplicate = F.isnotnull(key) & (key_count > 1)
    totals = (
        rows.groupBy(key)
        .count()
        .agg(
            F.sum(key_count).alias("n_rows"),
            F.sum(F.when(F.isnull(key), key_count)).alias("n_null_keys"),
            F.count_if(is_duplicate).alias("n_repeated_keys"),
            F.sum(F.when(is_duplicate, key_count - 1)).alias("n_surplus_rows"),
        )
    )
    return totals.fillna(0)


def count_orphans(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], *, count_nulls: bool = True
) -> DataFrame:
    """Count fact rows with no dimension match, returning one row with a column named after each foreign key.

    The fact table is scanned once and pre-aggregated by its foreign keys before any join. The counts are
    null if it is empty.
    """
    key_counts = fact.groupBy(*dimensions).agg(F.count("*").alias("_rows"))
    orphan_counts = []
    for key, dimension in dimensions.items():
        dimension_keys = (
            dimension.select(key).distinct().withColumn(f"_known_{key}", F.lit(True))
        )
        key_counts = key_counts.join(dimension_keys, key, "left")
        is_orphan = F.isnull(f"_known_{key}") & (F.lit(count_nulls) | F.isnotnull(key))
        orphan_counts.append(
            F.sum(F.when(is_orphan, F.col("_rows")).otherwise(0)).alias(key)
        )
    return key_counts.agg(*orphan_counts)


def enforce_constraints(
    specs: Sequence[TableSpec], read: Callable[[str], DataFrame]
) -> None:
    """Load each table by name with `read` and raise a `ConstraintError` listing all violated constraints, if any."""
    read_table = cache(read)

    def collect_violations(spec: TableSpec) -> list[str]:
        counts = [
            check.unpivot([], None, "rule", "n_rows")
            for check in _build_rule_checks(spec, read_table)
        ]
        failed_checks = (
            union_all(counts).filter(F.col("n_rows") > 0).collect() if counts else []
        )
        return [
            f"{spec.name}: {n_rows} rows break {rule}" for rule, n_rows in failed_checks
        ]

    results = run_concurrently(
        read_table(specs[0].name).sparkSession,
        [partial(collect_violations, spec) for spec in specs],
    )
    if violations := [message for messages in results for message in messages]:
        raise ConstraintError("; ".join(violations))


def list_violations(
    rows: DataFrame, key: str, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return `row_seq`, `violation` and `bad_value` for each constraint that each input row violates.

    Violation types are 'key_null' and 'key_repeated', plus '<name>_null' and '<name>_orphan' for each
    named foreign key.
    """
    duplicate_keys = (
        rows.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    flagged = lookup(rows, duplicate_keys, [key], weight="_copies", how="left")
    checks = {
        "key_null": (F.isnull(key), key),
        "key_repeated": (F.isnotnull("_copies"), key),
    }
    for name, (column, allowed) in foreign_keys.items():
        flagged = flagged.join(
            allowed.toDF(column).withColumn(f"_known_{name}", F.lit(True)),
            column,
            "left",
        )
        checks[f"{name}_null"] = (F.isnull(column), column)
        checks[f"{name}_orphan"] = (
            F.isnotnull(column) & F.isnull(f"_known_{name}"),
            column,
        )
    check_results = {
        violation: {"bad_value": F.col(column).cast("string"), "_broken": is_violated}
        for violation, (is_violated, column) in checks.items()
    }
    return (
        flagged.select(ROW_ORDER_COLUMN, stack("violation", check_results))
        .filter("_broken")
        .drop("_broken")
    )


def _build_rule_checks(
    spec: TableSpec, read: Callable[[str], DataFrame]
) -> Iterator[DataFrame]:
    """Yield single-row DataFrames of violation counts, with each column named after its constraint."""
    rows = read(spec.name)
    if required_columns := (*spec.primary_key, *spec.not_null):
        # This filter lets the scan use Parquet null counts to skip row groups with no nulls.
        rows_with_nulls = rows.filter(any_of(map(F.isnull, required_columns)))
        yield rows_with_nulls.agg(
            *(
                F.count_if(F.isnull(name)).alias(f"not null ({name})")
                for name in required_columns
            )
        )
    if spec.primary_key:
        yield _count_duplicate_rows(rows, spec.primary_key, "primary key")
    for columns in spec.unique:
        yield _count_duplicate_rows(rows, columns, "unique")
    if spec.foreign_keys:
        dimensions = {key: read(table) for key, table in spec.foreign_keys.items()}
        yield count_orphans(rows, dimensions, count_nulls=False).toDF(
            *(f"foreign key ({key})" for key in dimensions)
        )


def _count_duplicate_rows(
    rows: DataFrame, columns: Sequence[str], rule: str
) -> DataFrame:
    key_counts = (
        rows.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
    )
    return key_counts.agg(
        F.sum(F.col("_copies") - 1).alias(f"{rule} ({', '.join(columns)})")
    )
