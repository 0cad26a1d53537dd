"""Column-level DataFrame operators. None of them triggers a Spark job."""

import json
import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from tillhouse.config import MEASURE_COLUMNS, SIGNAL_DATE_COLUMNS
from tillhouse.errors import InputError
from tillhouse.functions.dates import parse_iso_date
from tillhouse.specs import quote_identifier, schema


def standard_name(name: str) -> str:
    """Normalize a name to snake_case. `functions.text.normalize_column_name` does the same for column values."""
    return re.sub("[ _-]+", "_", re.sub(r"[^\w -]", "", name.strip().lower()))


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Normalize all column names, raising `InputError` if the resulting names collide."""
    names = [standard_name(name) for name in rows.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise InputError(f"several columns are named {', '.join(duplicates)}")
    return rows.toDF(*names)


def require_columns(rows: DataFrame, names: Iterable[str], source: str) -> DataFrame:
    """Return `rows` unchanged, or raise an `InputError` naming the source and all missing columns."""
    if missing := [name for name in names if name not in rows.columns]:
        raise InputError(f"{source} lacks required columns: {', '.join(missing)}")
    return rows


def find_first_column(rows: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the first candidate column present in `rows`, or None."""
    return next((name for name in candidates if name in rows.columns), None)


def presence_flag_name(name: str) -> str:
    """Return the name of the flag marking rows whose source file has column `name`, for mixed-schema inputs."""
    return f"_has_{name}"


def has_column(rows: DataFrame, name: str) -> Column:
    """Check whether each row's source has a column, using its presence flag or falling back to the schema."""
    return (
        F.col(presence_flag_name(name))
        if presence_flag_name(name) in rows.columns
        else F.lit(name in rows.columns)
    )


def resolve_date_column(
    series: DataFrame, candidates: Sequence[str] = SIGNAL_DATE_COLUMNS
) -> DataFrame:
    """Parse `trend_date` as a date, falling back to the first matching candidate, then the first column."""
    source_column = (
        find_first_column(series, ["trend_date", *candidates]) or series.columns[0]
    )
    renamed = series.withColumnRenamed(source_column, "trend_date")
    return renamed.withColumn(
        "trend_date", parse_iso_date(F.col("trend_date").cast("string"))
    )


def add_missing_columns(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Add missing columns with their defaults, which can be literals or column expressions."""
    missing = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing) if missing else rows


def numeric_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def pick_measures(
    rows: DataFrame,
    preferred: Sequence[str] = MEASURE_COLUMNS,
    n: int = 2,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return up to `n` numeric columns, with preferred ones first and the rest in schema order."""
    priorities = {name: index for index, name in enumerate(preferred)}
    return sorted(
        numeric_columns(rows, exclude),
        key=lambda name: priorities.get(name, len(priorities)),
    )[:n]


def conform_to_schema(
    rows: DataFrame,
    columns: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename, select and cast columns to match a target schema."""
    renamed = rows.withColumnsRenamed(dict(renames)) if renames else rows
    require_columns(renamed, columns, "the data to store")
    source_types = dict(renamed.dtypes)
    return renamed.select(
        [
            (
                quote_identifier(name)
                if source_types[name] == dtype
                else F.col(quote_identifier(name)).cast(dtype)
            )
            for name, dtype in columns.items()
        ]
    )


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into every filter on it, which doubles the runtime
    of a scan that parses text and then filters on the result. Filters are not pushed through a
    generator, so a single-row generator serves as an optimization barrier.
    """
    with_struct = rows.withColumn(
        "_costly", F.struct(*(value.alias(name) for name, value in columns.items()))
    )
    return with_struct.select("*", F.inline(F.array("_costly"))).drop("_costly")


def stack(label_column: str, groups: Mapping[Any, Mapping[str, Column]]) -> Column:
    """Build a generator that unpivots each row into one row per group, with the group key in `label_column`."""
    structs = [
        F.struct(
            F.lit(key).alias(label_column),
            *(value.alias(name) for name, value in values.items()),
        )
        for key, values in groups.items()
    ]
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_summary_df(
    spark: SparkSession,
    records: Sequence[Mapping[str, Any]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Create a small DataFrame of job summary records, avoiding the Python workers that `createDataFrame` starts."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), ArrayType(schema(columns)))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
