"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from tillhouse import Lake
from tillhouse.schemas import RAW_SALE_SCHEMA
from tillhouse.sources.store import TableStore

# Each example runs a Spark job over many values, so limit the example count and disable shrinking.
fuzz_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BOOLEAN[]": "array<boolean>",
}

DEFAULT_SALE = {
    "transaction_date": "1/5/2024",
    "transaction_time": "7:05:09",
    "transaction_qty": 1.0,
    "store_id": 1,
    "store_location": "Quay",
    "product_id": 10,
    "unit_price": 3.0,
    "product_category": "Hot Cups",
    "product_type": "House espresso",
    "product_detail": "Small espresso",
}


def create_arrow_table(
    rows: Iterable[Sequence[Any] | Mapping[str, Any]], columns: Mapping[str, str]
) -> pa.Table:
    """Create an Arrow table from tuples or dicts using the given SQL column types."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
    **columns: str,
) -> DataFrame:
    """Create a DataFrame from tuples or dicts using the given SQL column types."""
    return spark.createDataFrame(
        create_arrow_table(rows, columns), ", ".join(map(" ".join, columns.items()))
    )


def create_sale_records(overrides: Iterable[Mapping[str, Any]]) -> list[dict[str, Any]]:
    """Create one sale per override, starting from `DEFAULT_SALE` with sequential `row_seq` and `transaction_id`."""
    return [
        {"row_seq": n, "transaction_id": n, **DEFAULT_SALE, **override}
        for n, override in enumerate(overrides, start=1)
    ]


def create_sales_df(
    spark: SparkSession, overrides: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a raw sales DataFrame from the output of `create_sale_records`."""
    return create_df(spark, create_sale_records(overrides), **RAW_SALE_SCHEMA)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in row order, using Arrow to preserve historical dates."""
    return list(
        zip(*(column.to_pylist() for column in rows.toArrow().columns), strict=True)
    )


def collect_tables(store: TableStore) -> dict[str, list[tuple]]:
    """Collect the rows of every published table in a deterministic order."""
    return {
        name: sorted(collect_tuples(df), key=_sort_key)
        for name, df in store.read_all().items()
    }


def read_log_records(lake: Lake) -> list[dict[str, Any]]:
    """Read a local lake's run log records, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted(Path(lake.log.folder.path).glob("*.jsonl"))
    ]


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL statement in DuckDB against the tables in `data_dir` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(statement).fetchall()


def assert_same_rows(
    actual: Iterable[Sequence[Any]],
    expected: Iterable[Sequence[Any]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats within `tolerance`."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the DuckDB result of `statement` on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected_rows = connection.execute(statement).fetchall()
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in connection.description
        ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(collect_tuples(result_df), expected_rows)


def _sort_key(row: Sequence[Any]) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_equal(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
