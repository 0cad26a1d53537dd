"""Transaction key generation and deduplication.

All operators reduce hot keys map-side before the shuffle, so even a sale duplicated a billion times
shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.config import CONTENT_COLUMNS, KEY_COLUMNS
from tillhouse.functions.numbers import finite_or_null
from tillhouse.functions.text import content_key
from tillhouse.operators.columns import find_first_column
from tillhouse.operators.grouping import reduce_by_key
from tillhouse.operators.joins import lookup
from tillhouse.schemas import TRANSACTION_KEY, ROW_ORDER_COLUMN


def sale_content_key(sales: DataFrame) -> Column:
    """Build a content key from the available `CONTENT_COLUMNS`, falling back to the first three data columns."""
    available_columns = [name for name in CONTENT_COLUMNS if name in sales.columns]
    key_columns = (
        available_columns
        or [name for name in sales.columns if name != ROW_ORDER_COLUMN][:3]
    )
    return content_key([F.col(name) for name in key_columns])


def standardize_key(sales: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rename the key column to `transaction_key` and cast it to string, preserving column order."""
    return sales.withColumnRenamed(key, TRANSACTION_KEY).withColumn(
        TRANSACTION_KEY, F.col(TRANSACTION_KEY).cast("string")
    )


def key_source(sales: DataFrame) -> str:
    """Return the name of the source key column, or 'content' if there is none."""
    return find_first_column(sales, KEY_COLUMNS) or "content"


def with_transaction_key(sales: DataFrame) -> DataFrame:
    """Derive `transaction_key` from the source reported by `key_source`.

    Content keys cover every column except the row order, and are prefixed to distinguish them from source keys.
    """
    if key_column := find_first_column(sales, KEY_COLUMNS):
        return standardize_key(sales, key_column)
    # Adding zero normalizes -0.0 to 0.0, so equal values produce the same key.
    values = [
        finite_or_null(F.col(name)) + 0.0 if data_type == "double" else F.col(name)
        for name, data_type in sorted(sales.drop(ROW_ORDER_COLUMN).dtypes)
    ]
    return sales.withColumn(
        TRANSACTION_KEY, F.concat(F.lit("content:"), content_key(values))
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = (ROW_ORDER_COLUMN,),
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Null is treated as a regular key value.

    Spark plans this as a partial and a final `WindowGroupLimit`, and shuffles only the columns
    used downstream.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def first_per_key_with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str = ROW_ORDER_COLUMN,
    **totals: Column,
) -> DataFrame:
    """Return the first row per key, along with aggregates over all rows with that key."""
    columns = [name for name in rows.columns if name not in totals]
    value_columns = [name for name in columns if name not in keys and name != order_by]
    first_row_aggs = (
        [F.min_by(F.struct(*value_columns), order_by).alias("_first")]
        if value_columns
        else []
    )
    aggregates = [
        F.min(order_by).alias(order_by),
        *first_row_aggs,
        *(total.alias(name) for name, total in totals.items()),
    ]
    grouped = reduce_by_key(rows, keys, lambda df: df.groupBy(*keys).agg(*aggregates))
    return grouped.select(
        *(f"_first.{name}" if name in value_columns else name for name in columns),
        *totals,
    )


def find_key_conflicts(
    rows: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    order_by: str = ROW_ORDER_COLUMN,
) -> DataFrame:
    """Report the number of distinct versions and the differing columns for each duplicated non-null key.

    Duplicates are detected from the key column alone, so only their rows are compared in full.
    """
    non_null_rows = rows.filter(F.isnotnull(key))
    duplicate_keys = (
        non_null_rows.groupBy(key)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    versions = (
        lookup(non_null_rows, duplicate_keys, [key], weight="_copies")
        .groupBy(key, *compare_columns)
        .agg(
            F.count("*").alias("_copies"),
            F.min(order_by).alias("_first"),
            F.max(order_by).alias("_last"),
        )
    )
    # Wrap in a struct so that min and max treat null as a regular value that sorts first.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in sorted(compare_columns)
    ]
    return versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("_first").alias(f"first_{order_by}"),
        F.max("_last").alias(f"last_{order_by}"),
        F.array_compact(F.array(*differing_columns)).alias("differing_columns"),
    )
