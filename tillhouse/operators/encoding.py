"""One-hot encoding. Categories keep their case and whitespace, and are ordered by Unicode code point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.config import UNKNOWN_TEXT
from tillhouse.operators.joins import lookup


def one_hot_array(
    rows: DataFrame, column: str, values_from: DataFrame | None = None
) -> DataFrame:
    """One-hot encode a column as a `flags` array, with the `flag_name` and `flag_index` of the active category.

    Categories come from `values_from`, which defaults to `rows` and must include all of them.
    They are indexed in a single task, which is safe because the list is no longer than each row's output array.
    """
    full_window = Window.orderBy("_value").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    categories = _value_counts(
        rows if values_from is None else values_from, column
    ).withColumns(
        {
            "flag_index": F.row_number().over(Window.orderBy("_value")) - 1,
            "_n_values": F.count("*").over(full_window).cast("int"),
        }
    )
    n_before = F.col("flag_index")
    n_after = F.col("_n_values") - F.col("flag_index") - 1
    flags = F.concat(
        F.array_repeat(F.lit(False), n_before),
        F.array(F.lit(True)),
        F.array_repeat(F.lit(False), n_after),
    )
    return lookup(
        rows.withColumn("_value", _value(column)),
        categories,
        ["_value"],
        weight="_n_rows",
    ).select(
        *rows.columns,
        F.concat(F.lit(f"{column}_"), "_value").alias("flag_name"),
        "flag_index",
        flags.alias("flags"),
    )


def one_hot_columns(
    rows: DataFrame, column: str, values_from: DataFrame | None = None
) -> DataFrame:
    """One-hot encode a column as boolean `<column>_<value>` columns, suitable for CSV output.

    Column names are case-insensitive, so '~' is appended to resolve collisions such as values that differ
    only in case. Categories are collected to the driver because they define the schema; prefer
    `one_hot_array` when there are many thousands.
    """
    value_counts = _value_counts(rows if values_from is None else values_from, column)
    categories = sorted(
        row["_value"] for row in value_counts.select("_value").collect()
    )
    used_names = {name.lower() for name in rows.columns}
    row_value, flags = _value(column), {}
    for category in categories:
        name = f"{column}_{category}"
        while name.lower() in used_names:
            name += "~"
        used_names.add(name.lower())
        flags[name] = row_value == category
    return rows.withColumns(flags)


def _value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN_TEXT))


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(_value(column).alias("_value")).agg(
        F.count("*").alias("_n_rows")
    )
