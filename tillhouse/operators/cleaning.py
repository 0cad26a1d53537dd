"""Missing value imputation, denylist filtering, outlier clipping and scaling.

Operators that depend on a statistic compute it eagerly and apply it as a literal, so rows are never
shuffled and chaining these steps does not blow up the query plan. A column that is absent from a
row's source file is not imputed and stays null.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.config import IQR_MULTIPLIER, UNKNOWN_TEXT
from tillhouse.functions.logic import any_of
from tillhouse.functions.numbers import clamp, finite_or_null
from tillhouse.functions.text import isin_lowercase
from tillhouse.operators.columns import has_column
from tillhouse.operators.quantiles import Distribution, exact_quantiles, iqr_bounds


def impute_median(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null, NaN and infinite values with the column's exact median, or null if it has no finite values."""
    return rows.withColumns(
        {
            name: F.coalesce(
                finite_or_null(F.col(name).cast("double")),
                F.when(has_column(rows, name), stats.quantiles[0.5]),
            )
            for name, stats in _compute_distributions(rows, columns, [0.5]).items()
        }
    )


def impute_text(
    rows: DataFrame, value: str = UNKNOWN_TEXT, exclude: Collection[str] = ()
) -> DataFrame:
    """Fill nulls in string columns with a constant. Empty strings are left unchanged."""
    string_columns = [
        name
        for name, data_type in rows.dtypes
        if data_type == "string" and name not in exclude
    ]
    return rows.withColumns(
        {
            name: F.coalesce(name, F.when(has_column(rows, name), value))
            for name in string_columns
        }
    )


def exclude_values(
    rows: DataFrame, denylists: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Drop rows whose lower-cased value is in that column's denylist. Nulls and missing columns never match."""
    return rows.filter(
        ~any_of(
            isin_lowercase(F.col(name), values)
            for name, values in denylists.items()
            if name in rows.columns
        )
    )


def clip_iqr(
    rows: DataFrame,
    columns: Sequence[str],
    width: float = IQR_MULTIPLIER,
    *,
    scale: bool = False,
) -> DataFrame:
    """Clip columns to their interquartile range (IQR) fences, replacing the original values.

    If `scale` is set, also add the `scale_minmax` columns for the clipped values, without an extra pass.
    """
    column_exprs = {}
    for name, stats in _compute_distributions(rows, columns, [0.25, 0.75]).items():
        value = finite_or_null(F.col(name).cast("double"))
        min_value = None
        max_value = None
        if stats.count:
            lower, upper = iqr_bounds(
                stats.quantiles[0.25], stats.quantiles[0.75], width
            )
            value = clamp(value, lower, upper)
            min_value = max(stats.minimum, lower)
            max_value = min(stats.maximum, upper)
        column_exprs[name] = value
        if scale:
            column_exprs[f"{name}_minmax"] = _minmax_expr(value, min_value, max_value)
    return rows.withColumns(column_exprs)


def scale_minmax(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_minmax`, scaled to [0, 1]. It is 0 for every row if the column is constant or all null."""
    return rows.withColumns(
        {
            f"{name}_minmax": _minmax_expr(
                finite_or_null(F.col(name).cast("double")), stats.minimum, stats.maximum
            )
            for name, stats in _compute_distributions(rows, columns, []).items()
        }
    )


def _compute_distributions(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    return exact_quantiles(rows, {name: F.col(name) for name in columns}, probabilities)


def _minmax_expr(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    return (
        F.lit(0.0)
        if min_value == max_value
        else (value - min_value) / (max_value - min_value)
    )
