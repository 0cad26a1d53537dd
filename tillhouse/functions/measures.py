"""Row-level revenue and search-interest measures."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.logic import first_match
from tillhouse.functions.numbers import finite_or_null


def zero_if_null(number: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0.0))


def line_amount() -> Column:
    """Return `unit_price * transaction_qty`, or null if the result is not a finite number."""
    return finite_or_null(F.col("unit_price") * F.col("transaction_qty"))


def line_revenue() -> Column:
    """Return `unit_price * transaction_qty`, or 0 if the result is null or not finite."""
    return zero_if_null(line_amount())


def revenue_per_unit(
    revenue: Column, quantity: Column, *, include_refunds: bool
) -> Column:
    """Divide revenue by quantity. Return 0 if quantity is null, zero, or negative without `include_refunds`."""
    has_units = quantity != 0 if include_refunds else quantity > 0
    return F.when(has_units, F.try_divide(zero_if_null(revenue), quantity)).otherwise(
        0.0
    )


def row_mean(values: Sequence[Column], *, null_as_zero: bool) -> Column:
    """Compute the row-wise mean. Nulls count as 0 if `null_as_zero` is set and are skipped otherwise."""
    total = reduce(operator.add, map(zero_if_null, values))
    if null_as_zero:
        return total / len(values)
    return F.try_divide(
        total, reduce(operator.add, (value.isNotNull().cast("int") for value in values))
    )


def row_max(values: Sequence[Column], *, null_as_zero: bool) -> Column:
    """Compute the row-wise maximum. Nulls count as 0 if `null_as_zero` is set and are skipped otherwise."""
    candidates = [zero_if_null(value) if null_as_zero else value for value in values]
    return F.greatest(*candidates) if len(candidates) > 1 else candidates[0]


def select_by_label(label: Column, columns: Sequence[str]) -> Column:
    """Return the value of the column whose name matches the row's label, or null if none matches."""
    return first_match((F.col(name), label == name) for name in columns)
