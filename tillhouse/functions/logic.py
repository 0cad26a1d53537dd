"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def first_match(cases: Iterable[tuple[Any, Column]]) -> Column:
    """Build a CASE WHEN expression from ordered (value, condition) pairs, defaulting to null."""
    case_expr = None
    for value, condition in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(None) if case_expr is None else case_expr
