"""Type inference and casting for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import unless_null_word
from tillhouse.functions.numbers import parse_double, parse_integer
from tillhouse.specs import quote_identifier

_TYPE_PRECEDENCE = ("bigint", "double", "string")


def infer_narrowest_type(text: Column) -> Column:
    """Build an aggregate returning the narrowest of bigint, double and string that fits all non-null values.

    An empty or all-null column is inferred as double, so it can be used as a measure with missing values.
    """
    type_index = (
        F.when(F.isnotnull(parse_integer(text)), 0)
        .when(F.isnotnull(parse_double(text)), 1)
        .when(F.isnotnull(text), 2)
    )
    return F.get(F.lit(list(_TYPE_PRECEDENCE)), F.coalesce(F.max(type_index), F.lit(1)))


def infer_types(
    text_rows: DataFrame, columns: Sequence[str], null_values: Sequence[str]
) -> dict[str, str]:
    """Infer the narrowest type of each given string column in a single pass over all rows."""
    if not columns:
        return {}
    types = text_rows.agg(
        *(
            infer_narrowest_type(
                unless_null_word(F.col(quote_identifier(name)), null_values)
            )
            for name in columns
        )
    )
    return dict(zip(columns, types.first(), strict=True))


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast a string column to a SQL type, returning null for values that cannot be converted."""
    if data_type == "bigint":
        return parse_integer(text)
    if data_type == "double":
        return parse_double(text)
    return text.try_cast(data_type)
