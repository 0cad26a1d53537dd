"""Table specifications: schemas, partitioning, merge rules and constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

FileFormat = Literal["parquet", "csv"]


class PartitionColumn(NamedTuple):
    """The partition column exposed to SQL. Filters on it or its derived columns enable partition pruning.

    Attributes:
        name: the column holding each row's partition value, which views add to the table's schema.
        determines: table columns derived from the partition column, mapped to their SQL expressions.
    """

    name: str
    determines: Mapping[str, str] | None = None


class MergeRule(NamedTuple):
    """Defines how upserted rows are merged with existing rows that have the same key. Key matching is null-safe.

    Attributes:
        precedence: a SQL ordering expression; the row with the highest value is kept. Defaults to the latest write.
        totals: columns to aggregate over all rows of a key instead, mapped to their SQL aggregate expressions.
        deleted_if: a SQL predicate that marks the merged row as a tombstone, deleting its key from the table.
    """

    keys: Sequence[str]
    precedence: str | None = None
    totals: Mapping[str, str] | None = None
    deleted_if: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, storage layout and constraints.

    Storage does not enforce constraints, so jobs validate them with `operators.constraints` before publishing.

    Attributes:
        columns: an ordered mapping of column name to SQL type.
        partition_by: a SQL expression that yields a non-null integer partition value for each row. Each
            partition has its own folder and can be read or overwritten independently.
        merge_rule: if set, appended rows are upserted by key.
        primary_key: non-null columns that together uniquely identify a row.
        unique: additional unique keys. Rows with a null in any of a key's columns are exempt from it.
        foreign_keys: maps a column to the referenced table, whose same-named column must contain its non-null values.
        expected_rows: the estimated row count of a CSV table. Large tables are written compressed.
    """

    name: str
    columns: Mapping[str, str]
    file_format: FileFormat = "parquet"
    partition_by: str | None = None
    partition_column: PartitionColumn | None = None
    merge_rule: MergeRule | None = None
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    expected_rows: int = 0

    @classmethod
    def like(cls, name: str, df: DataFrame, **options) -> TableSpec:
        """Create a table spec with the same columns and types as a DataFrame."""
        return cls(name, dict(df.dtypes), **options)


def quote_identifier(name: str) -> str:
    """Quote a column name so that `col` accepts it even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string. Use `schema` instead if the column names come from data."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def schema(columns: Mapping[str, str]) -> StructType:
    """Build a `StructType` from columns. The names bypass the SQL parser, which would substitute `${...}` variables."""
    return StructType(
        [
            StructField(name, _parse_data_type(data_type))
            for name, data_type in columns.items()
        ]
    )


@cache
def _parse_data_type(sql_type: str) -> DataType:
    return DataType.fromDDL(sql_type)
