"""Join strategies for lookup tables that grow with the data."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tillhouse.functions.logic import all_of, any_of
from tillhouse.scratch import MaterializedCopy, materialize, write_copy
from tillhouse.specs import quote_identifier

BROADCAST_LIMIT_BYTES = 32 << 20

# After salting the 1,000 most frequent keys, no remaining key accounts for more than 0.1% of the rows.
HOT_KEYS = 1000
N_SALT_BUCKETS = 512

# The Bloom filter has at most this many 24-byte rows, which keeps it within the broadcast limit.
FILTER_WORDS = 1 << 20

LookupJoinType = Literal["inner", "left"]


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, using the actual length of strings and nested values."""
    size = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        value = F.col(quote_identifier(field.name))
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size += F.coalesce(F.octet_length(value), F.lit(0))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size += 8 * F.coalesce(F.array_size(value), F.lit(0)).cast("bigint")
        elif not isinstance(data_type, AtomicType):
            size += F.coalesce(F.octet_length(F.to_json(value)), F.lit(0))
    return size


def fits_broadcast(size_bytes: int | None) -> bool:
    """Return whether a sum of `estimate_row_bytes` (None for an empty table) is within the broadcast limit."""
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


class MaterializedTable(MaterializedCopy):
    """A materialized table whose size statistics determine its join strategy."""

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return self.totals["n_rows"]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast(self.totals["size_bytes"])

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a join hint for unskewed keys: broadcast if small, otherwise sort-merge."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def lookup(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: LookupJoinType = "inner",
        weight: str | None = None,
    ) -> DataFrame:
        """Join potentially skewed `rows` to this table, which should have at most a few rows per key."""
        if self.is_small:
            return rows.join(self.join_side, list(on), how)
        return salted_join(rows, self.rows, on, how, weight)


def materialize_with_stats(
    rows: DataFrame, purpose: str, **totals: Column
) -> MaterializedTable:
    """Materialize a DataFrame, collecting its row count and estimated size during the write."""
    materialized = write_copy(
        rows,
        purpose,
        n_rows=F.count("*"),
        size_bytes=F.sum(estimate_row_bytes(rows)),
        **totals,
    )
    return MaterializedTable(
        materialized.rows, materialized.totals, materialized.discard
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    weight: str | None = None,
    how: LookupJoinType = "inner",
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table of any size with at most a few rows per key.

    The table is materialized and measured first. Small tables are broadcast to avoid shuffling `rows`;
    larger ones use `salted_join`.
    """
    return materialize_with_stats(table, "lookup").lookup(rows, on, how, weight)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: LookupJoinType = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Sort-merge join both sides, salting the hot keys and null keys in `rows` to mitigate skew.

    Args:
        weight: Column of `table` that ranks keys by their frequency in `rows`. If omitted,
            key frequencies are computed from `rows` first.
    """
    keys = list(on)
    if weight:
        top_keys = table.orderBy(F.desc(weight), *keys).limit(HOT_KEYS)
    else:
        top_keys = materialize(
            rows.groupBy(*keys).count().orderBy(F.desc("count")).limit(HOT_KEYS),
            "hot-keys",
        )
    hot_keys = F.broadcast(top_keys.select(*keys, F.lit(True).alias("_hot")).distinct())
    needs_salt = F.col("_hot") | any_of(F.isnull(key) for key in keys)
    row_salt = F.when(
        needs_salt,
        F.pmod(F.hash(*map(quote_identifier, rows.columns)), F.lit(N_SALT_BUCKETS)),
    ).otherwise(0)
    table_salts = F.sequence(
        F.lit(0), F.when(F.col("_hot"), N_SALT_BUCKETS - 1).otherwise(0)
    )
    salted_rows = (
        rows.join(hot_keys, keys, "left").withColumn("_salt", row_salt).drop("_hot")
    )
    salted_table = (
        table.join(hot_keys, keys, "left")
        .withColumn("_salt", F.explode(table_salts))
        .drop("_hot")
    )
    return salted_rows.join(salted_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `keys`, without shuffling `rows`.

    The columns of `keys` must match columns of `rows` by name and type. Any number of keys is broadcast as a
    bounded-size Bloom filter. Its false positive rate is about 5% at ten million keys and rises beyond that,
    so possible matches still need an exact join. Null is treated as a regular key value.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bitmask = F.lit(0)
    for shift in (40, 46, 52):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    join_condition = all_of(
        F.equal_null(key, alias) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
