"""Merge-on-read upserts and deletes, driven by a table's `MergeRule`.

A merge only writes its changes alongside the base table, so its cost scales with the incoming batch.
Readers apply the changes to the base table until the store compacts them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast, join_null_safe, split_by_keys
from tillhouse.specs import MergeRule

# Temporary column used during merges: the sequence number of the write that stored each row.
WRITE_SEQUENCE_COLUMN = "_write_no"


def combined(rows: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge rows into one per key. Map-side aggregation means a hot key shuffles only one row per task."""
    totals = rule.totals or {}
    value_columns = [name for name in rows.columns if name not in (*rule.keys, *totals)]
    agg_exprs = [F.expr(sql).alias(name) for name, sql in totals.items()]
    if value_columns:
        agg_exprs.append(
            F.max_by(
                F.struct(*value_columns),
                F.expr(rule.precedence or WRITE_SEQUENCE_COLUMN),
            ).alias("_winner")
        )
    aggregated_df = rows.groupBy(*rule.keys).agg(*agg_exprs)
    return aggregated_df.select(
        *(f"_winner.{name}" if name in value_columns else name for name in rows.columns)
    )


def apply_changes(
    base_df: DataFrame, changes_df: DataFrame, rule: MergeRule, key_bytes: int
) -> DataFrame:
    """Merge changes into a base table with one row per key. `key_bytes` is the estimated size of the changed keys.

    If those keys are small enough to broadcast, unaffected rows are read without a shuffle.
    Otherwise, prefiltering on the keys still keeps most unaffected rows out of the shuffle.
    """
    if fits_broadcast(key_bytes):
        keys_df = F.broadcast(changes_df.select(*rule.keys))
        if rule.precedence or rule.totals:
            changes_df = join_null_safe(
                base_df, keys_df, rule.keys, "left_semi"
            ).unionByName(changes_df)
        rows = join_null_safe(base_df, keys_df, rule.keys, "left_anti").unionByName(
            combined(changes_df, rule)
        )
    else:
        candidates_df, unaffected_df = split_by_keys(
            base_df, changes_df.select(*rule.keys)
        )
        rows = unaffected_df.unionByName(
            combined(candidates_df.unionByName(changes_df), rule)
        )
    return drop_tombstones(rows, rule)


def drop_tombstones(rows: DataFrame, rule: MergeRule) -> DataFrame:
    """Filter out rows marked as deleted by the rule's `deleted_if` condition."""
    return rows.filter(f"({rule.deleted_if}) IS NOT TRUE") if rule.deleted_if else rows
