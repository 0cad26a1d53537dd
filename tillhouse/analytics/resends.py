"""Record linkage for sales that were sent more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import CONTENT_COLUMNS
from tillhouse.functions.logic import all_of
from tillhouse.operators.columns import stack
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import sale_content_key
from tillhouse.operators.joins import lookup
from tillhouse.schemas import ROW_ORDER_COLUMN
from tillhouse.scratch import materialize


def link_resends(sales: DataFrame) -> DataFrame:
    """Return the `first_row_seq` and `group_size` of each row's duplicate group.

    Rows are linked transitively if they share a transaction id or have identical content with no nulls.

    Rows that share an id or content key are represented by the first such row, so a sale is a single
    node no matter how often it is resent. Only rows duplicated on both keys create edges, which keeps
    the graph much smaller than the table.
    """
    keys = materialize(_candidate_duplicate_keys(sales), "shared-keys")
    first_rows = keys.groupBy("key").agg(
        F.min(ROW_ORDER_COLUMN).alias("first"), F.count("*").alias("n")
    )
    keys_by_row = lookup(keys, first_rows, ["key"], weight="n").groupBy(
        ROW_ORDER_COLUMN
    )
    linked = materialize(
        keys_by_row.agg(
            F.min("first").alias("node"), F.max("first").alias("other_node")
        ),
        "linked-rows",
    )

    components = connected_components(linked.select("node", "other_node"))
    nodes = (
        linked.groupBy("node")
        .agg(F.count("*").alias("n_rows"))
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    group_sizes = nodes.groupBy("root").agg(
        F.sum("n_rows").alias("group_size"), F.count("*").alias("n_nodes")
    )
    groups = lookup(
        linked,
        lookup(nodes, group_sizes, ["root"], weight="n_nodes"),
        ["node"],
        weight="n_rows",
    )
    return (
        sales.select(ROW_ORDER_COLUMN)
        .join(groups, ROW_ORDER_COLUMN, "left")
        .select(
            ROW_ORDER_COLUMN,
            F.coalesce("root", ROW_ORDER_COLUMN).alias("first_row_seq"),
            "group_size",
        )
        .fillna({"group_size": 1})
    )


def _candidate_duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return a (`row_seq`, `key`) row for each transaction id and content key that may be duplicated.

    Most sales are unique and are filtered out with cheap 64-bit fingerprints. A hash collision is
    harmless because it only passes an extra candidate to the exact comparison.
    """
    match_columns = {True: ("transaction_id",), False: CONTENT_COLUMNS}
    fingerprints = {
        by_id: {
            "fingerprint": F.when(
                all_of(map(F.isnotnull, columns)), F.xxhash64(*columns)
            )
        }
        for by_id, columns in match_columns.items()
    }
    fingerprinted = sales.select("*", stack("by_id", fingerprints)).filter(
        F.isnotnull("fingerprint")
    )
    duplicates = (
        fingerprinted.groupBy("fingerprint")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    key = F.when(F.col("by_id"), F.col("transaction_id").cast("string")).otherwise(
        sale_content_key(sales)
    )
    return lookup(fingerprinted, duplicates, ["fingerprint"], weight="n").select(
        ROW_ORDER_COLUMN, key.alias("key")
    )
