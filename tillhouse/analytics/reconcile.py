"""Transaction-level reconciliation of the ETL and ELT warehouses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import first_match
from tillhouse.schemas import TRANSACTION_KEY, LABEL_COLUMN


def reconcile(
    enriched: DataFrame, wide_fact: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return one row per transaction in either warehouse, with both revenues and the first mismatch as `outcome`.

    The wide fact table is aggregated to one row per key first, so duplicates cannot skew the join.
    """
    etl = enriched.select(
        TRANSACTION_KEY,
        F.col("gross_revenue").alias("etl_revenue"),
        F.col(LABEL_COLUMN).alias("etl_label"),
    )
    elt = (
        wide_fact.filter(F.isnotnull(TRANSACTION_KEY))
        .groupBy(TRANSACTION_KEY)
        .agg(
            F.sum("gross_revenue").alias("elt_revenue"),
            F.count("*").alias("elt_rows"),
            F.min(LABEL_COLUMN).alias("elt_label"),
        )
    )
    outcome = first_match(
        [
            ("only_etl", F.isnull("elt_rows")),
            ("only_elt", F.isnull("etl_label")),
            ("repeated_in_elt", F.col("elt_rows") > 1),
            ("label_differs", F.col("etl_label") != F.col("elt_label")),
            (
                "revenue_differs",
                F.abs(F.col("etl_revenue") - F.col("elt_revenue")) > tolerance,
            ),
        ]
    )
    return etl.join(elt, TRANSACTION_KEY, "full").select(
        TRANSACTION_KEY,
        "etl_revenue",
        "elt_revenue",
        F.coalesce("elt_rows", F.lit(0)).alias("elt_rows"),
        outcome.otherwise("same").alias("outcome"),
    )
