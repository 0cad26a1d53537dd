"""Daily aggregate data marts for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null
from tillhouse.functions.numbers import round_scaled
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.grouping import reduce_by_key
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.reports import row_count
from tillhouse.schemas import CALENDAR_COLUMNS, TRANSACTION_KEY, LABEL_COLUMN
from tillhouse.scratch import materialize


def build_daily_mart(fact: DataFrame) -> DataFrame:
    """Aggregate daily row count, revenue and mean search interest from the wide fact table or its summary."""
    return fact.groupBy("sale_date").agg(
        row_count(fact).alias("n_transactions"),
        round_scaled(F.sum("gross_revenue")).alias("daily_revenue"),
        round_scaled(F.sum("trend_for_product") / row_count(fact)).alias(
            "avg_trend_for_product"
        ),
    )


def build_elt_category_mart(fact: DataFrame) -> DataFrame:
    """Aggregate the wide fact table by day and label, counting distinct transaction keys since it contains duplicates.

    The distinct count runs separately: combined with `count_distinct`, Spark would keep every partial sum per key.
    """
    mart = _build_category_mart(
        fact,
        n_transactions=F.count(TRANSACTION_KEY),
        total_qty=round_scaled(F.sum("transaction_qty")),
        peak_interest=F.avg("trend_max"),
        halves_to_even=False,
    )
    group_columns = ["sale_date", "product_category"]
    keys = materialize(
        fact.select(
            TRANSACTION_KEY, "sale_date", F.col(LABEL_COLUMN).alias("product_category")
        ),
        "mart-keys",
    )
    distinct_keys = reduce_by_key(
        keys,
        keys.columns,
        lambda df: first_per_key(df, keys.columns, [TRANSACTION_KEY]),
    )
    mart_with_counts = join_null_safe(
        mart,
        distinct_keys.groupBy(*group_columns).agg(
            F.count(TRANSACTION_KEY).alias("_n_keys")
        ),
        group_columns,
    )
    return mart_with_counts.withColumn("n_transactions", F.col("_n_keys")).drop(
        "_n_keys"
    )


def build_etl_category_mart(
    enriched_sales: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the enriched sales, which are already deduplicated, by day and label.

    Args:
        extra_aggs: Additional aggregates to compute in the same scan.
    """
    return _build_category_mart(
        enriched_sales,
        *extra_aggs,
        n_transactions=F.count("*"),
        total_qty=zero_if_null(F.sum("transaction_qty")),
        peak_interest=F.max("trend_max"),
        halves_to_even=True,
    )


def _build_category_mart(
    sales: DataFrame,
    *extra_aggs: Column,
    n_transactions: Column,
    total_qty: Column,
    peak_interest: Column,
    halves_to_even: bool,
) -> DataFrame:
    measures = {
        "daily_revenue": F.sum("gross_revenue"),
        "avg_revenue_per_tx": F.avg("gross_revenue"),
        "avg_trend_for_product": F.avg("trend_for_product"),
        "trend_avg_overall": F.avg("trend_avg"),
        "trend_max_overall": peak_interest,
    }
    return sales.groupBy(
        "sale_date", F.col(LABEL_COLUMN).alias("product_category"), *CALENDAR_COLUMNS
    ).agg(
        n_transactions.alias("n_transactions"),
        total_qty.alias("total_qty"),
        *(
            round_scaled(measure, halves_to_even=halves_to_even).alias(name)
            for name, measure in measures.items()
        ),
        *extra_aggs,
    )
