"""Market basket analysis of products that are purchased together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_hour
from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.facts import build_store_sales
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.scratch import materialize_with_totals


def product_affinities(sales_df: DataFrame) -> DataFrame:
    """Compute visit counts, support, confidence in both directions and lift for each co-occurring product pair.

    A visit is the set of distinct products sold by one store in the same second of the same day,
    excluding refunds. Its size is bounded by the product catalog, regardless of its row count.
    Identical baskets are aggregated before they are exploded into pairs.
    """
    time = F.col("transaction_time")
    quantity = finite_or_null(F.col("transaction_qty"))
    valid_sales_df = sales_df.filter(
        F.isnotnull("product_id") & (quantity > 0) & parse_hour(time).isNotNull()
    )
    visit_groups = build_store_sales(valid_sales_df).groupBy(
        "store_id", "sale_date", F.lpad(time, len("HH:mm:ss"), "0")
    )
    basket_counts_df = (
        visit_groups.agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
        .groupBy("basket")
        .count()
    )
    baskets_df, totals = materialize_with_totals(
        basket_counts_df, "baskets", n_visits=F.sum("count")
    )

    items_df = baskets_df.select(
        "basket", "count", F.posexplode("basket").alias("place", "product")
    )
    product_visits = materialize_with_stats(
        items_df.groupBy("product").agg(F.sum("count").alias("n_product_visits")),
        "products",
    )
    subsequent_products = F.slice("basket", F.col("place") + 2, F.size("basket"))
    pairs_df = (
        items_df.select(
            F.col("product").alias("product_a"),
            F.explode(subsequent_products).alias("product_b"),
            "count",
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("n_visits"))
    )
    for side in ("a", "b"):
        joined_df = product_visits.lookup(
            pairs_df.withColumn("product", F.col(f"product_{side}")), ["product"]
        )
        pairs_df = joined_df.drop("product").withColumnRenamed(
            "n_product_visits", f"n_visits_{side}"
        )

    pair_visits = F.col("n_visits")
    total_visits = F.lit(totals["n_visits"]).cast("double")
    return pairs_df.withColumns(
        {
            "support": pair_visits / total_visits,
            "confidence_a_to_b": pair_visits / F.col("n_visits_a"),
            "confidence_b_to_a": pair_visits / F.col("n_visits_b"),
            "lift": pair_visits
            * total_visits
            / (F.col("n_visits_a").cast("double") * F.col("n_visits_b")),
        }
    )
