"""Analytics and modelling queries for stores, products and search interest."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    demand,
    forecast,
    labels,
    outliers,
    sections,
    segments,
    signal_pulls,
    stores,
)
from tillhouse.queries.inputs import read_signal, sales, read_table
from tillhouse.sources.lake import Lake


def signal_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each label's daily revenue with its search interest at lags of up to one week."""
    return demand.lagged_correlation(
        sales(spark, data_dir), read_signal(spark, data_dir)
    )


def fit_revenue_on_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress revenue on search interest for each store and label, estimating revenue per point of interest."""
    return demand.fit_revenue_on_signal(
        sales(spark, data_dir), read_signal(spark, data_dir)
    )


def category_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's share of monthly store sales and its growth."""
    return stores.category_shares(sales(spark, data_dir))


def rolling_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily revenue with rolling one-week, rolling four-week and cumulative totals."""
    return stores.rolling_revenue(sales(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store's sales by hour of day."""
    return stores.hourly_profile(sales(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each store and month."""
    return stores.top_products(sales(spark, data_dir))


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a store's revenue is a high or low outlier."""
    return outliers.find_outlier_store_days(
        sales(spark, data_dir), read_signal(spark, data_dir)
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim outliers to find each store's typical range of sale amounts."""
    return outliers.trim_outliers_iteratively(sales(spark, data_dir))


def forecast_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's revenue forecast with the last four weeks held out, returning forecasts and actuals."""
    return forecast.backtest(
        Lake.temporary(spark), sales(spark, data_dir), read_signal(spark, data_dir)
    )


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by product mix."""
    return segments.segment_stores(sales(spark, data_dir))


def classifier_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product types that the two rule sets label differently or both leave unlabelled."""
    return labels.rule_disagreements(sales(spark, data_dir))


def suggest_label_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest terms that would let each rule set label the sales it currently drops."""
    return labels.suggest_terms(sales(spark, data_dir))


def learn_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product category for each sale that is missing one."""
    return sections.predict_missing_categories(sales(spark, data_dir))


def signal_pull_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between repeated search-interest downloads covering the same day."""
    return signal_pulls.pull_drift(read_table(spark, data_dir, "trend_pulls"))


def stitch_signal_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all downloads into one consistently scaled time series per region and keyword."""
    return signal_pulls.stitch_pulls(read_table(spark, data_dir, "trend_pulls"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same basket and compute their lift."""
    return baskets.product_affinities(sales(spark, data_dir))
