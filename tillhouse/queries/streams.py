"""Streaming queries that replay stored sales in micro-batches. Each returns its output table once the stream ends."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.inputs import read_signal, get_table_path
from tillhouse.schemas import RAW_SALE_SCHEMA, ROW_ORDER_COLUMN
from tillhouse.sources.lake import Lake
from tillhouse.streaming import jobs
from tillhouse.streaming.inbox import replay_sales

_DATE_AND_AMOUNT_COLUMNS = ("transaction_date", "transaction_qty", "unit_price")


def stream_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide fact table incrementally from micro-batches."""
    lake = Lake.temporary(spark)
    stream_df = _replay_raw_sales(
        spark,
        data_dir,
        ROW_ORDER_COLUMN,
        "transaction_id",
        *_DATE_AND_AMOUNT_COLUMNS,
        "product_category",
        "product_type"
    )
    jobs.maintain_wide_fact(
        lake, stream_df, read_signal(spark, data_dir)
    ).awaitTermination()
    return lake.warehouse.read(jobs.WIDE_FACT)


def stream_first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction ID, returning the earliest row and occurrence count for each ID."""
    lake = Lake.temporary(spark)
    stream_df = _replay_raw_sales(spark, data_dir, *RAW_SALE_SCHEMA)
    jobs.maintain_deduplicated_sales(lake, stream_df).awaitTermination()
    return lake.warehouse.read(jobs.UNIQUE_SALES)


def stream_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue totals and search interest per day and category."""
    lake = Lake.temporary(spark)
    stream_df = _replay_raw_sales(
        spark, data_dir, *_DATE_AND_AMOUNT_COLUMNS, "product_category", "product_type"
    )
    jobs.maintain_daily_category_revenue(
        lake, stream_df, read_signal(spark, data_dir)
    ).awaitTermination()
    return lake.warehouse.read(jobs.DAILY_CATEGORY_REVENUE_TABLE)


def stream_hourly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sales totals per store and hourly window."""
    lake = Lake.temporary(spark)
    stream_df = _replay_raw_sales(
        spark, data_dir, *_DATE_AND_AMOUNT_COLUMNS, "transaction_time", "store_id"
    )
    jobs.maintain_hourly_store_revenue(lake, stream_df).awaitTermination()
    return lake.warehouse.read(jobs.HOURLY_STORE_REVENUE_TABLE)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of rows with data quality issues per store."""
    lake = Lake.temporary(spark)
    stream_df = _replay_raw_sales(
        spark,
        data_dir,
        "transaction_id",
        *_DATE_AND_AMOUNT_COLUMNS,
        "store_id",
        "product_type"
    )
    jobs.monitor_quality(lake, stream_df).awaitTermination()
    return lake.warehouse.read(jobs.STORE_FAULTS_TABLE)


def _replay_raw_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay_sales(spark, get_table_path(data_dir, "raw_sales"), columns=columns)
