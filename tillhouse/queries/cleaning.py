"""Individual cleaning steps, each applied to all raw sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.config import SALE_TIME_FORMATS, SUBSTRING_RULES, WORD_RULES
from tillhouse.functions.dates import calendar_columns, parse_timestamp
from tillhouse.operators.cleaning import clip_iqr, impute_median, impute_text
from tillhouse.operators.dedup import first_per_key_with_totals, sale_content_key
from tillhouse.operators.encoding import one_hot_array
from tillhouse.operators.screening import attach_label, with_label, with_sale_date
from tillhouse.queries.inputs import sales, read_table
from tillhouse.schemas import LABEL_COLUMN, ROW_ORDER_COLUMN

_MEASURE_COLUMNS = ("unit_price", "transaction_qty")


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, date key and calendar columns of each sale, with Monday as day 0."""
    dates_df = with_sale_date(sales(spark, data_dir)).select(
        ROW_ORDER_COLUMN, "sale_date"
    )
    return dates_df.withColumns(calendar_columns(F.col("sale_date"), "monday"))


def parse_sale_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's date string as a timestamp, preserving the time of day that some POS terminals append."""
    timestamp_col = parse_timestamp(F.col("transaction_date"), SALE_TIME_FORMATS)
    return sales(spark, data_dir).select(
        ROW_ORDER_COLUMN, timestamp_col.alias("stamped_at")
    )


def classify_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sale using the ETL word-matching rules."""
    return with_label(sales(spark, data_dir), WORD_RULES).select(
        ROW_ORDER_COLUMN, LABEL_COLUMN
    )


def classify_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sale using the ELT substring-matching rules."""
    return with_label(sales(spark, data_dir), SUBSTRING_RULES).select(
        ROW_ORDER_COLUMN, LABEL_COLUMN
    )


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the original sale's label for each late-arriving row. New sales get a null label."""
    corrections_df = read_table(spark, data_dir, "late_sales").select(
        ROW_ORDER_COLUMN, "transaction_id"
    )
    return attach_label(
        corrections_df, sales(spark, data_dir), "transaction_id", WORD_RULES
    )


def dedup_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction ID, keeping the first row in file order and counting the duplicates removed."""
    return first_per_key_with_totals(
        sales(spark, data_dir), ["transaction_id"], n_removed=F.count("*") - 1
    )


def dedup_by_content_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by content hash, returning the first row with its hash key and the count of duplicates removed."""
    sales_df = sales(spark, data_dir)
    keyed_df = sales_df.select(
        ROW_ORDER_COLUMN, sale_content_key(sales_df).alias("transaction_sk")
    )
    return first_per_key_with_totals(
        keyed_df, ["transaction_sk"], n_removed=F.count("*") - 1
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices and quantities with their medians, and missing strings with 'unknown'."""
    return impute_text(impute_median(sales(spark, data_dir), _MEASURE_COLUMNS))


def clip_and_scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip prices and quantities to their IQR bounds and min-max scale them to [0, 1]."""
    return clip_iqr(
        sales(spark, data_dir).select(ROW_ORDER_COLUMN, *_MEASURE_COLUMNS),
        _MEASURE_COLUMNS,
        scale=True,
    )


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sale's product category as an array of flags."""
    categories_df = sales(spark, data_dir).select(ROW_ORDER_COLUMN, "product_category")
    return one_hot_array(categories_df, "product_category").drop("product_category")
