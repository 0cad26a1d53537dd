"""Run the ETL transform directly on folders of CSV files, handling schema drift and malformed lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ETL, Conventions
from tillhouse.operators.columns import has_column, presence_flag_name
from tillhouse.operators.dedup import sale_content_key
from tillhouse.plans.etl_transform import transform
from tillhouse.plans.ingest import ingest_sales_with_layouts, ingest_signal
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import scan_folder_lines
from tillhouse.sources.lake import Lake


def transform_csv_folders(
    sales_folder: str, signal_folder: str, lake: Lake, conventions: Conventions = ETL
) -> DataFrame:
    """Ingest both folders, quarantine unparseable input, then publish and return the enriched sales.

    Records from all files are cleaned together, ordered by file name and line number. Fallbacks depend on
    the source file's schema: a content key is used if it has no ID column, and `total_bill` is used as
    revenue if it lacks price or quantity. Missing columns stay null and are excluded from statistics.
    The result keeps each record's `file_name`, `line_no` and original ID (as `sent_id`).
    """
    scan_tasks = [
        partial(scan_folder_lines, lake.spark, folder)
        for folder in (sales_folder, signal_folder)
    ]
    sales_lines, signal_lines = run_concurrently(lake.spark, scan_tasks)
    raw_sales = ingest_sales_with_layouts(lake, sales_lines)
    readings = ingest_signal(lake, signal_lines, conventions.keywords)
    has_id = has_column(raw_sales, "transaction_id")
    transaction_key = F.when(has_id, F.col("transaction_id").cast("string")).otherwise(
        sale_content_key(raw_sales)
    )
    has_price_and_qty = has_column(raw_sales, "unit_price") & has_column(
        raw_sales, "transaction_qty"
    )
    use_total_bill = has_column(raw_sales, "total_bill") & ~has_price_and_qty
    sales = raw_sales.withColumns(
        {
            "sent_id": F.col("transaction_id"),
            "transaction_id": transaction_key,
            "total_bill": F.when(use_total_bill, F.col("total_bill")),
            presence_flag_name("total_bill"): use_total_bill,
        }
    )
    key_usage_df = raw_sales.agg(
        F.count_if(has_id).alias("transaction_id"),
        F.count_if(~has_id).alias("content key"),
    )
    inputs = {"sales": sales_folder, "signal": signal_folder}
    return transform(
        lake,
        sales,
        readings,
        conventions,
        inputs=inputs,
        pk_used=key_usage_df.first().asDict(),
    )
