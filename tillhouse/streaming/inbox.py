"""File-based streaming sources for sales data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import RAW_SALE_SCHEMA
from tillhouse.scratch import new_scratch_path
from tillhouse.specs import to_ddl


def read_sales_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int = 1000,
    columns: Sequence[str] = tuple(RAW_SALE_SCHEMA),
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, using the raw sales schema."""
    schema = to_ddl({name: RAW_SALE_SCHEMA[name] for name in columns})
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_sales(
    spark: SparkSession,
    path: str,
    n_batches: int = 3,
    columns: Sequence[str] = tuple(RAW_SALE_SCHEMA),
) -> DataFrame:
    """Replay a stored sales table in about `n_batches` micro-batches to backfill a streaming job.

    The table is streamed in place unless it has too few files for that many batches, in which case it
    is first rewritten as smaller files in scratch space.
    """
    sales_df = spark.read.parquet(path).select(*columns)
    n_files = len(sales_df.inputFiles())
    if n_files < max(n_batches, 2):
        rows_per_file = (
            sales_df.count() // (n_batches * spark.sparkContext.defaultParallelism) + 1
        )
        path = new_scratch_path(spark, "inbox")
        sales_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        n_files = len(spark.read.schema(sales_df.schema).parquet(path).inputFiles())
    return read_sales_stream(spark, path, math.ceil(n_files / n_batches), columns)
