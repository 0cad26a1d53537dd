"""CSV and Parquet readers for the two inputs of every pipeline: sales and search interest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import normalize_columns
from tillhouse.schemas import RAW_SALE_SCHEMA, ROW_ORDER_COLUMN
from tillhouse.sources.csv_files import QuarantineWriter, number_in_file_order, scan_csv
from tillhouse.specs import FileFormat


@dataclass(frozen=True)
class Sources:
    """Locations of the sales and search-interest data. Each path is a file, a folder or a glob.

    Attributes:
        multiline: whether CSV values may contain line breaks. If so, each file is read by a single task.
        skip_damaged: if true, the pipeline quarantines CSV records with the wrong field count and continues.
            Otherwise it rejects the source.
    """

    sales_path: str
    signal_path: str
    file_format: FileFormat = "parquet"
    multiline: bool = True
    skip_damaged: bool = False

    def sales(
        self, spark: SparkSession, quarantine: QuarantineWriter | None = None
    ) -> DataFrame:
        """Read the sales with normalized column names, adding `row_seq` in file order if it is missing."""
        if self.file_format == "csv":
            # IDs become string keys downstream, and a numeric cast would null out values like 'TX-7'.
            column_types = {**RAW_SALE_SCHEMA, "transaction_id": "string"}
            options = {"multiline": self.multiline, "quarantine": quarantine}
            return scan_csv(
                spark, self.sales_path, column_types, numbered=True, **options
            )
        sales_df = normalize_columns(spark.read.parquet(self.sales_path))
        if ROW_ORDER_COLUMN not in sales_df.columns:
            return number_in_file_order(sales_df).select(
                ROW_ORDER_COLUMN, *sales_df.columns
            )
        return sales_df

    def signal(
        self, spark: SparkSession, quarantine: QuarantineWriter | None = None
    ) -> DataFrame:
        """Read the search-interest series with normalized column names."""
        if self.file_format == "csv":
            return scan_csv(
                spark, self.signal_path, multiline=self.multiline, quarantine=quarantine
            )
        return normalize_columns(spark.read.parquet(self.signal_path))
