"""Per-stage and end-to-end queries for the ETL pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.reconcile import reconcile
from tillhouse.config import ETL
from tillhouse.operators.dimensions import date_dimension, build_signal_value_dimension
from tillhouse.operators.facts import build_priced_sales
from tillhouse.operators.profiling import null_rates
from tillhouse.operators.reports import unpivot_reports
from tillhouse.operators.signals import aggregate_daily_signal, join_by_day
from tillhouse.plans import etl_star, etl_transform, exports, flows, tables
from tillhouse.queries import analyst_reports
from tillhouse.queries.inputs import read_signal, sales, get_sources
from tillhouse.sources.lake import Lake

# Source columns used to populate or filter the star schema. Pruning the rest reduces shuffle size.
_STAR_INPUT_COLUMNS = (
    "row_seq",
    "transaction_id",
    "transaction_date",
    "transaction_qty",
    "unit_price",
    "product_category",
    "product_type",
)


def daily_signal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search interest by day, ignoring null keyword values in the overall mean and maximum."""
    return aggregate_daily_signal(read_signal(spark, data_dir), ETL)


def etl_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, impute missing values, exclude merchandise, and clip and scale the measures."""
    return etl_transform.clean_sales(sales(spark, data_dir))


def etl_transform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full transform, write its CSV output, and return the enriched sales."""
    return etl_transform.transform(
        Lake.temporary(spark), sales(spark, data_dir), read_signal(spark, data_dir)
    )


def etl_daily_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and export the dashboard mart built from the enriched sales."""
    return etl_star.publish_mart(
        Lake.temporary(spark), _build_enriched_sales(spark, data_dir)
    )


def etl_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from the enriched sales, and return the stored fact table."""
    return etl_star.load_star(
        Lake.temporary(spark), _build_enriched_sales(spark, data_dir)
    )


def etl_export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, export its ten reports, and return the reports unpivoted."""
    lake = Lake.temporary(spark)
    etl_star.load_star(lake, _build_enriched_sales(spark, data_dir))
    return unpivot_reports(exports.export_reports(lake, exports.etl_star_reports))


def named_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, export the three analyst SQL reports, and return the reports unpivoted."""
    lake = Lake.temporary(spark)
    etl_star.load_star(lake, _build_enriched_sales(spark, data_dir))
    exported_reports = exports.export_reports(
        lake, partial(exports.sql_reports, statements=analyst_reports.STATEMENTS)
    )
    return unpivot_reports(exported_reports, analyst_reports.REPORT_KEY_COLUMNS)


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, transform, load and export stages, and return the warehouse manifest."""
    return flows.run_etl(get_sources(data_dir), Lake.temporary(spark)).drop(
        "column_names"
    )


def etl_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension for the enriched sales."""
    dim_date_df = date_dimension(
        etl_transform.get_retained_sales(sales(spark, data_dir)), ETL.week_start
    )
    return Lake.temporary(spark).warehouse.replace(tables.DIM_DATE, dim_date_df)


def etl_dim_signal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension of distinct search-interest value combinations in the enriched sales."""
    dim_signal_df = build_signal_value_dimension(
        _build_filtered_sales_with_signal(spark, data_dir), ETL.signal_columns
    )
    return Lake.temporary(spark).warehouse.replace(
        tables.build_dim_signal_values_spec(ETL), dim_signal_df
    )


def etl_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales removed by each transform step."""
    return etl_transform.build_row_funnel(sales(spark, data_dir))


def signal_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each keyword's search interest in the enriched sales."""
    return null_rates(
        _build_filtered_sales_with_signal(spark, data_dir), ETL.keywords
    ).withColumnRenamed("column_name", "keyword")


def reconcile_etl_with_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's revenue in the ETL and ELT warehouses, and classify any mismatch."""
    raw_df = sales(spark, data_dir).select(*_STAR_INPUT_COLUMNS)
    return reconcile(
        etl_transform.validate_sales(raw_df).rows, build_priced_sales(raw_df)
    )


def _build_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl_transform.enrich_sales(
        sales(spark, data_dir).select(*_STAR_INPUT_COLUMNS),
        read_signal(spark, data_dir),
    ).rows


def _build_filtered_sales_with_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_by_day(
        etl_transform.get_retained_sales(sales(spark, data_dir)),
        daily_signal_means(spark, data_dir),
    )
