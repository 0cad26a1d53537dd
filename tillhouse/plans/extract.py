"""Land source data in the raw zone as CSV so that later runs can replay it."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import DEFAULT_REGION, KEYWORDS
from tillhouse.errors import InputError
from tillhouse.operators.columns import require_columns
from tillhouse.operators.profiling import profile_date_parsing
from tillhouse.sources.lake import Lake
from tillhouse.specs import TableSpec

RAW_SALES = "raw_sales"
RAW_SIGNAL = "raw_trends"


def land_dataset(lake: Lake, name: str, df: DataFrame, source_name: str) -> DataFrame:
    """Overwrite a raw dataset and read it back. Values are preserved exactly, except empty strings become null."""
    with lake.log.stage("extract", source_name=source_name) as log_record:
        return _write_landing_dataset(lake, name, df, log_record)


def get_sales_date_range(sales: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest parseable sale dates."""
    require_columns(sales, ["transaction_date"], "the sales source")
    profile = profile_date_parsing(sales, "transaction_date").first()
    if not profile["n_parsed"]:
        raise InputError(
            f"none of the {profile['n_rows']} sales has a readable transaction_date"
        )
    return profile["min_date"], profile["max_date"]


def land_signal_for_sales(
    lake: Lake,
    signal_pulls: DataFrame,
    sales: DataFrame,
    geo: str = DEFAULT_REGION,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Land one region's downloaded search interest, filtered to the sales date range."""
    columns = ["pull_id", "trend_date", *keywords, "ispartial"]
    with lake.log.stage(
        "extract", source_name="search interest downloads"
    ) as log_record:
        require_columns(
            signal_pulls, ["geo", *columns], "the search-interest downloads"
        )
        start_date, end_date = get_sales_date_range(sales)
        timeframe = f"{start_date} {end_date}"
        log_record["params"] = {
            "keywords": list(keywords),
            "geo": geo,
            "timeframe": timeframe,
        }
        in_date_range = F.col("trend_date").between(
            *(F.lit(str(bound)).cast("date") for bound in (start_date, end_date))
        )
        series = signal_pulls.filter((F.col("geo") == geo) & in_date_range).select(
            *columns, F.lit(timeframe).alias("timeframe")
        )
        return _write_landing_dataset(lake, RAW_SIGNAL, series, log_record)


def _write_landing_dataset(
    lake: Lake, name: str, df: DataFrame, log_record: dict[str, Any]
) -> DataFrame:
    with lake.raw.release() as release:
        write_result = release.replace(
            TableSpec.like(name, df, file_format="csv", expected_rows=df.count()), df
        )
    log_record.update(
        output_file=write_result.folder.path,
        rows=write_result.n_rows,
        cols=len(df.columns),
        size_bytes=write_result.folder.size_bytes(),
    )
    return release.read(name)
