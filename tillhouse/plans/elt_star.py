"""The ELT star schema with key constraints, built directly from the raw tables."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ELT, Conventions
from tillhouse.errors import ConstraintError
from tillhouse.operators import dimensions
from tillhouse.operators.constraints import profile_key
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.facts import build_priced_sales, with_fact_columns
from tillhouse.operators.screening import filter_accepted_sales
from tillhouse.operators.signals import aggregate_daily_signal, with_signal
from tillhouse.plans import tables
from tillhouse.plans.star import StarSchema, materialize_dimensions, store_star
from tillhouse.schemas import LABEL_COLUMN
from tillhouse.sources.lake import Lake
from tillhouse.sources.store import Release

ATTEMPT_COLUMNS = {
    "status": "string",
    "n_candidate_rows": "bigint",
    "n_null_keys": "bigint",
    "n_repeated_keys": "bigint",
    "n_surplus_rows": "bigint",
    "n_loaded_rows": "bigint",
    "message": "string",
}


def deduplicate_accepted_sales(
    sales: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Return the first accepted row per ID, with fact columns. A valid resend supersedes a rejected original."""
    accepted_df = filter_accepted_sales(
        sales.filter(F.isnotnull("transaction_id")), conventions
    )
    return with_fact_columns(
        first_per_key(accepted_df, ["transaction_id"]), conventions
    )


def model_star(
    sales: DataFrame,
    readings: DataFrame,
    conventions: Conventions = ELT,
    *,
    deduplicate: bool = True,
) -> StarSchema:
    """Build the star schema without publishing it. The date dimension includes days with only unlabelled sales."""
    sale_days_df = dimensions.sale_days(sales, conventions)
    category_dim, signal_dim = materialize_dimensions(
        dimensions.build_category_dimension(
            sale_days_df.filter(F.isnotnull(LABEL_COLUMN))
        ),
        dimensions.build_signal_day_dimension(
            aggregate_daily_signal(readings, conventions)
        ),
    )
    priced_sales_df = (
        deduplicate_accepted_sales(sales, conventions)
        if deduplicate
        else build_priced_sales(sales, conventions)
    )
    return StarSchema(
        fact=dimensions.with_category_id(
            with_signal(priced_sales_df, signal_dim, conventions), category_dim, "inner"
        ),
        dimensions={
            "date_key": dimensions.date_dimension(sale_days_df, conventions.week_start),
            "product_category_id": category_dim.rows,
            "trend_id": signal_dim.rows,
        },
    )


def build_star(
    lake: Lake, sales: DataFrame, readings: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Fully refresh all four tables in one release, keeping the first row per ID, and return the stored fact table."""
    with lake.loading("load") as release:
        _write_star_tables(
            release, model_star(sales, readings, conventions), conventions
        )
    return release.read(tables.ELT_FACT.name)


def attempt_strict_load(
    lake: Lake, sales: DataFrame, readings: DataFrame, conventions: Conventions = ELT
) -> dict[str, Any]:
    """Load the star schema only if every accepted sale has a unique, non-null ID, and return the outcome.

    Keys are validated before anything is written, so the load fails fast. A constraint violation is
    logged and reported in the returned `ATTEMPT_COLUMNS` record instead of being raised.
    """
    key_stats = (
        profile_key(filter_accepted_sales(sales, conventions), "transaction_id")
        .first()
        .asDict()
    )
    load_metrics = {"n_candidate_rows": key_stats.pop("n_rows"), **key_stats}
    try:
        with lake.loading("load", **load_metrics) as release:
            if key_stats["n_null_keys"] or key_stats["n_repeated_keys"]:
                raise ConstraintError(
                    f"{tables.ELT_FACT.name}: primary key (transaction_key) is null on {key_stats['n_null_keys']} rows "
                    f"and repeated on {key_stats['n_surplus_rows']}"
                )
            _write_star_tables(
                release,
                model_star(sales, readings, conventions, deduplicate=False),
                conventions,
            )
    except ConstraintError as error:
        return {
            **load_metrics,
            "status": "failed",
            "n_loaded_rows": 0,
            "message": str(error),
        }
    return {
        **load_metrics,
        "status": "success",
        "n_loaded_rows": release.written[tables.ELT_FACT.name].n_rows,
        "message": None,
    }


def _write_star_tables(
    release: Release, star: StarSchema, conventions: Conventions
) -> None:
    store_star(
        release,
        star,
        tables.ELT_FACT,
        [
            tables.DIM_DATE,
            tables.DIM_CATEGORY,
            tables.build_dim_signal_daily_spec(conventions),
        ],
    )
