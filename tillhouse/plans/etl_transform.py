"""Transform raw sales and search interest into cleaned, validated and enriched sales.

Step order affects the results. Medians are computed after deduplication and before merchandise is
dropped. Quartiles are computed next and still include unlabelled sales. The revenue cap is computed
after those are dropped and still includes undated sales.

Sales are shuffled once for deduplication and then materialized. Each statistic scans a few columns
of that copy, and everything else is a projection. When source files have different schemas, rows
carry column presence flags so that each row falls back on the columns of its own file.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.config import ETL, IQR_MULTIPLIER, ONE_HOT_COLUMNS, Conventions
from tillhouse.functions.dates import calendar_columns
from tillhouse.functions.logic import any_of, first_match
from tillhouse.functions.measures import revenue_per_unit
from tillhouse.operators.cleaning import clip_iqr, impute_median, impute_text
from tillhouse.operators.columns import (
    find_first_column,
    has_column,
    numeric_columns,
    pick_measures,
    presence_flag_name,
    require_columns,
    stack,
)
from tillhouse.operators.dedup import (
    first_per_key,
    first_per_key_with_totals,
    sale_content_key,
    standardize_key,
)
from tillhouse.operators.encoding import one_hot_array, one_hot_columns
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.operators.quality import SALES_RULES, ValidationResult, check_and_repair
from tillhouse.operators.screening import (
    merchandise_conditions,
    with_date_and_label,
    exclude_merchandise,
)
from tillhouse.operators.signals import aggregate_daily_signal, with_signal
from tillhouse.schemas import (
    CALENDAR_COLUMNS,
    FACT_MEASURES,
    TRANSACTION_KEY,
    LABEL_COLUMN,
    ROW_ORDER_COLUMN,
)
from tillhouse.scratch import materialize, materialize_with_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.specs import TableSpec

ENRICHED_SALES = "enriched_sales"

# Filters applied after deduplication, in order.
_FILTER_STEPS = ("denied", "unmapped", "null_key", "undated")


@dataclass(frozen=True)
class EnrichmentResult:
    """The result of `validate_sales` and `enrich_sales`.

    Attributes:
        rows: the enriched sales, one row per transaction.
        cleaned: the sales after cleaning, before unlabelled and undated rows are dropped.
        quality: the result of both data quality passes.
        removed: the number of raw sales removed by each step.
        n_rows: the number of sales retained.
    """

    rows: DataFrame
    cleaned: DataFrame
    quality: ValidationResult
    removed: dict[str, int]
    n_rows: int


def clean_sales(sales: DataFrame, conventions: Conventions = ETL) -> DataFrame:
    """Deduplicate, impute missing values, drop merchandise, then clip and scale the two main measures."""
    return _clean_deduplicated_sales(
        materialize(_deduplicate_sales(sales).drop("n_resends"), "unique-sales"),
        conventions,
    )


def validate_sales(
    sales: DataFrame, conventions: Conventions = ETL
) -> EnrichmentResult:
    """Clean the sales, add label, calendar and revenue columns, and run two data quality passes."""
    labelled = with_date_and_label(_deduplicate_sales(sales), conventions).drop(
        "transaction_date"
    )
    failed_step = _first_failed_filter(labelled, conventions)
    deduplicated, row_counts = materialize_with_totals(
        labelled,
        "unique-sales",
        kept=F.count_if(failed_step.isNull()),
        duplicate=F.coalesce(F.sum("n_resends"), F.lit(0)),
        **{
            name: F.count_if(failed_step == index)
            for index, name in enumerate(_FILTER_STEPS)
        },
    )
    n_rows = row_counts.pop("kept")
    cleaned = _clean_deduplicated_sales(deduplicated.drop("n_resends"), conventions)

    revenue = _revenue(cleaned)
    quantity = (
        F.col("transaction_qty") if "transaction_qty" in cleaned.columns else F.lit(0.0)
    )
    sales_with_features = cleaned.filter(F.isnotnull(LABEL_COLUMN)).withColumns(
        {
            "transaction_date": F.col("sale_date"),
            **calendar_columns(F.col("sale_date"), conventions.week_start),
            "gross_revenue": revenue,
            "rev_per_unit": revenue_per_unit(
                revenue, quantity, include_refunds=conventions.refunds_have_unit_revenue
            ),
        }
    )
    validation = check_and_repair(
        sales_with_features, SALES_RULES, passes=2, expect_unique=True
    )
    valid_sales = validation.rows.filter(F.isnotnull("sale_date")).drop(
        "transaction_date"
    )
    return EnrichmentResult(valid_sales, cleaned, validation, row_counts, n_rows)


def enrich_sales(
    sales: DataFrame, signal_readings: DataFrame, conventions: Conventions = ETL
) -> EnrichmentResult:
    """Run `validate_sales` and join daily search interest to the result."""
    materialize_daily_signal = partial(
        materialize_with_stats,
        aggregate_daily_signal(signal_readings, conventions),
        "days",
    )
    daily_signal, validated = run_concurrently(
        sales.sparkSession,
        [materialize_daily_signal, partial(validate_sales, sales, conventions)],
    )
    derived_columns = [
        "sale_date",
        "date_key",
        *CALENDAR_COLUMNS,
        *conventions.signal_columns,
        LABEL_COLUMN,
        *FACT_MEASURES,
    ]
    reserved_columns = {
        TRANSACTION_KEY,
        *derived_columns,
        *map(presence_flag_name, sales.columns),
    }
    passthrough_columns = [
        name for name in validated.rows.columns if name not in reserved_columns
    ]
    return replace(
        validated,
        rows=with_signal(validated.rows, daily_signal, conventions).select(
            TRANSACTION_KEY, *passthrough_columns, *derived_columns
        ),
    )


def transform(
    lake: Lake,
    sales: DataFrame,
    signal_readings: DataFrame,
    conventions: Conventions = ETL,
    *,
    flags_as: Literal["columns", "array"] = "columns",
    **log_fields: Any,
) -> DataFrame:
    """Publish enriched sales as CSV with one-hot menu section flags, and return them without the flags.

    Args:
        flags_as: "columns" for one boolean column per section (with no limit), or "array" for a single JSON array.
        log_fields: additional fields for the run log.
    """
    with lake.log.stage(
        "transform", **log_fields
    ) as log_record, lake.curated.release() as release:
        enrichment = enrich_sales(sales, signal_readings, conventions)
        null_rates = Observation()
        output = enrichment.rows.observe(
            null_rates,
            *(
                F.avg(F.isnull(keyword).cast("int")).alias(keyword)
                for keyword in conventions.keywords
            ),
        )
        if categorical_column := find_first_column(sales, ONE_HOT_COLUMNS):
            encode = one_hot_columns if flags_as == "columns" else _one_hot_json
            output = encode(output, categorical_column, enrichment.cleaned)
        spec = TableSpec.like(
            ENRICHED_SALES, output, file_format="csv", expected_rows=enrichment.n_rows
        )
        write_output = partial(release.replace, spec, output)
        write_result, rule_results = run_concurrently(
            lake.spark, [write_output, enrichment.quality.report]
        )
        log_record.update(
            _build_cleaning_summary(sales, enrichment.removed) | log_fields,
            output_file=write_result.folder.path,
            rows=write_result.n_rows,
            cols=len(output.columns),
            encoded_col_original=categorical_column,
            trend_nan_rate=null_rates.get,
            dq_rules=rule_results,
        )
    return enrichment.rows


def get_retained_sales(sales: DataFrame, conventions: Conventions = ETL) -> DataFrame:
    """Return the `row_seq` and `sale_date` of the sales that the transform retains.

    No filter depends on a statistic, so this needs one shuffle of a few columns and no statistics passes.
    """
    deduplicated = first_per_key(
        _tag_filter_step(sales, conventions), ["transaction_id"]
    )
    return deduplicated.filter(F.isnull("step")).select(ROW_ORDER_COLUMN, "sale_date")


def build_row_funnel(sales: DataFrame, conventions: Conventions = ETL) -> DataFrame:
    """Return input, removed and output row counts, with one row per deduplication or filter step."""
    grouped = _tag_filter_step(sales, conventions).groupBy("transaction_id")
    key_stats = grouped.agg(
        F.count("*").alias("copies"), F.min_by("step", ROW_ORDER_COLUMN).alias("step")
    )
    n_remaining = F.coalesce(F.sum("copies"), F.lit(0))
    removed_counts = {
        "duplicate": n_remaining - F.count("*"),
        **{
            name: F.count_if(F.col("step") == index)
            for index, name in enumerate(_FILTER_STEPS)
        },
    }
    steps = {}
    for step_no, (name, n_removed) in enumerate(removed_counts.items(), start=1):
        steps[step_no] = {
            "step": F.lit(name),
            "rows_in": n_remaining,
            "rows_removed": n_removed,
            "rows_out": n_remaining - n_removed,
        }
        n_remaining -= n_removed
    return key_stats.select(stack("step_no", steps))


def _one_hot_json(rows: DataFrame, column: str, values_from: DataFrame) -> DataFrame:
    return one_hot_array(rows, column, values_from).withColumn(
        "flags", F.to_json("flags")
    )


def _ensure_transaction_id(sales: DataFrame) -> DataFrame:
    require_columns(sales, [ROW_ORDER_COLUMN], "the sales source")
    return (
        sales
        if "transaction_id" in sales.columns
        else sales.withColumn("transaction_id", sale_content_key(sales))
    )


def _deduplicate_sales(sales: DataFrame) -> DataFrame:
    return first_per_key_with_totals(
        _ensure_transaction_id(sales), ["transaction_id"], n_resends=F.count("*") - 1
    )


def _tag_filter_step(sales: DataFrame, conventions: Conventions) -> DataFrame:
    labelled = with_date_and_label(_ensure_transaction_id(sales), conventions)
    failed_step = _first_failed_filter(labelled, conventions)
    return labelled.select(
        "transaction_id", ROW_ORDER_COLUMN, "sale_date", failed_step.alias("step")
    )


def _first_failed_filter(sales: DataFrame, conventions: Conventions) -> Column:
    """Return the index in `_FILTER_STEPS` of the first filter a row fails, or null if it passes them all."""
    is_merchandise = any_of(merchandise_conditions(sales, conventions).values())
    return first_match(
        enumerate(
            [
                is_merchandise,
                F.isnull(LABEL_COLUMN),
                F.isnull("transaction_id"),
                F.isnull("sale_date"),
            ]
        )
    )


def _id_columns(sales: DataFrame) -> list[str]:
    """Return the identifier columns. Imputing or clipping them would create invalid IDs."""
    return [
        name
        for name in sales.columns
        if name in (ROW_ORDER_COLUMN, "line_no") or name.endswith("_id")
    ]


def _measure_columns(sales: DataFrame) -> list[str]:
    """Return the two main measures, plus a third if only some files report revenue as `total_bill`."""
    n_measures = 3 if presence_flag_name("total_bill") in sales.columns else 2
    return pick_measures(sales, n=n_measures, exclude=_id_columns(sales))


def _clean_deduplicated_sales(sales: DataFrame, conventions: Conventions) -> DataFrame:
    return (
        sales.transform(standardize_key)
        .transform(impute_median, numeric_columns(sales, exclude=_id_columns(sales)))
        .transform(impute_text, exclude=[TRANSACTION_KEY, LABEL_COLUMN])
        .transform(exclude_merchandise, conventions)
        .transform(clip_iqr, _measure_columns(sales), scale=True)
    )


def _revenue(sales: DataFrame) -> Column:
    unit_price, quantity, total_bill = (
        F.col(name).try_cast("double") if name in sales.columns else F.lit(None)
        for name in ("unit_price", "transaction_qty", "total_bill")
    )
    has_price_and_quantity = has_column(sales, "unit_price") & has_column(
        sales, "transaction_qty"
    )
    return (
        F.when(has_price_and_quantity, unit_price * quantity)
        .when(has_column(sales, "total_bill"), total_bill)
        .otherwise(0.0)
    )


def _build_cleaning_summary(
    sales: DataFrame, removed_counts: dict[str, int]
) -> dict[str, Any]:
    measures = _measure_columns(sales)
    return {
        "pk_used": (
            "transaction_id" if "transaction_id" in sales.columns else "content key"
        ),
        "dup_removed": removed_counts["duplicate"],
        "dropped_merchandise": removed_counts["denied"],
        "dropped_unmapped_products": removed_counts["unmapped"],
        "dropped_null_keys": removed_counts["null_key"],
        "dropped_undated": removed_counts["undated"],
        "outlier_method": f"quartile fences at {IQR_MULTIPLIER} IQR",
        "outlier_cols_used": measures,
        "normalized_cols": measures,
    }
