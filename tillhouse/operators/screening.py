"""Date parsing, labelling and filtering of raw sales before they are loaded into a warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.config import (
    ELT,
    OTHER_LABEL,
    PRODUCT_TEXT_COLUMNS,
    Conventions,
    LabelRule,
)
from tillhouse.functions.dates import extract_date_prefix, parse_sale_date
from tillhouse.functions.logic import any_of, first_match
from tillhouse.functions.measures import line_revenue
from tillhouse.functions.text import classify, isin_lowercase
from tillhouse.operators.cleaning import exclude_values
from tillhouse.operators.columns import (
    find_first_column,
    has_column,
    require_columns,
    with_columns_evaluated_once,
)
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import lookup, materialize_with_stats
from tillhouse.schemas import LABEL_COLUMN, ROW_ORDER_COLUMN, SALES_COUNT_COLUMN


def preaggregate_sales(
    sales: DataFrame, conventions: Conventions = ELT, **totals: Column
) -> DataFrame:
    """Aggregate sales by date, product category and product text, with a sales count and the given totals.

    The operators in this module accept the result in place of raw sales, and then parse each string
    once per group instead of once per sale. A day has a few hundred groups regardless of sales volume,
    so prefer this whenever row-level detail is not needed.
    """
    require_columns(sales, ["transaction_date"], "the sales source")
    date_str = F.col("transaction_date").cast("string")
    date_group_key = (
        date_str if conventions.date_formats else extract_date_prefix(date_str)
    ).alias("transaction_date")
    product_columns = [
        name
        for name in ("product_category", find_first_column(sales, PRODUCT_TEXT_COLUMNS))
        if name in sales.columns
    ]
    aggregated_df = sales.groupBy(date_group_key, *product_columns).agg(
        F.count("*").alias(SALES_COUNT_COLUMN),
        *(total.alias(name) for name, total in totals.items())
    )
    # The generator stops the optimizer from pushing downstream filters below the aggregation.
    return aggregated_df.select(F.inline(F.array(F.struct("*"))))


def with_sale_date(sales: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Add `sale_date`, which is null where `transaction_date` cannot be parsed."""
    require_columns(sales, ["transaction_date"], "the sales source")
    sale_date = parse_sale_date(F.col("transaction_date").cast("string"), extra_formats)
    return with_columns_evaluated_once(sales, {"sale_date": sale_date})


def filter_dated_sales(
    sales: DataFrame, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Add `sale_date` and keep only the sales with a parseable date."""
    return with_sale_date(sales, extra_formats).filter(F.isnotnull("sale_date"))


def with_label(sales: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Add a label based on the product type, or on the product name if the sale's source has no type column.

    If neither column exists, the sale is labelled 'other'. The label is null where no rule matches.
    """
    column_presence = {
        name: has_column(sales, name)
        for name in PRODUCT_TEXT_COLUMNS
        if name in sales.columns
    }
    product_text = first_match(
        (F.col(name), is_present) for name, is_present in column_presence.items()
    ).cast("string")
    label = F.when(
        any_of(column_presence.values()), classify(F.col("_product_text"), rules)
    ).otherwise(OTHER_LABEL)
    return with_columns_evaluated_once(
        sales.withColumn("_product_text", product_text), {LABEL_COLUMN: label}
    ).drop("_product_text")


def with_date_and_label(sales: DataFrame, conventions: Conventions) -> DataFrame:
    """Add `sale_date` and the label; either may be null."""
    return with_label(
        with_sale_date(sales, conventions.date_formats), conventions.label_rules
    )


def attach_label(
    rows: DataFrame, sales: DataFrame, key: str, rules: Sequence[LabelRule]
) -> DataFrame:
    """Label rows that no longer have product text by looking up the first raw sale with the same join key.

    Only the sales whose key appears in `rows` are labelled and shuffled.
    """
    key_counts = materialize_with_stats(
        rows.groupBy(key).agg(F.count("*").alias("_rows")), "wanted-keys"
    )
    labelled_sales_df = with_label(key_counts.lookup(sales, [key]), rules).select(
        key, ROW_ORDER_COLUMN, LABEL_COLUMN, "_rows"
    )
    labels_df = first_per_key(labelled_sales_df, [key]).drop(ROW_ORDER_COLUMN)
    return lookup(rows, labels_df, [key], weight="_rows", how="left").select(
        *rows.columns, LABEL_COLUMN
    )


def exclude_merchandise(sales: DataFrame, conventions: Conventions) -> DataFrame:
    """Drop the sales whose product category or product type is on a denylist."""
    denylists = {
        "product_category": conventions.denied_categories,
        "product_type": conventions.denied_types,
    }
    return exclude_values(sales, denylists)


def merchandise_conditions(
    sales: DataFrame, conventions: Conventions
) -> dict[str, Column]:
    """Return the conditions under which `exclude_merchandise` drops a row, keyed by rejection reason."""
    denylists = {
        "denied_category": ("product_category", conventions.denied_categories),
        "denied_type": ("product_type", conventions.denied_types),
    }
    return {
        reason: isin_lowercase(F.col(name), values)
        for reason, (name, values) in denylists.items()
        if name in sales.columns
    }


def filter_candidate_sales(
    sales: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Return the non-merchandise sales with a parseable date, adding `sale_date` and a nullable label."""
    dated_df = filter_dated_sales(
        exclude_merchandise(sales, conventions), conventions.date_formats
    )
    return with_label(dated_df, conventions.label_rules)


def filter_accepted_sales(
    sales: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Return the candidate sales with a non-null label. These are the rows loaded into a fact table."""
    return filter_candidate_sales(sales, conventions).filter(F.isnotnull(LABEL_COLUMN))


def with_rejection_reason(
    sales: DataFrame, conventions: Conventions = ELT
) -> DataFrame:
    """Add the date, the label and the first matching rejection `reason`, which is null for accepted sales."""
    reason = first_match(
        [
            ("undated", F.isnull("sale_date")),
            *merchandise_conditions(sales, conventions).items(),
            ("unmapped", F.isnull(LABEL_COLUMN)),
        ]
    )
    return with_date_and_label(sales, conventions).withColumn("reason", reason)


def get_rejected_sales(flagged_df: DataFrame) -> DataFrame:
    """Return the rows flagged by `with_rejection_reason`, with audit columns, `reason` and `lost_revenue`."""
    audit_columns = (
        ROW_ORDER_COLUMN,
        "transaction_id",
        "transaction_date",
        "product_category",
        "product_type",
    )
    return flagged_df.filter(F.isnotnull("reason")).select(
        *audit_columns, "reason", line_revenue().alias("lost_revenue")
    )
