"""Data profiling operators. Each profile is computed in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import extract_date_prefix, parse_mixed_date
from tillhouse.functions.logic import all_of
from tillhouse.functions.numbers import finite_or_null
from tillhouse.functions.text import mask_digits
from tillhouse.operators.columns import stack, create_summary_df, union_all
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.schemas import ROW_ORDER_COLUMN
from tillhouse.specs import quote_identifier


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count, null count and null rate. NaN and infinity count as null."""
    non_null_counts = [
        F.count(_null_if_non_finite(df, name)).alias(f"filled_{position}")
        for position, name in enumerate(df.columns, start=1)
    ]
    column_stats = {
        name: {
            "column_no": F.lit(position),
            "data_type": F.lit(data_type),
            "n_filled": F.col(f"filled_{position}"),
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    return (
        df.agg(F.count("*").alias("n_rows"), *non_null_counts)
        .select("n_rows", stack("column_name", column_stats))
        .withColumn("n_null", F.col("n_rows") - F.col("n_filled"))
        .withColumn("null_rate", F.try_divide("n_null", "n_rows"))
        .drop("n_rows")
    )


def null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and null rate of the given columns, highest rate first."""
    profile_df = profile_columns(df.select(*columns))
    return profile_df.select("column_name", "n_null", "null_rate").orderBy(
        F.desc("null_rate"), "column_name"
    )


def null_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return a single row of null counts. `columns` maps each output alias to its input column."""
    return df.agg(
        *(
            F.count_if(_null_if_non_finite(df, column).isNull()).alias(name)
            for name, column in columns.items()
        )
    )


def profile_date_parsing(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the count and rate of parseable date strings, and their min and max date."""
    prefix_counts_df = df.groupBy(
        extract_date_prefix(F.col(column).cast("string")).alias("stem")
    ).count()
    n_rows = F.zeroifnull(F.sum("count"))
    n_parsed = F.zeroifnull(F.sum(F.when(F.isnotnull("day"), F.col("count"))))
    return prefix_counts_df.withColumn("day", parse_mixed_date(F.col("stem"))).agg(
        n_rows.alias("n_rows"),
        n_parsed.alias("n_parsed"),
        F.try_divide(n_parsed, n_rows).alias("parse_rate"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )


def date_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per date string, with its format and parsed date. Each distinct string is parsed once."""
    date_str = F.col(column)
    counts_df = df.groupBy(column).agg(F.count("*").alias("n_rows"))
    return counts_df.select(
        column,
        mask_digits(date_str).alias("shape"),
        parse_mixed_date(date_str).alias("sale_date"),
        "n_rows",
    )


def profile_date_coverage(series: Mapping[str, DataFrame]) -> DataFrame:
    """Return the date range, gap days and days missing from another series, for each single-column date DataFrame."""
    tagged_df = union_all(
        dates_df.toDF("day").withColumn("series", F.lit(name))
        for name, dates_df in series.items()
    )
    presence_df = tagged_df.groupBy("day").agg(
        *(F.bool_or(F.col("series") == name).alias(f"in_{name}") for name in series)
    )
    in_all_series = all_of(F.col(f"in_{name}") for name in series)

    def build_coverage_metrics(is_present: Column) -> dict[str, Column]:
        day = F.when(is_present, F.col("day"))
        span_days = F.datediff(F.max(day), F.min(day)) + 1
        return {
            "n_days": F.count(day),
            "min_date": F.min(day),
            "max_date": F.max(day),
            "n_gap_days": F.coalesce(span_days - F.count(day), F.lit(0)),
            "n_unmatched_days": F.count_if(is_present & ~in_all_series),
        }

    return presence_df.select(
        stack(
            "series",
            {name: build_coverage_metrics(F.col(f"in_{name}")) for name in series},
        )
    )


def profile_quantiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Return one row per measure with its value count and exact percentiles (`p25`, `p50`, etc.)."""
    probabilities = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    records = [
        {
            "measure": name,
            "n_values": distribution.count,
            **{
                column: distribution.quantiles[p] for column, p in probabilities.items()
            },
        }
        for name, distribution in exact_quantiles(
            df, measures, list(probabilities.values())
        ).items()
    ]
    column_types = {
        "measure": "string",
        "n_values": "bigint",
        **dict.fromkeys(probabilities, "double"),
    }
    return create_summary_df(df.sparkSession, records, column_types)


def head_and_tail(
    df: DataFrame, n: int = 10, order_by: str = ROW_ORDER_COLUMN
) -> DataFrame:
    """Return the first and last `n` rows, tagged by `side`. Each task keeps `n` rows, avoiding a global sort."""
    sort_orders = {"head": F.asc(order_by), "tail": F.desc(order_by)}
    side_dfs = [
        df.orderBy(sort_order).limit(n).select(F.lit(side).alias("side"), "*")
        for side, sort_order in sort_orders.items()
    ]
    return union_all(side_dfs).coalesce(1).sortWithinPartitions("side", order_by)


def build_table_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, column count and column names."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(df.columns).alias("column_names"),
        )
        for name, df in tables.items()
    )


def _null_if_non_finite(df: DataFrame, name: str) -> Column:
    column = F.col(quote_identifier(name))
    return (
        finite_or_null(column)
        if dict(df.dtypes)[name] in ("double", "float")
        else column
    )
