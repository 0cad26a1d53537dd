"""DuckDB SQL equivalents of the exact (non-approximate) `profiling` queries."""

from tillhouse.queries.elt_sql import SIGNAL_DIMENSION, WIDE_DATES
from tillhouse.queries.inputs_sql import PARSED_SALES, build_finite_or_null_sql
from tillhouse.schemas import RAW_SALE_SCHEMA

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count({build_finite_or_null_sql(name) if data_type == "double" else name}) AS n_filled, count(*) - n_filled AS n_null,
        n_null / nullif(count(*), 0) AS null_rate
    FROM raw_sales"""
    for position, (name, data_type) in enumerate(RAW_SALE_SCHEMA.items(), start=1)
)

NULL_COUNTS = f"""
SELECT count(*) - count(transaction_date) AS null_date, count(*) - count(price) AS null_price,
    count(*) - count(qty) AS null_qty
FROM ({PARSED_SALES})"""

DATE_PARSE_PROFILE = f"""
SELECT count(*) AS n_rows, count(sale_date) AS n_parsed, n_parsed / nullif(n_rows, 0) AS parse_rate,
    min(sale_date) AS min_date, max(sale_date) AS max_date
FROM ({PARSED_SALES})"""

DATE_VALUE_COUNTS = f"""
SELECT transaction_date, regexp_replace(transaction_date, '[0-9]', '9', 'g') AS shape, sale_date, count(*) AS n_rows
FROM ({PARSED_SALES}) GROUP BY ALL"""

DAY_COVERAGE = f"WITH sales(day) AS (SELECT sale_date FROM ({WIDE_DATES})), " + (
    f"signal(day) AS (SELECT trend_date FROM ({SIGNAL_DIMENSION})) "
    + " UNION ALL ".join(
        f"""SELECT '{table}' AS series, count(*) AS n_days, min(day) AS min_date, max(day) AS max_date,
            coalesce(max_date - min_date + 1 - n_days, 0) AS n_gap_days,
            count(*) FILTER (day NOT IN (FROM {other_table})) AS n_unmatched_days
        FROM {table}"""
        for table, other_table in (("sales", "signal"), ("signal", "sales"))
    )
)

EXACT_QUANTILES = f"WITH sales AS ({PARSED_SALES}) " + " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(x) AS n_values, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99
    FROM (SELECT {build_finite_or_null_sql(expr)} AS x FROM {table})"""
    for measure, expr, table in (
        ("unit_price", "price", "sales"),
        ("transaction_qty", "qty", "sales"),
        ("line_revenue", "price * qty", "sales"),
        ("staged_revenue", "gross_revenue", "staged_sales"),
    )
)

FIRST_AND_LAST = """
(SELECT 'head' AS side, * FROM raw_sales ORDER BY row_seq LIMIT 10)
UNION ALL
(SELECT 'tail' AS side, * FROM raw_sales ORDER BY row_seq DESC LIMIT 10)"""
