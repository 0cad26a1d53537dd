"""DuckDB reference SQL for the `etl` queries. See `reports_sql` for the report export."""

from tillhouse.queries.cleaning_sql import build_clip_and_scale_sql, build_impute_sql
from tillhouse.queries.elt_sql import WIDE_FACT, build_manifest_sql
from tillhouse.queries.inputs_sql import (
    KEYWORD_MEANS,
    MONDAY_CALENDAR,
    CATEGORY_SIGNAL,
    PARSED_SALES,
    SALE_DETAIL_COLUMNS,
    SIGNAL_COLUMNS,
    build_round_to_cents_sql,
)


def build_cap_outliers_sql(source_sql: str) -> str:
    """Build a query for the distribution rule's repair: cap revenue at p99 when p99 exceeds 50x a nonzero median."""
    return f"""
SELECT * EXCLUDE (p50, p99)
    REPLACE (if(p50 <> 0 AND p99 > 50 * p50, least(gross_revenue, p99), gross_revenue) AS gross_revenue)
FROM (
    SELECT *, median(gross_revenue) OVER () AS p50, quantile_cont(gross_revenue, 0.99) OVER () AS p99
    FROM ({source_sql}))"""


DAILY_SIGNAL = f"""
SELECT *, list_avg([coffee, bakery, tea, chocolate]) AS trend_avg, greatest(coffee, bakery, tea, chocolate) AS trend_max
FROM ({KEYWORD_MEANS})"""

_IS_FIRST = "row_seq = min(row_seq) OVER (PARTITION BY transaction_id)"
_IS_EXCLUDED_CATEGORY = (
    "coalesce(lower(product_category) IN ('branded', 'flavours', 'flavors'), false)"
)
_IMPUTED = build_impute_sql(f"SELECT * FROM ({PARSED_SALES}) QUALIFY {_IS_FIRST}")
_CLEANED = build_clip_and_scale_sql(
    build_clip_and_scale_sql(
        f"SELECT * FROM ({_IMPUTED}) WHERE NOT {_IS_EXCLUDED_CATEGORY}", "unit_price"
    ),
    "transaction_qty",
)

CLEAN_SALES = f"""
SELECT row_seq, transaction_id::VARCHAR AS transaction_key, {SALE_DETAIL_COLUMNS}, unit_price_minmax, transaction_qty_minmax
FROM ({_CLEANED})"""

_SALES_WITH_FEATURES = f"""
SELECT transaction_id::VARCHAR AS transaction_key, row_seq, {SALE_DETAIL_COLUMNS}, unit_price_minmax, transaction_qty_minmax,
    sale_date, {MONDAY_CALENDAR}, {SIGNAL_COLUMNS}, pattern_label AS product_category_mapped,
    greatest(unit_price * transaction_qty, 0) AS gross_revenue,
    if(transaction_qty > 0, coalesce(unit_price * transaction_qty, 0) / transaction_qty, 0) AS rev_per_unit,
    coalesce({CATEGORY_SIGNAL}, trend_avg, 0) AS trend_for_product
FROM ({_CLEANED}) LEFT JOIN ({DAILY_SIGNAL}) ON sale_date = trend_date
WHERE pattern_label IS NOT NULL AND transaction_id IS NOT NULL"""

ENRICHED_SALES = f"""
SELECT * EXCLUDE (transaction_date) FROM ({build_cap_outliers_sql(build_cap_outliers_sql(_SALES_WITH_FEATURES))}) WHERE sale_date IS NOT NULL"""

CATEGORY_MART = f"""
SELECT sale_date, product_category_mapped AS product_category, year, month, day_of_week, is_weekend,
    count(*) AS n_transactions, coalesce(sum(transaction_qty), 0) AS total_qty,
    {build_round_to_cents_sql("sum(gross_revenue)", "round_even")} AS daily_revenue,
    {build_round_to_cents_sql("avg(gross_revenue)", "round_even")} AS avg_revenue_per_tx,
    {build_round_to_cents_sql("avg(trend_for_product)", "round_even")} AS avg_trend_for_product,
    {build_round_to_cents_sql("avg(trend_avg)", "round_even")} AS trend_avg_overall,
    {build_round_to_cents_sql("max(trend_max)", "round_even")} AS trend_max_overall
FROM ({ENRICHED_SALES}) GROUP BY ALL"""

DATE_DIMENSION = f"SELECT DISTINCT date_key, sale_date, year, month, day_of_week, is_weekend FROM ({ENRICHED_SALES})"

SIGNAL_DIMENSION = f"""
SELECT rank() OVER (ORDER BY min(row_seq)) AS trend_id, {SIGNAL_COLUMNS} FROM ({ENRICHED_SALES}) GROUP BY {SIGNAL_COLUMNS}"""

KEYED_SALES = f"""
SELECT *, dense_rank() OVER (ORDER BY product_category_mapped) AS product_category_id,
    dense_rank() OVER (ORDER BY first_seen) AS trend_id
FROM (SELECT *, min(row_seq) OVER (PARTITION BY {SIGNAL_COLUMNS}) AS first_seen FROM ({ENRICHED_SALES}))"""

STAR_FACT = f"""
SELECT transaction_key, date_key, product_category_id, trend_id, gross_revenue, rev_per_unit, trend_for_product
FROM ({KEYED_SALES})"""

STAR_MANIFEST = f"WITH enriched AS ({ENRICHED_SALES}) " + build_manifest_sql(
    {
        "dim_date": ("SELECT DISTINCT sale_date FROM enriched", 6),
        "dim_product_category": (
            "SELECT DISTINCT product_category_mapped FROM enriched",
            2,
        ),
        "dim_trend": (f"SELECT DISTINCT {SIGNAL_COLUMNS} FROM enriched", 7),
        "fact_sales": ("FROM enriched", 7),
        "mart_daily_category_sales": (
            "SELECT DISTINCT sale_date, product_category_mapped FROM enriched",
            13,
        ),
    }
)

ROW_FUNNEL = f"""
WITH fates AS (
    SELECT CASE WHEN NOT {_IS_FIRST} THEN 1 WHEN {_IS_EXCLUDED_CATEGORY} THEN 2 WHEN pattern_label IS NULL THEN 3
        WHEN transaction_id IS NULL THEN 4 WHEN sale_date IS NULL THEN 5 ELSE 6 END AS fate
    FROM ({PARSED_SALES}))
SELECT step_no, step, (SELECT count(*) FROM fates WHERE fate >= step_no) AS rows_in,
    (SELECT count(*) FROM fates WHERE fate = step_no) AS rows_removed,
    (SELECT count(*) FROM fates WHERE fate > step_no) AS rows_out
FROM (VALUES (1, 'duplicate'), (2, 'denied'), (3, 'unmapped'), (4, 'null_key'), (5, 'undated')) steps(step_no, step)"""

SIGNAL_NULL_RATES = f"WITH enriched AS ({ENRICHED_SALES}) " + " UNION ALL ".join(
    f"""SELECT '{keyword}' AS keyword, count(*) - count({keyword}) AS n_null, avg(({keyword} IS NULL)::INT) AS null_rate
    FROM enriched"""
    for keyword in ("coffee", "bakery", "tea", "chocolate")
)

RECONCILIATION = f"""
SELECT transaction_key, gross_revenue AS etl_revenue, elt_revenue, coalesce(copies, 0) AS elt_rows, CASE
    WHEN copies IS NULL THEN 'only_etl' WHEN row_seq IS NULL THEN 'only_elt' WHEN copies > 1 THEN 'repeated_in_elt'
    WHEN product_category_mapped <> elt_label THEN 'label_differs'
    WHEN abs(gross_revenue - elt_revenue) > 0.000001 THEN 'revenue_differs' ELSE 'same' END AS outcome
FROM ({ENRICHED_SALES})
FULL JOIN (
    SELECT transaction_key, sum(gross_revenue) AS elt_revenue, count(*) AS copies,
        any_value(product_category_mapped) AS elt_label
    FROM ({WIDE_FACT}) WHERE transaction_key IS NOT NULL GROUP BY ALL) USING (transaction_key)"""
