"""DuckDB reference SQL for the `elt` queries. See `reports_sql` for the report exports."""

from tillhouse.queries.inputs_sql import (
    KEYWORD_MEANS,
    CATEGORY_SIGNAL,
    PARSED_SALES,
    SIGNAL_COLUMNS,
    SUNDAY_CALENDAR,
    build_round_to_cents_sql,
)


def build_manifest_sql(tables: dict[str, tuple[str, int]]) -> str:
    """Build a query listing each table's row and column counts, given a mapping of name to (SQL, column count)."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows, {n_columns} AS n_columns FROM ({source_sql})"
        for name, (source_sql, n_columns) in tables.items()
    )


RAW_MANIFEST = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, count(*)::INT AS n_columns,
        list(name ORDER BY cid) AS column_names
    FROM pragma_table_info('{name}')"""
    for name in ("raw_sales", "raw_trends")
)

SIGNAL_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY trend_date) AS trend_id, * EXCLUDE (filled),
    list_sum(filled) / 4 AS trend_avg, list_max(filled) AS trend_max
FROM (SELECT *, [coalesce(x, 0) FOR x IN [coffee, bakery, tea, chocolate]] AS filled FROM ({KEYWORD_MEANS}))"""

_SALES_WITH_REJECTION_REASON = f"""
SELECT *, keyword_label AS product_category_mapped, CASE
    WHEN sale_date IS NULL THEN 'undated'
    WHEN lower(product_category) IN ('branded', 'flavours', 'flavors', 'housewares') THEN 'denied_category'
    WHEN lower(product_type) IN ('housewares', 'clothing') THEN 'denied_type'
    WHEN keyword_label IS NULL THEN 'unmapped' END AS reason
FROM ({PARSED_SALES})"""

REJECTED_SALES = f"""
SELECT row_seq, transaction_id, transaction_date, product_category, product_type, reason, amount AS lost_revenue
FROM ({_SALES_WITH_REJECTION_REASON}) WHERE reason IS NOT NULL"""

ACCEPTED_SALES = f"""
SELECT row_seq, store_id, trend_id, transaction_id::VARCHAR AS transaction_key, sale_date, {SUNDAY_CALENDAR},
    product_category_mapped, price AS unit_price, qty AS transaction_qty, amount AS gross_revenue,
    coalesce(amount / nullif(qty, 0), 0) AS rev_per_unit, {SIGNAL_COLUMNS}, coalesce({CATEGORY_SIGNAL}, 0) AS trend_for_product
FROM ({_SALES_WITH_REJECTION_REASON}) LEFT JOIN ({SIGNAL_DIMENSION}) ON sale_date = trend_date
WHERE reason IS NULL"""

WIDE_FACT = f"SELECT * EXCLUDE (row_seq, store_id, trend_id) FROM ({ACCEPTED_SALES})"

WIDE_DATES = f"SELECT DISTINCT date_key, sale_date, year, month, day_of_week, is_weekend FROM ({WIDE_FACT})"

DAILY_MART = f"""
SELECT sale_date, count(*) AS n_transactions, {build_round_to_cents_sql("sum(gross_revenue)")} AS daily_revenue,
    {build_round_to_cents_sql("avg(trend_for_product)")} AS avg_trend_for_product
FROM ({WIDE_FACT}) GROUP BY ALL"""

CATEGORY_MART = f"""
SELECT sale_date, product_category_mapped AS product_category, year, month, day_of_week, is_weekend,
    count(DISTINCT transaction_key) AS n_transactions, {build_round_to_cents_sql("sum(transaction_qty)")} AS total_qty,
    {build_round_to_cents_sql("sum(gross_revenue)")} AS daily_revenue, {build_round_to_cents_sql("avg(gross_revenue)")} AS avg_revenue_per_tx,
    {build_round_to_cents_sql("avg(trend_for_product)")} AS avg_trend_for_product, {build_round_to_cents_sql("avg(trend_avg)")} AS trend_avg_overall,
    {build_round_to_cents_sql("avg(trend_max)")} AS trend_max_overall
FROM ({WIDE_FACT}) GROUP BY ALL"""

CATEGORY_DIMENSION = f"""
SELECT rank() OVER (ORDER BY product_category_mapped) AS product_category_id, product_category_mapped
FROM (SELECT DISTINCT product_category_mapped FROM ({WIDE_FACT}))"""

WIDE_MANIFEST = build_manifest_sql(
    {
        "raw_sales": ("FROM raw_sales", 12),
        "raw_trends": ("FROM raw_trends", 6),
        "elt_dim_trend_daily": (SIGNAL_DIMENSION, 7),
        "elt_fact_sales": (WIDE_FACT, 19),
        "elt_dim_date": (WIDE_DATES, 6),
        "elt_dim_product_category": (CATEGORY_DIMENSION, 1),
        "elt_daily_sales_trend": (DAILY_MART, 4),
        "elt_daily_category_sales_trend": (CATEGORY_MART, 13),
    }
)

STAR_DATES = f"""
SELECT DISTINCT date_key, sale_date, year, month, day_of_week, is_weekend
FROM (SELECT sale_date, {SUNDAY_CALENDAR} FROM ({_SALES_WITH_REJECTION_REASON}) WHERE coalesce(reason, 'unmapped') = 'unmapped')"""

UNIQUE_SALES = f"""
SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY product_category_mapped) AS product_category_id
    FROM ({ACCEPTED_SALES}))
WHERE transaction_key IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY transaction_key)"""

STAR_FACT = f"""
SELECT transaction_key, date_key, product_category_id, trend_id, unit_price, transaction_qty, gross_revenue,
    rev_per_unit, trend_for_product
FROM ({UNIQUE_SALES})"""

STRICT_LOAD_ATTEMPT = f"""
SELECT if(sound, 'success', 'failed') AS status, * EXCLUDE (sound), if(sound, n_candidate_rows, 0) AS n_loaded_rows,
    if(sound, NULL, 'fact_sales: primary key (transaction_key) is null on ' || n_null_keys
        || ' rows and repeated on ' || n_surplus_rows) AS message
FROM (
    SELECT count(*) AS n_candidate_rows, count(*) - count(transaction_key) AS n_null_keys,
        count(transaction_key) FILTER (copy_no = 2) AS n_repeated_keys,
        count(transaction_key) FILTER (copy_no > 1) AS n_surplus_rows,
        count(*) = count(DISTINCT transaction_key) AS sound
    FROM (SELECT transaction_key, row_number() OVER (PARTITION BY transaction_key) AS copy_no FROM ({WIDE_FACT})))"""
