"""DuckDB SQL equivalents of the `late_data` queries, each computed as a full rebuild of the table."""

from tillhouse.queries.elt_sql import (
    ACCEPTED_SALES,
    CATEGORY_DIMENSION,
    CATEGORY_MART,
    UNIQUE_SALES,
    WIDE_FACT,
)
from tillhouse.queries.inputs_sql import SALE_DETAIL_COLUMNS

APPENDED_SALES = (
    "FROM main.raw_sales UNION ALL SELECT * EXCLUDE (delivered_at) FROM late_sales"
)

MERGED_SALES = f"""
WITH target AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, struct_pack({SALE_DETAIL_COLUMNS}) AS booked
    FROM raw_sales ORDER BY row_seq),
winners AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, struct_pack({SALE_DETAIL_COLUMNS}) AS delivered
    FROM late_sales ORDER BY delivered_at DESC, row_seq DESC)
SELECT transaction_id, unnest(coalesce(delivered, booked)), CASE
    WHEN booked IS NULL THEN 'inserted'
    WHEN coalesce(delivered, booked) IS DISTINCT FROM booked THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM target FULL JOIN winners USING (transaction_id)
WHERE transaction_id IS NOT NULL"""

REFRESHED_MART = f"""
SELECT *, sale_date IN (WITH raw_sales AS (FROM late_sales) SELECT sale_date FROM ({WIDE_FACT})) AS refreshed
FROM (WITH raw_sales AS ({APPENDED_SALES}) {CATEGORY_MART})"""

_FACT_VALUE_COLUMNS = """date_key, sale_date, product_category_mapped, trend_id, unit_price, transaction_qty, gross_revenue,
    rev_per_unit, trend_for_product"""

CORRECTED_FACT = f"""
WITH winners AS (
    SELECT DISTINCT ON (transaction_id) * FROM late_sales WHERE transaction_id IS NOT NULL
    ORDER BY delivered_at DESC, row_seq DESC),
stored AS (SELECT transaction_key, struct_pack({_FACT_VALUE_COLUMNS}) AS booked FROM ({UNIQUE_SALES})),
accepted AS (
    WITH raw_sales AS (FROM winners)
    SELECT transaction_key, struct_pack({_FACT_VALUE_COLUMNS}) AS delivered FROM ({ACCEPTED_SALES})),
corrected AS (
    SELECT transaction_key, unnest(coalesce(delivered, booked)), CASE
        WHEN booked IS NULL THEN 'inserted'
        WHEN coalesce(delivered, booked) IS DISTINCT FROM booked THEN 'updated' ELSE 'unchanged' END AS change_kind
    FROM stored FULL JOIN accepted USING (transaction_key)
    WHERE delivered IS NOT NULL OR transaction_key NOT IN (SELECT transaction_id::VARCHAR FROM winners)),
categories AS (
    SELECT product_category_mapped,
        row_number() OVER (ORDER BY product_category_id NULLS LAST, product_category_mapped) AS product_category_id
    FROM ({CATEGORY_DIMENSION})
    FULL JOIN (SELECT DISTINCT product_category_mapped FROM corrected) USING (product_category_mapped))
SELECT transaction_key, date_key, sale_date, product_category_id, product_category_mapped, trend_id, unit_price,
    transaction_qty, gross_revenue, rev_per_unit, trend_for_product, change_kind
FROM corrected JOIN categories USING (product_category_mapped)"""

CURRENT_SIGNAL = """
SELECT DISTINCT ON (geo, trend_date)
    geo, trend_date, pull_id, pulled_at, coffee, bakery, tea, chocolate, milk, ispartial
FROM trend_pulls
WHERE geo IS NOT NULL
ORDER BY coalesce(ispartial, true), pulled_at DESC, pull_id DESC"""
