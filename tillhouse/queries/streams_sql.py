"""DuckDB SQL equivalents of the `streams` queries, each computed as a single batch over all sales."""

from tillhouse.queries.cleaning_sql import DEDUPLICATED_BY_ID
from tillhouse.queries.elt_sql import ACCEPTED_SALES
from tillhouse.queries.inputs_sql import PARSED_SALES, STORE_SALES

NUMBERED_WIDE_FACT = f"SELECT * EXCLUDE (store_id, trend_id) FROM ({ACCEPTED_SALES})"

UNIQUE_SALES = f"""
SELECT * EXCLUDE (n_removed), n_removed + 1 AS n_seen FROM ({DEDUPLICATED_BY_ID}) WHERE transaction_id IS NOT NULL"""

DAILY_CATEGORY_REVENUE = f"""
SELECT sale_date, product_category_mapped, count(*) AS n_transactions, sum(transaction_qty) AS total_qty,
    sum(gross_revenue) AS daily_revenue, trend_for_product
FROM ({ACCEPTED_SALES}) GROUP BY ALL"""

HOURLY_STORE_REVENUE = f"""
SELECT store_id, sale_date + to_hours(sale_hour) AS hour_start, count(*) AS n_transactions, sum(amount) AS revenue
FROM ({STORE_SALES}) WHERE sale_hour IS NOT NULL GROUP BY ALL"""

STORE_QUALITY_COUNTS = f"""
SELECT store_id, count(*) AS n_rows, count(*) - count(transaction_id) AS n_null_id,
    count(*) - count(sale_date) AS n_undated, count(*) - count(price) AS n_null_price,
    count(*) - count(qty) AS n_null_qty, count(*) FILTER (amount < 0) AS n_negative_revenue,
    count(*) - count(keyword_label) AS n_unmapped
FROM ({PARSED_SALES}) GROUP BY ALL"""
