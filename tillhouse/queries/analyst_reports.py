"""Three analyst-style reports, defined as named Spark SQL queries over the stored ETL star schema."""

CATEGORY_SHARE = """
SELECT year, month, product_category_mapped, sum(gross_revenue) AS revenue,
    try_divide(sum(gross_revenue), sum(sum(gross_revenue)) OVER (PARTITION BY year, month)) AS share
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN dim_product_category USING (product_category_id)
GROUP BY year, month, product_category_mapped
ORDER BY year, month, product_category_mapped"""

WEEKDAY_DEMAND = """
SELECT day_of_week, product_category_mapped, count(*) AS n_transactions, sum(gross_revenue) AS revenue,
    avg(trend_avg) AS avg_trend
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN dim_product_category USING (product_category_id)
JOIN dim_trend USING (trend_id)
GROUP BY day_of_week, product_category_mapped
ORDER BY day_of_week, product_category_mapped"""

# Filtering on `month_key` prunes the scan to a single monthly partition.
LATEST_MONTH = """
SELECT sale_date, count(*) AS n_transactions, sum(gross_revenue) AS revenue
FROM fact_sales
JOIN dim_date USING (date_key)
WHERE month_key = (SELECT max(date_key) div 100 FROM dim_date)
GROUP BY sale_date
ORDER BY sale_date"""

STATEMENTS = {
    "category_share": CATEGORY_SHARE,
    "weekday_demand": WEEKDAY_DEMAND,
    "latest_month": LATEST_MONTH,
}

# Columns that uniquely identify a row in each report.
REPORT_KEY_COLUMNS = {
    "category_share": ("year", "month", "product_category_mapped"),
    "weekday_demand": ("day_of_week", "product_category_mapped"),
    "latest_month": ("sale_date",),
}
