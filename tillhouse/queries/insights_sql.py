"""DuckDB SQL equivalents of the `insights` queries that can be expressed in plain SQL."""

from tillhouse.queries.elt_sql import ACCEPTED_SALES
from tillhouse.queries.etl_sql import DAILY_SIGNAL
from tillhouse.queries.inputs_sql import (
    CATEGORY_SIGNAL,
    PARSED_SALES,
    STORE_SALES,
    build_round_to_cents_sql,
)

STORE_DAYS = f"SELECT store_id, sale_date, sum(amount) AS revenue FROM ({STORE_SALES}) GROUP BY ALL"

LAGGED_CORRELATION = f"""
SELECT product_category_mapped, lag_days, count(interest) AS n_days,
    if(count(DISTINCT interest) > 1 AND count(DISTINCT revenue) FILTER (interest IS NOT NULL) > 1,
       corr(revenue, interest), NULL) AS correlation
FROM (
    SELECT *, {CATEGORY_SIGNAL} AS interest
    FROM (
        SELECT product_category_mapped, sale_date, sum(gross_revenue) AS revenue, unnest(range(8))::INT AS lag_days
        FROM ({ACCEPTED_SALES}) GROUP BY 1, 2)
    LEFT JOIN ({DAILY_SIGNAL}) ON trend_date = sale_date - lag_days)
GROUP BY ALL"""

CATEGORY_SHARES = f"""
WITH monthly AS (
    SELECT store_id, year, month, product_category_mapped, sum(gross_revenue) AS revenue
    FROM ({ACCEPTED_SALES}) GROUP BY ALL)
SELECT now.*, now.revenue / nullif(sum(now.revenue) OVER (PARTITION BY now.store_id, now.year, now.month), 0) AS share,
    if(earlier.revenue > 0, now.revenue / earlier.revenue - 1, NULL) AS growth
FROM monthly AS now
LEFT JOIN monthly AS earlier
    ON now.store_id IS NOT DISTINCT FROM earlier.store_id
    AND now.product_category_mapped = earlier.product_category_mapped
    AND make_date(now.year, now.month, 1) = make_date(earlier.year, earlier.month, 1) + INTERVAL 1 MONTH"""

ROLLING_REVENUE = f"""
WITH sold AS ({STORE_DAYS}),
series AS (
    SELECT store_id, sale_date, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
        FROM sold GROUP BY store_id)
    LEFT JOIN sold USING (store_id, sale_date))
SELECT *, sum(revenue) OVER (by_day ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (by_day ROWS 27 PRECEDING) AS revenue_28d, sum(revenue) OVER by_day AS revenue_to_date
FROM series
WINDOW by_day AS (PARTITION BY store_id ORDER BY sale_date)"""

HOURLY_PROFILE = f"""
SELECT *, n_transactions / sum(n_transactions) OVER (PARTITION BY store_id, is_weekend) AS share
FROM (
    SELECT store_id, (isodow(sale_date) > 5)::INT AS is_weekend, sale_hour, count(*) AS n_transactions,
        sum(amount) AS revenue
    FROM ({STORE_SALES}) GROUP BY ALL)"""

TOP_PRODUCTS = f"""
SELECT store_id, year, month,
    rank() OVER (PARTITION BY store_id, year, month ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, n_transactions, revenue
FROM (
    SELECT store_id, year(sale_date)::INT AS year, month(sale_date)::INT AS month, product_id,
        count(*) AS n_transactions, {build_round_to_cents_sql("sum(amount)")} AS revenue
    FROM ({STORE_SALES}) WHERE product_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""

UNUSUAL_DAYS = f"""
SELECT store_id, sale_date, revenue, q[1] - 1.5 * (q[2] - q[1]) AS low_fence, q[2] + 1.5 * (q[2] - q[1]) AS high_fence,
    trend_avg
FROM (
    SELECT *, quantile_cont(revenue, [0.25, 0.75]) OVER (PARTITION BY store_id, isodow(sale_date) > 5) AS q
    FROM ({STORE_DAYS}))
LEFT JOIN ({DAILY_SIGNAL}) ON sale_date = trend_date
WHERE revenue < low_fence OR revenue > high_fence"""

RULE_DISAGREEMENTS = f"""
SELECT product_type, pattern_label, keyword_label, count(*) AS n_rows, sum(amount) AS revenue
FROM ({PARSED_SALES})
WHERE NOT coalesce(pattern_label = keyword_label, false)
GROUP BY ALL"""

PULL_READINGS = """
UNPIVOT (
    SELECT DISTINCT geo, pull_id, trend_date, coffee, bakery, tea, chocolate FROM trend_pulls WHERE geo IS NOT NULL)
ON coffee, bakery, tea, chocolate INTO NAME keyword VALUE reading"""

PULL_DRIFT = f"""
SELECT geo, keyword, trend_date, count(*) AS n_pulls, min(reading) AS min_value, max(reading) AS max_value,
    avg(reading) AS mean_value, stddev_samp(reading) AS stddev_value
FROM ({PULL_READINGS})
GROUP BY ALL
HAVING count(DISTINCT pull_id) > 1"""

PRODUCT_AFFINITIES = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_own, count(DISTINCT visit) OVER () AS n_all
    FROM (
        SELECT DISTINCT (store_id, sale_date, transaction_time::TIME) AS visit, product_id
        FROM ({STORE_SALES}) WHERE product_id IS NOT NULL AND qty > 0 AND sale_hour IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_visits, a.n_own AS n_visits_a,
    b.n_own AS n_visits_b, count(*) / a.n_all AS support, count(*) / a.n_own AS confidence_a_to_b,
    count(*) / b.n_own AS confidence_b_to_a, count(*) * a.n_all / (a.n_own * b.n_own) AS lift
FROM items a JOIN items b ON a.visit = b.visit AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n_own, b.n_own, a.n_all"""
