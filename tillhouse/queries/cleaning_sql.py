"""DuckDB reference SQL for the `cleaning` queries."""

from tillhouse.queries.inputs_sql import (
    MONDAY_CALENDAR,
    PARSED_SALES,
    SALE_DETAIL_COLUMNS,
)

_CONTENT_KEY_COLUMNS = (
    "transaction_date",
    "transaction_time",
    "store_location",
    "product_id",
    "product_type",
    "product_category",
)
_TEXT_COLUMNS = (
    "transaction_date",
    "transaction_time",
    "store_location",
    "product_category",
    "product_type",
    "product_detail",
)


def build_impute_sql(sales_sql: str) -> str:
    """Build a query that imputes missing values in the result of `sales_sql`."""
    text_exprs = ", ".join(
        f"coalesce({name}, 'unknown') AS {name}" for name in _TEXT_COLUMNS
    )
    return f"""
SELECT * REPLACE (
    coalesce(price, median(price) OVER ()) AS unit_price, coalesce(qty, median(qty) OVER ()) AS transaction_qty,
    {text_exprs})
FROM ({sales_sql})"""


def build_clip_and_scale_sql(source_sql: str, column: str) -> str:
    """Build a query that clips `column` to its IQR bounds and adds a min-max scaled copy."""
    return f"""
SELECT * EXCLUDE (q1, q3), if(max({column}) OVER () > min({column}) OVER (),
    ({column} - min({column}) OVER ()) / (max({column}) OVER () - min({column}) OVER ()), 0) AS {column}_minmax
FROM (
    SELECT * REPLACE (if({column} IS NULL, NULL,
        least(greatest({column}, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) AS {column})
    FROM (
        SELECT *, quantile_cont({column}, 0.25) OVER () AS q1, quantile_cont({column}, 0.75) OVER () AS q3
        FROM ({source_sql})))"""


SALE_DATES = f"SELECT row_seq, sale_date, {MONDAY_CALENDAR} FROM ({PARSED_SALES})"

WORD_LABELS = (
    f"SELECT row_seq, pattern_label AS product_category_mapped FROM ({PARSED_SALES})"
)

SUBSTRING_LABELS = (
    f"SELECT row_seq, keyword_label AS product_category_mapped FROM ({PARSED_SALES})"
)

CORRECTION_LABELS = f"""
SELECT row_seq, transaction_id, product_category_mapped
FROM late_sales
LEFT JOIN (
    SELECT transaction_id, first(pattern_label ORDER BY row_seq) AS product_category_mapped
    FROM ({PARSED_SALES}) GROUP BY ALL) USING (transaction_id)"""

DEDUPLICATED_BY_ID = """
SELECT *, count(*) OVER same_id - 1 AS n_removed
FROM raw_sales
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_seq = min(row_seq) OVER same_id"""

_ENCODED_CONTENT = " || ".join(
    f"coalesce(strlen({name}::VARCHAR) || ':' || {name}, '-')"
    for name in _CONTENT_KEY_COLUMNS
)
CONTENT_KEY = f"sha256({_ENCODED_CONTENT})"
DEDUPLICATED_BY_CONTENT = f"""
SELECT min(row_seq) AS row_seq, {CONTENT_KEY} AS transaction_sk, count(*) - 1 AS n_removed
FROM raw_sales
GROUP BY {", ".join(_CONTENT_KEY_COLUMNS)}"""

IMPUTED_SALES = f"SELECT row_seq, transaction_id, {SALE_DETAIL_COLUMNS} FROM ({build_impute_sql(PARSED_SALES)})"

_FINITE_MEASURES = (
    f"SELECT row_seq, price AS unit_price, qty AS transaction_qty FROM ({PARSED_SALES})"
)
CLIPPED_MEASURES = build_clip_and_scale_sql(
    build_clip_and_scale_sql(_FINITE_MEASURES, "unit_price"), "transaction_qty"
)

ONE_HOT_CATEGORIES = """
WITH sections AS (SELECT row_seq, coalesce(product_category, 'unknown') AS section FROM raw_sales)
SELECT row_seq, 'product_category_' || section AS flag_name, (list_position(known, section) - 1)::INT AS flag_index,
    [other = section FOR other IN known] AS flags
FROM (SELECT *, (SELECT list_sort(list(DISTINCT section)) FROM sections) AS known FROM sections)"""
