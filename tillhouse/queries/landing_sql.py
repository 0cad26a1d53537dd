"""DuckDB SQL equivalents of the `landing` queries."""

from tillhouse.queries.inputs_sql import (
    PARSED_SALES,
    WHITESPACE_PATTERN,
    WORD_PATTERNS,
    build_finite_or_null_sql,
    build_iso_date_sql,
    build_label_sql,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _build_parse_integer_sql(expr: str) -> str:
    return rf"(CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN try_cast({expr} AS BIGINT) END)"


def _build_parse_double_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return build_finite_or_null_sql(
        f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END)"
    )


def _build_parse_csv_sql(table: str, required_columns: str) -> str:
    return rf"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM {table}),
headers AS (
    SELECT file_name, line_no AS header_no, line_text AS header_text, fields AS raw_names, [
        regexp_replace(regexp_replace(
            translate(lower(regexp_replace(f, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')), ' -', '__'),
            '[^\pL\pN_]', '', 'g'), '_+', '_', 'g')
        FOR f IN fields] AS names
    FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name) AND line_text <> '' AND fields IS NOT NULL),
accepted AS (
    SELECT * FROM headers WHERE list_has_all(names, {required_columns}) AND list_unique(names) = len(names)),
records AS (
    SELECT file_name, line_no, names,
        [if(f IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, f) FOR f IN fields] AS texts
    FROM split JOIN accepted USING (file_name)
    WHERE line_no > header_no AND line_text NOT IN ('', header_text) AND len(fields) = len(names))"""


def _build_field_text_sql(column_name: str) -> str:
    return f"texts[list_position(names, '{column_name}')]"


_SALES_FILES = _build_parse_csv_sql("sales_csv_lines", "['transaction_date']")
_SIGNAL_FILES = _build_parse_csv_sql(
    "trend_csv_lines", "['coffee', 'bakery', 'tea', 'chocolate']"
)

LANDED_SALES = """
SELECT * REPLACE (
    nullif(transaction_date, '') AS transaction_date, nullif(transaction_time, '') AS transaction_time,
    nullif(store_location, '') AS store_location, nullif(product_category, '') AS product_category,
    nullif(product_type, '') AS product_type, nullif(product_detail, '') AS product_detail)
FROM raw_sales"""

LANDED_SIGNAL = f"""
SELECT pull_id, trend_date, coffee, bakery, tea, chocolate, ispartial, first_day || ' ' || last_day AS timeframe
FROM trend_pulls
JOIN (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM ({PARSED_SALES}))
    ON trend_date BETWEEN first_day AND last_day
WHERE geo = 'US-NY'"""

INGESTED_SALES = f"""{_SALES_FILES}
SELECT file_name, line_no,
    {_build_parse_integer_sql(_build_field_text_sql("transaction_id"))} AS transaction_id,
    {_build_field_text_sql("transaction_date")} AS transaction_date,
    {_build_field_text_sql("transaction_time")} AS transaction_time,
    {_build_parse_double_sql(_build_field_text_sql("transaction_qty"))} AS transaction_qty,
    {_build_parse_integer_sql(_build_field_text_sql("store_id"))} AS store_id,
    {_build_field_text_sql("store_location")} AS store_location,
    {_build_parse_integer_sql(_build_field_text_sql("product_id"))} AS product_id,
    {_build_parse_double_sql(_build_field_text_sql("unit_price"))} AS unit_price,
    {_build_field_text_sql("product_category")} AS product_category,
    {_build_field_text_sql("product_type")} AS product_type,
    {_build_field_text_sql("product_detail")} AS product_detail
FROM records"""

INGESTED_SIGNAL = f"""{_SIGNAL_FILES}
SELECT file_name, line_no,
    {build_iso_date_sql("texts[coalesce(list_position(names, 'date'), list_position(names, 'unnamed_0'), 1)]")} AS trend_date,
    {_build_parse_double_sql(_build_field_text_sql("coffee"))} AS coffee,
    {_build_parse_double_sql(_build_field_text_sql("bakery"))} AS bakery,
    {_build_parse_double_sql(_build_field_text_sql("tea"))} AS tea,
    {_build_parse_double_sql(_build_field_text_sql("chocolate"))} AS chocolate
FROM records
WHERE trend_date IS NOT NULL"""

HEADER_FIELDS = f"""{_SALES_FILES}
SELECT *, count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM (
    SELECT file_name, generate_subscripts(names, 1)::INT AS field_no, unnest(raw_names) AS raw_name,
        unnest(names) AS column_name
    FROM headers)"""

COLUMN_TYPES = f"""{_SALES_FILES},
typed AS (
    SELECT file_name, column_name, field_no, count(cell) AS n_values,
        CASE WHEN n_values > 0 AND count({_build_parse_integer_sql("cell")}) = n_values THEN 'bigint'
             WHEN count({_build_parse_double_sql("cell")}) = n_values THEN 'double' ELSE 'string' END AS inferred_type
    FROM (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS field_no FROM accepted)
    LEFT JOIN (SELECT file_name, unnest(names) AS column_name, unnest(texts) AS cell FROM records)
        USING (file_name, column_name)
    GROUP BY file_name, column_name, field_no),
measures AS (
    SELECT file_name, column_name, row_number() OVER (
        PARTITION BY file_name
        ORDER BY list_position(['unit_price', 'transaction_qty', 'total_bill', 'sales_amount', 'total_amount'],
            column_name) NULLS LAST, field_no)::INT AS measure_no
    FROM typed WHERE inferred_type <> 'string' QUALIFY measure_no <= 2)
SELECT * EXCLUDE (field_no) FROM typed LEFT JOIN measures USING (file_name, column_name)"""

FILE_OUTCOMES = f"""{_SALES_FILES}
SELECT file_name, CASE
        WHEN names IS NULL THEN 'broken_header'
        WHEN list_unique(names) < len(names) THEN 'colliding_columns'
        WHEN NOT list_contains(names, 'transaction_date') THEN 'missing_columns'
        WHEN line_text = '' THEN 'empty_line'
        WHEN line_text = header_text THEN 'repeated_header'
        WHEN fields IS NULL THEN 'stray_quote'
        WHEN len(fields) <> len(names) THEN 'wrong_field_count'
        ELSE 'record' END AS outcome,
    count(*) AS n_lines, min(line_no) AS first_line_no
FROM split
LEFT JOIN headers USING (file_name)
ANTI JOIN (SELECT file_name, header_no AS line_no FROM accepted) USING (file_name, line_no)
GROUP BY ALL"""

DERIVED_REVENUE_AND_LABEL = f"""{_SALES_FILES}
SELECT file_name, line_no,
    CASE revenue_source
        WHEN 'price_qty' THEN {_build_parse_double_sql(_build_field_text_sql("unit_price"))} * {_build_parse_double_sql(_build_field_text_sql("transaction_qty"))}
        WHEN 'total_bill' THEN {_build_parse_double_sql(_build_field_text_sql("total_bill"))}
        ELSE 0 END AS gross_revenue,
    revenue_source,
    if(label_source = 'none', 'other', {build_label_sql("texts[list_position(names, label_source)]", WORD_PATTERNS)})
        AS product_category_mapped,
    label_source
FROM (
    SELECT *,
        CASE WHEN list_has_all(names, ['unit_price', 'transaction_qty']) THEN 'price_qty'
             WHEN list_contains(names, 'total_bill') THEN 'total_bill' ELSE 'none' END AS revenue_source,
        CASE WHEN list_contains(names, 'product_type') THEN 'product_type'
             WHEN list_contains(names, 'product_detail') THEN 'product_detail' ELSE 'none' END AS label_source
    FROM records)"""
