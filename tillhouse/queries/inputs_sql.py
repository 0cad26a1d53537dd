"""Shared DuckDB SQL over the raw tables that parses dates, assigns labels and nulls out non-finite numbers.

The labelling rules are deliberately duplicated here as regexes so the tests catch mistakes in `config`.
"""

_WORD_START = r"(^|[^\pL\pN_])"
_WORD_END = r"($|[^\pL\pN_])"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

# Product label patterns for the ETL and ELT pipelines, in match priority order.
WORD_PATTERNS = {
    "coffee": f"{_WORD_START}(coffee|drip|brewed){_WORD_END}|espresso|latte|cappuccino|americano|macchiato|cold{WHITESPACE_PATTERN}+brew"
    "|mocha|gourmet",
    "tea": f"{_WORD_START}tea{_WORD_END}|(herbal|green|black){WHITESPACE_PATTERN}+tea|chai|matcha|earl{WHITESPACE_PATTERN}+grey",
    "chocolate": f"{_WORD_START}chocolate{_WORD_END}|hot{WHITESPACE_PATTERN}+chocolate|cocoa|choc{_WORD_END}",
    "bakery": f"{_WORD_START}bakery{_WORD_END}|croissant|muffin|cookie|cake|pastry|bread|donut|brownie|scone|biscotti",
}
SUBSTRING_PATTERNS = {
    "coffee": "coffee|espresso|latte|cappuccino|americano|macchiato|cold brew|mocha|drip|beans",
    "tea": "tea|chai|matcha|earl|herbal",
    "chocolate": "chocolate|cocoa",
    "bakery": "bakery|croissant|muffin|cookie|cake|pastry|bread|donut|brownie|scone|biscotti",
}

SALE_DETAIL_COLUMNS = """transaction_date, transaction_time, transaction_qty, store_id, store_location, product_id,
    unit_price, product_category, product_type, product_detail"""
SIGNAL_COLUMNS = "coffee, bakery, tea, chocolate, trend_avg, trend_max"
CATEGORY_SIGNAL = "MAP {'coffee': coffee, 'bakery': bakery, 'tea': tea, 'chocolate': chocolate}[product_category_mapped]"


def build_label_sql(expr: str, patterns: dict[str, str]) -> str:
    """Build a CASE expression that returns the first label whose pattern matches the lowercased `expr`."""
    when_clauses = (
        f"WHEN regexp_matches(lower({expr}), '{pattern}') THEN '{label}'"
        for label, pattern in patterns.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def build_finite_or_null_sql(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def build_round_to_cents_sql(expr: str, round_function: str = "round") -> str:
    """Build an expression that rounds `expr` to two decimal places."""
    return f"{round_function}(({expr}) * 100, 0) / 100"


def build_iso_date_sql(expr: str) -> str:
    """Build an expression that parses a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return rf"""(CASE WHEN regexp_matches({expr}, '^\d\d\d\d-\d\d-\d\d') AND {expr} NOT LIKE '0000%'
        THEN try_cast(left({expr}, 10) AS DATE) END)"""


def build_calendar_sql(day_of_week_expr: str) -> str:
    """Build the expressions that derive the date key and calendar columns from `sale_date`."""
    return f"""coalesce(strftime(sale_date, '%Y%m%d')::BIGINT, 0) AS date_key, year(sale_date)::INT AS year,
        month(sale_date)::INT AS month, ({day_of_week_expr})::INT AS day_of_week,
        coalesce(isodow(sale_date) > 5, false)::INT AS is_weekend"""


MONDAY_CALENDAR = build_calendar_sql("isodow(sale_date) - 1")
SUNDAY_CALENDAR = build_calendar_sql("isodow(sale_date) % 7")

PARSED_SALES = rf"""
SELECT * EXCLUDE (mdy, iso_text),
    {build_iso_date_sql("iso_text")} AS sale_date,
    try_cast(regexp_extract(transaction_time, '^([01]?\d|2[0-3]):[0-5]\d:[0-5]\d$', 1) AS INT) AS sale_hour,
    {build_finite_or_null_sql("unit_price")} AS price,
    {build_finite_or_null_sql("transaction_qty")} AS qty,
    coalesce(price * qty, 0) AS amount,
    {build_label_sql("product_type", WORD_PATTERNS)} AS pattern_label,
    {build_label_sql("product_type", SUBSTRING_PATTERNS)} AS keyword_label
FROM (
    SELECT *,
        regexp_extract(trim(transaction_date, ' '), '^(\d\d?)/(\d\d?)/(\d\d\d\d)(?:\D|$)', ['m', 'd', 'y']) AS mdy,
        if(transaction_date LIKE '%/%',
           mdy['y'] || '-' || lpad(mdy['m'], 2, '0') || '-' || lpad(mdy['d'], 2, '0'),
           trim(transaction_date, ' ')) AS iso_text
    FROM raw_sales)"""

STORE_SALES = f"SELECT * FROM ({PARSED_SALES}) WHERE store_id IS NOT NULL AND sale_date IS NOT NULL"

KEYWORD_MEANS = f"""
SELECT day AS trend_date, avg(coffee) AS coffee, avg(bakery) AS bakery, avg(tea) AS tea, avg(chocolate) AS chocolate
FROM (SELECT *, {build_iso_date_sql("trend_date")} AS day FROM raw_trends)
WHERE day IS NOT NULL
GROUP BY day"""
