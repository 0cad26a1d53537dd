"""DuckDB SQL equivalents of the `quality` queries."""

from tillhouse.queries.elt_sql import CATEGORY_DIMENSION, SIGNAL_DIMENSION, STAR_DATES
from tillhouse.queries.etl_sql import build_cap_outliers_sql
from tillhouse.queries.inputs_sql import (
    SALE_DETAIL_COLUMNS,
    build_finite_or_null_sql,
    build_iso_date_sql,
)

_STAGED = f"SELECT * REPLACE ({build_finite_or_null_sql('gross_revenue')} AS gross_revenue) FROM staged_sales"
_PARSED_DATE_KEY = (
    r"try_cast(regexp_extract(date_key::VARCHAR, '^ *([+-]?\d+) *$', 1) AS BIGINT)"
)
_IS_DUPLICATE = "row_seq > min(row_seq) OVER (PARTITION BY transaction_key)"
_P99 = "quantile_cont(gross_revenue, 0.99) OVER ()"
_HEAVY_TAIL = f"median(gross_revenue) OVER () <> 0 AND {_P99} > 50 * median(gross_revenue) OVER ()"

# Each rule is (name, target, violation condition, repair query). Repair queries read from a CTE named `met`.
_RULES = [
    (
        "uniqueness_check",
        "transaction_key",
        _IS_DUPLICATE,
        f"FROM met QUALIFY NOT {_IS_DUPLICATE}",
    ),
    (
        "null_check",
        "transaction_key,date_key,gross_revenue",
        "transaction_key IS NULL OR date_key IS NULL OR gross_revenue IS NULL",
        """SELECT * REPLACE (coalesce(date_key, '0') AS date_key, coalesce(gross_revenue, 0) AS gross_revenue)
        FROM met WHERE transaction_key IS NOT NULL""",
    ),
    (
        "range_check",
        "gross_revenue>=0",
        "gross_revenue < 0",
        "SELECT * REPLACE (greatest(gross_revenue, 0) AS gross_revenue) FROM met",
    ),
    (
        "datatype_consistency",
        "date_key:int64",
        f"{_PARSED_DATE_KEY} IS NULL",
        f"SELECT * REPLACE (coalesce({_PARSED_DATE_KEY}, 0) AS date_key) FROM met",
    ),
    (
        "referential_integrity",
        "date_key <-> transaction_date",
        "(date_key = 0) <> (transaction_date IS NULL)",
        "SELECT * REPLACE (if(transaction_date IS NULL, 0, date_key) AS date_key) FROM met",
    ),
    (
        "distribution_check",
        "gross_revenue p99/median<=50",
        f"{_HEAVY_TAIL} AND gross_revenue > {_P99}",
        build_cap_outliers_sql("FROM met"),
    ),
]

_REPAIR_CTES = f"WITH after_0 AS ({_STAGED}), " + ", ".join(
    f"after_{step + 1} AS (WITH met AS (FROM after_{step}) {repair_sql})"
    for step, (*_, repair_sql) in enumerate(_RULES * 2)
)


def _build_rule_result_sql(
    step: int, rule_name: str, target: str, violation_condition: str
) -> str:
    pass_condition = (
        "count(*) > 0 AND NOT bool_or(heavy)"
        if rule_name == "distribution_check"
        else "count(*) FILTER (bad) = 0"
    )
    return f"""
SELECT {step // 6 + 1} AS pass_no, {step % 6 + 1} AS rule_no, '{rule_name}' AS rule, '{target}' AS target, {pass_condition} AS ok,
    count(*) AS n_rows, count(*) FILTER (bad) AS n_bad
FROM (SELECT {violation_condition} AS bad, {_HEAVY_TAIL} AS heavy FROM after_{step})"""


REPAIRED_SALES = f"{_REPAIR_CTES} FROM after_12"

RULE_RESULTS = _REPAIR_CTES + " UNION ALL ".join(
    _build_rule_result_sql(step, *rule[:3]) for step, rule in enumerate(_RULES * 2)
)

BASIC_REPAIRED_SALES = f"""
SELECT * REPLACE (coalesce({_PARSED_DATE_KEY}, 0) AS date_key, greatest(gross_revenue, 0) AS gross_revenue)
FROM ({_STAGED}) QUALIFY NOT {_IS_DUPLICATE}"""

VIOLATIONS = f"""
SELECT row_seq, 'key_null' AS violation, transaction_key AS bad_value FROM staged_sales WHERE transaction_key IS NULL
UNION ALL
SELECT row_seq, 'key_repeated', transaction_key FROM staged_sales
QUALIFY count(transaction_key) OVER (PARTITION BY transaction_key) > 1
UNION ALL
SELECT row_seq, if(date_key IS NULL, 'date_null', 'date_orphan'), date_key
FROM staged_sales ANTI JOIN (SELECT date_key::VARCHAR AS date_key FROM ({STAR_DATES})) USING (date_key)
UNION ALL
SELECT row_seq, if(product_category IS NULL, 'category_null', 'category_orphan'), product_category
FROM staged_sales ANTI JOIN ({CATEGORY_DIMENSION}) ON product_category = product_category_mapped"""

RESOLVED_KEYS = f"""
WITH categories AS (
    SELECT name, rank() OVER (ORDER BY name) AS id
    FROM (SELECT DISTINCT coalesce(product_category, 'other') AS name FROM staged_sales)
    WHERE name IN ('bakery', 'chocolate', 'coffee', 'other', 'tea')),
dated AS (
    SELECT *, if(length(date_key) = 8, concat_ws('-', date_key[1:4], date_key[5:6], date_key[7:8]), NULL) AS dashed,
        {build_iso_date_sql("dashed")} AS sale_date
    FROM staged_sales)
SELECT row_seq, sale_date,
    coalesce(id, (SELECT id FROM categories ORDER BY name <> 'other', id LIMIT 1)) AS product_category_id,
    id IS NULL AS category_defaulted, coalesce(days.trend_id, 1) AS trend_id, days.trend_id IS NULL AS trend_defaulted
FROM dated
LEFT JOIN categories ON product_category = name
LEFT JOIN ({SIGNAL_DIMENSION}) AS days ON sale_date = trend_date"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sorted(SALE_DETAIL_COLUMNS.replace(",", " ").split())
)
KEY_CONFLICTS = f"""
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT ({SALE_DETAIL_COLUMNS})) AS n_versions,
    min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
    [name FOR name IN [{_CONFLICTING_COLUMNS}] IF name IS NOT NULL] AS differing_columns
FROM raw_sales
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING n_rows > 1"""
