"""DuckDB SQL equivalents of the `run_logs` queries."""


def _build_json_value_sql(
    json_expr: str, path: str, json_types: str = "'VARCHAR'", sql_type: str = "VARCHAR"
) -> str:
    return f"""(CASE WHEN json_type({json_expr}, '$.{path}') IN ({json_types})
        THEN try_cast(json_extract_string({json_expr}, '$.{path}') AS {sql_type}) END)"""


def _build_json_string_array_sql(json_expr: str, path: str) -> str:
    return f"""(CASE WHEN json_type({json_expr}, '$.{path}') = 'ARRAY'
        AND list_has_all(['VARCHAR'], json_type({json_expr}, '$.{path}[*]'))
        THEN json_extract_string({json_expr}, '$.{path}[*]') END)"""


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"

_RECORDS = rf"""
SELECT row_seq, site, {_build_json_value_sql("doc", "stage")} AS stage,
    try_cast(regexp_extract({_build_json_value_sql("doc", "timestamp")},
        '^\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP) AS logged_at,
    {_build_json_value_sql("doc", "exec_seconds", _JSON_INTEGER_TYPES + ", 'DOUBLE'", "DOUBLE")} AS exec_seconds,
    {_build_json_value_sql("doc", "status")} AS status,
    {_build_json_value_sql("doc", "message")} AS message,
    {_build_json_value_sql("doc", "rows", _JSON_INTEGER_TYPES, "BIGINT")} AS n_rows,
    {_build_json_value_sql("doc", "params.geo")} AS geo,
    {_build_json_string_array_sql("doc", "params.keywords")} AS keywords,
    {_build_json_value_sql("doc", "tables_loaded.fact_sales", _JSON_INTEGER_TYPES, "BIGINT")} AS fact_rows,
    {_build_json_value_sql("doc", "tables.raw_sales.rows", _JSON_INTEGER_TYPES, "BIGINT")} AS raw_sales_rows,
    doc
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM run_log_lines)
WHERE stage IS NOT NULL"""

_DISTINCT_RECORDS = (
    f"SELECT DISTINCT ON (site, doc) * FROM ({_RECORDS}) ORDER BY row_seq"
)

AUDIT_RECORDS = f"SELECT * EXCLUDE (doc) FROM ({_RECORDS})"

STAGE_SUMMARY = f"""
SELECT site, stage, count(*) AS n_records, count(*) FILTER (status = 'failed') AS n_failed,
    median(exec_seconds) AS median_seconds, max(exec_seconds) AS max_seconds, max(logged_at) AS last_logged_at,
    last(status ORDER BY logged_at NULLS FIRST, row_seq) AS last_status
FROM ({_DISTINCT_RECORDS}) GROUP BY ALL"""

RULE_HISTORY = f"""
SELECT site, rule, target, count(*) AS n_checks, count(*) FILTER (NOT ok) AS n_failed,
    max(logged_at) FILTER (NOT ok) AS last_failed_at
FROM (
    SELECT site, logged_at, {_build_json_value_sql("item", "rule")} AS rule, {_build_json_value_sql("item", "ok", "'BOOLEAN'", "BOOLEAN")} AS ok,
        coalesce({_build_json_value_sql("item", "target")}, array_to_string({_build_json_string_array_sql("item", "target")}, ',')) AS target
    FROM (
        SELECT site, logged_at, unnest(json_extract(doc, '$.dq_rules[*]')) AS item
        FROM ({_DISTINCT_RECORDS}) WHERE stage = 'transform'))
WHERE rule IS NOT NULL AND ok IS NOT NULL
GROUP BY ALL"""
