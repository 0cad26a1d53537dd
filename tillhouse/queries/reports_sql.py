"""DuckDB SQL equivalents of the `reports` queries and the report exports of all three warehouses."""

from tillhouse.queries import elt_sql, etl_sql
from tillhouse.queries.inputs_sql import build_round_to_cents_sql

_REVENUE = build_round_to_cents_sql("sum(gross_revenue)")
_AVG_SIGNAL = (
    f"{build_round_to_cents_sql('avg(trend_for_product)')} AS avg_trend_for_product"
)
_VOLUME = f"count(*) AS n_transactions, {_REVENUE} AS revenue"
_VOLUME_AND_MEAN = (
    f"{_VOLUME}, {build_round_to_cents_sql('avg(gross_revenue)')} AS avg_revenue_per_tx"
)
_LABEL = "product_category_mapped"


def _build_grouped_report(
    key_columns: str, measures: str, trailing_clauses: str = ""
) -> tuple[str, str]:
    return (
        key_columns,
        f"SELECT {key_columns}, {measures} FROM fact GROUP BY ALL {trailing_clauses}",
    )


def _build_daily_report(count_exprs: str) -> tuple[str, str]:
    return _build_grouped_report(
        "sale_date", f"{count_exprs}, {_REVENUE} AS daily_revenue, {_AVG_SIGNAL}"
    )


# Maps each report name to (key columns, query). The queries read from a CTE named `fact`.
_COMMON_REPORTS = {
    "total_revenue": ("", f"SELECT {_REVENUE} AS total_revenue FROM fact"),
    "revenue_by_month": _build_grouped_report("year, month", _VOLUME),
    "revenue_by_category": _build_grouped_report(_LABEL, _VOLUME_AND_MEAN),
    "unit_revenue_by_category": _build_grouped_report(
        _LABEL, "round(avg(rev_per_unit) * 1000) / 1000 AS avg_rev_per_unit"
    ),
    "weekend_vs_weekday": _build_grouped_report("is_weekend", _VOLUME_AND_MEAN),
    "top_revenue_days": _build_grouped_report(
        "sale_date", f"{_REVENUE} AS revenue", "ORDER BY 2 DESC, 1 LIMIT 10"
    ),
    "daily_signal_vs_revenue": _build_daily_report(
        "count(*) AS n_transactions, count(DISTINCT transaction_key) AS n_unique_tx"
    ),
    "category_signal_vs_revenue": _build_grouped_report(
        _LABEL, f"{_AVG_SIGNAL}, {_REVENUE} AS revenue"
    ),
}
_STAR_REPORTS = {
    **_COMMON_REPORTS,
    "monthly_category_revenue": _build_grouped_report(
        f"year, month, {_LABEL}", f"{_REVENUE} AS revenue"
    ),
    "join_integrity": (
        "",
        """SELECT sum((date_key IS NULL)::INT)::BIGINT AS missing_date_fk,
            sum((product_category_id IS NULL)::INT)::BIGINT AS missing_category_fk,
            sum((trend_id IS NULL)::INT)::BIGINT AS missing_trend_fk
        FROM fact""",
    ),
}

DAILY_CATEGORY_REPORT = f"""
SELECT sale_date, product_category, n_transactions, total_qty, daily_revenue, avg_revenue_per_tx,
    avg_trend_for_product, is_weekend, year, month, day_of_week
FROM ({elt_sql.CATEGORY_MART})"""


def _build_report_sql(fact_sql: str, report_name: str) -> str:
    return f"WITH fact AS ({fact_sql}) {_STAR_REPORTS[report_name][1]}"


def _build_exports_sql(fact_sql: str, reports: dict[str, tuple[str, str]]) -> str:
    def build_unpivot_sql(report_name: str, key_columns: str, report_sql: str) -> str:
        row_key, measure_columns = (
            (f"concat_ws('|', {key_columns})", f"* EXCLUDE ({key_columns})")
            if key_columns
            else ("''", "*")
        )
        return f"""
SELECT '{report_name}' AS report, row_key, measure, value
FROM (SELECT {row_key} AS row_key, COLUMNS({measure_columns})::DOUBLE FROM ({report_sql}))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))"""

    return f"WITH fact AS ({fact_sql}) " + " UNION ALL ".join(
        build_unpivot_sql(name, *report) for name, report in reports.items()
    )


TOTAL_REVENUE = _build_report_sql(elt_sql.WIDE_FACT, "total_revenue")
REVENUE_BY_MONTH = _build_report_sql(elt_sql.WIDE_FACT, "revenue_by_month")
REVENUE_BY_CATEGORY = _build_report_sql(elt_sql.WIDE_FACT, "revenue_by_category")
UNIT_REVENUE_BY_CATEGORY = _build_report_sql(
    elt_sql.WIDE_FACT, "unit_revenue_by_category"
)
WEEKEND_VS_WEEKDAY = _build_report_sql(elt_sql.WIDE_FACT, "weekend_vs_weekday")
TOP_REVENUE_DAYS = _build_report_sql(elt_sql.WIDE_FACT, "top_revenue_days")
DAILY_SIGNAL_VS_REVENUE = _build_report_sql(
    elt_sql.WIDE_FACT, "daily_signal_vs_revenue"
)
CATEGORY_SIGNAL_VS_REVENUE = _build_report_sql(
    elt_sql.WIDE_FACT, "category_signal_vs_revenue"
)
JOIN_INTEGRITY = _build_report_sql(elt_sql.UNIQUE_SALES, "join_integrity")
MONTHLY_CATEGORY_REVENUE = _build_report_sql(
    elt_sql.UNIQUE_SALES, "monthly_category_revenue"
)

ETL_STAR_EXPORTS = _build_exports_sql(etl_sql.KEYED_SALES, _STAR_REPORTS)
ELT_STAR_EXPORTS = _build_exports_sql(
    elt_sql.UNIQUE_SALES,
    {
        **_STAR_REPORTS,
        "daily_signal_vs_revenue": _build_daily_report("count(*) AS n_transactions"),
    },
)
WIDE_EXPORTS = _build_exports_sql(
    elt_sql.WIDE_FACT,
    {
        **_COMMON_REPORTS,
        "daily_category_report": ("sale_date, product_category", DAILY_CATEGORY_REPORT),
    },
)

ANALYST_EXPORTS = f"""
WITH fact AS ({etl_sql.ENRICHED_SALES}),
shares AS (
    SELECT concat_ws('|', year, month, {_LABEL}) AS row_key, sum(gross_revenue) AS revenue,
        revenue / nullif(sum(revenue) OVER (PARTITION BY year, month), 0) AS share
    FROM fact GROUP BY year, month, {_LABEL}),
weekdays AS (
    SELECT concat_ws('|', day_of_week, {_LABEL}) AS row_key, count(*)::DOUBLE AS n_transactions,
        sum(gross_revenue) AS revenue, avg(trend_avg) AS avg_trend
    FROM fact GROUP BY ALL),
latest AS (
    SELECT sale_date::VARCHAR AS row_key, count(*)::DOUBLE AS n_transactions, sum(gross_revenue) AS revenue
    FROM fact WHERE sale_date >= (SELECT date_trunc('month', max(sale_date)) FROM fact) GROUP BY ALL)
SELECT 'category_share' AS report, * FROM shares UNPIVOT INCLUDE NULLS (value FOR measure IN (revenue, share))
UNION ALL
SELECT 'weekday_demand', *
FROM weekdays UNPIVOT INCLUDE NULLS (value FOR measure IN (n_transactions, revenue, avg_trend))
UNION ALL
SELECT 'latest_month', * FROM latest UNPIVOT INCLUDE NULLS (value FOR measure IN (n_transactions, revenue))"""
