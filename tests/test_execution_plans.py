"""Test the physical plan properties that scalability depends on, and the sort order of reports."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.support import create_sales_df, collect_tuples
from tillhouse.operators import reports as report_operators
from tillhouse.operators import screening
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.facts import build_priced_sales
from tillhouse.plans import elt_star, elt_wide, exports
from tillhouse.queries import analyst_reports, cleaning, inputs, insights, reports


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_report_prunes_columns_and_labels_each_distinct_value_once(
    spark, small_data, plan_of
):
    plan = plan_of(reports.revenue_by_category(spark, small_data))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {
        "transaction_date",
        "transaction_qty",
        "unit_price",
        "product_category",
        "product_type",
    }
    assert set(re.findall(r"(\w+):", schema)) == required_columns
    assert plan.count("biscotti") == 1
    assert plan.index("partial_sum") < plan.index("lower(")
    assert not re.search("Python|Arrow|Pandas", plan)


def test_wide_fact_rows_require_no_shuffle(spark, small_data, plan_of):
    plan = plan_of(inputs.build_wide_rows(spark, small_data))
    assert "BroadcastHashJoin" in plan and plan.count("biscotti") == 1
    assert "partitioning(" not in plan


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_large_dimensions_are_not_broadcast(spark, readings, plan_of):
    star = elt_star.model_star(create_sales_df(spark, [{}]), readings)
    assert len(re.findall(r"\(\d+\) SortMergeJoin", plan_of(star.fact))) == 2


def test_sales_are_filtered_by_id_before_labelling(
    spark, small_data, plan_of, monkeypatch
):
    monkeypatch.setattr(
        screening, "lookup", lambda df, table, on, **_: df.join(table, on, "left")
    )
    plan = plan_of(cleaning.label_corrections(spark, small_data))
    assert plan.index("Join type: Inner") < plan.index("biscotti")


def test_unsorted_input_writes_one_file_per_month_and_sql_prunes_partitions(
    spark, lake, readings
):
    sales = create_sales_df(
        spark, [{"transaction_date": f"{1 + n % 6}/5/2024"} for n in range(600)]
    ).repartition(16)
    files = elt_wide.build_fact(lake, sales, readings).inputFiles()
    assert len(files) == 6
    for file in [*files, *elt_star.build_star(lake, sales, readings).inputFiles()]:
        if "month_key=202406" not in file:
            Path.from_uri(file).write_text(
                "spoilt on purpose, so that reading it fails"
            )
    statements = {
        "wide": "SELECT sum(gross_revenue) AS revenue FROM elt_fact_sales WHERE year = 2024 AND month = 6",
        "star": analyst_reports.LATEST_MONTH,
    }
    assert [
        report.first()["revenue"]
        for report in exports.sql_reports(lake, statements).values()
    ] == [300, 300]


def test_deduplication_reduces_hot_key_rows_before_shuffle(spark, small_data, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        first_per_key(inputs.sales(spark, small_data), ["transaction_id"])
    )


@pytest.mark.parametrize(
    "query",
    [
        insights.rolling_store_revenue,
        insights.top_products_per_store,
        insights.unusual_store_days,
    ],
)
def test_store_windows_are_partitioned_and_filter_is_pushed_down(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert re.search(r"PushedFilters: .*IsNotNull\(store_id\)", plan)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (reports.revenue_by_month, lambda row: (row.year, row.month)),
        (reports.revenue_by_category, lambda row: -row.revenue),
        (reports.unit_revenue_by_category, lambda row: -row.avg_rev_per_unit),
        (reports.weekend_vs_weekday, lambda row: row.is_weekend),
        (reports.top_revenue_days, lambda row: (-row.revenue, row.sale_date)),
        (reports.daily_signal_vs_revenue, lambda row: row.sale_date),
        (reports.category_signal_vs_revenue, lambda row: -row.avg_trend_for_product),
        (
            reports.monthly_category_revenue,
            lambda row: (row.year, row.month, -row.revenue),
        ),
        (
            reports.daily_category_report,
            lambda row: (row.sale_date, row.product_category),
        ),
    ],
)
def test_reports_are_sorted(spark, small_data, query, order):
    rows = query(spark, small_data).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)


def test_top_revenue_days_breaks_ties_by_earliest_date(spark):
    sales = create_sales_df(
        spark, [{"transaction_date": f"1/{day}/2024"} for day in range(11, 0, -1)]
    )
    top_days = report_operators.top_revenue_days(build_priced_sales(sales))
    assert collect_tuples(top_days) == [(date(2024, 1, day), 3) for day in range(1, 11)]
