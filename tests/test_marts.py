"""The category mart counts distinct transactions without grouping its sums by transaction."""

import re

import pytest

from tests.support import create_sales_df, collect_tuples
from tillhouse import ELT
from tillhouse.operators import grouping
from tillhouse.operators.facts import build_wide_sales
from tillhouse.operators.marts import build_elt_category_mart
from tillhouse.operators.reports import daily_category_report
from tillhouse.operators.signals import aggregate_daily_signal


@pytest.fixture
def mart(spark, readings, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20)
    next_day_duplicate = {"transaction_id": 1, "transaction_date": "1/6/2024"}
    null_id_sale = {"transaction_id": None, "transaction_date": "1/7/2024"}
    sales_df = create_sales_df(
        spark,
        [*[{}] * 60, *[{"transaction_id": 1}] * 40, next_day_duplicate, null_id_sale],
    )
    return build_elt_category_mart(
        build_wide_sales(sales_df, aggregate_daily_signal(readings, ELT))
    )


def test_report_counts_distinct_keys_per_day_without_grouping_by_key(mart, capsys):
    report_df = daily_category_report(mart)
    report_df.explain("formatted")
    assert not re.search(r"Keys \[\d+\]: .*transaction_key", capsys.readouterr().out)
    assert collect_tuples(report_df.select("n_transactions", "daily_revenue")) == [
        (60, 300),
        (1, 3),
        (0, 3),
    ]


def test_large_mart_is_repartitioned_by_key_with_explicit_partition_count(mart, capsys):
    mart.explain("formatted")
    assert re.search(
        r"hashpartitioning\(transaction_key.*REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
