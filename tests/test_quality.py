"""Tests for data quality rules, key constraints and dimension lookups."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from tests.support import create_df, collect_tuples
from tillhouse import ELT, ConstraintError
from tillhouse.operators import dimensions, quality
from tillhouse.operators.constraints import enforce_constraints, count_orphans
from tillhouse.operators.signals import aggregate_daily_signal
from tillhouse.specs import TableSpec

STAGED_SCHEMA = {
    "row_seq": "bigint",
    "transaction_key": "string",
    "transaction_date": "timestamp_ntz",
    "date_key": "string",
    "product_category": "string",
    "gross_revenue": "double",
}
VALID_ROW = {
    "transaction_date": datetime(2024, 1, 5),
    "date_key": "20240105",
    "product_category": "tea",
    "gross_revenue": 1.0,
}


def create_staged_df(spark, overrides):
    return create_df(
        spark,
        [
            {"row_seq": n, "transaction_key": f"k{n}", **VALID_ROW, **override}
            for n, override in enumerate(overrides)
        ],
        **STAGED_SCHEMA,
    )


@pytest.mark.parametrize(
    ("change", "failures", "repaired"),
    [
        ({}, [], (20240105, 1.0)),
        ({"transaction_key": "k0"}, [(1, "uniqueness_check")], None),
        ({"transaction_key": None}, [(1, "null_check")], None),
        ({"gross_revenue": float("nan")}, [(1, "null_check")], (20240105, 0.0)),
        ({"gross_revenue": -6.0}, [(1, "range_check")], (20240105, 0.0)),
        (
            {"date_key": "x", "transaction_date": None},
            [(1, "datatype_consistency")],
            (0, 1.0),
        ),
        ({"transaction_date": None}, [(1, "referential_integrity")], (0, 1.0)),
        (
            {"date_key": "0"},
            [(1, "referential_integrity"), (2, "referential_integrity")],
            (0, 1.0),
        ),
    ],
)
def test_each_rule_reports_and_repairs_its_violations(
    spark, change, failures, repaired
):
    checked = quality.check_and_repair(
        create_staged_df(spark, [{}, change]), quality.SALES_RULES, passes=2
    )
    assert [
        (result["pass_no"], result["rule"])
        for result in checked.report()
        if not result["ok"]
    ] == failures
    second_row_df = checked.rows.filter("row_seq = 1").select(
        "date_key", "gross_revenue"
    )
    assert collect_tuples(second_row_df) == ([repaired] if repaired else [])


@pytest.mark.parametrize(("passes", "cap"), [(1, 910.09), (2, 828.2719)])
def test_heavy_tail_is_capped_on_every_pass(spark, passes, cap):
    checked = quality.check_and_repair(
        create_staged_df(spark, [{}] * 9 + [{"gross_revenue": 1000.0}]),
        quality.SALES_RULES,
        passes,
    )
    assert max(collect_tuples(checked.rows.select("gross_revenue"))) == pytest.approx(
        (cap,)
    )
    assert [(result["ok"], result["n_bad"]) for result in checked.report()[5::6]] == [
        (False, 1)
    ] * passes


@pytest.mark.parametrize(("revenues", "ok"), [([0.0, 0.0, 1e6], True), ([], False)])
def test_max_tail_ratio_passes_on_zero_median_and_fails_on_empty_input(
    spark, revenues, ok
):
    df = create_staged_df(spark, [{"gross_revenue": revenue} for revenue in revenues])
    checked = quality.check_and_repair(df, [quality.MaxTailRatio("gross_revenue")])
    assert checked.report()[0]["ok"] is ok
    assert collect_tuples(checked.rows) == collect_tuples(df)


def test_duplicates_are_reported_and_removed_despite_expect_unique(spark):
    df = create_staged_df(spark, [{}, {"transaction_key": "k0"}])
    checked = quality.check_and_repair(df, quality.SALES_RULES, expect_unique=True)
    assert [checked.report()[0][field] for field in ("rule", "ok", "n_bad")] == [
        "uniqueness_check",
        False,
        1,
    ]
    assert checked.rows.count() == 1


def test_second_pass_recomputes_quantiles(spark, monkeypatch):
    monkeypatch.setattr(quality, "exact_quantiles", Mock(wraps=quality.exact_quantiles))
    quality.check_and_repair(
        create_staged_df(spark, [{}]), quality.SALES_RULES, passes=2
    )
    assert quality.exact_quantiles.call_count == 2


def test_uniqueness_must_be_checked_first(spark):
    with pytest.raises(ValueError, match="first"):
        quality.check_and_repair(create_staged_df(spark, []), quality.SALES_RULES[::-1])


def test_error_lists_every_violated_constraint(spark):
    spec = TableSpec(
        "fact",
        {},
        primary_key=("id",),
        unique=(("code",),),
        not_null=("amount",),
        foreign_keys={"day": "days"},
    )
    columns = dict.fromkeys(["id", "code", "amount", "day"], "int")
    tables = {
        "days": create_df(spark, [(1,)], day="int"),
        "fact": create_df(spark, [(1, None, 1, 1), (2, None, 1, None)], **columns),
    }
    enforce_constraints([spec], tables.get)

    tables["fact"] = create_df(
        spark, [(1, 5, 1, 1), (1, 5, None, 2), (1, 6, 1, 2), (None, 7, 1, 3)], **columns
    )
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints([spec], tables.get)
    assert set(str(exc_info.value).split("; ")) == {
        "fact: 1 rows break not null (id)",
        "fact: 1 rows break not null (amount)",
        "fact: 2 rows break primary key (id)",
        "fact: 1 rows break unique (code)",
        "fact: 3 rows break foreign key (day)",
    }


def test_orphan_counts_include_null_keys_and_ignore_duplicate_dimension_rows(spark):
    fact_df = create_df(spark, [(1, 1), (1, 2), (None, 2)], a="int", b="int")
    counts_df = count_orphans(
        fact_df,
        {
            "a": create_df(spark, [(1,), (1,)], a="int"),
            "b": create_df(spark, [(1,)], b="int"),
        },
    )
    assert collect_tuples(counts_df) == [(1, 2)]


@pytest.mark.parametrize(
    ("labels", "ids"),
    [
        (["tea", "coffee", "juice"], [2, 1, 1]),
        (["tea", "coffee", None, "juice"], [3, 1, 2, 2]),
        (["juice"], [None]),
    ],
)
def test_unknown_category_falls_back_to_other_then_smallest_id(
    spark, readings, labels, ids
):
    signal_dim = dimensions.build_signal_day_dimension(
        aggregate_daily_signal(readings, ELT)
    )
    resolved_df = dimensions.resolve_foreign_keys(
        create_staged_df(spark, [{"product_category": label} for label in labels]),
        signal_dim,
    )
    assert [
        category_id
        for (category_id,) in collect_tuples(
            resolved_df.orderBy("row_seq").select("product_category_id")
        )
    ] == ids
