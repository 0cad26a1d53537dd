"""Batches with too many keys to broadcast are merged without shuffling most of the stored table."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, create_sales_df, collect_tuples
from tillhouse.operators import joins
from tillhouse.plans import elt_star, star_corrections
from tillhouse.sources import merge
from tillhouse.specs import MergeRule

pytestmark = pytest.mark.usefixtures("nothing_fits_broadcast")


@pytest.mark.parametrize(("filter_words", "most_combined"), [(1 << 20, 43), (1, 500)])
def test_merge_combines_only_rows_that_pass_the_key_filter(
    spark, monkeypatch, filter_words, most_combined
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    stored_keys = [None, *range(1000)]
    changed_keys = [None, *range(0, 1001, 50)]
    base_df, changes_df = (
        create_df(
            spark,
            [(key, write_seq) for key in keys],
            key="bigint",
            **{merge.WRITE_SEQUENCE_COLUMN: "int"}
        )
        for write_seq, keys in enumerate([stored_keys, changed_keys])
    )
    row_counts, original_combined = [], merge.combined
    monkeypatch.setattr(
        merge,
        "combined",
        lambda df, rule: row_counts.append(df.count()) or original_combined(df, rule),
    )
    merged = collect_tuples(
        merge.apply_changes(base_df, changes_df, MergeRule(["key"]), key_bytes=1)
    )
    expected = dict.fromkeys(stored_keys, 0) | dict.fromkeys(changed_keys, 1)
    assert sorted(merged, key=repr) == sorted(expected.items(), key=repr)
    assert sum(row_counts) <= most_combined


def test_star_constraint_checks_share_one_copy_of_the_corrected_rows(
    spark, lake, readings, monkeypatch
):
    calls = []
    original_enforce = star_corrections.enforce_constraints

    def spy_enforce_constraints(specs, read):
        calls.append(
            (
                read("fact_sales").count(),
                any("/fact_sales/" in f for f in read("fact_sales").inputFiles()),
            )
        )
        original_enforce(specs, read)

    monkeypatch.setattr(
        star_corrections, "enforce_constraints", spy_enforce_constraints
    )
    elt_star.build_star(lake, create_sales_df(spark, [{}] * 3), readings)
    late_df = create_sales_df(
        spark, [{"unit_price": 4.0}, {"transaction_date": None}, {"transaction_id": 9}]
    )
    star_corrections.apply_corrections(
        lake, late_df.withColumn("delivered_at", F.lit(datetime(2024, 2, 1))), "monday"
    )
    change_kinds = collect_tuples(
        star_corrections.read_corrected_fact(lake, "monday").select(
            "transaction_key", "change_kind"
        )
    )
    assert sorted(change_kinds) == [
        ("1", "updated"),
        ("3", "unchanged"),
        ("9", "inserted"),
    ]
    assert calls == [(2, False)]
