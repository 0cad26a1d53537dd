"""Reducing by key bounds partition sizes without changing the results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import create_sales_df, collect_tuples
from tillhouse.operators import grouping
from tillhouse.operators.dedup import first_per_key_with_totals
from tillhouse.plans.etl_transform import clean_sales


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)


def test_high_cardinality_keys_are_repartitioned_before_sorting(spark, capsys):
    df = spark.range(6000, numPartitions=1).selectExpr(
        "id AS row_seq", "id % 5000 AS key", "string(id) AS note"
    )
    deduplicated_df = first_per_key_with_totals(df, ["key"], n_rows=F.count("*"))
    deduplicated_df.explain()
    assert re.findall("Sort|Exchange", capsys.readouterr().out)[-2:] == [
        "Sort",
        "Exchange",
    ]
    assert (
        max(
            n_rows
            for _, n_rows in collect_tuples(
                deduplicated_df.groupBy(F.spark_partition_id()).sum("n_rows")
            )
        )
        < 300
    )
    assert sorted(collect_tuples(deduplicated_df)) == [
        (n, n, str(n), 1 + (n < 1000)) for n in range(5000)
    ]


def test_hot_keys_are_reduced_within_their_partitions_without_losing_rows(spark):
    df = spark.range(3000, numPartitions=10).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    reduced_df = grouping.reduce_by_key(
        df, ["key"], lambda part_df: part_df.withColumn("task", F.spark_partition_id())
    )
    actual = collect_tuples(
        reduced_df.groupBy("key").agg(F.count("*"), F.count_distinct("task"))
    )
    assert set(actual) == {
        (None, 1000, 10),
        (-1, 1000, 10),
        *((key, 1, 1) for key in range(0, 3000, 3)),
    }


def test_clean_sales_deduplicates_in_small_partitions(spark):
    cleaned_df = clean_sales(
        create_sales_df(
            spark, [{"transaction_id": n % 900} for n in range(1000)]
        ).coalesce(1)
    )
    assert len(cleaned_df.inputFiles()) >= 5
    assert sorted(collect_tuples(cleaned_df.select("row_seq", "transaction_key"))) == [
        (n + 1, str(n)) for n in range(900)
    ]
