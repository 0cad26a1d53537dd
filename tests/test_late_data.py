"""Late-arriving data: loads must be order-independent, idempotent and restartable, and not rewrite unaffected data."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    collect_tables,
    create_df,
    read_log_records,
    create_sale_records,
    create_sales_df,
    collect_tuples,
)
from tillhouse import InputError, Lake
from tillhouse.plans import elt_star, elt_wide, late_data, star_corrections, tables
from tillhouse.queries import inputs, late_data_sql
from tillhouse.sources.store import Release

LARGE_ID = 10**7


def create_batch_df(spark, day, overrides):
    records = [
        {**sale, "delivered_at": datetime(2024, 2, day)}
        for sale in create_sale_records(overrides)
    ]
    return create_df(spark, records, **late_data.SALES_WITHOUT_ID.columns)


def fail_before_publish(monkeypatch, job):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Release, "publish", Mock(side_effect=RuntimeError("stopped")))
        job()


def test_append_matches_by_name_is_idempotent_and_rejects_unknown_columns(
    spark, lake, readings
):
    sales_df = create_sales_df(spark, [{}])
    elt_wide.load_raw(lake, sales_df, readings)
    for _ in range(2):
        late_data.append_delivery(
            lake, sales_df.select(sales_df.columns[::-1]), "reordered"
        )
    with pytest.raises(InputError, match="no column named delivered_at"):
        late_data.append_delivery(lake, create_batch_df(spark, 1, [{}]), "too wide")
    stored_df = late_data.append_delivery(lake, sales_df.select("row_seq"), "thin")
    assert sorted(collect_tuples(stored_df), key=repr) == [
        *collect_tuples(sales_df) * 2,
        (1, *[None] * 11),
    ]
    outcomes = [
        (record["status"], record.get("rows")) for record in read_log_records(lake)[1:]
    ]
    assert outcomes == [
        ("success", 1),
        ("success", 0),
        ("failed", None),
        ("success", 1),
    ]


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1, 2)])
def test_merge_corrections_is_order_independent(spark, lake, order, monkeypatch):
    batches = {
        1: [
            {"unit_price": 4.0},
            {"unit_price": 4.0},
            {"transaction_id": 9},
            {"transaction_id": None},
        ],
        2: [{"unit_price": None}, {}, {"transaction_id": 9, "unit_price": 5.0}],
    }
    late_data.initialize_keyed_sales(
        lake,
        create_sales_df(
            spark, [{}, {}, {"transaction_id": LARGE_ID}, {"transaction_id": None}]
        ),
    )
    initial_paths = lake.warehouse.current().paths(late_data.KEYED_SALES)
    fail_before_publish(
        monkeypatch,
        lambda: late_data.merge_corrections(
            lake, create_batch_df(spark, 1, batches[1]), "day 1"
        ),
    )
    assert lake.warehouse.current().paths(late_data.KEYED_SALES) == initial_paths

    for day in order:
        merged_df = late_data.merge_corrections(
            lake, create_batch_df(spark, day, batches[day]), f"day {day}"
        )
    assert sorted(
        collect_tuples(merged_df.select("transaction_id", "unit_price", "change_kind"))
    ) == [
        (1, None, "updated"),
        (2, 3.0, "unchanged"),
        (9, 5.0, "inserted"),
        (LARGE_ID, 3.0, "unchanged"),
    ]
    assert lake.warehouse.read(late_data.SALES_WITHOUT_ID.name).count() == 2
    assert (
        len(
            set(initial_paths)
            & set(lake.warehouse.current().paths(late_data.KEYED_SALES))
        )
        == 1
    )


def test_merge_signal_pulls_is_order_independent(spark, lake, hostile_data):
    pulls_df = inputs.read_table(spark, hostile_data, "trend_pulls")
    for batch_filter in (
        F.col("pull_id") >= 20,
        F.col("pull_id") < 25,
        F.col("pull_id") < 5,
    ):
        current_df = late_data.merge_signal_pulls(lake, pulls_df.filter(batch_filter))
    assert_matches_sql(current_df, late_data_sql.CURRENT_SIGNAL, hostile_data)


def test_merge_of_sparse_ids_writes_only_changed_rows(spark, lake):
    late_data.initialize_keyed_sales(
        lake,
        create_sales_df(spark, [{"transaction_id": LARGE_ID * n} for n in range(2000)]),
    )
    initial_paths = lake.warehouse.current().paths(late_data.KEYED_SALES)
    sparse_updates = [
        {"transaction_id": LARGE_ID * n, "unit_price": 9.0} for n in range(0, 2000, 100)
    ]
    merged_df = late_data.merge_corrections(
        lake, create_batch_df(spark, 1, sparse_updates), "scattered"
    )
    *unchanged_paths, new_path = lake.warehouse.current().paths(late_data.KEYED_SALES)
    assert (unchanged_paths, spark.read.parquet(new_path).count()) == (
        initial_paths,
        20,
    )
    assert dict(collect_tuples(merged_df.groupBy("change_kind").count())) == {
        "updated": 20,
        "unchanged": 1980,
    }


def test_refresh_writes_only_affected_days_once_and_matches_full_rebuild(
    spark, lake, readings, monkeypatch
):
    def build_warehouse(target_lake, sales_df):
        elt_wide.load_raw(target_lake, sales_df, readings)
        elt_wide.build_fact_and_dimensions(target_lake)
        elt_wide.build_marts(target_lake)

    initial_df = create_sales_df(spark, [{}, {"transaction_date": "1/6/2024"}])
    new_day_and_label = {"transaction_date": "2/1/2024", "product_type": "Scone"}
    late_df = create_batch_df(
        spark,
        5,
        [
            {},
            new_day_and_label,
            {"transaction_date": "1/6/2024", "product_type": "Soup"},
        ],
    )
    build_warehouse(lake, initial_df)
    fail_before_publish(
        monkeypatch, lambda: late_data.refresh_wide_warehouse(lake, late_df, "monday")
    )
    for _ in range(2):
        mart_df = late_data.refresh_wide_warehouse(lake, late_df, "monday")
    metrics_df = mart_df.orderBy("sale_date").select(
        "n_transactions", "daily_revenue", "refreshed"
    )
    assert collect_tuples(metrics_df) == [
        (1, 6.0, True),
        (1, 3.0, False),
        (1, 3.0, True),
    ]
    rows_written = [
        record["tables_loaded"].get(tables.WIDE_CATEGORY_MART.name)
        for record in read_log_records(lake)[-2:]
    ]
    assert rows_written == [2, None]

    rebuilt_lake = Lake.temporary(spark)
    build_warehouse(rebuilt_lake, initial_df.unionByName(late_df.drop("delivered_at")))
    expected = collect_tables(rebuilt_lake.warehouse)
    assert len(expected) == 8 and collect_tables(lake.warehouse) == expected


def test_star_corrections_upsert_delete_and_preserve_surrogate_keys(
    spark, lake, readings, monkeypatch
):
    elt_star.build_star(
        lake, create_sales_df(spark, [{}, {}, {"product_type": "Chai"}, {}]), readings
    )
    date_update = {"transaction_date": "3/1/2024"}
    deletion = {"transaction_date": None}
    late_df = create_batch_df(
        spark,
        1,
        [{}, date_update, deletion, {"transaction_id": 9, "product_type": "Scone"}],
    )
    fail_before_publish(
        monkeypatch, lambda: star_corrections.apply_corrections(lake, late_df, "monday")
    )
    assert lake.warehouse.read("dim_date").count() == 1
    for _ in range(2):
        star_corrections.apply_corrections(lake, late_df, "monday")

    fact_df = star_corrections.read_corrected_fact(lake, "monday")
    assert sorted(
        collect_tuples(
            fact_df.select(
                "transaction_key", "date_key", "product_category_id", "change_kind"
            )
        )
    ) == [
        ("1", 20240105, 1, "unchanged"),
        ("2", 20240301, 1, "updated"),
        ("4", 20240105, 1, "unchanged"),
        ("9", 20240105, 3, "inserted"),
    ]
    assert sorted(collect_tuples(lake.warehouse.read("dim_product_category"))) == [
        (1, "coffee"),
        (2, "tea"),
        (3, "bakery"),
    ]
    outcomes = [
        (r["status"], r["rows_inserted"], r["rows_updated"], r["rows_deleted"])
        for r in read_log_records(lake)[1:]
    ]
    assert outcomes == [("failed", 1, 1, 1), ("success", 1, 1, 1), ("success", 0, 0, 0)]
