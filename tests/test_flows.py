"""Test batch job outputs, logging, failure handling and reruns."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_tables,
    create_df,
    read_log_records,
    create_sale_records,
    create_sales_df,
    collect_tuples,
)
from tillhouse import ELT, ETL, ConstraintError, InputError, LabelRule, Lake, cli
from tillhouse.analytics.run_history import rule_history
from tillhouse.config import FALLBACK_DATE_FORMATS
from tillhouse.operators.facts import build_wide_sales
from tillhouse.operators.signals import aggregate_daily_signal
from tillhouse.plans import (
    elt_star,
    elt_wide,
    etl_star,
    etl_transform,
    extract,
    flows,
    tables,
    validation,
)
from tillhouse.plans.csv_folders import transform_csv_folders
from tillhouse.plans.franchise import load_franchise_sales
from tillhouse.queries import inputs

FAILING_MOCK = Mock(side_effect=RuntimeError("stopped"))


def read_csv_rows(folder):
    return [
        row
        for path in sorted(Path(folder).glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def assert_same_tables(store, expected_store):
    actual = collect_tables(store)
    expected = collect_tables(expected_store)
    assert list(actual) == list(expected)
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def test_landing_rerun_overwrites_dataset_and_logs_both_runs(spark, lake):
    for n_rows in (3, 2):
        landed = extract.land_dataset(
            lake, "raw_sales", create_sales_df(spark, [{}] * n_rows), "tills"
        )
    assert (
        landed.count()
        == len(read_csv_rows(read_log_records(lake)[-1]["output_file"]))
        == 2
    )
    assert [
        (r["stage"], r["source_name"], r["rows"], r["cols"], r["size_bytes"] > 0)
        for r in read_log_records(lake)
    ] == [
        ("extract", "tills", 3, 12, True),
        ("extract", "tills", 2, 12, True),
    ]


def test_signal_extract_requires_parseable_sale_date(spark, lake, hostile_data):
    pulls = inputs.read_table(spark, hostile_data, "trend_pulls")
    undated_sales = create_sales_df(spark, [{"transaction_date": "soon"}])
    for sales in (undated_sales, undated_sales.drop("transaction_date")):
        with pytest.raises(InputError, match="transaction_date"):
            extract.land_signal_for_sales(lake, pulls, sales)
    extract.land_signal_for_sales(
        lake,
        pulls,
        create_sales_df(spark, [{}, {"transaction_date": "2024-03-01"}]),
        keywords=["tea"],
    )
    assert [record["status"] for record in read_log_records(lake)] == [
        "failed",
        "failed",
        "success",
    ]
    assert read_log_records(lake)[-1]["params"] == {
        "keywords": ["tea"],
        "geo": "US-NY",
        "timeframe": "2024-01-05 2024-03-01",
    }


def test_repair_results_are_readable_from_log(spark, lake, hostile_data):
    validation.repair_staged_sales(
        lake, inputs.read_table(spark, hostile_data, "staged_sales")
    )
    history = rule_history(lake.log.lines("here"), stage="validate").select(
        "rule", "n_checks", "n_failed"
    )
    failures = {
        rule: n_failed
        for rule, n_checks, n_failed in collect_tuples(history)
        if n_checks == 2
    }
    assert len(failures) == 6
    assert (failures["uniqueness_check"], failures["referential_integrity"]) == (1, 2)


def test_transform_writes_flags_and_logs_dropped_row_counts(spark, lake, readings):
    overrides = [
        {},
        {"transaction_id": 1},
        {"product_category": None},
        {"product_category": "Branded"},
    ]
    overrides += [
        {"product_category": "Kitchen", "product_type": "Soup"},
        {"transaction_id": None},
        {"transaction_date": ""},
    ]
    etl_transform.transform(lake, create_sales_df(spark, overrides), readings)
    (record,) = read_log_records(lake)
    rows_by_key = {
        row["transaction_key"]: row for row in read_csv_rows(record["output_file"])
    }
    flags = [
        "product_category_Hot Cups",
        "product_category_Kitchen",
        "product_category_unknown",
    ]
    assert {key: [row[flag] for flag in flags] for key, row in rows_by_key.items()} == {
        "1": ["true", "false", "false"],
        "3": ["false", "false", "true"],
    }
    drop_metrics = [
        "dup_removed",
        "dropped_merchandise",
        "dropped_unmapped_products",
        "dropped_null_keys",
        "dropped_undated",
    ]
    assert (record["rows"], [record[name] for name in drop_metrics]) == (2, [1] * 5)
    assert record["trend_nan_rate"] == {
        "coffee": 0,
        "bakery": 0,
        "tea": 1,
        "chocolate": 0,
    }
    assert [result["ok"] for result in record["dq_rules"]] == [True, False] + [
        True
    ] * 10


def test_transform_reports_missing_input_columns(spark, lake, readings):
    sales = create_sales_df(spark, [{}])
    with pytest.raises(InputError, match="series lacks required columns: tea"):
        etl_transform.transform(lake, sales, readings.drop("tea"))
    with pytest.raises(
        InputError, match="sales source lacks required columns: transaction_date"
    ):
        etl_transform.transform(lake, sales.drop("transaction_date"), readings)
    assert not lake.curated.read_all()


def test_minimal_schema_falls_back_to_content_key_total_bill_and_other_label(
    spark, lake, readings
):
    bills = [
        (1, "1/5/2024", "8:00:00", 4.0),
        (2, "1/5/2024", "8:00:00", 9.0),
        (3, "1/5/2024", "9:00:00", 6.0),
    ]
    sales = create_df(
        spark,
        bills,
        row_seq="bigint",
        transaction_date="string",
        transaction_time="string",
        total_bill="double",
    )
    fact = etl_star.load_star(lake, etl_transform.transform(lake, sales, readings))
    assert sorted(
        collect_tuples(
            fact.select("gross_revenue", "rev_per_unit", "trend_for_product")
        )
    ) == [(4, 0, 60), (6, 0, 60)]
    assert collect_tuples(lake.warehouse.read("dim_product_category")) == [(1, "other")]


def test_category_flags_support_special_characters_and_array_output(
    spark, lake, readings
):
    sales = create_sales_df(spark, [{}, {"product_category": "Promo ${x}"}])
    etl_transform.transform(lake, sales, readings)
    assert sorted(
        row["product_category_Promo ${x}"]
        for row in lake.curated.read("enriched_sales").collect()
    ) == [0, 1]
    etl_transform.transform(lake, sales, readings, flags_as="array")
    assert sorted(
        collect_tuples(lake.curated.read("enriched_sales").select("flags"))
    ) == [("[false,true]",), ("[true,false]",)]


def test_csv_folders_with_schema_drift_apply_fallbacks_per_file(spark, lake, tmp_path):
    # Synthetic exports with schema drift and malformed records.
    files = {
        "sales/a.csv": "transaction_id,transaction_date,unit_price,transaction_qty,product_type,total_bill\n"
        "1,2024/01/05,2,1,Latte,900\n1,1/5/2024,9,1,Latte,900\n2,25/1/2024,,1,Scone,900\n3,1/5/2024,2,1,Tea, hot,9\n",
        "sales/b.csv": "Transaction Date,Total-Bill\n05.01.2024,6\n05.01.2024,7\n06.01.2024,NA\n",
        "sales/c.csv": "day\n1\n",
        "signal/s.csv": "Day,coffee,bakery,tea,chocolate\n2024-01-05,80,40,<1,60\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    conventions = replace(ETL, date_formats=FALLBACK_DATE_FORMATS)
    enriched = transform_csv_folders(
        str(tmp_path / "sales"), str(tmp_path / "signal"), lake, conventions
    )
    columns = [
        "file_name",
        "line_no",
        "sent_id",
        "date_key",
        "product_category_mapped",
        "unit_price",
        "gross_revenue",
    ]
    assert sorted(collect_tuples(enriched.select(*columns, "trend_for_product"))) == [
        ("a.csv", 2, 1, 20240105, "coffee", 2, 2, 80),
        ("a.csv", 4, 2, 20240125, "bakery", 2, 2, 0),
        ("b.csv", 2, None, 20240105, "other", None, 6, 60),
        ("b.csv", 4, None, 20240106, "other", None, 6, 0),
    ]
    reason_counts = (
        lake.curated.read("quarantine_ingested_sales").groupBy("reason").count()
    )
    assert dict(collect_tuples(reason_counts)) == {
        "wrong_field_count": 1,
        "missing_columns": 2,
    }
    record = read_log_records(lake)[-1]
    assert (record["pk_used"], record["dup_removed"]) == (
        {"transaction_id": 3, "content key": 3},
        2,
    )
    assert (
        len(read_csv_rows(record["output_file"])),
        len(record["dq_rules"]),
        len(record["inputs"]),
    ) == (4, 12, 2)


def test_franchise_batches_load_with_varying_keys_and_schemas(spark, lake):
    sold_at = datetime(2024, 1, 5)
    base_schema = {
        "row_seq": "bigint",
        "transaction_date": "timestamp_ntz",
        "date_key": "string",
    }
    batches = [
        create_df(
            spark,
            [(1, sold_at, "20240105", 7, 2024)],
            **base_schema,
            transaction_id="int",
            year="int",
        ),
        create_df(
            spark,
            [(2, sold_at, "20240230", "s", "Tea")],
            **base_schema,
            transaction_sk="string",
            product_category="string",
        ),
        create_df(
            spark,
            [(3, sold_at, "junk", 4.0), (4, sold_at, "junk", 4.0)],
            **base_schema,
            gross_revenue="double",
        ),
    ]
    columns = [
        "row_seq",
        "key_source",
        "date_key",
        "sale_date",
        "year",
        "product_category_id",
        "gross_revenue",
    ]
    assert sorted(
        collect_tuples(load_franchise_sales(lake, batches).select(columns))
    ) == [
        (1, "transaction_id", 20240105, sold_at.date(), 2024, 2, 0),
        (2, "transaction_sk", 20240230, None, 0, 1, 0),
        (3, "content", 0, None, 0, 2, 4),
    ]
    with pytest.raises(InputError, match="lacks required columns: date_key"):
        load_franchise_sales(lake, [batches[0].drop("date_key")])
    validation_record, load_record, failure_record = read_log_records(lake)
    assert (len(validation_record["dq_rules"]), failure_record["status"]) == (
        12,
        "failed",
    )
    assert load_record["tables_loaded"] == {
        "dim_date": 3,
        "dim_product_category": 2,
        "dim_trend": 1,
        "fact_sales": 3,
    }


def test_star_load_falls_back_to_transaction_id_as_key(spark, lake, readings):
    enriched = etl_transform.enrich_sales(create_sales_df(spark, [{}]), readings).rows
    fact = etl_star.load_star(
        lake, enriched.withColumnRenamed("transaction_key", "transaction_id")
    )
    assert collect_tuples(fact.select("transaction_key")) == [("1",)]


def test_etl_and_elt_differ_on_refund_with_missing_reading(spark, readings):
    refund = create_sales_df(
        spark, [{"transaction_qty": -2.0, "product_type": "Green tea"}]
    )
    columns = [
        "gross_revenue",
        "rev_per_unit",
        "trend_avg",
        "trend_for_product",
        "day_of_week",
    ]
    assert collect_tuples(
        etl_transform.enrich_sales(refund, readings).rows.select(columns)
    ) == [(0, 0, 60, 60, 4)]
    assert collect_tuples(
        build_wide_sales(refund, aggregate_daily_signal(readings, ELT)).select(columns)
    ) == [(-6, 3, 45, 0, 5)]


def test_star_load_logs_primary_key_violation_and_leaves_tables_unchanged(
    spark, lake, readings
):
    overrides = [{"transaction_date": f"1/{day}/2024"} for day in (6, 7, 8)]
    enriched = etl_transform.enrich_sales(
        create_sales_df(spark, overrides), readings
    ).rows
    fact = etl_star.load_star(lake, enriched)
    assert sorted(collect_tuples(fact.select("transaction_key", "trend_id"))) == [
        ("1", 1),
        ("2", 1),
        ("3", 2),
    ]
    before = collect_tables(lake.warehouse)
    with pytest.raises(ConstraintError, match="fact_sales: 2 rows break primary key"):
        etl_star.load_star(lake, enriched.withColumn("transaction_key", F.lit("same")))
    assert collect_tables(lake.warehouse) == before
    load_record, failure_record = read_log_records(lake)
    assert load_record["tables_loaded"] == {
        name: len(rows) for name, rows in before.items()
    }
    assert (
        failure_record["status"] == "failed"
        and "primary key" in failure_record["message"]
    )


def test_resumed_etl_run_matches_uninterrupted_run(
    spark, lake, hostile_data, monkeypatch
):
    sources = inputs.get_sources(hostile_data)
    reference_lake = Lake.temporary(spark)
    flows.run_etl(sources, reference_lake)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(etl_star, "store_star", FAILING_MOCK)
        flows.run_etl(sources, lake, run_id="nightly")
    assert not lake.warehouse.read_all()

    flows.run_etl(sources, lake, run_id="nightly")
    assert [
        (record["stage"], record["status"] == "success")
        for record in read_log_records(lake)
    ] == [
        *[("extract", True)] * 2,
        *[("transform", True), ("load", False), ("load", True), ("export", True)],
    ]
    assert_same_tables(lake.warehouse, reference_lake.warehouse)
    assert_same_tables(lake.exports, reference_lake.exports)


def test_wide_warehouse_steps_are_atomic(
    spark, lake, hostile_data, readings, monkeypatch
):
    manifest = collect_tuples(
        flows.run_elt_wide(inputs.get_sources(hostile_data), lake, report_format=None)
    )
    before = collect_tables(lake.warehouse)
    elt_wide.load_raw(lake, create_sales_df(spark, [{}]), readings, drop_derived=False)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(elt_wide, "date_dimension", FAILING_MOCK)
        elt_wide.build_fact_and_dimensions(lake)
    after = collect_tables(lake.warehouse)
    assert all(after[name] == before[name] for name in elt_wide.DERIVED_TABLES)

    assert_same_rows(
        collect_tuples(flows.run_elt_wide(inputs.get_sources(hostile_data), lake)),
        manifest,
    )
    assert len(lake.exports.read_all()) == 9
    elt_wide.load_raw(lake, create_sales_df(spark, [{}]), readings)
    assert list(lake.warehouse.read_all()) == ["raw_sales", "raw_trends"]
    assert read_log_records(lake)[-1]["tables"]["raw_trends"] == {
        "rows": 3,
        "cols": 5,
        "columns": readings.columns,
    }


def test_strict_load_publishes_valid_sales_and_rejects_duplicate_keys(
    spark, lake, readings
):
    accepted = elt_star.attempt_strict_load(
        lake, create_sales_df(spark, [{}, {}]), readings
    )
    assert (accepted["status"], accepted["n_loaded_rows"], accepted["message"]) == (
        "success",
        2,
        None,
    )
    before = collect_tables(lake.warehouse)
    rejected = elt_star.attempt_strict_load(
        lake, create_sales_df(spark, [{"transaction_id": 7}] * 3), readings
    )
    assert (
        rejected["status"],
        rejected["n_repeated_keys"],
        rejected["n_surplus_rows"],
    ) == ("failed", 1, 2)
    assert collect_tables(lake.warehouse) == before
    assert [record["message"] for record in read_log_records(lake)] == [
        None,
        rejected["message"],
    ]


def test_custom_keywords_and_rules_apply_to_stored_star_schema(spark, lake):
    conventions = replace(
        ELT, keywords=("juice",), label_rules=(LabelRule("juice", terms=("smoothie",)),)
    )
    series = create_df(spark, [("2024-01-05", 42)], date="string", juice="int")
    fact = elt_star.build_star(
        lake,
        create_sales_df(spark, [{}, {"product_type": "Smoothie"}]),
        series,
        conventions,
    )
    assert collect_tuples(fact.select("transaction_key", "trend_for_product")) == [
        ("2", 42)
    ]
    assert lake.warehouse.read("dim_trend_daily").columns == [
        "trend_id",
        "trend_date",
        "juice",
        "trend_avg",
        "trend_max",
    ]


def test_mart_is_exported_as_sorted_csv(spark, lake, readings):
    overrides = [{"transaction_date": f"1/{day}/2024"} for day in (9, 5, 7)]
    etl_star.publish_mart(
        lake,
        etl_transform.enrich_sales(create_sales_df(spark, overrides), readings).rows,
    )
    (folder,) = lake.exports.current().paths(tables.ETL_MART.name)
    assert [row["sale_date"] for row in read_csv_rows(folder)] == [
        "2024-01-05",
        "2024-01-07",
        "2024-01-09",
    ]


def test_cli_runs_end_to_end_from_csv_to_reports(
    spark, lake, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", Mock(return_value=spark))
    duplicates = [
        {"transaction_id": "TX-7", "unit_price": price} for price in (2.0, 50.0)
    ]
    sales = create_sale_records(
        [*duplicates, {"product_type": "Scone", "transaction_date": "05.01.2024"}]
    )
    with (tmp_path / "sales.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, list(sales[0])[1:], extrasaction="ignore")
        writer.writeheader()
        writer.writerows(sales)
        file.write("a record,that is,cut off\r\n")
    (tmp_path / "signal.csv").write_text(
        ",coffee,bakery,tea,chocolate,isPartial\n2024-01-05,80,40,<1,60,False\n"
    )
    lake_args = ["--lake", str(tmp_path / "lake")]

    run_args = [
        "elt-star",
        "--sales",
        str(tmp_path / "sales.csv"),
        "--signal",
        str(tmp_path / "signal.csv"),
        *lake_args,
    ]
    with pytest.raises(SystemExit, match="the first is record 4"):
        cli.main(run_args)
    cli.main([*run_args, "--skip-damaged", "--date-format", "dd.MM.yyyy"])
    assert collect_tuples(
        lake.raw.read("quarantine_raw_sales").select("record_no")
    ) == [(4,)]
    (folder,) = lake.exports.current().paths("category_signal_vs_revenue")
    assert folder in capsys.readouterr().out
    assert [list(row.values()) for row in read_csv_rows(folder)] == [
        ["coffee", "80.0", "2.0"],
        ["bakery", "40.0", "3.0"],
    ]

    cli.main(
        [
            "sql",
            "SELECT concat('total=', sum(gross_revenue)) AS t FROM fact_sales JOIN dim_date USING (date_key)",
            *lake_args,
        ]
    )
    cli.main(["ingest", "signal", str(tmp_path / "signal.csv"), *lake_args])
    (tmp_path / "days.sql").write_text("SELECT date_key FROM dim_date")
    cli.main(["report", str(tmp_path / "days.sql"), *lake_args])
    assert collect_tuples(lake.exports.read("days")) == [(20240105,)]
    cli.main(["compact", *lake_args])
    cli.main(["history", *lake_args])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("total=5.0", "ingested_signal", "extract_load_raw")
    )

    with pytest.raises(SystemExit, match="series lacks required columns: coffee"):
        cli.main(
            [
                "etl",
                *run_args[1:],
                "--skip-damaged",
                "--signal",
                str(tmp_path / "sales.csv"),
            ]
        )
