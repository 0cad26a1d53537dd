"""Test that large CSV tables are written compressed, preserving all rows and columns."""

import csv
import gzip
from pathlib import Path

import pytest

from tests.support import read_log_records, create_sales_df, collect_tuples
from tillhouse.plans import etl_transform, extract
from tillhouse.sources import csv_files


@pytest.fixture(autouse=True)
def three_rows_are_many(monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_PLAIN_ROWS", 2)


def read_gzip_output(lake):
    files = Path(read_log_records(lake)[-1]["output_file"]).glob("part-*")
    return [
        row
        for path in files
        for row in csv.DictReader(
            gzip.decompress(path.read_bytes()).decode().split("\n")
        )
    ]


def test_large_source_lands_as_gzip_and_round_trips(spark, lake):
    sales = create_sales_df(
        spark, [{}, {"product_detail": 'two\nlines, "quoted"'}, {"unit_price": None}]
    )
    extract.land_dataset(lake, extract.RAW_SALES, sales, "tills")
    assert sorted(row["row_seq"] for row in read_gzip_output(lake)) == ["1", "2", "3"]
    assert sorted(collect_tuples(lake.raw.read(extract.RAW_SALES))) == collect_tuples(
        sales
    )


def test_large_enriched_output_is_gzipped_with_all_flag_columns(spark, lake, readings):
    etl_transform.transform(
        lake, create_sales_df(spark, [{}, {}, {"product_category": "Pots"}]), readings
    )
    columns = ("transaction_key", "product_category_Hot Cups", "product_category_Pots")
    output_rows = sorted(
        tuple(row[name] for name in columns) for row in read_gzip_output(lake)
    )
    assert output_rows == [
        ("1", "true", "false"),
        ("2", "true", "false"),
        ("3", "false", "true"),
    ]
    assert lake.curated.read(etl_transform.ENRICHED_SALES).count() == 3
