"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""

import os
from pathlib import Path

import pytest

from tests.hostile_tables import write_empty_tables, write_edge_case_tables
from tests.support import create_df
from tillhouse import Lake
from tillhouse.operators import joins
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("tillhouse-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "hostile_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def readings(spark):
    rows = [
        ("2024-01-05", 80, 40, None, 60),
        ("2024-01-06", 70, 30, 50, 50),
        ("2024-01-07", 70, 30, 50, 50),
    ]
    return create_df(
        spark,
        rows,
        trend_date="string",
        coffee="int",
        bakery="int",
        tea="int",
        chocolate="int",
    )


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    """Force every broadcast size check to fail so that the large-data code paths run."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
