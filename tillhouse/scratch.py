"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.folders import Folder

_application_folders: dict[str, Folder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the application's scratch folder, which is deleted when the application exits."""
    return _get_application_folder(spark).new_removable_child(label)[0].path


@dataclass(frozen=True)
class MaterializedCopy:
    """A DataFrame backed by a Parquet copy, the metrics observed on write, and a callback to delete the copy early."""

    rows: DataFrame
    totals: dict[str, Any]
    discard: Callable[[], object]


def write_copy(rows: DataFrame, label: str, **totals: Column) -> MaterializedCopy:
    """Materialize a DataFrame to Parquet, computing the `totals` aggregates during the write to avoid a second pass."""
    spark = rows.sparkSession
    folder, discard = _get_application_folder(spark).new_removable_child(label)
    observation = Observation()
    observed_df = (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in totals.items())
        )
        if totals
        else rows
    )
    observed_df.write.parquet(folder.path)
    return MaterializedCopy(
        spark.read.schema(rows.schema).parquet(folder.path),
        observation.get if totals else {},
        discard,
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage like a checkpoint, but also allows column pruning on later reads
    and gives the planner size statistics.
    """
    return write_copy(rows, label).rows


def materialize_with_totals(
    rows: DataFrame, label: str, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the aggregates computed during the write."""
    materialized = write_copy(rows, label, **totals)
    return materialized.rows, materialized.totals


def _get_application_folder(spark: SparkSession) -> Folder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = Folder(
            spark, get_shared_folder(spark)
        ).new_temporary_child("tillhouse")
    return _application_folders[app_id]
