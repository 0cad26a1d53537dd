"""The data lake that a pipeline writes to, organized into zones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.folders import Folder
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.run_log import RunLog
from tillhouse.sources.store import Release, TableStore


class Lake:
    """All outputs of one pipeline. The two star schemas share table names, so each needs its own lake.

    Attributes:
        raw: unmodified source data, retained for replay.
        curated: ingested, cleaned and enriched data staged for the warehouse.
        warehouse: facts, dimensions, marts and their quarantined rows.
        exports: datasets consumed by dashboards.
        log: a record of every stage that ran.
        checkpoints: the progress of each stream and named run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        root = Folder(spark, path)
        self.spark = spark
        self.raw = TableStore(root / "raw")
        self.curated = TableStore(root / "curated")
        self.warehouse = TableStore(root / "warehouse")
        self.exports = TableStore(root / "exports")
        self.log = RunLog(root / "log")
        self.checkpoints = root / "checkpoints"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint directory. It is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @contextmanager
    def loading(self, stage: str, **fields: Any) -> Iterator[Release]:
        """Update the warehouse in one atomic release, logging the status and the row count written to each table."""
        with self.log.stage(
            stage, db_path=self.warehouse.root.path, **fields
        ) as record:
            with self.warehouse.release() as release:
                yield release
            record["tables_loaded"] = {
                name: write.n_rows for name, write in sorted(release.written.items())
            }
            record["rows"] = sum(record["tables_loaded"].values())
            record["db_size_bytes"] = sum(
                write.folder.size_bytes() for write in release.written.values()
            )
