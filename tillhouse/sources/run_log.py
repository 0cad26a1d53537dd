"""Append-only log of job runs, stored as JSON Lines."""

import json
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.schemas import ROW_ORDER_COLUMN
from tillhouse.sources.csv_files import number_in_file_order


@dataclass(frozen=True)
class RunLog:
    """A log with one file per record, because object stores do not support appends and jobs may log concurrently."""

    folder: Folder

    def append(self, record: Mapping[str, Any], record_id: str | None = None) -> None:
        """Append a record with a UTC timestamp. Passing a `record_id` makes the write idempotent."""
        now = datetime.now(timezone.utc)
        line = json.dumps({**record, "timestamp": f"{now:%Y-%m-%d %H:%M:%S}"})
        file_stem = record_id or f"{now:%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:8]}"
        with suppress(FileExistsError):
            self.folder.create_text(f"{file_stem}.jsonl", line + "\n")

    @contextmanager
    def stage(self, stage: str, **fields: Any) -> Iterator[dict[str, Any]]:
        """Log a block's duration and status. The block may add fields to the record; errors are logged and re-raised."""
        record = {"stage": stage, "status": "success", "message": None, **fields}
        start_time = time.perf_counter()
        try:
            yield record
        except BaseException as error:
            record.update(status="failed", message=str(error) or type(error).__name__)
            raise
        finally:
            self.append(
                {**record, "exec_seconds": round(time.perf_counter() - start_time, 4)}
            )

    def lines(self, site: str) -> DataFrame:
        """Read the log into the `row_seq`, `site` and `line_text` columns expected by `analytics.run_history`."""
        lines_df = number_in_file_order(self.folder.spark.read.text(self.folder.path))
        return lines_df.select(
            ROW_ORDER_COLUMN,
            F.lit(site).alias("site"),
            F.col("value").alias("line_text"),
        )
