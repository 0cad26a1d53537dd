"""Write-audit-publish: atomic updates across multiple Parquet or CSV tables.

Every write goes to a new folder. A job's writes become visible together when it commits a small,
versioned JSON manifest listing the current folders of each table. A job that fails or is cancelled
before the commit changes nothing, readers never see a partial table, and no file is ever overwritten
or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.errors import InputError
from tillhouse.folders import Folder
from tillhouse.operators.columns import (
    conform_to_schema,
    add_missing_columns,
    create_summary_df,
    union_all,
)
from tillhouse.operators.joins import estimate_row_bytes
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import get_read_options, get_write_options
from tillhouse.sources.merge import (
    WRITE_SEQUENCE_COLUMN,
    combined,
    apply_changes,
    drop_tombstones,
)
from tillhouse.specs import FileFormat, MergeRule, PartitionColumn, TableSpec, schema

# Compact a table's most recent writes once there are this many of comparable size. Both the number of
# writes per table and the number of times each row is rewritten then grow only logarithmically.
WRITES_PER_FOLD = 8

_RELEASES_FOLDER = "_releases"
_PARTITION_COLUMN = "_partition"


@dataclass(frozen=True)
class WriteResult:
    """The output folder and row count of a single write."""

    folder: Folder
    n_rows: int


@dataclass
class _Write:
    folder: str
    n_rows: int
    key_bytes: int
    partitions: list[int] | None


@dataclass
class _StoredTable:
    columns: dict[str, str]
    file_format: FileFormat
    partition_by: str | None
    partition_column: PartitionColumn | None
    merge_rule: MergeRule | None
    expected_rows: int = 0
    writes: list[_Write] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, metadata: dict[str, Any]) -> _StoredTable:
        table = cls(**metadata)
        table.partition_column = table.partition_column and PartitionColumn(
            *table.partition_column
        )
        table.merge_rule = table.merge_rule and MergeRule(*table.merge_rule)
        table.writes = [_Write(**write) for write in metadata["writes"]]
        return table

    @property
    def partition_name(self) -> str:
        return (
            self.partition_column.name if self.partition_column else _PARTITION_COLUMN
        )

    def require_partitions(self) -> None:
        if self.partition_by is None or self.merge_rule:
            raise InputError(
                "the table is not partitioned, or is merged by key, so it can only be used whole"
            )


class Release:
    """A snapshot of a store's latest published tables, plus the current job's uncommitted changes.

    `written` maps each table name to its most recent write in this release.
    """

    def __init__(self, root: Folder) -> None:
        self.spark = root.spark
        self._root = root
        self._history = root / _RELEASES_FOLDER
        latest_version = _find_latest_release(self._history)
        manifest = (
            json.loads(
                self._history.read_text(_format_release_filename(latest_version))
            )
            if latest_version
            else {"tables": {}}
        )
        self._number = latest_version + 1
        self._tables = {
            name: _StoredTable.from_json(metadata)
            for name, metadata in manifest["tables"].items()
        }
        self.written: dict[str, WriteResult] = {}

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def paths(self, name: str, partitions: Collection[int] | None = None) -> list[str]:
        """Return the data paths of a table or the given partitions. `compact` a merged table before reading them directly."""
        table = self._table(name)
        if partitions is not None:
            table.require_partitions()
        return [
            path
            for write in table.writes
            for path in self._paths(table, write, partitions)
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table with its declared schema. Unrequested partitions are pruned before file listing."""
        table = self._table(name)
        rows = self.view(name, partitions)
        return rows.drop(table.partition_name) if table.partition_column else rows

    def view(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Like `read`, but append the table's `PartitionColumn` if it has one."""
        table = self._table(name)
        if partitions is not None:
            table.require_partitions()
        writes = [
            write for write in table.writes if self._paths(table, write, partitions)
        ]
        if not writes:
            rows = create_summary_df(
                self.spark, [], {**table.columns, table.partition_name: "bigint"}
            )
        elif table.merge_rule and len(writes) > 1:
            base_df, *change_dfs = self._numbered_scans(table, writes)
            rows = apply_changes(
                base_df,
                union_all(change_dfs),
                table.merge_rule,
                sum(write.key_bytes for write in writes[1:]),
            )
        else:
            rows = union_all(self._scan(table, write, partitions) for write in writes)
        return rows.drop(WRITE_SEQUENCE_COLUMN, _PARTITION_COLUMN)

    def create(self, spec: TableSpec) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._tables[spec.name] = _StoredTable(
            dict(spec.columns),
            spec.file_format,
            spec.partition_by,
            spec.partition_column,
            spec.merge_rule,
            spec.expected_rows,
        )

    def create_if_absent(self, spec: TableSpec) -> None:
        """Create an empty table if it does not already exist."""
        if spec.name not in self._tables:
            self.create(spec)

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self._tables.pop(name, None)

    def replace(self, spec: TableSpec, rows: DataFrame) -> WriteResult:
        """Create or replace a table with the given rows."""
        self.create(spec)
        return self.refill(spec.name, rows)

    def replace_all(
        self, tables: Iterable[tuple[TableSpec, DataFrame]]
    ) -> dict[str, WriteResult]:
        """Replace independent tables concurrently."""
        actions = {
            spec.name: partial(self.replace, spec, rows) for spec, rows in tables
        }
        return dict(
            zip(actions, run_concurrently(self.spark, actions.values()), strict=True)
        )

    def refill(
        self, name: str, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> WriteResult:
        """Truncate a table, or only the given partitions, then write rows using its existing schema."""
        table = self._table(name)
        if partitions is None:
            table.writes.clear()
        else:
            table.require_partitions()
            for write in table.writes:
                write.partitions = [
                    partition
                    for partition in write.partitions
                    if partition not in partitions
                ]
        return self._add(name, rows)

    def append(self, name: str, rows: DataFrame) -> WriteResult:
        """Append rows by column name. Missing columns are filled with null; unknown columns raise `InputError`.

        If the table has a `MergeRule`, the rows must be unique by key and are upserted using that rule.
        """
        table = self._table(name)
        if unknown_columns := [
            column for column in rows.columns if column not in table.columns
        ]:
            raise InputError(
                f"table {name} has no column named {', '.join(unknown_columns)}"
            )
        rows = add_missing_columns(rows, dict.fromkeys(table.columns))
        is_empty = not any(write.n_rows for write in table.writes)
        return self._add(
            name,
            (
                drop_tombstones(rows, table.merge_rule)
                if table.merge_rule and is_empty
                else rows
            ),
        )

    def append_all(self, rows_by_table: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.append, name, rows) for name, rows in rows_by_table.items()],
        )

    def compact(self, name: str) -> None:
        """Compact a table's writes into one, applying all pending merges."""
        if len(self._table(name).writes) > 1:
            self._fold(name, 0)

    def claim(self, name: str, source_id: str, batch_id: int = 0) -> bool:
        """Mark a source's batch as applied to a table. Return False if it was already applied.

        The marker is committed atomically with the rows, so a duplicate delivery or a replayed
        micro-batch is applied exactly once. Only the latest batch is ever replayed; an earlier ID raises
        `InputError`, because the stream has lost its checkpoint and its batch IDs are no longer unique.
        """
        applied_batches = self._table(name).applied
        last_batch_id = applied_batches.get(source_id, -1)
        if batch_id < last_batch_id:
            raise InputError(
                f"table {name} already holds batch {last_batch_id} of {source_id}, which now sends {batch_id}"
            )
        applied_batches[source_id] = batch_id
        return batch_id > last_batch_id

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another job has published since this release was opened."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"number": self._number, "tables": tables}
        self._history.create_text(
            _format_release_filename(self._number), json.dumps(manifest)
        )

    def _table(self, name: str) -> _StoredTable:
        if name not in self._tables:
            raise InputError(f"there is no table {name} in {self._root.path}")
        return self._tables[name]

    def _paths(
        self,
        table: _StoredTable,
        write: _Write,
        partitions: Collection[int] | None = None,
    ) -> list[str]:
        folder = self._root / write.folder
        if write.partitions is None:
            return [folder.path]
        selected_partitions = (
            partition
            for partition in write.partitions
            if partitions is None or partition in partitions
        )
        return [
            (folder / f"{table.partition_name}={partition}").path
            for partition in selected_partitions
        ]

    def _scan(
        self,
        table: _StoredTable,
        write: _Write,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        columns, options = table.columns, (
            get_read_options(len(table.columns)) if table.file_format == "csv" else {}
        )
        if table.partition_by:
            columns = {**columns, table.partition_name: "bigint"}
            options["basePath"] = (self._root / write.folder).path
        paths = self._paths(table, write, partitions)
        rows = self.spark.read.load(
            paths, table.file_format, schema(columns), **options
        )
        if table.partition_column and (
            derived_columns := table.partition_column.determines
        ):
            rows = rows.withColumns(
                {
                    name: F.expr(sql).cast(columns[name])
                    for name, sql in derived_columns.items()
                }
            )
        return rows

    def _numbered_scans(
        self, table: _StoredTable, writes: Sequence[_Write]
    ) -> list[DataFrame]:
        return [
            self._scan(table, write).withColumn(WRITE_SEQUENCE_COLUMN, F.lit(i))
            for i, write in enumerate(writes)
        ]

    def _add(self, name: str, rows: DataFrame) -> WriteResult:
        self.written[name] = self._write(name, rows)
        write_sizes = [write.n_rows + 1 for write in self._table(name).writes]
        for first in range(len(write_sizes) - WRITES_PER_FOLD + 1):
            if write_sizes[first] <= sum(write_sizes[first + 1 :]):
                self._fold(name, first)
                break
        return self.written[name]

    def _fold(self, name: str, first: int) -> None:
        """Compact a table's writes from index `first` onward. Tombstones are kept unless the base write is included."""
        table = self._table(name)
        if first == 0:
            rows = self.read(name)
        else:
            rows = union_all(self._numbered_scans(table, table.writes[first:]))
            rows = combined(rows, table.merge_rule) if table.merge_rule else rows
        del table.writes[first:]
        self._write(name, rows if table.partition_by else rows.hint("rebalance"))

    def _write(self, name: str, rows: DataFrame) -> WriteResult:
        table = self._table(name)
        relative_path = f"{name}/{self._number:010d}-{uuid.uuid4().hex[:12]}"
        folder = self._root / relative_path
        observation = Observation()
        rows = conform_to_schema(rows, table.columns)
        if table.partition_by:
            # Rebalance by the partition column to avoid small files. Spark splits oversized partitions.
            with_partition_df = rows.withColumn(
                table.partition_name, F.expr(table.partition_by)
            )
            rows = with_partition_df.hint("rebalance", table.partition_name)
        key_bytes = (
            estimate_row_bytes(rows.select(*table.merge_rule.keys))
            if table.merge_rule
            else F.lit(0)
        )
        rows = rows.observe(
            observation,
            F.count("*").alias("n_rows"),
            F.sum(key_bytes).alias("key_bytes"),
        )
        options = (
            get_write_options(table.expected_rows) if table.file_format == "csv" else {}
        )
        partitions = None
        if table.partition_by:
            rows.write.save(
                folder.path,
                table.file_format,
                partitionBy=table.partition_name,
                **options,
            )
            partitions = [
                int(folder_name.partition("=")[2])
                for folder_name in folder.names("*=*")
            ]
        else:
            rows.write.save(folder.path, table.file_format, **options)
        table.writes.append(
            _Write(
                relative_path,
                observation.get["n_rows"],
                observation.get["key_bytes"] or 0,
                partitions,
            )
        )
        # Drop empty writes. If all are empty, keep the last so that external tools can read the schema.
        table.writes = [
            write for write in table.writes if write.n_rows and write.partitions != []
        ] or table.writes[-1:]
        return WriteResult(folder, observation.get["n_rows"])


@dataclass(frozen=True)
class TableStore:
    """A set of tables under one root folder."""

    root: Folder

    def current(self) -> Release:
        """Return a consistent snapshot of all tables, isolated from later releases."""
        return Release(self.root)

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest published version of a table."""
        return self.current().read(name, partitions)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables from the same release, keyed by table name."""
        release = self.current()
        return {name: release.read(name) for name in release.table_names()}

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes and publish them atomically if the block exits without an error."""
        release = self.current()
        yield release
        release.publish()

    def replace(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Create or replace a single table, publish it and read it back."""
        with self.release() as release:
            release.replace(spec, rows)
        return release.read(spec.name)

    def register_views(self, prefix: str = "") -> None:
        """Register every published table as a temporary view for `spark.sql` and `spark.table`."""
        release = self.current()
        for name in release.table_names():
            release.view(name).createOrReplaceTempView(prefix + name)

    def compact(self) -> None:
        """Compact each table's writes into one, so that readers do not need to merge or union them."""
        with self.release() as release:
            run_concurrently(
                self.root.spark,
                [partial(release.compact, name) for name in release.table_names()],
            )

    def unused_paths(self) -> list[str]:
        """List orphaned folders from replaced tables and aborted jobs, for cleanup by an external retention policy.

        The result also includes the folders of running jobs, since they have not published yet.
        """
        release = self.current()
        referenced_paths = {
            path for name in release.table_names() for path in release.paths(name)
        }
        table_folders = [
            self.root / name for name in self.root.names() if name != _RELEASES_FOLDER
        ]
        orphaned_paths = []
        for write_folder in (
            table_folder / name
            for table_folder in table_folders
            for name in table_folder.names()
        ):
            data_paths = [
                (write_folder / name).path for name in write_folder.names("*=*")
            ] or [write_folder.path]
            orphaned_paths += (
                [write_folder.path]
                if referenced_paths.isdisjoint(data_paths)
                else [path for path in data_paths if path not in referenced_paths]
            )
        return orphaned_paths


def _format_release_filename(number: int) -> str:
    return f"{number:010d}.json"


def _find_latest_release(releases_folder: Folder) -> int:
    """Find the latest release number (0 if none) by exponential search. Releases are numbered from 1 without gaps."""
    latest_version, step = 0, 1
    while step:
        if releases_folder.has(_format_release_filename(latest_version + step)):
            latest_version = latest_version + step
            step = 2 * step
        else:
            step //= 2
    return latest_version
