"""A file-based table store with atomic multi-table commits.

Spark's overwrite mode deletes the old files before the new ones are complete, and covers only one
dataset at a time. Here every write goes to a new directory, ``<table>/<write>/``, and a numbered
commit file in ``_commits/`` then lists the active directories. If a job fails before committing,
readers still see the previous commit. Files are never deleted, and a store supports only one
writer at a time.

Upserts are merge-on-read: only changed rows are written, as one new delta directory per affected
partition. If a key appears in several directories of a partition, readers use the latest version.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import zip_longest
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.operators.upsert import merge_batches, get_matched_rows, upsert
from tillmark.session import (
    materialize_with_metrics,
    run_concurrently,
    new_scratch_path,
)
from tillmark.sources.files import Folder
from tillmark.sources.formats import read_dataset, write_dataset

_log = logging.getLogger(__name__)

TableData = DataFrame | Callable[[], DataFrame]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

MAX_PARTITIONS = 1_000_000

# A partition's deltas are compacted into one when their count exceeds this threshold.
MOST_DELTAS = 16

_PARTITION = "partition"
_DEFAULT_PARTITION = "all"


def partition_by_period(column: str, period: str = "week") -> str:
    """Return SQL that partitions by the day, week or month of a timestamp in the table's key."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"period must be day, week or month, not {period!r}")
    date_sql = f"cast({column} as date)"
    return date_sql if period == "day" else f"trunc({date_sql}, '{period}')"


def partition_by_id_block(
    column: str, block: int = 1 << 20, num_partitions: int = 256
) -> str:
    """Return SQL that assigns blocks of consecutive IDs to partitions round-robin.

    Loading new sequential IDs touches few partitions, and ``num_partitions`` caps the partition
    count even for sparse IDs.
    """
    return f"pmod({column} div {block}, {num_partitions})"


@dataclass(frozen=True)
class DerivedKey:
    """A table key that ``add`` computes from the natural key ``columns``."""

    columns: Sequence[str]
    add: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Table:
    schema: dict
    file_format: str = "parquet"
    partition_by: str = f"'{_DEFAULT_PARTITION}'"
    keys: Sequence[str] = ()
    folders: dict[str, list[str]] = field(default_factory=dict)

    def partition_sql(self) -> str:
        return f"coalesce(string({self.partition_by}), 'none')"

    def partition(self) -> Column:
        return F.expr(self.partition_sql())


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames as of a single commit."""

    def __init__(
        self, store: TableStore, tables: dict[str, _Table], marks: dict[str, int]
    ) -> None:
        self._store = store
        self._tables = tables
        self.marks = marks

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self._store.folder.path} has no table {name}")
        return self.read_partitions(name, self._tables[name].folders)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """List a table's active directories. Compact merged tables before reading them directly."""
        partition_paths = self._tables[name].folders.values()
        return [
            self._store.folder.locate(path)
            for paths in partition_paths
            for path in paths
        ]

    def read_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table without listing files in the others."""
        table = self._tables[name]
        return self._read(table, [table.folders.get(part, []) for part in partitions])

    def _read(self, table: _Table, partition_dirs: list[list[str]]) -> DataFrame:
        """Read the current rows of partitions, each given as its directories in write order."""
        schema = StructType.fromJson(table.schema)

        def scan(folders: Sequence[str | None]) -> DataFrame:
            paths = [self._store.folder.locate(folder) for folder in folders if folder]
            rows = read_dataset(self._store.spark, paths, schema, table.file_format)
            return rows if paths else rows.limit(0)

        partitions_with_deltas = [dirs for dirs in partition_dirs if len(dirs) > 1]
        if not table.keys or not partitions_with_deltas:
            return scan([folder for dirs in partition_dirs for folder in dirs])
        base_df, *delta_dfs = map(scan, zip_longest(*partitions_with_deltas))
        merged_df = upsert(base_df, merge_batches(delta_dfs, table.keys), table.keys)
        return scan([dirs[0] for dirs in partition_dirs if len(dirs) == 1]).union(
            merged_df
        )


class Transaction(Snapshot):
    """A set of uncommitted writes. Reads within a transaction see its own writes."""

    def create(
        self, name: str, schema: StructType, partition_by: str, keys: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist. A table without ``keys`` is append-only.

        ``partition_by`` is a SQL expression that must give the same value for rows sharing a key.
        """
        empty_table = _Table(schema.jsonValue(), partition_by=partition_by)
        self._tables[name] = replace(
            self._tables.get(name, empty_table), keys=list(keys)
        )

    def replace(
        self, tables: Mapping[str, TableData], file_format: str = "parquet"
    ) -> None:
        """Overwrite the named tables concurrently.

        If building a DataFrame triggers Spark jobs, pass a callable to run those concurrently too.
        """

        def write_table(name: str, data: TableData) -> _Table:
            folder = _new_data_path(name)
            df = data if isinstance(data, DataFrame) else data()
            write_dataset(df, self._store.folder.locate(folder), file_format)
            return _Table(
                df.schema.jsonValue(),
                file_format,
                folders={_DEFAULT_PARTITION: [folder]},
            )

        writes = [partial(write_table, name, df) for name, df in tables.items()]
        self._tables.update(zip(tables, run_concurrently(self._store.spark, writes)))

    def stage(self, name: str, updates: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize updates and collect the existing partitions they affect in the same pass."""
        table = self._tables[name]
        staged_df, metrics = materialize_with_metrics(
            updates, touched=f"collect_set({table.partition_sql()})"
        )
        return staged_df, [part for part in metrics["touched"] if part in table.folders]

    def merge(
        self,
        name: str,
        updates: DataFrame,
        merge_fn: MergeFunction | None = None,
        derived_key: DerivedKey | None = None,
        touched: list[str] | None = None,
    ) -> list[str]:
        """Upsert ``updates`` by key and return the changed partitions.

        If given, ``merge_fn(existing_df, updates)`` returns the rows to write, one per key. It
        receives the existing rows that match the update keys or, for a table without keys, all
        rows in the affected partitions. ``updates`` is then scanned several times, so materialize
        it if it is expensive. Pass the partitions from :meth:`stage` as ``touched`` to save a scan.

        With a ``derived_key``, pass updates without the key itself. Rows are matched on its source
        columns, and the key is added only at write time so that it is never shuffled.
        """
        table = self._tables[name]
        key = derived_key or DerivedKey(table.keys, add=lambda rows: rows)
        if merge_fn:
            existing_df = self.read_partitions(
                name, _list_partitions(key.add(updates), table, touched)
            )
            affected_df = (
                get_matched_rows(existing_df, updates, key.columns)
                if key.columns
                else existing_df
            )
            updates = merge_fn(affected_df, updates)
        written = self._write(name, key.add(updates), table.folders, derived_key)
        partition_dirs = self._tables[name].folders
        self._fold(
            name,
            [part for part in written if len(partition_dirs[part]) > 1 + MOST_DELTAS],
            1,
        )
        return written

    def compact(self, name: str) -> None:
        """Rewrite each partition that has deltas as a single directory to speed up reads."""
        partition_dirs = self._tables[name].folders
        self._fold(
            name, [part for part in partition_dirs if len(partition_dirs[part]) > 1], 0
        )

    def _fold(self, name: str, partitions: list[str], start_index: int) -> None:
        """Compact each given partition's directories from ``start_index`` onward into one."""
        table = self._tables[name]
        if partitions:
            rows = self._read(
                table, [table.folders[part][start_index:] for part in partitions]
            )
            retained_dirs = {
                part: table.folders[part][:start_index] for part in partitions
            }
            self._write(name, rows, table.folders | retained_dirs)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        folders: dict[str, list[str]],
        derived_key: DerivedKey | None = None,
    ) -> list[str]:
        """Write ``rows`` and return the partitions written.

        The table then consists of ``folders`` followed by the new directories.
        """
        table = self._tables[name]
        folder = _new_data_path(name)
        rows = rows.to(StructType.fromJson(table.schema).toNullable())
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        output_df = rows.withColumn(_PARTITION, table.partition()).hint(
            "rebalance", _PARTITION
        )
        if derived_key:
            # The writer needs this sort anyway. Sorting before adding the key saves memory.
            output_df = derived_key.add(
                output_df.drop(*table.keys).sortWithinPartitions(_PARTITION)
            )
        write_dataset(
            output_df,
            self._store.folder.locate(folder),
            table.file_format,
            [_PARTITION],
        )

        written = {
            unquote(child.removeprefix(f"{_PARTITION}=")): f"{folder}/{child}"
            for child in self._store.folder.children(folder)
            if child.startswith(f"{_PARTITION}=")
        }
        updated_dirs = {
            part: [*folders.get(part, ()), path] for part, path in written.items()
        }
        self._tables[name] = replace(table, folders=folders | updated_dirs)
        return list(written)


class TableStore:
    """A table store at ``root``, which defaults to a new scratch path in the shared directory."""

    def __init__(
        self, spark: SparkSession, root: str | os.PathLike | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(
            spark, os.fspath(root or new_scratch_path(spark, "tables"))
        )

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self.folder.exists(_commit_path(1))

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of the current tables, isolated from later writes."""
        return Snapshot(self, *self._load(self._last_commit()))

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically, only if the block exits without an error."""
        version = self._last_commit()
        tables, marks = self._load(version)
        previous_tables = dict(tables)
        yield Transaction(self, tables, marks)
        commit = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "marks": marks,
        }
        self.folder.create_text(
            _commit_path(version + 1), json.dumps(commit, sort_keys=True)
        )
        changed = sorted(
            name for name in tables if tables[name] != previous_tables.get(name)
        )
        _log.info("commit %d of %s changed %s", version + 1, self.folder.path, changed)

    def publish(
        self, tables: Mapping[str, TableData], file_format: str = "parquet"
    ) -> Snapshot:
        """Overwrite the named tables in a single commit."""
        with self.change() as transaction:
            transaction.replace(tables, file_format)
        return self.snapshot()

    def superseded(self) -> list[str]:
        """List directories that the current commit does not reference, for manual cleanup.

        They are safe to delete once no job is writing to the store or reading an older snapshot.
        """
        snapshot, unreferenced = self.snapshot(), []
        for name in filter(self.folder.exists, snapshot):
            referenced = set(snapshot.folders(name))
            for write_dir in (
                f"{name}/{child}" for child in self.folder.children(name)
            ):
                path = self.folder.locate(write_dir)
                children = self.folder.children(write_dir)
                partition_paths = {
                    f"{path}/{child}"
                    for child in children
                    if child.startswith(_PARTITION)
                }
                if path not in referenced:
                    unreferenced += (
                        partition_paths - referenced
                        if partition_paths & referenced
                        else [path]
                    )
        return sorted(unreferenced)

    def _last_commit(self) -> int:
        """Return the latest commit version, or 0 if there are no commits.

        Versions are contiguous, so a binary search avoids listing every commit.
        """
        low, high = 0, 1
        while self.folder.exists(_commit_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.exists(_commit_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def _load(self, version: int) -> tuple[dict[str, _Table], dict[str, int]]:
        if not version:
            return {}, {}
        commit = json.loads(self.folder.read_text(_commit_path(version)))
        for table in commit["tables"].values():
            # Backward compatibility: release 0.1 stored one directory per partition.
            if "keys" not in table:
                table["folders"] = {
                    part: [path] for part, path in table["folders"].items()
                }
        return {
            name: _Table(**table) for name, table in commit["tables"].items()
        }, commit["marks"]


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _new_data_path(table: str) -> str:
    if not table.isidentifier() or table.startswith("_"):
        raise ValueError(
            f"{table!r} is not a table name: use letters, digits and inner underscores"
        )
    return f"{table}/{uuid.uuid4().hex}"


def _list_partitions(
    rows: DataFrame, table: _Table, precomputed: list[str] | None
) -> list[str]:
    if precomputed is not None:
        return precomputed
    if not table.folders:
        return []
    partition_rows = rows.select(table.partition()).distinct().take(MAX_PARTITIONS + 1)
    if len(partition_rows) > MAX_PARTITIONS:
        raise ValueError(
            f"{table.partition_by} gives more than {MAX_PARTITIONS} partitions"
        )
    return [row[0] for row in partition_rows]
