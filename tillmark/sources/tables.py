"""Resolve and read a job's input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.sources.files import Folder
from tillmark.sources.formats import read_dataset
from tillmark.sources.store import TableStore

Source = str | os.PathLike | Mapping[str, DataFrame]


def open_source(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """Return a source's tables, keyed by name.

    ``source`` is one of:

    - a directory with one ``<name>.parquet`` file or directory per table, read with the schemas
      declared in :mod:`tillmark.schemas`;
    - the output of an upstream job, whose tables are all read as of the same commit;
    - a mapping from names to DataFrames, for tables that come from anywhere else.
    """
    if isinstance(source, Mapping):
        return source
    store = TableStore(spark, source)
    return store.snapshot() if store.exists() else _ParquetTables(spark, store.folder)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple tables from a source; see :func:`open_source`."""
    tables = open_source(spark, source)
    return [tables[name] for name in names]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a single table from a source; see :func:`open_source`."""
    return open_source(spark, source)[name]


class _ParquetTables(Mapping[str, DataFrame]):
    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self._spark, self._folder = spark, folder

    def __getitem__(self, name: str) -> DataFrame:
        path = self._folder.locate(f"{name}.parquet")
        return read_dataset(self._spark, path, schemas.TABLES[name])

    def __contains__(self, name: object) -> bool:
        return name in schemas.TABLES and self._folder.exists(f"{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (name for name in schemas.TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)
