import itertools
import json
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tillmark.sources import store as store_module
from tillmark.sources.formats import FORMATS, read_dataset
from tillmark.sources.store import (
    TableStore,
    partition_by_id_block,
    partition_by_period,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_edge_case_values(spark, store, file_format):
    fragments = [
        "",
        " ",
        "a",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "#",
        "\0",
        "\\N",
        "null",
        "\ufeff",
        "ё😀",
    ]
    strings = [
        None,
        *map("".join, itertools.product(fragments, repeat=3)),
        "x" * 100_000,
    ]
    numbers = itertools.cycle([None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324])
    constants = (
        2**63 - 1,
        Decimal("0.0000001"),
        datetime(2024, 3, 10, 2, 30, 0, 123_456),
        date(1999, 1, 1),
    )
    df = spark.createDataFrame(
        [*((text, next(numbers), *constants, text) for text in strings), (None,) * 7],
        "first string, x double, n bigint, d decimal(38,7), t timestamp_ntz, day date, last string",
    )
    published = store.publish({"awkward": df}, file_format)["awkward"]
    assert published.dtypes == df.dtypes
    assert_same_rows(published, df)


def test_csv_accepts_crlf_but_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(b"name,city\r\nAnn,Oslo\r\nBo,\r\n")
    people = read_dataset(spark, str(tmp_path), "name string, city string", "csv")
    assert collect_rows(people) == [("Ann", "Oslo"), ("Bo", None)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_dataset(spark, str(tmp_path), "city string, name string", "csv").collect()


def test_csv_rejects_null_in_single_column_table(spark, store):
    assert store.publish({"a": spark.range(2)}, "csv")["a"].count() == 2
    with pytest.raises(Exception, match="alone on its line"):
        store.publish({"a": spark.range(2).selectExpr("nullif(id, 0) AS id")}, "csv")


def test_failed_publish_leaves_all_tables_unchanged(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(5).filter(F.assert_true(F.col("id") < 3).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.publish({"a": spark.range(10), "b": failing_df})
    assert {name: df.count() for name, df in store.snapshot().items()} == {
        "a": 1,
        "b": 2,
    }


def test_snapshot_is_isolated_from_later_commits(spark, store):
    snapshots = [store.publish({"a": spark.range(size)}) for size in range(7)]
    assert [snapshot["a"].count() for snapshot in snapshots] == list(range(7))
    assert store.snapshot()["a"].count() == 6


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.replace({"a": spark.range(1)})
        store.publish({"a": spark.range(2)})
    assert store.snapshot()["a"].count() == 2


def test_create_preserves_existing_table(spark, store):
    df = spark.range(3)
    for expected_count in (0, 3):
        with store.change() as txn:
            txn.create("a", df.schema, partition_by_id_block("id"), ["id"])
            assert (txn["a"].count(), txn["a"].dtypes) == (expected_count, df.dtypes)
            txn.merge("a", df)


@pytest.fixture
def merge_notes(spark, store):
    """Provide a function that upserts a note for the given ids and returns the table's folders."""

    def merge(ids, note):
        df = spark.createDataFrame(
            [(row_id, note) for row_id in ids], "id bigint, note string"
        )
        with store.change() as txn:
            txn.create(
                "notes", df.schema, partition_by_id_block("id", block=10), ["id"]
            )
            txn.merge("notes", df)
        return set(txn.folders("notes"))

    return merge


def test_merge_writes_only_deltas_until_compaction(spark, store, merge_notes):
    before = merge_notes([1, 2, 11, None], "old")
    after = merge_notes([2, 21], "new")
    expected = [(None, "old"), (1, "old"), (2, "new"), (11, "old"), (21, "new")]
    assert_same_rows(store.snapshot()["notes"], expected)
    assert_same_rows(spark.read.parquet(*(after - before)), [(2, "new"), (21, "new")])
    assert store.superseded() == []

    with store.change() as txn:
        txn.compact("notes")
    compacted = set(txn.folders("notes"))
    assert_same_rows(spark.read.parquet(*compacted), expected)
    assert {Path(folder).name for folder in before & compacted} == {
        "partition=1",
        "partition=none",
    }
    assert store.superseded() == sorted(after - compacted)
    assert all(Path(folder).exists() for folder in after)


def test_merge_keeps_latest_write_and_compacts_excess_deltas(
    store, merge_notes, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_DELTAS", 2)
    base_folders = merge_notes([None, *range(6)], "first")
    expected = dict.fromkeys(range(6), "first")
    for row_id, note in enumerate(["b", "a", None, "c"], 1):
        folders = merge_notes([None, 0, row_id], note)
        expected |= dict.fromkeys([None, 0, row_id], note)
        assert_same_rows(store.snapshot()["notes"], list(expected.items()))
        assert base_folders < folders and len(folders) <= 2 * 3


def test_merge_supports_version_0_1_store(store, merge_notes, tmp_path):
    merge_notes([1, 2], "old")
    commit = json.loads((tmp_path / "_commits" / f"{1:012d}.json").read_text())
    metadata = commit["tables"]["notes"]
    del metadata["keys"]
    metadata["folders"] = {
        partition: folder for partition, [folder] in metadata["folders"].items()
    }
    (tmp_path / "_commits" / f"{2:012d}.json").write_text(json.dumps(commit))
    merge_notes([2], "new")
    assert_same_rows(store.snapshot()["notes"], [(1, "old"), (2, "new")])


def test_reads_only_selected_partitions(spark, store):
    days = spark.createDataFrame(
        [(n, datetime(2024, 1, n)) for n in (7, 8)], "id int, at timestamp_ntz"
    )
    with store.change() as txn:
        txn.create("days", days.schema, partition_by_period("at", "week"), ["id"])
        txn.merge("days", days)
    assert collect_rows(
        store.snapshot().read_partitions("days", ["2024-01-08"]).select("id")
    ) == [(8,)]


@pytest.mark.parametrize("name", ["../outside", "_commits", ""])
def test_rejects_unsafe_table_names(spark, store, name):
    with pytest.raises(ValueError, match="not a table name"):
        store.publish({name: spark.range(1)})
