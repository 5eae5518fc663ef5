"""Tests for upserts and the marketplace sheet loader."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tillmark.loaders import marketplace
from tillmark.operators.joins import MAX_BROADCAST_KEYS, flag_orphans
from tillmark.operators.upsert import deduplicate_by_key, get_latest_versions, upsert
from tillmark.plans import sheets, sheets_sql
from tillmark.sources.store import TableStore


def create_notes_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, note string")


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    updates_df = create_notes_df(spark, (2, None), (3, "c"), (None, "y"))
    merged_df = upsert(
        create_notes_df(spark, (1, "a"), (2, "b"), (None, "x")), updates_df, ["id"]
    )
    assert_same_rows(merged_df, [(1, "a"), (2, None), (3, "c"), (None, "y")])
    assert_same_rows(upsert(merged_df, updates_df, ["id"]), merged_df)


def test_deduplicate_counts_duplicates_and_rejects_conflicts(spark):
    duplicates_df = create_notes_df(spark, (1, None), (1, None), (2, "b"))
    assert_same_rows(
        deduplicate_by_key(duplicates_df, ["id"]), [(1, None, 2), (2, "b", 1)]
    )
    with pytest.raises(Exception, match="different rows share the key"):
        deduplicate_by_key(
            create_notes_df(spark, (1, None), (1, "a")), ["id"]
        ).collect()


def test_get_latest_versions_keeps_latest_row_including_nulls(spark):
    rows = [(1, 1, "old"), (1, 2, None), (2, None, "z"), (2, 1, "a"), (2, 1, "b")]
    df = spark.createDataFrame(rows, "id int, version int, note string")
    assert_same_rows(
        get_latest_versions(df, ["id"], ["version"]), [(1, 2, None), (2, 1, "b")]
    )


@pytest.mark.parametrize(
    "broadcast_keys", [MAX_BROADCAST_KEYS, 0], ids=["broadcast", "salted"]
)
def test_flag_orphans_spreads_skewed_key_across_partitions(
    spark, many_partitions, broadcast_keys
):
    child_df = spark.range(24_000).selectExpr(
        "id", "nullif(if(id % 2 = 0, -1, id % 100), 1) AS parent"
    )
    parent_df = spark.range(100).selectExpr("id % 50")
    flagged_df = flag_orphans(
        child_df, "parent", parent_df, broadcast_keys=broadcast_keys
    )
    assert_same_rows(
        flagged_df,
        child_df.selectExpr("*", "coalesce(parent NOT BETWEEN 0 AND 49, false)"),
    )
    if not broadcast_keys:
        assert (
            flagged_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 6000
        )


@pytest.fixture
def source(table):
    return {
        "shoppers": table("shoppers", [(1, "Stored"), (2, "Stored")], "id name"),
        "shoppers_raw": table(
            "shoppers_raw", [(2, " Revised"), (3, "New"), (3, "New")], "id name"
        ),
        "purchases": table(
            "purchases", [(1, 1, "OLD"), (2, 1, "OLD")], "id user_id category"
        ),
        "purchases_raw": table(
            "purchases_raw",
            [
                (1, 99, "x"),
                (2, 3, "x"),
                (3, None, "x"),
                (4, 1, "x"),
            ],
            "id user_id category",
        ),
    }


def test_load_reconciles_row_counts_and_is_idempotent(spark, source, tmp_path):
    first_report = [("shoppers", 3, 1, 0, 1, 1, 3), ("purchases", 4, 0, 1, 2, 1, 4)]
    rerun_report = [("shoppers", 3, 1, 0, 0, 2, 3), ("purchases", 4, 0, 1, 0, 3, 4)]
    for expected_report in (first_report, rerun_report):
        assert_same_rows(
            sheets.marketplace_load(spark, source, tmp_path), expected_report
        )
        snapshot = TableStore(spark, tmp_path).snapshot()
        assert_same_rows(
            snapshot["shoppers"].select("id", "name"),
            [(1, "Stored"), (2, "Revised"), (3, "New")],
        )
        assert_same_rows(
            snapshot["purchases"].select("id", "user_id", "category"),
            [(1, 1, "OLD"), (2, 3, "X"), (3, None, "X"), (4, 1, "X")],
        )
        assert collect_rows(snapshot["rejected_purchases"].select("id", "user_id")) == [
            (1, 99)
        ]
        assert snapshot["recheck"].count() == 11


def test_initial_load_creates_both_tables(spark, source, tmp_path):
    raw_tables = {name: df for name, df in source.items() if name.endswith("_raw")}
    assert_same_rows(
        sheets.marketplace_load(spark, raw_tables, tmp_path),
        [("shoppers", 3, 1, 0, 2, 0, 2), ("purchases", 4, 0, 2, 2, 0, 2)],
    )


def test_interrupted_load_commits_neither_upsert(spark, source, tmp_path, monkeypatch):
    original_load_sheet = marketplace.load_sheet

    def fail_on_purchases(transaction, table_name, sheet):
        if table_name == "purchases":
            raise InterruptedError
        return original_load_sheet(transaction, table_name, sheet)

    monkeypatch.setattr(marketplace, "load_sheet", fail_on_purchases)
    with pytest.raises(InterruptedError):
        sheets.marketplace_load(spark, source, tmp_path)
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert_same_rows(snapshot["shoppers"], source["shoppers"])
    assert_same_rows(snapshot["purchases"], source["purchases"])


def test_load_writes_merged_tables(spark, rough_tables, tmp_path):
    sheets.marketplace_load(spark, rough_tables, tmp_path)
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert_matches_sql(snapshot["shoppers"], rough_tables, sheets_sql.MERGED_SHOPPERS)
    assert_matches_sql(snapshot["purchases"], rough_tables, sheets_sql.MERGED_PURCHASES)


def test_orphans_are_quarantined_until_buyer_or_update_arrives(
    spark, source, table, tmp_path
):
    def load(name, rows, columns):
        raw_tables = {f"{name}_raw": table(f"{name}_raw", rows, columns)}
        sheets.load_sheets(spark, source | raw_tables, tmp_path, [name])
        snapshot = TableStore(spark, tmp_path).snapshot()
        targets = ("purchases", "rejected_purchases")
        return [
            dict(snapshot[target].select("id", "user_id").collect())
            for target in targets
        ]

    orphans = [(1, 7), (5, 7), (5, 7), (6, 8), (7, 9)]
    assert load("purchases", orphans, "id user_id") == [{1: 1, 2: 1}, dict(orphans)]
    assert load("purchases", [(6, 2)], "id user_id") == [
        {1: 1, 2: 1, 6: 2},
        {1: 7, 5: 7, 7: 9},
    ]
    for _ in range(2):
        assert load("shoppers", [(7,), (8,)], "id") == [
            {1: 7, 2: 1, 5: 7, 6: 2},
            {7: 9},
        ]


def test_load_is_independent_of_sheet_order(spark, rough_tables, tmp_path):
    statuses_df = sheets.release_held_purchases(spark, rough_tables, tmp_path)
    assert_matches_sql(statuses_df, rough_tables, sheets_sql.PURCHASE_LOAD_STATUSES)
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert_matches_sql(snapshot["purchases"], rough_tables, sheets_sql.MERGED_PURCHASES)
