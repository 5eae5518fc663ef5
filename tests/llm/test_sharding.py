from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64_intdigest

from tests.llm.support import physical_plan, with_clashing_columns
from tests.support import assert_same_rows, collect_rows
from tillmark.llm import queries, sharding


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(sharding.build_shard_lookup(64))
    assert set(slot_counts) == set(range(64))
    assert set(slot_counts.values()) == {1024, 1025}


def test_slots_are_assigned_round_robin_by_preference(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, size: iter(preferences[shard])
    )
    assert sharding.build_shard_lookup(3, 7) == [1, 0, 1, 0, 2, 2, 0]


def test_removing_shard_reassigns_few_other_slots():
    before = sharding.build_shard_lookup(64)
    after = sharding.build_shard_lookup(set(range(64)) - {17})
    assert 17 not in after
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, table_size", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_lookup_parameters(shards, table_size):
    with pytest.raises(ValueError):
        sharding.build_shard_lookup(shards, table_size)


def test_assigns_all_documents_by_lookup_without_shuffle(spark, sample_tables):
    sharded_df = queries.shard_placement(spark, str(sample_tables))
    lookup = sharding.build_shard_lookup(64)
    assert "hashpartitioning" not in physical_plan(
        sharded_df
    ) and "Python" not in physical_plan(sharded_df)
    rows = sharded_df.select("doc_id", "shard").collect()
    assert (
        len(rows) == queries.read_table(spark, str(sample_tables), "documents").count()
    )
    for doc_id, shard in rows:
        unsigned_hash = xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        assert (
            shard
            == lookup[
                int.from_bytes(unsigned_hash.to_bytes(8), signed=True) % len(lookup)
            ]
        )


def test_edge_case_rows_round_trip_through_parquet(spark, documents, tmp_path):
    rows = [(n, "same") for n in range(50)]
    rows += [(None, None), (None, ""), (1, "same"), (2, "x" * 10**6)]
    df = with_clashing_columns(documents(rows), "shard row")
    sharded_df = sharding.assign_shards(df, 4, 101)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "row",
        "slot",
        "shard",
    ]
    assert sharded_df.select("doc_id", "shard").distinct().count() == 51

    manifest = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        manifest.select("shard", "n_docs"), sharded_df.groupBy("shard").count()
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df)
    with pytest.raises(AnalysisException):
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))


def test_empty_input_returns_empty_manifest(documents, tmp_path):
    sharded_df = sharding.assign_shards(documents([]))
    assert (
        collect_rows(sharding.write_shards(sharded_df, str(tmp_path / "shards"))) == []
    )
