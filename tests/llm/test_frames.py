from pyspark.sql import functions as F

from tests.llm.support import physical_plan
from tests.support import assert_same_rows
from tillmark.llm.frames import (
    LookupTable,
    pack_columns,
    sample_distinct,
    unpack_columns,
)


def test_pack_unpack_round_trips_arbitrary_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["row", "a.b", "Shard", "key"])
    result_df = unpack_columns(pack_columns(df, key=F.lit(5), shard=F.lit(6)), "shard")
    assert result_df.first().asDict() == {"row": 1, "a.b": 2, "key": 4, "shard": 6}


def test_small_lookup_avoids_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    lookup = LookupTable(
        spark.range(2).selectExpr("id AS key", "id + 10 AS value"), ["key"]
    )
    assert "hashpartitioning" not in physical_plan(lookup.attach(df, "id"))


def test_large_lookup_salts_skewed_join_key(spark, no_broadcasts, many_partitions):
    df = spark.range(8000).selectExpr("id", "if(id < 7000, 0, id) AS key")
    lookup = LookupTable(
        spark.range(7500).selectExpr("id AS key", "id + 10 AS value"), ["key"]
    )
    joined_df = lookup.attach(df, "id")
    assert_same_rows(joined_df, df.join(lookup.table, "key", "left"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_sample_distinct_selects_rows_with_lowest_hashes(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(7), "id"), 1)
    assert sample_distinct(df, 50, 7).collect() == df.distinct().orderBy(sort_key).take(
        50
    )
    assert sample_distinct(df.filter("id < 5"), 50, 7).count() == 4
