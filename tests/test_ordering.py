import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tillmark.operators import ordering

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_ranks_and_running_totals_span_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (key, Decimal(rng.randint(-5, 40)) + Decimal("0.0000001"))
        for key in range(2000)
    ]
    df = spark.createDataFrame([*rows, (2000, None)], "key int, amount decimal(38,7)")
    ranking = ordering.rank_rows(df, [F.desc("amount"), "key"], running=["amount"])

    sorted_rows = [*sorted(rows, key=lambda row: (-row[1], row[0])), (2000, None)]
    running_totals = list(accumulate(amount or 0 for _, amount in sorted_rows))
    assert (ranking.count, ranking.totals) == (2001, {"amount": running_totals[-1]})
    assert_same_rows(
        ranking.rows,
        [(*row, i + 1, running_totals[i]) for i, row in enumerate(sorted_rows)],
    )


def test_duplicate_rows_get_consecutive_ids_without_partition_skew(spark):
    df = spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS value"
    )
    numbered_df = ordering.assign_row_ids(df, ["value"])
    assert sorted(collect_rows(numbered_df)) == list(
        enumerate(sorted(row.value for row in df.collect()))
    )
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 6000
    )


@pytest.mark.parametrize("size", [0, 1, 3, 4, 5, 102])
def test_with_ntile_matches_sql_ntile(spark, size):
    df = spark.range(size)
    expected_df = df.withColumn("tile", F.ntile(4).over(Window.orderBy(F.desc("id"))))
    assert_same_rows(ordering.with_ntile(df, [F.desc("id")], 4, "tile"), expected_df)


def test_top_rows_numbers_each_union_branch_independently(spark):
    top_df = ordering.top_rows(spark.range(1000), [F.desc("id")], 2)
    bottom_df = ordering.top_rows(spark.range(1000), ["id"], 2)
    assert_same_rows(top_df.union(bottom_df), [(1, 999), (2, 998), (1, 0), (2, 1)])
