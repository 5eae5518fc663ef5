import math
import random
from bisect import bisect_left
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tillmark.operators import quantiles
from tillmark.operators.quantiles import exact_quantiles, order_statistics

_RNG = random.Random(5)
DISTRIBUTIONS = {
    "distinct": ("double", [_RNG.lognormvariate(0, 5) for _ in range(30_000)]),
    "a third equal": (
        "int",
        [7 if i % 3 == 0 else _RNG.randint(-999, 999) for i in range(30_000)],
    ),
    "all equal": ("int", [4] * 5000),
    "too long for doubles": (
        "bigint",
        [2**62 + _RNG.randint(0, 9999) for _ in range(5000)],
    ),
    "decimals": (
        "decimal(18,3)",
        [10**14 + Decimal(i % 977) / 1000 for i in range(5000)],
    ),
}


@pytest.mark.parametrize("name", DISTRIBUTIONS)
@pytest.mark.parametrize("listed_values", [1, 100_000], ids=["narrowed", "direct"])
def test_order_statistics_match_full_sort(spark, name, listed_values):
    data_type, values = DISTRIBUTIONS[name]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], f"x {data_type}"
    )

    def get_ranks(size):
        return [0, 1, size // 3, size // 2, size // 2 + 1, size - 2, size - 1]

    result = order_statistics(df, {"x": get_ranks}, listed_values)["x"]
    ordered = sorted(values)
    assert result.size == len(values)
    assert result.picks == [
        (ordered[rank], rank - bisect_left(ordered, ordered[rank]))
        for rank in get_ranks(len(values))
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.floats(width=32) | st.none(), st.integers(-5, 5)), max_size=40
    )
)
def test_quantiles_match_numpy(spark, rows):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    result = exact_quantiles(
        spark.createDataFrame(rows, "a double, b int"), ["a", "b"], probabilities
    )
    for index, column in enumerate("ab"):
        values = [
            row[index]
            for row in rows
            if row[index] is not None and math.isfinite(row[index])
        ]
        if values:
            assert list(map(float, result[column])) == pytest.approx(
                np.quantile(values, probabilities)
            )
        else:
            assert result[column] == [None] * len(probabilities)


def test_order_statistics_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="outside"):
        order_statistics(spark.range(3), {"id": lambda size: [size]})


@pytest.mark.parametrize("order", ["id", "xxhash64(id)"])
def test_merging_sketches_across_task_groups_gives_exact_results(
    spark, monkeypatch, order
):
    monkeypatch.setattr(quantiles, "TASKS_PER_SKETCH", 3)
    df = spark.range(200_000, numPartitions=20).selectExpr(f"{order} DIV 3 AS x")
    ordered = np.sort(df.toArrow()["x"])
    ranks = [0, 399, 400, 66_666, 123_457, 199_999]
    result = order_statistics(df, {"x": lambda size: ranks}, listed_values=500)["x"]
    assert [statistic.value for statistic in result.picks] == ordered[ranks].tolist()


def test_every_scan_preserves_input_partitioning(spark):
    def assert_original_partition(batches):
        for batch in batches:
            assert batch["id"].to_pylist() == [TaskContext.get().partitionId()]
            yield batch

    num_tasks = 4 * spark.sparkContext.defaultParallelism + 1
    df = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        assert_original_partition, "id long"
    )
    assert exact_quantiles(df, ["id"], [0.5]) == {"id": [num_tasks // 2]}
