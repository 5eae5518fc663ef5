"""Deterministic sampling that depends on the seed and data, not on row order or partitioning."""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import inline_table
from tillmark.operators.quantiles import order_statistics

# Target rows per hash bucket. The number of buckets is capped at about a million.
_BUCKET_ROWS = 50_000
_FEWEST_BITS, _MOST_BITS = 8, 20


def sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or all rows if there are fewer.

    Sampling is uniform, and duplicates are treated as separate rows. Random positions are selected
    from the rows in hash order. One scan counts the rows in each hash-prefix bucket, and a second
    keeps only the buckets that contain a sampled position.
    """
    row_count = df.count()
    prefix_bits = min(
        max((row_count // _BUCKET_ROWS).bit_length(), _FEWEST_BITS), _MOST_BITS
    )
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    bucketed = hashed.withColumn("_bucket", F.shiftright("_hash", 64 - prefix_bits))
    bucket_sizes = sorted(bucketed.groupBy("_bucket").count().collect())
    offsets = list(accumulate((count for _, count in bucket_sizes), initial=0))

    samples = []
    for pos in random.Random(seed).sample(
        range(row_count), min(sample_size, row_count)
    ):
        index = bisect_right(offsets, pos) - 1
        samples.append(
            {"_bucket": bucket_sizes[index]["_bucket"], "_place": pos - offsets[index]}
        )
    positions_df = inline_table(
        df.sparkSession, samples, "_bucket bigint, _place bigint"
    )

    window = Window.partitionBy("_bucket").orderBy("_hash", *df.columns)
    return (
        bucketed.filter(
            F.col("_bucket").isin(sorted({sample["_bucket"] for sample in samples}))
        )
        .groupBy(bucketed.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_end", F.sum("_copies").over(window))
        .join(positions_df, "_bucket")
        .filter("_place >= _end - _copies AND _place < _end")
        .select(df.columns)
    )


def with_split(
    df: DataFrame, key: str = "id", test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(n * test_share)`` random rows, otherwise 'train'.

    Test rows are those with the lowest seeded hash of ``key``, which must be a unique integer. The
    hash permutes 64-bit integers, so there are no ties, and finding the threshold needs no shuffle.
    """
    if not 0 < test_share <= 1:
        raise ValueError("test_share must lie above 0 and be at most 1")
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))

    def last_test_rank(size: int) -> list[int]:
        return [math.ceil(size * Fraction(str(test_share))) - 1]

    cutoff = order_statistics(
        df.select(key_hash.alias("draw")), {"draw": last_test_rank}
    )["draw"]
    is_test = key_hash <= cutoff.picks[0].value if cutoff.size else F.lit(False)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))
