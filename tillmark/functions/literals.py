"""Embed small Python values, such as bin edges and coefficients, as query plan literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Evaluating it does not start a Python worker."""
    json_rows = array_literal((json.dumps(row, default=str) for row in rows), "string")
    json_df = spark.range(1, numPartitions=1).select(F.explode(json_rows).alias("line"))
    return json_df.select(F.from_json("line", schema).alias("row")).select("row.*")
