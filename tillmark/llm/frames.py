"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import starmap
from operator import methodcaller

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillmark.session import materialize_with_metrics, new_scratch_path

BROADCAST_SETTING = "spark.tillmark.llm.broadcastBytes"
BROADCAST_BYTES = 16 << 20

_MIN_SALT_BUCKETS = 256
_OVERSAMPLING_MARGIN = 100


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def make_rowwise_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that converts each batch to Python values one row at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(map(methodcaller("as_py"), column) for column in columns))
        return pa.array(starmap(func, rows), arrow_type)

    return F.arrow_udf(process_batch, spark_type)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with added columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(c.alias(name) for name, c in extra_columns.items()),
    )


def unpack_columns(packed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo :func:`pack_columns`. ``extra_columns`` come last and replace any of the same name."""
    input_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *extra_columns
    )


def write_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so reads can prune columns."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_distinct(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the smallest hashes, ordered by hash.

    Rows whose hashes are too large to be sampled are filtered out first. Otherwise every task would
    send ``size`` rows to the single task that applies the global limit.
    """
    distinct_df, metrics = materialize_with_metrics(df.distinct(), rows="count(*)")
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1)
    is_candidate = (
        row_hash / float(1 << 63) * metrics["rows"] < 2 * size + _OVERSAMPLING_MARGIN
    )
    return distinct_df.where(is_candidate).orderBy(row_hash, *df.columns).limit(size)


class LookupTable:
    """A materialized lookup table for joins on heavily skewed keys.

    A table that fits within ``spark.tillmark.llm.broadcastBytes`` is broadcast to avoid a shuffle.
    A larger table uses a salted join, so no hot key overloads a task. ``row_bytes`` is a SQL
    expression for the size of one row, and ``metrics`` are additional SQL aggregates to compute
    during materialization.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        row_bytes: str = "64",
        **metrics: str,
    ) -> None:
        self.keys = list(keys)
        self.table, self.measures = materialize_with_metrics(
            table, rows="count(*)", bytes=f"coalesce(sum({row_bytes}), 0)", **metrics
        )

    def attach(
        self, df: DataFrame, salt_by: Column | str | None, how: str = "left"
    ) -> DataFrame:
        """Join the lookup table to ``df``. ``how`` must be ``left`` or ``inner``.

        ``salt_by`` is any column that varies within a join key, or None if the keys are not skewed.
        """
        spark = df.sparkSession
        if self.measures["bytes"] <= int(
            spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
        ):
            return df.join(F.broadcast(self.table), self.keys, how)
        if salt_by is None:
            return df.join(self.table, self.keys, how)
        num_buckets = max(_MIN_SALT_BUCKETS, spark.sparkContext.defaultParallelism)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_buckets))
        )
        salted_lookup_df = (
            salted_df.select(*self.keys, "_salt").distinct().join(self.table, self.keys)
        )
        return salted_df.join(salted_lookup_df, [*self.keys, "_salt"], how).drop(
            "_salt"
        )
