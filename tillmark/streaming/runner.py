"""Shared streaming utilities for reading file sources and committing once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark import schemas
from tillmark.session import default_settings
from tillmark.sources.formats import read_options
from tillmark.sources.store import Transaction, TableStore

FILES_PER_BATCH = 1000

# With no watermark, state outgrows memory. Keep it on disk and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream files recursively from a directory using the table's declared schema."""
    reader = spark.readStream.format(file_format).schema(schemas.TABLES[table])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.options(**read_options(file_format)).load(folder)


def track_members(
    stream: DataFrame, group_col: str, member_col: str, *aggs: Column
) -> DataFrame:
    """Compute running aggregates per group and member, plus group subtotals with a null member.

    Each batch emits the rows it updated, with ``is_new`` set for first-seen members. Unlike
    ``dropDuplicates``, this partially aggregates before the shuffle, so hot keys do not cause skew.
    Input members must not be null.
    """
    # The timestamp identifies the batch: it is constant within a batch and stable across replays.
    only_this_batch = F.min("_batch") == F.max("_batch")
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupingSets([[group_col, member_col], [group_col]], group_col, member_col)
        .agg(only_this_batch.alias("is_new"), *aggs)
        .withColumn("is_new", F.col("is_new") & F.col(member_col).isNotNull())
    )


def start_exactly_once_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a store exactly once.

    The batch ID is committed with the batch's writes, so a batch replayed after a restart is
    detected and skipped. The checkpoint is kept in the store, under ``name``. With a trigger
    ``interval`` such as '1 minute' the query runs until stopped; without one it processes all
    available data and terminates.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = TableStore(batch_df.sparkSession, store.folder.path)
        if target.snapshot().marks.get(name, -1) >= batch_id:
            # Already committed, but Spark only rebuilds its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with target.change() as change:
            apply_batch(batch_df, change)
            change.marks[name] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = writer.option(
        "checkpointLocation", store.folder.locate(f"_streams/{name}")
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A streaming query retains the configuration it was started with.
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        return writer.trigger(**trigger).start()
