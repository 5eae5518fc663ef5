"""Streaming jobs that read from a ``landing`` directory and write to a ``destination``.

Without a trigger ``interval``, a job processes the files added since its last run and returns its
output table. With an interval, such as '1 minute', it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.marketing import FIRST_NON_TEST_ACCOUNT_ID
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, read_table
from tillmark.streaming import attempts, buyers, forecasts, receipts, retention
from tillmark.streaming.runner import FILES_PER_BATCH, read_file_stream


def follow_attempts(
    spark: SparkSession,
    landing: str,
    destination: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame | None:
    """Update the attempts table and its daily summary from a stream of ``attempts_raw`` files."""
    store = TableStore(spark, destination)
    records = read_file_stream(
        spark, landing, "attempts_raw", file_format, files_per_batch
    )
    attempts.start_attempts_stream(records, store, interval).awaitTermination()
    return store.snapshot().get(attempts.DAILY_SUMMARY)


def follow_retention(
    spark: SparkSession,
    landing: str,
    destination: str,
    source: Source,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    first_account: int = FIRST_NON_TEST_ACCOUNT_ID,
) -> DataFrame | None:
    """Update retention for the accounts in ``source`` from a stream of ``user_entries`` files."""
    store = TableStore(spark, destination)
    users = read_table(spark, source, "platform_users")
    entries = read_file_stream(
        spark, landing, "user_entries", file_format, files_per_batch
    )
    retention.start_retention_stream(
        entries, users, store, interval, first_account
    ).awaitTermination()
    return store.snapshot().get(retention.RETENTION)


def follow_buyers(
    spark: SparkSession,
    landing: str,
    destination: str,
    source: Source,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame | None:
    """Update RFM metrics for the shoppers in ``source`` from a stream of ``purchases`` files."""
    store = TableStore(spark, destination)
    shoppers = read_table(spark, source, "shoppers")
    purchases = read_file_stream(
        spark, landing, "purchases", file_format, files_per_batch
    )
    buyers.start_buyers_stream(purchases, shoppers, store, interval).awaitTermination()
    return (
        buyers.read_current_buyers(store) if buyers.BUYERS in store.snapshot() else None
    )


def follow_receipts(
    spark: SparkSession,
    landing: str,
    destination: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame | None:
    """Update daily receipts and revenue from a stream of ``order_lines`` files."""
    store = TableStore(spark, destination)
    order_lines = read_file_stream(
        spark, landing, "order_lines", file_format, files_per_batch
    )
    receipts.start_receipts_stream(order_lines, store, interval).awaitTermination()
    return store.snapshot().get(receipts.DAILY_RECEIPTS)


def follow_forecasts(
    spark: SparkSession,
    landing: str,
    destination: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame | None:
    """Update the latest forecast per location and time from a stream of ``forecast_raw`` files."""
    store = TableStore(spark, destination)
    responses = read_file_stream(
        spark, landing, "forecast_raw", file_format, files_per_batch
    )
    forecasts.start_forecasts_stream(responses, store, interval).awaitTermination()
    return store.snapshot().get(forecasts.LATEST_FORECAST)
