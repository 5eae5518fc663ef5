"""Load, validate and summarize the grading service's records in ``attempts_raw``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.times import in_time_range
from tillmark.loaders.attempts import (
    ARCHIVE_METADATA_COLUMNS,
    ATTEMPTS,
    AttemptBatch,
    load_attempts,
    record_undated,
)
from tillmark.operators import attempts
from tillmark.session import materialize, run_concurrently, ensure_min_partitions
from tillmark.sources.services import filter_attempts_by_date
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, read_table


def _raw(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "attempts_raw").drop(*ARCHIVE_METADATA_COLUMNS)


def normalize_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each record's launch parameters into columns and parse its timestamp."""
    return attempts.flatten(_raw(spark, source)).drop("created_text")


def assign_attempt_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive zero-based IDs to the records in delivery order."""
    return attempts.assign_delivery_ids(_raw(spark, source))


def attempts_quality_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check each pull for duplicate rows and keys, invalid values, and malformed or future timestamps."""
    key_columns = ["user_id", "created_at", "attempt_type"]
    return attempts.check_deliveries(
        _raw(spark, source), key_columns, per=["pulled_at"]
    )


def attempts_domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report attempt types and grades outside the allowed values."""
    return attempts.find_domain_violations(_raw(spark, source))


def daily_attempt_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count attempts, successes and distinct users per day, without deduplicating records."""
    return attempts.daily_metrics(attempts.parse_created_at(_raw(spark, source)))


def approx_daily_attempt_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users per day and per month, for logs too large to count exactly."""
    return attempts.approx_active_users(attempts.parse_created_at(_raw(spark, source)))


def upsert_attempts(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    cutoffs: Sequence[str] = ("2023-05-16",),
) -> DataFrame:
    """Backfill the attempts table in incremental batches and return it.

    Records are split by ``pulled_at`` at the given ``cutoffs``. Each batch is committed separately,
    and redelivered or regraded attempts replace their earlier versions.
    """
    raw = _raw(spark, source)
    store = TableStore(spark, destination)
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        with store.change() as txn:
            load_attempts(
                txn, AttemptBatch.of(raw.filter(in_time_range("pulled_at", start, end)))
            )
    return store.snapshot()[ATTEMPTS].drop("pulled_at")


def attempts_etl(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    report_destination: str | None = None,
    start: str = "2023-04-01",
    end: str = "2023-07-01",
) -> DataFrame:
    """Load the attempts created in ``[start, end)`` and return the published daily summary.

    Records are flattened, validated, upserted into ``attempts`` at ``destination``, and aggregated
    by day. The quality checks, invalid values and summary (a CSV with a header) cover this range
    only. They are written with the source's ``undated_records`` to ``report_destination``, which
    defaults to the same store. A failed step aborts the remaining steps; rerunning is always safe.
    """
    raw = read_table(spark, source, "attempts_raw")
    table_store = TableStore(spark, destination)
    report_store = (
        TableStore(spark, report_destination) if report_destination else table_store
    )

    flattened = materialize(
        attempts.flatten(
            ensure_min_partitions(filter_attempts_by_date(raw, start, end))
        )
    )
    dated_attempts = flattened.filter("created_at IS NOT NULL").drop("created_text")
    batch = AttemptBatch.of_flattened(flattened)
    checks = {
        "batch_checks": attempts.check_deliveries(
            dated_attempts, attempts.ATTEMPT_KEY, key_count=batch.attempt_count
        ),
        "batch_invalid_values": attempts.find_domain_violations(dated_attempts),
    }
    with report_store.change() as report_txn:
        run_concurrently(
            spark,
            [
                lambda: report_txn.replace(checks),
                lambda: record_undated(report_txn, raw),
            ],
        )
    with table_store.change() as txn:
        load_attempts(txn, batch)

    summary = attempts.daily_metrics(batch.current).sortWithinPartitions("day")
    return report_store.publish({"batch_summary": summary}, "csv")["batch_summary"]
