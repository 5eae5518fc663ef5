"""Streaming job that maintains the attempts table and its daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.loaders.attempts import ATTEMPTS, AttemptBatch, load_attempts
from tillmark.operators.attempts import daily_metrics
from tillmark.operators.upsert import upsert
from tillmark.session import materialize
from tillmark.sources.store import Transaction, TableStore
from tillmark.streaming.runner import start_exactly_once_stream

DAILY_SUMMARY = "daily_summary"


def start_attempts_stream(
    raw: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``attempts``, ``unreadable_attempts`` and ``daily_summary`` from raw records.

    Days affected by a batch are re-aggregated from the stored attempts, so late-arriving rows,
    redeliveries and retracted grades all update the day they belong to.
    """
    return start_exactly_once_stream(raw, store, ATTEMPTS, _apply_batch, interval)


def _apply_batch(raw: DataFrame, change: Transaction) -> None:
    batch = AttemptBatch.of(raw)
    weeks = load_attempts(change, batch)
    if DAILY_SUMMARY in change:
        day = F.col("created_at").cast("date")
        # Always safe to broadcast: four-digit years span fewer than four million distinct days.
        days = F.broadcast(batch.current.select(day.alias("day")).distinct())
        affected = change.read_partitions(ATTEMPTS, weeks).join(
            days, day == F.col("day"), "semi"
        )
        summary = upsert(
            change[DAILY_SUMMARY], materialize(daily_metrics(affected)), ["day"]
        )
    else:
        # Aggregate the full table, since it may have been backfilled before the stream started.
        summary = daily_metrics(change[ATTEMPTS])
    change.replace({DAILY_SUMMARY: summary}, "csv")
