"""Streaming job that maintains daily receipt count, revenue and average receipt value.

The state store tracks each day's receipts and revenue, so a receipt whose lines span several
batches is counted once, and the cost of a batch does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.numbers import total
from tillmark.operators import retail
from tillmark.sources.store import Transaction, TableStore
from tillmark.streaming.runner import start_exactly_once_stream, track_members

DAILY_RECEIPTS = "daily_receipts"


def start_receipts_stream(
    lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_receipts`` from a stream of receipt lines."""
    valid_lines = lines.filter(retail.HAS_DATED_RECEIPT)
    running_totals = track_members(
        valid_lines.withColumn("day", F.col("accepted_at").cast("date")),
        "day",
        "order_id",
        total(retail.LINE_REVENUE, retail.MONEY_SCALE).alias("running_revenue"),
    )
    return start_exactly_once_stream(
        running_totals, store, DAILY_RECEIPTS, _apply_batch, interval
    )


def _apply_batch(updated: DataFrame, change: Transaction) -> None:
    is_daily_total = F.col("order_id").isNull()
    daily = updated.groupBy("day").agg(
        F.count_if("is_new").alias("receipts"),
        F.max(F.when(is_daily_total, F.col("running_revenue"))).alias("revenue"),
    )
    if DAILY_RECEIPTS in change:
        joined = daily.alias("new").join(
            change[DAILY_RECEIPTS].alias("old"), "day", "full"
        )
        daily = joined.select(
            "day",
            (F.zeroifnull("old.receipts") + F.zeroifnull("new.receipts")).alias(
                "receipts"
            ),
            F.coalesce("new.revenue", "old.revenue").alias("revenue"),
        )
    change.replace(
        {DAILY_RECEIPTS: daily.select("*", retail.mean_receipt()).coalesce(1)}
    )
