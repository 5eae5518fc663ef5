"""Streaming job that maintains recency, frequency and monetary value (RFM) per known buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.operators import rfm
from tillmark.operators.joins import with_totals
from tillmark.session import materialize
from tillmark.sources.store import Transaction, TableStore, partition_by_id_block
from tillmark.streaming.runner import start_exactly_once_stream

BUYERS = "buyers"


def start_buyers_stream(
    purchases: DataFrame,
    shoppers: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``buyers`` from a stream of purchases. Read it with :func:`read_current_buyers`."""

    def apply_batch(batch_df: DataFrame, change: Transaction) -> None:
        totals = materialize(rfm.known_buyer_totals(batch_df, shoppers))
        change.create(
            BUYERS, totals.schema, partition_by_id_block("user_id"), ["user_id"]
        )
        change.merge(BUYERS, totals, rfm.combine_totals)

    return start_exactly_once_stream(purchases, store, BUYERS, apply_batch, interval)


def read_current_buyers(store: TableStore) -> DataFrame:
    """Read the stored buyers and compute their recency.

    A new purchase can change every buyer's recency. Computing it at read time means a batch only
    has to update the buyers it contains.
    """
    buyers = with_totals(store.snapshot()[BUYERS], latest="max(last_purchase)")
    return rfm.with_recency(buyers, "latest")
