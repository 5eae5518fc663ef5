"""Quarantine tables that hold rows rejected during a load for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillmark.sources.store import Transaction, partition_by_period


def record_findings(
    txn: Transaction, table: str, findings: DataFrame, received_at: str
) -> None:
    """Add rows to a findings table, storing each only once even if it is redelivered."""
    txn.create(table, findings.schema, partition_by_period(received_at, "month"))
    txn.merge(table, findings, lambda existing, incoming: incoming.subtract(existing))
