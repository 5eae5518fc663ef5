"""Load the shoppers and purchases tables, each keyed and partitioned by ``id``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.joins import flag_orphans
from tillmark.operators.upsert import deduplicate_by_key
from tillmark.session import materialize, materialize_with_metrics, run_concurrently
from tillmark.sources.store import Transaction, TableStore, partition_by_id_block

REJECTED_PURCHASES = "rejected_purchases"


@dataclass(frozen=True)
class Sheet:
    """A cleaned sheet, deduplicated by id and split into accepted and rejected rows for loading."""

    accepted: DataFrame
    rejected: DataFrame
    rows_read: int
    accepted_ids: int
    rejected_ids: int

    @classmethod
    def of(cls, cleaned_df: DataFrame, buyer_ids: DataFrame | None = None) -> Sheet:
        """Deduplicate by id and reject rows whose non-null ``user_id`` is not in ``buyer_ids``."""
        if buyer_ids is None:
            flagged_df = cleaned_df.withColumn("is_orphan", F.lit(False))
        else:
            flagged_df = flag_orphans(cleaned_df, "user_id", buyer_ids)
        is_orphan = F.col("is_orphan")
        deduplicated_df, counts = materialize_with_metrics(
            deduplicate_by_key(flagged_df, ["id"]),
            rows_read="coalesce(sum(copies), 0)",
            accepted_ids="count_if(NOT is_orphan)",
            rejected_ids="count_if(is_orphan)",
        )
        accepted_df, rejected_df = (
            deduplicated_df.filter(condition).select(cleaned_df.columns)
            for condition in (~is_orphan, is_orphan)
        )
        return cls(accepted_df, rejected_df, **counts)


def upsert_by_id(change: Transaction, table: str, rows: DataFrame) -> None:
    """Upsert rows with unique ids, creating the table if it does not exist."""
    change.create(table, rows.schema, partition_by_id_block("id"), ["id"])
    change.merge(table, rows)


def start_from(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Seed the store with the given tables, skipping any that already exist."""
    missing_tables = tables.keys() - store.snapshot().keys()
    if missing_tables:
        with store.change() as change:
            copy_tasks = [
                partial(upsert_by_id, change, name, tables[name])
                for name in missing_tables
            ]
            run_concurrently(store.spark, copy_tasks)


def load_sheet(change: Transaction, table: str, sheet: Sheet) -> dict[str, int]:
    """Upsert a sheet's accepted rows and return load metrics covering every input row."""
    existing_ids = change.get(table, sheet.accepted.limit(0)).select("id")
    update_flags_df = existing_ids.join(
        sheet.accepted.selectExpr("id", "true AS revised"), "id", "left"
    )
    (rows_before, rows_updated), _ = run_concurrently(
        existing_ids.sparkSession,
        [
            update_flags_df.selectExpr("count(*)", "count(revised)").first,
            partial(upsert_by_id, change, table, sheet.accepted),
        ],
    )
    return {
        "rows_read": sheet.rows_read,
        "repeats": sheet.rows_read - sheet.accepted_ids - sheet.rejected_ids,
        "rejected": sheet.rejected_ids,
        "inserted": sheet.accepted_ids - rows_updated,
        "updated": rows_updated,
        "rows_after": rows_before + sheet.accepted_ids - rows_updated,
    }


def reconcile_quarantined_purchases(change: Transaction, sheet: Sheet | None) -> None:
    """Reconcile purchases quarantined for unknown buyers at the end of a load.

    A purchase ``sheet`` supersedes quarantined rows with matching ids, and its rejected rows are
    quarantined. Other quarantined purchases are upserted if their buyer now exists, and otherwise
    remain in quarantine.
    """
    if REJECTED_PURCHASES not in change:
        if sheet:
            change.replace({REJECTED_PURCHASES: sheet.rejected})
        return
    quarantined_df = change[REJECTED_PURCHASES]
    if sheet:
        quarantined_df = quarantined_df.join(
            sheet.accepted.union(sheet.rejected), "id", "left_anti"
        )
    if "shoppers" in change:
        flagged_df = materialize(
            flag_orphans(quarantined_df, "user_id", change["shoppers"].select("id"))
        )
        upsert_by_id(
            change, "purchases", flagged_df.filter("NOT is_orphan").drop("is_orphan")
        )
        quarantined_df = flagged_df.filter("is_orphan").drop("is_orphan")
    change.replace(
        {
            REJECTED_PURCHASES: (
                quarantined_df.union(sheet.rejected) if sheet else quarantined_df
            )
        }
    )
