"""Load the attempts table and the raw record archive, both partitioned by attempt week."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.times import parse_event_time, in_time_range
from tillmark.loaders.findings import record_findings
from tillmark.operators import attempts
from tillmark.operators.quality import row_digest
from tillmark.operators.upsert import get_latest_versions, missing_rows, newer_versions
from tillmark.session import (
    materialize_with_metrics,
    run_concurrently,
    ensure_min_partitions,
)
from tillmark.sources.store import Transaction, DerivedKey, partition_by_period

ATTEMPTS = "attempts"
UNREADABLE = "unreadable_attempts"
ARCHIVE = "attempts_raw"
UNDATED = "undated_records"

# Metadata columns added to each raw record in the archive.
ARCHIVE_METADATA_COLUMNS = ("readable", "first_import")

_CHECKED_PULLS = "checked_pulls"
_IMPORTS = "attempt_imports"


@dataclass(frozen=True)
class AttemptBatch:
    """A batch's latest row per attempt, plus its distinct rows with unparseable timestamps."""

    current: DataFrame
    unreadable: DataFrame
    attempt_count: int

    @classmethod
    def of(cls, raw: DataFrame) -> AttemptBatch:
        """Flatten and deduplicate raw records."""
        return cls.of_flattened(attempts.flatten(ensure_min_partitions(raw)))

    @classmethod
    def of_flattened(cls, flattened: DataFrame) -> AttemptBatch:
        """Deduplicate flattened records and materialize them for reuse by downstream steps."""
        has_timestamp = F.col("created_at").isNotNull()
        # Without a timestamp, only exact duplicates can be identified as the same attempt.
        keyed = flattened.withColumn(
            "copy_of", F.when(~has_timestamp, row_digest(flattened.columns))
        )
        # Keep the raw timestamp string only where parsing failed, to reduce shuffle size.
        keyed = keyed.withColumn(
            "created_text", F.when(~has_timestamp, F.col("created_text"))
        )
        dedup_key = [*attempts.ATTEMPT_KEY, "copy_of"]
        latest = get_latest_versions(keyed, dedup_key, attempts.ATTEMPT_VERSION).drop(
            "copy_of"
        )
        deduped, metrics = materialize_with_metrics(
            latest, attempts="count(created_at)"
        )
        unreadable = deduped.filter(~has_timestamp).drop("created_at")
        return cls(
            deduped.filter(has_timestamp).drop("created_text"),
            unreadable,
            metrics["attempts"],
        )


def load_attempts(txn: Transaction, batch: AttemptBatch) -> list[str]:
    """Upsert a batch and quarantine its unparseable rows, creating both tables if needed.

    Existing rows retain their ``pulled_at`` for comparison with incoming rows, so loads are
    idempotent and order-independent. Only newer versions are written. Returns the affected weeks.
    """
    updates = batch.current
    merge_key = DerivedKey(attempts.ATTEMPT_KEY, attempts.with_attempt_ids)
    txn.create(
        ATTEMPTS,
        merge_key.add(updates).schema,
        partition_by_period("created_at"),
        ["id"],
    )
    select_newer = partial(
        newer_versions, keys=merge_key.columns, version=attempts.ATTEMPT_VERSION
    )
    steps = [
        lambda: txn.merge(ATTEMPTS, updates, select_newer, merge_key),
        lambda: record_findings(txn, UNREADABLE, batch.unreadable, "pulled_at"),
    ]
    return run_concurrently(updates.sparkSession, steps)[0]


def archive_records(txn: Transaction, records: DataFrame) -> DataFrame:
    """Archive raw records, inserting only the copies needed to match their count in this import.

    ``readable`` flags whether a record's timestamp parses, and ``first_import`` is the number of
    the import that first contained it. ``records`` is scanned once and returned materialized with
    this import's metadata columns.
    """
    import_id = txn.marks[_IMPORTS] = txn.marks.get(_IMPORTS, 0) + 1
    metadata = {
        "readable": parse_event_time("created_at").isNotNull(),
        "first_import": F.lit(import_id),
    }
    annotated = records.withColumns(metadata)
    txn.create(
        ARCHIVE,
        annotated.schema,
        partition_by_period("if(readable, left(created_at, 10), NULL)"),
    )
    staged, affected_partitions = txn.stage(ARCHIVE, annotated)

    def find_new_records(existing: DataFrame, _: DataFrame) -> DataFrame:
        return missing_rows(existing.select(records.columns), staged).withColumns(
            metadata
        )

    if affected_partitions:
        txn.merge(ARCHIVE, staged, find_new_records, touched=affected_partitions)
    else:
        # No existing rows to compare. Add zero to normalize -0.0 to 0.0, as the comparison would.
        txn.merge(ARCHIVE, staged.withColumn("is_correct", F.col("is_correct") + 0.0))
    return staged


def record_undated(txn: Transaction, raw: DataFrame) -> None:
    """Append raw records with unparseable timestamps, skipping those already reported.

    Archived records are filtered on their ``readable`` flag. Other sources are scanned
    incrementally, from the earliest pull whose record count has changed since the last check.
    """
    if "readable" in raw.columns:
        undated = raw.filter(~F.col("readable")).drop(*ARCHIVE_METADATA_COLUMNS)
    else:
        pull_counts = raw.groupBy("pulled_at").count()
        if _CHECKED_PULLS in txn:
            first_changed = (
                pull_counts.subtract(txn[_CHECKED_PULLS]).orderBy("pulled_at").first()
            )
            raw = (
                raw.filter(in_time_range("pulled_at", first_changed.pulled_at, None))
                if first_changed
                else raw.limit(0)
            )
        txn.replace({_CHECKED_PULLS: pull_counts})
        undated = raw.filter(parse_event_time("created_at").isNull())
    txn.create(UNDATED, undated.schema, partition_by_period("pulled_at", "month"))
    txn.merge(UNDATED, undated, missing_rows)
