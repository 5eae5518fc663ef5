"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.session import materialize_with_metrics

# Maximum number of keys to broadcast: tens of megabytes as a hash table.
MAX_BROADCAST_KEYS = 1_000_000

_MIN_SALT_BUCKETS = 64


def with_totals(df: DataFrame, **totals: str) -> DataFrame:
    """Add global SQL aggregates of ``df`` to every row.

    They are computed in one scalar subquery, which reuses the shuffle that produced ``df``.
    """
    fields = ", ".join(f"{aggregate} AS {name}" for name, aggregate in totals.items())
    subquery = df.selectExpr(f"struct({fields})").scalar()
    return df.withColumn("_totals", subquery).selectExpr(
        "* EXCEPT (_totals)", "_totals.*"
    )


def flag_orphans(
    child: DataFrame,
    foreign_key: str,
    parent_keys: DataFrame,
    row_key: str = "id",
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add ``is_orphan``, true for non-null foreign keys missing from single-column ``parent_keys``.

    Orphans are computed from the distinct keys. If there are at most ``broadcast_keys`` of them,
    they are broadcast to avoid shuffling the rows. Otherwise, the join is salted by ``row_key``.
    """
    child_keys = child.select(foreign_key).filter(F.isnotnull(foreign_key)).distinct()
    known_keys = parent_keys.toDF(foreign_key).selectExpr("*", "true AS known")
    # Spark would push an anti join below the distinct, where a hot key can skew it.
    unmatched_keys = child_keys.join(known_keys, foreign_key, "left").filter(
        "known IS NULL"
    )
    orphans, metrics = materialize_with_metrics(
        unmatched_keys.selectExpr(foreign_key, "true AS is_orphan"), keys="count(*)"
    )
    if metrics["keys"] <= broadcast_keys:
        flagged = child.join(F.broadcast(orphans), foreign_key, "left")
    else:
        salt_buckets = max(
            _MIN_SALT_BUCKETS, child.sparkSession.sparkContext.defaultParallelism
        )
        salted = child.withColumn(
            "_salt", F.pmod(F.xxhash64(row_key), F.lit(salt_buckets))
        )
        salted_orphans = (
            salted.select(foreign_key, "_salt").distinct().join(orphans, foreign_key)
        )
        flagged = salted.join(salted_orphans, [foreign_key, "_salt"], "left")
    return flagged.select(*child.columns, F.expr("is_orphan IS NOT NULL AS is_orphan"))


def semi_join_parent_keys(
    child: DataFrame, foreign_key: str, parent_keys: DataFrame, row_key: str = "id"
) -> DataFrame:
    """Return the rows whose foreign key is in ``parent_keys``, using a skew-resistant semi join."""
    flagged = flag_orphans(
        child.filter(F.isnotnull(foreign_key)), foreign_key, parent_keys, row_key
    )
    return flagged.filter(~F.col("is_orphan")).drop("is_orphan")
