"""Streaming job that maintains cohort retention as visits arrive.

The state store tracks each user's active months. Each batch contributes only its new user-month
pairs, which are added to a small table of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.times import month_start
from tillmark.operators import marketing
from tillmark.session import materialize
from tillmark.sources.store import Transaction, TableStore
from tillmark.streaming.runner import start_exactly_once_stream, track_members

RETENTION = "cohort_retention"

# Active accounts per cohort and month. A null month counts accounts active in any eligible month.
_COUNTS = "cohort_visitors"


def start_retention_stream(
    entries: DataFrame,
    users: DataFrame,
    store: TableStore,
    interval: str | None = None,
    min_account_id: int = marketing.FIRST_NON_TEST_ACCOUNT_ID,
) -> StreamingQuery:
    """Maintain ``cohort_retention`` from a stream of entries and a static table of accounts."""
    accounts = materialize(marketing.eligible_accounts(users, min_account_id))
    cohort_sizes = materialize(marketing.cohort_sizes(accounts))
    initial_counts = cohort_sizes.selectExpr(
        "cohort_month", "date(NULL) AS activity_month", "0 AS active_users"
    )

    def apply_batch(user_months: DataFrame, change: Transaction) -> None:
        deltas = _get_new_active_months(user_months, accounts).withColumn(
            "active_users", F.lit(1)
        )
        counts = materialize(
            change.get(_COUNTS, initial_counts)
            .unionByName(deltas)
            .groupBy("cohort_month", "activity_month")
            .agg(F.sum("active_users").alias("active_users"))
        )
        change.replace(
            {_COUNTS: counts, RETENTION: _compute_retention(counts, cohort_sizes)}
        )

    return start_exactly_once_stream(
        _track_user_months(entries), store, RETENTION, apply_batch, interval
    )


def _track_user_months(entries: DataFrame) -> DataFrame:
    """Emit a row per user and month in the batch, plus one per user with all months to date."""
    visits = entries.select("user_id", month_start("entry_at").alias("month")).dropna()
    months_seen = F.collect_set("seen").alias("seen")
    return track_members(
        visits.withColumn("seen", F.col("month")), "user_id", "month", months_seen
    )


def _get_new_active_months(user_months: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return a row per account and new eligible month, plus a null month if it had none before."""
    per_user = user_months.groupBy("user_id").agg(
        F.expr("collect_list(if(is_new, month, NULL)) AS new"),
        F.expr("flatten(collect_list(if(month IS NULL, seen, NULL))) AS seen"),
    )
    since_signup = per_user.join(accounts, "user_id").selectExpr(
        "cohort_month",
        "filter(new, month -> month >= cohort_month) AS new",
        "filter(seen, month -> month >= cohort_month) AS seen",
    )
    months_expr = "if(size(new) > 0 AND size(new) = size(seen), array_append(new, date(NULL)), new)"
    return since_signup.selectExpr(
        "cohort_month", f"explode({months_expr}) AS activity_month"
    )


def _compute_retention(counts: DataFrame, cohort_sizes: DataFrame) -> DataFrame:
    """Compute retention, keeping a zeroed null-month row for cohorts with never-active users."""
    retention = marketing.retention_table(counts, cohort_sizes)
    filtered = retention.filter(
        "activity_month IS NOT NULL OR active_users < cohort_size"
    )
    metric_columns = ("active_users", "retention_percent")
    return filtered.withColumns(
        {
            name: F.expr(f"if(activity_month IS NULL, tinyint(0), {name})")
            for name in metric_columns
        }
    )
