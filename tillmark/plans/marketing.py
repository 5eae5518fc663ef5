"""Marketing reports over ``platform_users``, ``user_entries`` and ``marketing_metrics``.

Accounts with an ID below ``first_account`` are test accounts. ``click_bounds`` holds the inclusive
upper bounds on total clicks for the low and medium activity segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators import marketing
from tillmark.operators.marketing import CLICK_BOUNDS, FIRST_NON_TEST_ACCOUNT_ID
from tillmark.session import materialize, run_concurrently
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, read_table, read_tables


def _load_account_totals(
    spark: SparkSession, source: Source, first_account: int
) -> DataFrame:
    metrics, users = read_tables(spark, source, "marketing_metrics", "platform_users")
    return marketing.account_totals(
        metrics, marketing.eligible_accounts(users, first_account)
    )


def _load_user_totals(spark: SparkSession, source: Source) -> DataFrame:
    return marketing.user_totals(read_table(spark, source, "marketing_metrics"))


def _load_non_test_accounts(
    spark: SparkSession, source: Source, first_account: int
) -> DataFrame:
    return marketing.non_test_accounts(read_table(spark, source, "platform_users"))


def user_marketing_totals(
    spark: SparkSession, source: Source, first_account: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Sum impressions, clicks, leads, purchases, spend and revenue per active account."""
    return marketing.account_performance(
        _load_account_totals(spark, source, first_account)
    )


def cohort_conversions(
    spark: SparkSession, source: Source, first_account: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Compute seven conversion rates per registration cohort to show funnel drop-off."""
    return marketing.cohort_conversions(
        _load_account_totals(spark, source, first_account)
    )


def cohort_engagement(
    spark: SparkSession, source: Source, first_account: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Compute mean time on site, pages per session and bounce rate per registration cohort."""
    return marketing.cohort_engagement(
        _load_account_totals(spark, source, first_account)
    )


def cohort_sessions(
    spark: SparkSession, source: Source, first_account: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Return total sessions, unique users and average sessions per user for each cohort."""
    entries, users = read_tables(spark, source, "user_entries", "platform_users")
    visits = entries.withColumn("visits", F.lit(1))
    return marketing.cohort_sessions(
        visits, marketing.eligible_accounts(users, first_account)
    )


def click_segments(
    spark: SparkSession, source: Source, click_bounds: Sequence[int] = CLICK_BOUNDS
) -> DataFrame:
    """Return each user's total clicks, click quartile and segment (low, medium or high)."""
    return marketing.click_segments(_load_user_totals(spark, source), click_bounds)


def cohort_segment_counts(
    spark: SparkSession,
    source: Source,
    first_account: int = FIRST_NON_TEST_ACCOUNT_ID,
    click_bounds: Sequence[int] = CLICK_BOUNDS,
) -> DataFrame:
    """Count low, medium and high activity accounts per cohort."""
    totals = _load_account_totals(spark, source, first_account)
    return marketing.cohort_segment_counts(totals, click_bounds)


def cohort_retention(
    spark: SparkSession, source: Source, first_account: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Compute monthly retention rates per cohort."""
    entries, users = read_tables(spark, source, "user_entries", "platform_users")
    visits = marketing.monthly_visits(entries)
    return marketing.cohort_retention(
        visits, marketing.eligible_accounts(users, first_account)
    )


def active_user_share(
    spark: SparkSession, source: Source, first_account: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Return the count and percentage of active and inactive accounts."""
    return marketing.active_share(_load_non_test_accounts(spark, source, first_account))


def new_users_by_month(
    spark: SparkSession, source: Source, first_account: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Count registrations per calendar month, including inactive accounts."""
    accounts = _load_non_test_accounts(spark, source, first_account)
    return marketing.registrations(accounts).drop("active_accounts")


def aov_roi(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average order value and return on spend over all marketing records."""
    metrics = read_table(spark, source, "marketing_metrics")
    column_renames = {
        name: f"total_{name}" for name in ("purchases", "spent", "revenue")
    }
    return marketing.overall_aov_roi(metrics.withColumnsRenamed(column_renames))


def segment_aov_roi(
    spark: SparkSession,
    source: Source,
    first_account: int = FIRST_NON_TEST_ACCOUNT_ID,
    click_bounds: Sequence[int] = CLICK_BOUNDS,
) -> DataFrame:
    """Compute average order value and return on spend per cohort and click segment."""
    return marketing.aov_roi_by_segment(
        _load_account_totals(spark, source, first_account), click_bounds
    )


def marketing_report_suite(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    first_account: int = FIRST_NON_TEST_ACCOUNT_ID,
    click_bounds: Sequence[int] = CLICK_BOUNDS,
) -> DataFrame:
    """Publish all nine marketing reports in one commit and return a scorecard per cohort.

    ``marketing_metrics`` and ``user_entries`` are each scanned once. The scorecard is built from
    the published reports, so it is always consistent with them.
    """
    users, entries, metrics = read_tables(
        spark, source, "platform_users", "user_entries", "marketing_metrics"
    )
    non_test_accounts = marketing.non_test_accounts(users, first_account)
    eligible_accounts = marketing.eligible_accounts(users, first_account)
    flagged_accounts = eligible_accounts.withColumn("is_eligible", F.lit(True))
    shared_dfs = (
        marketing.user_totals(metrics).join(flagged_accounts, "user_id", "left"),
        marketing.monthly_visits(entries),
        marketing.registrations(non_test_accounts),
    )
    all_totals, visits, registrations = run_concurrently(
        spark, [partial(materialize, df) for df in shared_dfs]
    )
    eligible_totals = all_totals.filter("is_eligible")

    reports = TableStore(spark, destination).publish(
        {
            "user_totals": marketing.account_performance(eligible_totals),
            "conversions": marketing.cohort_conversions(eligible_totals),
            "engagement": marketing.cohort_engagement(eligible_totals),
            "sessions": marketing.cohort_sessions(visits, eligible_accounts),
            "click_segments": marketing.cohort_segment_counts(
                eligible_totals, click_bounds
            ),
            "retention": marketing.cohort_retention(visits, eligible_accounts),
            "active_share": marketing.active_share(non_test_accounts),
            "new_users": registrations.drop("active_accounts"),
            "aov_roi": marketing.overall_aov_roi(all_totals),
        }
    )
    return marketing.cohort_scorecard(
        registrations, reports["conversions"], reports["sessions"], reports["retention"]
    )
