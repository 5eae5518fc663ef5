"""Funnel, engagement and retention metrics by registration cohort.

Marketing records and visits are aggregated per user before being joined to accounts. This limits
the join input to a few rows per user, so users with many records do not skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import rounded_percent, rounded_ratio
from tillmark.functions.text import bucketize
from tillmark.functions.times import format_duration, month_start
from tillmark.operators.joins import with_totals
from tillmark.operators.ordering import with_ntile

# Accounts with a lower id are platform test accounts.
FIRST_NON_TEST_ACCOUNT_ID = 94

# Inclusive upper bounds on clicks for the low and medium activity segments.
CLICK_BOUNDS = (290, 535)
CLICK_SEGMENTS = ("low", "medium", "high")

# Maps each conversion rate to its (numerator, denominator) funnel stages.
CONVERSIONS = {
    "ctr": ("clicks", "impressions"),
    "cr1": ("leads", "clicks"),
    "purchases_per_click": ("purchases", "clicks"),
    "vcr": ("valid_leads", "leads"),
    "purchases_per_lead": ("purchases", "leads"),
    "valid_leads_per_click": ("valid_leads", "clicks"),
    "cr2": ("purchases", "valid_leads"),
}

_FUNNEL_COLUMNS = ("impressions", "clicks", "leads", "valid_leads", "purchases")
_MONEY_COLUMNS = ("spent", "revenue")
_ENGAGEMENT_COLUMNS = ("time_on_site_sec", "pages_per_session", "bounce_rate_percent")


def non_test_accounts(
    users: DataFrame, first_id: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Return ``user_id``, ``cohort_month`` and ``is_active`` for all non-test accounts."""
    accounts = users.filter(F.col("id") >= first_id).withColumn(
        "cohort_month", month_start("date_joined")
    )
    return accounts.selectExpr("id AS user_id", "cohort_month", "is_active")


def eligible_accounts(
    users: DataFrame, first_id: int = FIRST_NON_TEST_ACCOUNT_ID
) -> DataFrame:
    """Return active non-test accounts for cohort reports. A null join date gives a null cohort."""
    return non_test_accounts(users, first_id).filter("is_active = 1").drop("is_active")


def cohort_label(month_col: str = "cohort_month") -> Column:
    """Format the cohort month as ``yyyy-MM``, aliased to ``cohort``."""
    return F.expr(f"left(string({month_col}), 7) AS cohort")


def user_totals(metrics: DataFrame) -> DataFrame:
    """Sum each metric per ``user_id`` and include the non-null counts needed for averages.

    A sum is null if all its inputs are null. Spark prunes columns that are unused downstream.
    """
    aggregates = [
        *(
            f"sum({name}) AS total_{name}"
            for name in (*_FUNNEL_COLUMNS, *_ENGAGEMENT_COLUMNS)
        ),
        *(
            f"cast(sum({name}) AS decimal(38,2)) AS total_{name}"
            for name in _MONEY_COLUMNS
        ),
        *(f"count({name}) AS count_{name}" for name in _ENGAGEMENT_COLUMNS),
    ]
    return metrics.groupBy("user_id").agg(*map(F.expr, aggregates))


def account_totals(metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join :func:`user_totals` to ``accounts`` to add each user's cohort."""
    return user_totals(metrics).join(accounts, "user_id")


def monthly_visits(entries: DataFrame) -> DataFrame:
    """Count ``visits`` per ``user_id`` and ``activity_month`` (null for undated entries)."""
    month = month_start("entry_at").alias("activity_month")
    return entries.groupBy("user_id", month).agg(F.count("*").alias("visits"))


def account_performance(totals: DataFrame) -> DataFrame:
    """Select per-account funnel counts, spend and revenue from :func:`account_totals`."""
    metric_names = ("impressions", "clicks", "leads", "purchases", *_MONEY_COLUMNS)
    return totals.select("user_id", *(f"total_{name}" for name in metric_names))


def cohort_conversions(totals: DataFrame) -> DataFrame:
    """Compute conversion percentages per cohort as ratios of sums, not averages of ratios."""
    sums = totals.groupBy("cohort_month").agg(
        *(F.expr(f"sum(total_{stage}) AS {stage}") for stage in _FUNNEL_COLUMNS)
    )
    rates = [
        rounded_percent(*stages).alias(rate) for rate, stages in CONVERSIONS.items()
    ]
    return sums.select(cohort_label(), *rates)


def cohort_engagement(totals: DataFrame) -> DataFrame:
    """Average time on site, pages per session and bounce rate over cohort records, unweighted."""

    def rounded_mean(name: str, scale: int) -> Column:
        return rounded_ratio(f"sum(total_{name})", f"sum(count_{name})", scale)

    means = totals.groupBy("cohort_month").agg(
        rounded_mean("time_on_site_sec", 0).alias("seconds"),
        rounded_mean("pages_per_session", 2)
        .cast("decimal(9,2)")
        .alias("avg_pages_per_session"),
        rounded_mean("bounce_rate_percent", 2)
        .cast("decimal(5,2)")
        .alias("avg_bounce_rate"),
    )
    time_on_site = format_duration("seconds").alias("avg_time_on_site")
    return means.select(
        cohort_label(), time_on_site, "avg_pages_per_session", "avg_bounce_rate"
    )


def cohort_sessions(visits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate per-user ``visits`` into sessions, unique users and sessions per user by cohort."""
    user_visits = visits.groupBy("user_id").agg(F.sum("visits").alias("visits"))
    cohorts = (
        user_visits.join(accounts, "user_id")
        .groupBy("cohort_month")
        .agg(
            F.sum("visits").alias("total_sessions"), F.count("*").alias("unique_users")
        )
    )
    avg_visits = rounded_ratio("total_sessions", "unique_users")
    return cohorts.select(
        cohort_label(),
        "total_sessions",
        "unique_users",
        avg_visits.alias("avg_sessions_per_user"),
    )


def _segment(bounds: Sequence[int]) -> Column:
    return bucketize(F.col("total_clicks"), bounds, CLICK_SEGMENTS).alias("segment")


def click_segments(
    totals: DataFrame, bounds: Sequence[int] = CLICK_BOUNDS
) -> DataFrame:
    """Assign each user a click quartile and a fixed-bound segment. Null clicks map to 'high'."""
    order_by = [F.asc_nulls_last("total_clicks"), F.asc_nulls_last("user_id")]
    quartiles = with_ntile(
        totals.select("user_id", "total_clicks"), order_by, 4, "click_quartile"
    )
    return quartiles.select("*", _segment(bounds))


def cohort_segment_counts(
    totals: DataFrame, bounds: Sequence[int] = CLICK_BOUNDS
) -> DataFrame:
    """Count accounts per cohort and click segment."""
    return aov_roi_by_segment(totals, bounds).select("cohort", "segment", "user_count")


def _spend_sums() -> list[Column]:
    return [
        F.expr(f"sum(total_{name}) AS total_{name}")
        for name in ("purchases", *_MONEY_COLUMNS)
    ]


def _aov_roi_columns() -> list[Column]:
    def revenue_per(divisor: str) -> Column:
        zero_divisor_fallback = F.expr(f"if({divisor} = 0, 0BD, NULL)")
        return F.coalesce(
            rounded_ratio("total_revenue", divisor), zero_divisor_fallback
        )

    return [
        revenue_per("total_purchases").alias("aov"),
        revenue_per("total_spent").alias("roi"),
    ]


def overall_aov_roi(totals: DataFrame) -> DataFrame:
    """Return one row with revenue per purchase (``aov``) and per unit of spend (``roi``).

    Each ratio is 0 when its divisor is zero.
    """
    return totals.agg(*_spend_sums()).select(*_aov_roi_columns())


def aov_roi_by_segment(
    totals: DataFrame, bounds: Sequence[int] = CLICK_BOUNDS
) -> DataFrame:
    """Compute :func:`overall_aov_roi` and its underlying sums per cohort and click segment."""
    sums = totals.groupBy("cohort_month", _segment(bounds)).agg(
        F.count("*").alias("user_count"), *_spend_sums()
    )
    return sums.select(cohort_label(), *sums.columns[1:], *_aov_roi_columns())


def cohort_sizes(accounts: DataFrame) -> DataFrame:
    """Count accounts per ``cohort_month`` as ``cohort_size``."""
    return accounts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))


def cohort_retention(visits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort, starting from its registration month.

    ``visits`` is the output of :func:`monthly_visits`. A cohort with users who never visit gets an
    extra row with a null month and zero active users. Months with no visits are omitted.
    """
    user_months = visits.selectExpr("user_id AS visitor", "activity_month")
    join_condition = F.expr("visitor = user_id AND activity_month >= cohort_month")
    active_counts = (
        accounts.join(user_months, join_condition, "left")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("visitor").alias("active_users"))
    )
    return retention_table(active_counts, cohort_sizes(accounts))


def retention_table(active_counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute ``active_users`` per cohort and month as a percentage of :func:`cohort_sizes`."""
    size_lookup = sizes.withColumnRenamed("cohort_month", "sized_month")
    retention_pct = rounded_percent("active_users", "cohort_size").cast("decimal(5,2)")
    return active_counts.join(
        size_lookup, F.expr("cohort_month <=> sized_month")
    ).select(
        "cohort_month",
        "activity_month",
        "active_users",
        "cohort_size",
        retention_pct.alias("retention_percent"),
    )


def active_share(accounts: DataFrame) -> DataFrame:
    """Return the count and percentage of active and inactive :func:`non_test_accounts`.

    Any ``is_active`` value other than 1, including null, is treated as inactive.
    """
    status = (
        F.when(F.col("is_active") == 1, "active").otherwise("inactive").alias("status")
    )
    counts = accounts.groupBy(status).agg(F.count("*").alias("user_count"))
    user_pct = rounded_percent("user_count", "accounts").cast("decimal(5,2)")
    return with_totals(counts, accounts="sum(user_count)").select(
        "status", "user_count", user_pct.alias("user_percent")
    )


def registrations(accounts: DataFrame) -> DataFrame:
    """Count new :func:`non_test_accounts` per ``join_month``, and how many of them are active."""
    return accounts.groupBy(F.col("cohort_month").alias("join_month")).agg(
        F.count("*").alias("new_users"),
        F.count_if(F.col("is_active") == 1).alias("active_accounts"),
    )


def cohort_scorecard(
    signups: DataFrame,
    conversions: DataFrame,
    sessions: DataFrame,
    retention: DataFrame,
) -> DataFrame:
    """Join conversion, session and retention metrics to each cohort in :func:`registrations`."""
    next_month = retention.filter("activity_month = add_months(cohort_month, 1)")
    scorecard = signups.select(
        cohort_label("join_month"), "new_users", "active_accounts"
    )
    for report in (
        conversions,
        sessions,
        next_month.select(cohort_label(), "active_users"),
    ):
        metrics = report.withColumnRenamed("cohort", "reported")
        scorecard = scorecard.join(metrics, F.expr("cohort <=> reported"), "left").drop(
            "reported"
        )

    retained_users_sql = "if(cohort IS NULL, NULL, coalesce(active_users, 0))"
    retention_pct = rounded_percent(retained_users_sql, "active_accounts").cast(
        "decimal(5,2)"
    )
    return scorecard.select(
        "cohort",
        "new_users",
        "active_accounts",
        "ctr",
        "cr1",
        "cr2",
        F.coalesce("total_sessions", F.lit(0)).alias("total_sessions"),
        retention_pct.alias("next_month_retention"),
    )
