"""Marketplace dashboard datasets, built from the ``shoppers`` and ``purchases`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import dashboard, distributions
from tillmark.operators.dashboard import AGE_BAND_YEARS, Filters
from tillmark.session import materialize
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, read_table, read_tables


def _load_shopper_spend(spark: SparkSession, source: Source) -> DataFrame:
    return dashboard.shopper_spend(*read_tables(spark, source, "shoppers", "purchases"))


def age_distribution(
    spark: SparkSession, source: Source, width: int = AGE_BAND_YEARS
) -> DataFrame:
    """Count shoppers per age band of ``width`` years."""
    return dashboard.age_distribution(read_table(spark, source, "shoppers"), width)


def profession_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of shoppers per profession."""
    return dashboard.profession_distribution(read_table(spark, source, "shoppers"))


def signup_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return new and cumulative shopper signups per month."""
    return dashboard.signup_trend(read_table(spark, source, "shoppers"))


def buyer_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shopper count, buyer count and percentage, and average spend per buyer."""
    return dashboard.buyer_kpis(_load_shopper_spend(spark, source))


def age_profession_segments(
    spark: SparkSession,
    source: Source,
    width: int = AGE_BAND_YEARS,
    min_age: float | None = None,
    max_age: float | None = None,
    professions: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate shoppers, buyers and revenue by age band and profession, with optional filters."""
    filters = Filters(min_age=min_age, max_age=max_age, professions=professions)
    return dashboard.age_profession_segments(
        filters.shoppers(_load_shopper_spend(spark, source)), width
    )


def purchase_kpis(
    spark: SparkSession,
    source: Source,
    start: str = "2024-01-01",
    end: str = "2025-01-01",
) -> DataFrame:
    """Return the count, total amount and mean amount of purchases in ``[start, end)``."""
    purchases = read_table(spark, source, "purchases")
    return dashboard.purchase_kpis(Filters(start, end).in_period(purchases))


def category_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchase count and revenue per category, with their percentages of the total."""
    return dashboard.category_distribution(read_table(spark, source, "purchases"))


def approx_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate purchase amount quartiles per category in a single pass using sketches."""
    quartiles = distributions.approx_quartiles(
        read_table(spark, source, "purchases"), "category", "amount"
    )
    return quartiles.withColumnsRenamed(
        {"min_value": "min_amount", "max_value": "max_amount"}
    )


def top_buyers(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top ``k`` shoppers by total spend."""
    return dashboard.top_buyers(_load_shopper_spend(spark, source), k)


def marketplace_dashboard(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    start: str | None = None,
    end: str | None = None,
    min_age: float | None = None,
    max_age: float | None = None,
    professions: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh all dashboard datasets in one commit and return the headline KPIs.

    The date range filters purchases. Age and profession filter both shoppers and their purchases.
    """
    filters = Filters(start, end, min_age, max_age, professions)
    all_shoppers, all_purchases = read_tables(spark, source, "shoppers", "purchases")
    shoppers = filters.shoppers(all_shoppers).drop("city")
    purchases = filters.purchases(all_purchases, all_shoppers)
    spend = materialize(
        dashboard.shopper_spend(shoppers, filters.in_period(all_purchases))
    )
    datasets = TableStore(spark, destination).publish(
        {
            "signup_trend": lambda: dashboard.signup_trend(shoppers),
            "cards": dashboard.headline_kpis(spend, purchases),
            "ages": dashboard.age_distribution(shoppers),
            "professions": dashboard.profession_distribution(shoppers),
            "segments": dashboard.age_profession_segments(spend),
            "categories": dashboard.category_distribution(purchases),
            "top_buyers": dashboard.top_buyers(spend),
        }
    )
    return datasets["cards"]
