"""Marketplace dashboard metrics: shopper demographics and purchasing behavior."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import finite_or_null, percent, ratio, total
from tillmark.functions.times import TimeLike, in_time_range
from tillmark.operators.distributions import monthly_counts, value_shares
from tillmark.operators.joins import semi_join_parent_keys, with_totals
from tillmark.operators.ordering import rank_rows, top_rows

AGE_BAND_YEARS = 10


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. The period is half-open, ages are inclusive, and ``None`` is no limit."""

    start: TimeLike | None = None
    end: TimeLike | None = None
    min_age: float | None = None
    max_age: float | None = None
    professions: Sequence[str] | None = None

    def shoppers(self, shoppers: DataFrame) -> DataFrame:
        """Filter shoppers by age and profession."""
        if self.min_age is not None:
            shoppers = shoppers.filter(finite_or_null("age") >= self.min_age)
        if self.max_age is not None:
            shoppers = shoppers.filter(finite_or_null("age") <= self.max_age)
        if self.professions is not None:
            shoppers = shoppers.filter(F.col("profession").isin(*self.professions))
        return shoppers

    def in_period(self, purchases: DataFrame) -> DataFrame:
        """Filter purchases by period. Null dates are kept only when no period is set."""
        return purchases.filter(in_time_range("purchase_date", self.start, self.end))

    def purchases(self, purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
        """Filter purchases by period, and by shopper if an age or profession filter is set."""
        period_purchases = self.in_period(purchases)
        if self.min_age is None and self.max_age is None and self.professions is None:
            return period_purchases
        return semi_join_parent_keys(
            period_purchases, "user_id", self.shoppers(shoppers).select("id")
        )


def _age_band(width: int) -> Column:
    return F.try_multiply(F.floor(finite_or_null("age") / width), F.lit(width)).alias(
        "age_band"
    )


def age_distribution(shoppers: DataFrame, width: int = AGE_BAND_YEARS) -> DataFrame:
    """Count shoppers per age band, labeled by its lower bound. Unknown ages form a null band."""
    return shoppers.groupBy(_age_band(width)).agg(F.count("*").alias("user_count"))


def profession_distribution(shoppers: DataFrame) -> DataFrame:
    """Return the count and percentage of shoppers per profession."""
    return value_shares(shoppers, "profession").toDF(
        "profession", "user_count", "user_percent"
    )


def signup_trend(shoppers: DataFrame) -> DataFrame:
    """Count new and cumulative shoppers for every month from the first sign-up to the last."""
    monthly_signups = monthly_counts(shoppers, "join_date", "new_users")
    return rank_rows(monthly_signups, ["month_end"], running=["new_users"]).rows.select(
        "month_end", "new_users", F.col("running_new_users").alias("total_users")
    )


def shopper_spend(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per shopper with ``total_amount``, null only if they have no purchases."""
    spend = purchases.groupBy("user_id").agg(total("amount").alias("total_amount"))
    return shoppers.join(spend.withColumnRenamed("user_id", "id"), "id", "left")


def buyer_kpis(spend: DataFrame) -> DataFrame:
    """Summarize :func:`shopper_spend` in one row: shoppers, buyers and mean spend per buyer."""
    buyer_count_sql = "count(total_amount)"
    return spend.agg(
        F.count("*").alias("total_users"),
        F.expr(buyer_count_sql).alias("active_users"),
        percent(buyer_count_sql, "count(*)").alias("buyer_percent"),
        ratio("sum(total_amount)", buyer_count_sql).alias("spend_per_buyer"),
    )


def age_profession_segments(spend: DataFrame, width: int = AGE_BAND_YEARS) -> DataFrame:
    """Return shoppers, buyers and revenue of :func:`shopper_spend` per age band and profession."""
    return spend.groupBy(_age_band(width), "profession").agg(
        F.count("*").alias("user_count"),
        F.count("total_amount").alias("buyers"),
        total("total_amount").alias("revenue"),
    )


def top_buyers(spend: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` buyers of :func:`shopper_spend` by spend, breaking ties by lowest id."""
    buyers = spend.filter(F.col("total_amount").isNotNull())
    buyer_totals = buyers.select(F.col("id").alias("user_id"), "name", "total_amount")
    return top_rows(buyer_totals, [F.desc("total_amount"), "user_id"], k)


def purchase_kpis(purchases: DataFrame) -> DataFrame:
    """Return one row with the purchase count, total amount and mean of the non-null amounts."""
    return purchases.agg(
        F.count("*").alias("purchase_count"),
        total("amount").alias("total_amount"),
        ratio("sum(amount)", "count(amount)").alias("avg_amount"),
    )


def category_distribution(purchases: DataFrame) -> DataFrame:
    """Return purchase count and revenue per category (including null), with percent of total."""
    categories = purchases.groupBy("category").agg(
        F.count("*").alias("purchase_count"), total("amount").alias("revenue")
    )
    totals = {"all_purchases": "sum(purchase_count)", "all_revenue": "sum(revenue)"}
    return with_totals(categories, **totals).select(
        "category",
        "purchase_count",
        percent("purchase_count", "all_purchases").alias("purchase_percent"),
        "revenue",
        percent("revenue", "all_revenue").alias("revenue_percent"),
    )


def headline_kpis(spend: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row with :func:`buyer_kpis` and the total and mean from :func:`purchase_kpis`."""
    amounts = (
        purchase_kpis(purchases).select(F.struct("total_amount", "avg_amount")).scalar()
    )
    kpis = buyer_kpis(spend)
    return kpis.select("*", amounts.alias("amounts")).select(*kpis.columns, "amounts.*")
