"""ABC, XYZ and RFM segmentation of categories and buyers based on marketplace purchases.

``abc_limits`` are the cumulative share thresholds for classes A and B, ``xyz_limits`` the maximum
coefficients of variation for X and Y, and ``bins`` the number of score bins per RFM metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.numbers import parse_amount, total
from tillmark.operators import assortment, cleaning, quality, rfm
from tillmark.operators.assortment import REVENUE_LIMITS, XYZ_LIMITS, AbcRule
from tillmark.operators.imputation import impute_medians
from tillmark.operators.joins import semi_join_parent_keys
from tillmark.plans.sheets import SHEET_DATE, known_shopper_ids
from tillmark.session import materialize, run_concurrently
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, open_source, read_table, read_tables

_XYZ_COLUMNS = ("avg_revenue", "std_revenue", "cv", "xyz")
_CLASS_COLUMNS = (
    "category",
    "revenue",
    "running_share",
    "abc",
    *_XYZ_COLUMNS,
    "abc_xyz",
)


def _monthly_category_revenue(
    purchases: DataFrame, pool_years: bool = True
) -> DataFrame:
    return assortment.monthly_revenue(
        purchases, "category", "purchase_date", "amount", pool_years
    )


def _pareto_points(classes: DataFrame) -> DataFrame:
    return classes.select(
        "category",
        "revenue",
        F.col("position").cast("int"),
        F.col("key_share").alias("category_share"),
        "running_revenue",
        F.col("running_share").alias("revenue_share"),
    )


def _class_shares(classes: DataFrame) -> DataFrame:
    shares = assortment.class_shares(classes)
    return shares.toDF("scheme", "class_code", "categories", "category_percent")


def category_month_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot category revenue by month of the year to show seasonality."""
    monthly = _monthly_category_revenue(read_table(spark, source, "purchases"))
    return assortment.month_matrix(monthly, "category")


def pareto_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pareto curve of cumulative revenue share against the share of categories."""
    totals = assortment.revenue_by(
        read_table(spark, source, "purchases"), "category", "amount"
    )
    return _pareto_points(assortment.abc_classify(totals, "category"))


def xyz_by_calendar_month(
    spark: SparkSession, source: Source, xyz_limits: Sequence[float] = XYZ_LIMITS
) -> DataFrame:
    """Assign XYZ classes to categories using revenue grouped by year and month."""
    dated_purchases = read_table(spark, source, "purchases").filter(
        "purchase_date IS NOT NULL"
    )
    monthly = _monthly_category_revenue(dated_purchases, pool_years=False)
    classes = assortment.xyz_classify(monthly, "category", xyz_limits)
    return classes.select("category", "months", *_XYZ_COLUMNS)


def category_classes(
    spark: SparkSession,
    source: Source,
    abc_limits: Sequence[float] = REVENUE_LIMITS,
    xyz_limits: Sequence[float] = XYZ_LIMITS,
) -> DataFrame:
    """Return each category's ABC (revenue), XYZ (variability) and combined class."""
    monthly = _monthly_category_revenue(read_table(spark, source, "purchases"))
    return assortment.abc_xyz(monthly, "category", abc_limits, xyz_limits).select(
        *_CLASS_COLUMNS
    )


def abc_xyz_class_shares(
    spark: SparkSession,
    source: Source,
    abc_limits: Sequence[float] = REVENUE_LIMITS,
    xyz_limits: Sequence[float] = XYZ_LIMITS,
) -> DataFrame:
    """Return the count and percentage of categories in each ABC, XYZ and combined class."""
    return _class_shares(category_classes(spark, source, abc_limits, xyz_limits))


def abc_xyz_analysis(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of: str = SHEET_DATE,
    abc_limits: Sequence[float] = REVENUE_LIMITS,
    xyz_limits: Sequence[float] = XYZ_LIMITS,
) -> DataFrame:
    """Run the ABC/XYZ analysis, publish the results and return the category classes.

    The published tables also include an input profile, the Pareto curve, monthly revenue
    and the share of categories in each class.
    """
    purchases = read_table(spark, source, "purchases")

    def build_reports() -> dict[str, DataFrame]:
        monthly = materialize(_monthly_category_revenue(purchases))
        classes = assortment.abc_xyz(monthly, "category", abc_limits, xyz_limits)
        return {
            "category_classes": classes.select(*_CLASS_COLUMNS),
            "pareto_curve": _pareto_points(classes),
            "month_matrix": assortment.month_matrix(monthly, "category"),
            "class_shares": _class_shares(classes),
        }

    with TableStore(spark, destination).change() as txn:
        checks = {"purchases_profile": quality.profile(purchases, as_of)}
        run_concurrently(
            spark, [lambda: txn.replace(checks), lambda: txn.replace(build_reports())]
        )
    return txn["category_classes"]


def buyer_abc(
    spark: SparkSession, source: Source, abc_limits: Sequence[float] = REVENUE_LIMITS
) -> DataFrame:
    """Compute ABC classes and the Pareto curve for all buyers, ranked by revenue."""
    totals = assortment.revenue_by(
        read_table(spark, source, "purchases"), "user_id", "amount"
    )
    classes = assortment.abc_classify(totals, "user_id", rule=AbcRule(*abc_limits))
    buyer_share = F.col("key_share").alias("buyer_share")
    return classes.select(
        "user_id", "revenue", "position", buyer_share, "running_share", "abc"
    )


def raw_to_category_abc(
    spark: SparkSession, source: Source, abc_limits: Sequence[float] = REVENUE_LIMITS
) -> DataFrame:
    """Compute each category's ABC class and count of imputed amounts from raw purchases."""
    flagged_purchases = read_table(spark, source, "purchases_raw").select(
        "id",
        cleaning.normalize_category().alias("category"),
        "amount",
        parse_amount("amount").isNull().alias("filled"),
    )
    totals = (
        impute_medians(flagged_purchases, ["amount"], cleaning.read_amounts)
        .distinct()
        .groupBy("category")
        .agg(
            total("amount").alias("revenue"),
            F.count_if("filled").alias("filled_amounts"),
        )
    )
    classes = assortment.abc_classify(totals, "category", rule=AbcRule(*abc_limits))
    return classes.select(*totals.columns, "running_share", "abc")


def rfm_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute days since last purchase, purchase count and total spend for each known buyer."""
    return rfm.rfm_metrics(*read_tables(spark, source, "purchases", "shoppers"))


def raw_to_rfm_metrics(
    spark: SparkSession, source: Source, as_of: str = SHEET_DATE
) -> DataFrame:
    """Clean and deduplicate raw purchases, then compute RFM metrics for each known buyer."""
    tables = open_source(spark, source)
    purchases = (
        cleaning.clean_purchases(tables["purchases_raw"], as_of)
        .drop("category")
        .distinct()
    )
    return rfm.rfm_metrics(purchases, known_shopper_ids(tables))


def scored_buyers(
    spark: SparkSession, source: Source, bins: int = rfm.BINS
) -> DataFrame:
    """Return each known buyer's RFM scores (1 to ``bins``), RFM code and action group."""
    return rfm.with_action_groups(
        rfm.rfm_scores(rfm_metrics(spark, source), bins), bins
    )


def rfm_distribution(
    spark: SparkSession, source: Source, bins: int = rfm.BINS
) -> DataFrame:
    """Count buyers per RFM code, most frequent first."""
    return rfm.code_distribution(scored_buyers(spark, source, bins))


def rfm_groups(spark: SparkSession, source: Source, bins: int = rfm.BINS) -> DataFrame:
    """Summarize each action group's size, revenue and purchase behavior for campaign sizing."""
    return rfm.group_summary(scored_buyers(spark, source, bins))


def approx_rfm_scores(
    spark: SparkSession, source: Source, bins: int = rfm.BINS
) -> DataFrame:
    """Compute RFM scores from approximate quantiles, which need fewer scans on large datasets."""
    return rfm.rfm_scores(rfm_metrics(spark, source), bins, approximate=True)


def rfm_analysis(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of: str = SHEET_DATE,
    bins: int = rfm.BINS,
) -> DataFrame:
    """Assign RFM scores and an action group to each known buyer, then publish and return them.

    The published tables also include a profile of their purchases and buyer counts per RFM code.
    """
    purchases, shoppers = read_tables(spark, source, "purchases", "shoppers")

    def build_reports() -> dict[str, DataFrame]:
        buyers = scored_buyers(
            spark, {"purchases": purchases, "shoppers": shoppers}, bins
        )
        return {
            "scored_buyers": buyers,
            "buyers_per_code": rfm.code_distribution(buyers),
        }

    with TableStore(spark, destination).change() as txn:
        matched_purchases = semi_join_parent_keys(
            purchases, "user_id", shoppers.select("id")
        )
        checks = {"scored_purchases_profile": quality.profile(matched_purchases, as_of)}
        run_concurrently(
            spark, [lambda: txn.replace(checks), lambda: txn.replace(build_reports())]
        )
    return txn["scored_buyers"]
