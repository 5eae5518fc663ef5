"""Grocery sales reports built from ``order_lines`` and ``products``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import assortment, quality, retail
from tillmark.operators.assortment import ASSORTMENT_LIMITS, REVENUE_LIMITS, XYZ_LIMITS
from tillmark.session import materialize
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, read_table, read_tables

# Default report date and category (cheeses).
RECEIPT_DAY = "2022-01-13"
PROMO_CATEGORY = "Сыры"


def _read_product_sales(spark: SparkSession, source: Source) -> DataFrame:
    return retail.product_sales(*read_tables(spark, source, "order_lines", "products"))


def category_units(spark: SparkSession, source: Source) -> DataFrame:
    """Rank categories by units sold, with the best seller in position 1."""
    return retail.ranked_units(_read_product_sales(spark, source), "category")


def subcategory_units(spark: SparkSession, source: Source) -> DataFrame:
    """Rank (category, subcategory) pairs by units sold across the whole assortment."""
    return retail.ranked_units(
        _read_product_sales(spark, source), "category", "subcategory"
    )


def category_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's margin as an amount and as a percentage of its revenue."""
    metrics = retail.category_metrics(_read_product_sales(spark, source))
    return metrics.select("category", "revenue", "margin", "margin_percent")


def promo_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each category's units sold below the regular price."""
    return retail.category_metrics(_read_product_sales(spark, source)).select(
        "category", "promo_share"
    )


def promo_split(
    spark: SparkSession, source: Source, category: str = PROMO_CATEGORY
) -> DataFrame:
    """Split the units sold in ``category`` into promotional and regular sales."""
    return retail.promo_split(_read_product_sales(spark, source), category)


def average_receipt(
    spark: SparkSession, source: Source, day: str = RECEIPT_DAY
) -> DataFrame:
    """Compute the receipt count and average receipt total for ``day``."""
    return retail.average_receipt(read_table(spark, source, "order_lines"), day)


def daily_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the receipt count, revenue and average receipt total per day."""
    return retail.daily_receipts(read_table(spark, source, "order_lines"))


def subcategory_abc(
    spark: SparkSession, source: Source, abc_limits: Sequence[float] = ASSORTMENT_LIMITS
) -> DataFrame:
    """Assign each subcategory a code combining its ABC classes by units and by revenue."""
    return retail.subcategory_abc(_read_product_sales(spark, source), abc_limits)


def product_abc_xyz(
    spark: SparkSession,
    source: Source,
    abc_limits: Sequence[float] = REVENUE_LIMITS,
    xyz_limits: Sequence[float] = XYZ_LIMITS,
) -> DataFrame:
    """Classify products by revenue share (ABC) and variability (XYZ) for inventory planning."""
    lines = read_table(spark, source, "order_lines")
    lines_with_revenue = lines.selectExpr("*", f"{retail.LINE_REVENUE} AS paid")
    monthly = assortment.monthly_revenue(
        lines_with_revenue, "product_id", "accepted_at", "paid"
    )
    classes = assortment.abc_xyz(monthly, "product_id", abc_limits, xyz_limits)
    return classes.select("product_id", "revenue", "abc", "cv", "xyz")


def approx_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Profile ``order_lines`` in a single scan, with approximate distinct counts per column."""
    return quality.quick_profile(read_table(spark, source, "order_lines"))


def unlisted_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find sold products missing from ``products`` and therefore excluded from category reports."""
    lines, products = read_tables(spark, source, "order_lines", "products")
    return quality.check_foreign_key(lines, "product_id", products.select("product_id"))


def retail_sales_report(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    day: str = RECEIPT_DAY,
    category: str = PROMO_CATEGORY,
    abc_limits: Sequence[float] = ASSORTMENT_LIMITS,
) -> DataFrame:
    """Publish the retail report and return its ``category_sales`` table.

    The report also includes units and ABC classes per subcategory, the average receipt for ``day``
    and the promotional split for ``category``.
    """
    lines, products = read_tables(spark, source, "order_lines", "products")
    receipt_stats = retail.average_receipt(lines, day)
    sales = materialize(retail.product_sales(lines, products))
    report = TableStore(spark, destination).publish(
        {
            "category_sales": lambda: retail.category_report(sales),
            "subcategory_units": lambda: retail.ranked_units(
                sales, "category", "subcategory"
            ),
            "subcategory_abc": lambda: retail.subcategory_abc(sales, abc_limits),
            "average_receipt": receipt_stats,
            "promo_split": retail.promo_split(sales, category),
        }
    )
    return report["category_sales"]
