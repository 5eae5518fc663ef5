"""Sales, promotion and margin metrics from receipt lines.

Lines are aggregated per product before being joined to the product table, so frequently sold
products do not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import percent, rounded_ratio, total
from tillmark.functions.times import parse_day, in_time_range
from tillmark.operators.assortment import ASSORTMENT_LIMITS, AbcRule, abc_multi
from tillmark.operators.joins import with_totals
from tillmark.operators.ordering import rank_rows

# Decimal scales for quantities and for monetary amounts (price * quantity).
UNITS_SCALE = 3
MONEY_SCALE = 7

# Revenue per line: null if price or quantity is null, negative for returns.
LINE_REVENUE = "price * quantity"

HAS_DATED_RECEIPT = "order_id IS NOT NULL AND accepted_at IS NOT NULL"


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``units``, ``revenue`` and ``margin`` per product and ``on_promo``, and join categories.

    A line is on promotion if it sold strictly below the regular price. Lines with no matching
    product are dropped, and a product duplicated in ``products`` is counted once per matching row.
    """
    on_promo = F.expr("coalesce(price < regular_price, false) AS on_promo")
    sales = lines.groupBy("product_id", on_promo).agg(
        F.expr("sum(quantity) AS units"),
        F.expr(f"sum({LINE_REVENUE}) AS revenue"),
        F.expr("sum((price - cost_price) * quantity) AS margin"),
    )
    categories = products.selectExpr(
        "product_id", "level1 AS category", "level2 AS subcategory"
    )
    return sales.join(categories, "product_id")


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return (
        sales.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(
            total("units", UNITS_SCALE).alias("units"),
            total("if(on_promo, units, NULL)", UNITS_SCALE).alias("promo_units"),
            total("revenue", MONEY_SCALE).alias("revenue"),
            total("margin", MONEY_SCALE).alias("margin"),
        )
    )


def _rank_by_units(totals: DataFrame, *keys: str) -> DataFrame:
    ranked = rank_rows(totals, [F.desc("units"), *keys]).rows
    return ranked.withColumn("position", F.col("position").cast("int"))


def ranked_units(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum :func:`product_sales` units per non-null key, with a descending rank in ``position``."""
    return _rank_by_units(_aggregate_sales(sales, *keys).select(*keys, "units"), *keys)


def category_metrics(sales: DataFrame) -> DataFrame:
    """Compute units, revenue, margin, margin percent of revenue and ``promo_share`` per category.

    The promo share is the fraction of units sold on promotion, rounded to two decimal places.
    """
    return _aggregate_sales(sales, "category").select(
        "category",
        "units",
        "revenue",
        "margin",
        percent("margin", "revenue").alias("margin_percent"),
        rounded_ratio("promo_units", "units").alias("promo_share"),
    )


def category_report(sales: DataFrame) -> DataFrame:
    """Return :func:`category_metrics`, flagging the single best-selling category by units."""
    metrics = category_metrics(sales)
    is_best_seller = (F.col("position") == 1).alias("is_best_seller")
    ranked = _rank_by_units(metrics, "category")
    return ranked.select("category", "units", is_best_seller, *metrics.columns[2:])


def promo_split(sales: DataFrame, category: str) -> DataFrame:
    """Return a category's promo and non-promo units, with each as a percentage of the total."""
    sale_kind = F.when(F.col("on_promo"), "promo").otherwise("non_promo")
    category_sales = sales.filter(F.col("category") == category).withColumn(
        "sale_kind", sale_kind
    )
    units_by_kind = _aggregate_sales(category_sales, "sale_kind").select(
        "sale_kind", "units"
    )
    unit_pct = percent("units", "all_units").alias("unit_percent")
    return with_totals(units_by_kind, all_units="sum(units)").select(
        "sale_kind", "units", unit_pct
    )


def subcategory_abc(
    sales: DataFrame, limits: Sequence[float] = ASSORTMENT_LIMITS
) -> DataFrame:
    """Assign ABC classes by units, then revenue, to subcategories aggregated across categories."""
    totals = _aggregate_sales(sales, "subcategory").select(
        "subcategory", "units", "revenue"
    )
    return abc_multi(
        totals, "subcategory", ["units", "revenue"], AbcRule(*limits, inclusive=False)
    )


def average_receipt(lines: DataFrame, day: date | str) -> DataFrame:
    """Return one row with the day's receipt count and average total, including unknown products."""
    day = parse_day(day)
    day_filter = in_time_range("accepted_at", day, day + timedelta(days=1))
    metrics = lines.filter(day_filter & F.col("order_id").isNotNull()).agg(
        *_receipt_aggregates()
    )
    return metrics.select(F.lit(day).alias("day"), "receipts", mean_receipt())


def daily_receipts(lines: DataFrame) -> DataFrame:
    """Compute the receipt count, revenue and average receipt total per day.

    A receipt that spans multiple days is counted on each of them.
    """
    valid_lines = lines.filter(HAS_DATED_RECEIPT)
    by_day = valid_lines.groupBy(F.col("accepted_at").cast("date").alias("day"))
    return by_day.agg(*_receipt_aggregates()).select("*", mean_receipt())


def _receipt_aggregates() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("receipts"),
        total(LINE_REVENUE, MONEY_SCALE).alias("revenue"),
    ]


def mean_receipt() -> Column:
    """Return ``revenue / receipts`` rounded to two decimal places, aliased to ``avg_receipt``."""
    return rounded_ratio("revenue", "receipts").alias("avg_receipt")
