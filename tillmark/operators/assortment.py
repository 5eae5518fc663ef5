"""ABC classification by share of a total, and XYZ classification by monthly variability.

Ranking is distributed, so the key can be low-cardinality (categories) or high-cardinality (buyers,
products). Rows with a null key are excluded. Decimal and integer measures are summed exactly, and
floating-point sums are kept to six decimal places.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tillmark.functions.numbers import unscaled_to_decimal, percent, ratio, total
from tillmark.functions.text import bucketize
from tillmark.functions.times import month_start
from tillmark.operators.ordering import rank_rows


@dataclass(frozen=True)
class AbcRule:
    """Upper limits of classes A and B on the cumulative share, including the current item."""

    a_limit: float
    b_limit: float
    inclusive: bool = field(default=True, kw_only=True)

    def __post_init__(self) -> None:
        if self.a_limit > self.b_limit:
            raise ValueError("class A cannot end after class B")


# ABC thresholds for marketplace revenue and for a shop's assortment.
REVENUE_LIMITS = (0.8, 0.9)
ASSORTMENT_LIMITS = (0.8, 0.95)
REVENUE_RULE = AbcRule(*REVENUE_LIMITS)
ASSORTMENT_RULE = AbcRule(*ASSORTMENT_LIMITS, inclusive=False)

# Maximum coefficient of variation for classes X and Y.
XYZ_LIMITS = (0.3, 0.7)

# Enough digits to distinguish real differences from floating-point noise at a class boundary.
_CV_DIGITS = 12

_FLOAT_PLACES = 6


def _decimal_scale(df: DataFrame, measure: str) -> int:
    data_type = df.schema[measure].dataType
    if isinstance(data_type, DecimalType):
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else _FLOAT_PLACES


def revenue_by(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Aggregate ``revenue`` per key, net of refunds. Null amounts count as 0."""
    revenue = total(measure, _decimal_scale(df, measure)).alias("revenue")
    return df.filter(F.isnotnull(key)).groupBy(key).agg(revenue)


def monthly_revenue(
    df: DataFrame, key: str, time_col: str, measure: str, pool_years: bool = True
) -> DataFrame:
    """Aggregate ``revenue`` per key and ``month``. Rows without a timestamp get a null month.

    ``month`` is the month number (1-12), or the first day of the month if ``pool_years`` is false.
    """
    month = F.month(time_col) if pool_years else month_start(time_col)
    revenue = total(measure, _decimal_scale(df, measure)).alias("revenue")
    return df.filter(F.isnotnull(key)).groupBy(key, month.alias("month")).agg(revenue)


def abc_classify(
    totals: DataFrame, key: str, measure: str = "revenue", rule: AbcRule = REVENUE_RULE
) -> DataFrame:
    """Rank per-key totals by descending measure, breaking ties by key, and assign ABC classes.

    Adds ``position``, ``key_share`` (position divided by key count), ``running_<measure>``,
    ``running_share`` and ``abc``. The two shares form the Pareto curve. If the measure sums to 0,
    the running share is null and every class is C.
    """
    ranking = rank_rows(totals, [F.desc(measure), key], running=[measure])
    running_col = f"running_{measure}"
    grand_total = ranking.totals[measure]
    scale = _decimal_scale(totals, measure)

    def is_within(limit: float) -> Column:
        return _is_share_within_limit(
            F.col(running_col), grand_total, limit, rule.inclusive, scale
        )

    abc = (
        F.when(is_within(rule.a_limit), "A")
        .when(is_within(rule.b_limit), "B")
        .otherwise("C")
    )
    return ranking.rows.select(
        "*",
        ratio("position", str(ranking.count)).alias("key_share"),
        ratio(running_col, str(grand_total)).alias("running_share"),
        abc.alias("abc"),
    )


def _is_share_within_limit(
    amount: Column, grand_total: Decimal, limit: float, inclusive: bool, scale: int
) -> Column:
    """Compare ``amount / grand_total`` with ``limit`` exactly, using the limit as an amount."""
    if not grand_total:
        return F.lit(False)
    unscaled_limit = Fraction(str(limit)) * abs(Fraction(grand_total)) * 10**scale
    cutoff = math.floor(unscaled_limit) if inclusive else math.ceil(unscaled_limit) - 1
    return (
        amount <= unscaled_to_decimal(cutoff, scale)
        if grand_total > 0
        else amount >= unscaled_to_decimal(-cutoff, scale)
    )


def abc_multi(
    totals: DataFrame,
    key: str,
    measures: Sequence[str],
    rule: AbcRule = ASSORTMENT_RULE,
) -> DataFrame:
    """Add ``abc_combined``: the ABC class of each measure in order, space-separated, e.g. 'A C'."""
    classified = totals
    for measure in measures:
        classified = abc_classify(classified, key, measure, rule).select(
            *classified.columns, F.col("abc").alias(f"abc_{measure}")
        )
    combined = F.concat_ws(" ", *(f"abc_{measure}" for measure in measures))
    return classified.select(*totals.columns, combined.alias("abc_combined"))


def xyz_classify(
    monthly: DataFrame, key: str, bounds: Sequence[float] = XYZ_LIMITS
) -> DataFrame:
    """Classify each key of :func:`monthly_revenue` by its coefficient of variation across months.

    Undated rows count toward ``revenue`` only, and months that net to 0 are skipped. With fewer
    than two months, or a mean of 0, ``cv`` is null and the class is Z.
    """
    sales = monthly.selectExpr(
        "*", "if(month IS NULL OR revenue = 0, NULL, revenue) AS traded"
    )
    is_constant = "count(traded) > 1 AND min(traded) = max(traded)"
    stats = sales.groupBy(key).agg(
        F.expr("sum(revenue) AS revenue"),
        F.expr("int(count(traded)) AS months"),
        ratio("sum(traded)", "count(traded)").alias("avg_revenue"),
        F.expr(f"if({is_constant}, 0, stddev_samp(traded)) AS std_revenue"),
    )
    cv = ratio("std_revenue", "avg_revenue")
    xyz = bucketize(F.round(cv, _CV_DIGITS), bounds, "XYZ")
    return stats.select("*", cv.alias("cv"), xyz.alias("xyz"))


def abc_xyz(
    monthly: DataFrame,
    key: str,
    abc_limits: Sequence[float] = REVENUE_LIMITS,
    xyz_limits: Sequence[float] = XYZ_LIMITS,
) -> DataFrame:
    """Assign ``abc``, ``xyz`` and ``abc_xyz`` (e.g. 'AY') per key of :func:`monthly_revenue`."""
    rule = AbcRule(*abc_limits)
    classified = abc_classify(xyz_classify(monthly, key, xyz_limits), key, rule=rule)
    return classified.withColumn("abc_xyz", F.concat("abc", "xyz"))


def class_shares(classified: DataFrame) -> DataFrame:
    """Count keys per ``scheme`` and class of :func:`abc_xyz`. Shares are of keys, not revenue."""
    unpivoted = classified.unpivot(
        [], ["abc", "xyz", "abc_xyz"], "scheme", "class_code"
    )
    counts = unpivoted.groupBy("scheme", "class_code").agg(F.expr("count(*) AS keys"))
    return counts.withColumn(
        "key_percent", percent("keys", "sum(keys) OVER (PARTITION BY scheme)")
    )


def month_matrix(monthly: DataFrame, key: str) -> DataFrame:
    """Pivot pooled :func:`monthly_revenue` into ``m01`` to ``m12``, with 0 for empty months."""
    scale = _decimal_scale(monthly, "revenue")
    month_totals = [
        total(f"if(month = {month}, revenue, NULL)", scale).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    return monthly.filter("month IS NOT NULL").groupBy(key).agg(*month_totals)


def class_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize transitions between two classifications, each with columns (key, class, revenue).

    Returns the ``members`` count and both revenues per ``class_before`` and ``class_after``. A key
    missing from one input has a null class and no revenue on that side.
    """
    old = before.toDF("member", "class_before", "revenue_before")
    new = after.toDF("member", "class_after", "revenue_after")
    joined = old.join(new, "member", "full")
    sums = (
        total(name, _decimal_scale(joined, name)).alias(name)
        for name in joined.columns[2::2]
    )
    return joined.groupBy("class_before", "class_after").agg(
        F.count("*").alias("members"), *sums
    )
