"""Synthetic data of any size for testing jobs: dirty raw tables, and users with known ML targets.

Every random value is a hash of the seed, the row ID and a name used as a salt. The output is
therefore independent of partitioning, and a retried task produces the same rows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal
from tillmark.functions.times import ISO_DATE, parse_day
from tillmark.ml.features import label_above_median
from tillmark.operators.cleaning import PROFESSIONS

# The marketplace's product categories.
CATEGORIES = ("Electronics", "Books", "Clothing", "Food", "Toys", "Sports", "Cosmetics")

# Ground-truth model parameters for the generated purchase amounts.
AMOUNT_PER_INCOME = 0.5
AMOUNT_PER_PURCHASE = 2.0
AMOUNT_NOISE = 10.0

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]


@dataclass(frozen=True)
class _RandomColumnGenerator:
    seed: int

    def uniform(self, name: str) -> Column:
        """Sample uniformly from [0, 1)."""
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(f"{self.seed}/{name}"), "id"), 11)
            / 2.0**53
        )

    def chance(self, name: str, probability: float) -> Column:
        return self.uniform(name) < probability

    def integer(self, name: str, low: int, high: Column | int) -> Column:
        return F.floor(self.uniform(name) * (high - low + 1)) + low

    def choice(self, name: str, options: Sequence[str | None]) -> Column:
        return array_literal(options, "string")[self.integer(name, 0, len(options) - 1)]

    def normal(self, name: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{name} radius")))
        return radius * F.cos(math.tau * self.uniform(f"{name} angle"))

    def word(self, name: str, num_syllables: int) -> Column:
        return F.initcap(
            F.concat(
                *(self.choice(f"{name} {i}", _SYLLABLES) for i in range(num_syllables))
            )
        )

    def blank(self, name: str, value: Column, probability: float) -> Column:
        return F.when(~self.chance(f"{name} blank", probability), value)

    def lower(self, name: str, text: Column, probability: float) -> Column:
        return F.when(
            self.chance(f"{name} lower", probability), F.lower(text)
        ).otherwise(text)

    def typo(self, name: str, text: Column, probability: float) -> Column:
        position = self.integer(f"{name} place", 1, F.length(text)).cast("int")
        mistyped = F.overlay(
            text, self.choice(f"{name} letter", string.ascii_lowercase), position
        )
        return F.when(self.chance(f"{name} typo", probability), mistyped).otherwise(
            text
        )

    def date_text(
        self,
        name: str,
        today: date,
        years: int,
        alt_formats: Sequence[str],
        alt_fraction: float,
    ) -> Column:
        """Generate recent date strings: 10% are null, and ``alt_fraction`` of the rest non-ISO."""
        day = F.date_sub(F.lit(today), self.integer(name, 0, 365 * years).cast("int"))
        alt_texts = F.array(*(F.date_format(day, fmt) for fmt in alt_formats))
        alt_text = alt_texts[self.integer(f"{name} layout", 0, len(alt_formats) - 1)]
        use_alt_format = self.chance(f"{name} odd", alt_fraction)
        text = F.when(use_alt_format, alt_text).otherwise(F.date_format(day, ISO_DATE))
        return self.blank(name, text, 0.1)


def generate_dirty_shoppers(
    spark: SparkSession, today: date | str, count: int = 500, seed: int = 42
) -> DataFrame:
    """Generate ``shoppers_raw`` with nulls, typos, age outliers, mixed case and date formats."""
    rng = _RandomColumnGenerator(seed)
    shoppers = spark.range(1, count + 1).select(
        "id",
        F.concat_ws(" ", rng.word("first name", 2), rng.word("last name", 3)).alias(
            "name"
        ),
        rng.word("city", 2).alias("city"),
        rng.choice("profession", [*map(str.capitalize, PROFESSIONS), None]).alias(
            "profession"
        ),
    )
    draw = rng.uniform("age fate")
    outlier_age = rng.integer("age", 90, 150)
    valid_age = rng.integer("age", 18, 70)
    age = F.when(draw < 0.05, outlier_age).when(draw >= 0.1, valid_age)
    profession = rng.typo(
        "profession", rng.lower("profession", F.col("profession"), 0.1), 0.05
    )
    join_date = rng.date_text(
        "joined", parse_day(today), 5, ["dd-MM-yyyy", "yyyy/MM/dd"], 0.3
    )
    return shoppers.select(
        "id",
        rng.blank("name", rng.typo("name", F.col("name"), 0.1), 0.05).alias("name"),
        age.cast("double").alias("age"),
        rng.lower("city", F.col("city"), 0.1).alias("city"),
        profession.alias("profession"),
        join_date.alias("join_date"),
    )


def generate_dirty_purchases(
    spark: SparkSession,
    today: date | str,
    count: int = 3000,
    shoppers: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Generate ``purchases_raw`` with nulls, padded or comma-decimal amounts, mixed date formats."""
    rng = _RandomColumnGenerator(seed)
    clean = (
        (rng.integer("cents", 1_000, 100_000) / 100).cast("decimal(6,2)").cast("string")
    )
    localized = F.when(
        rng.chance("comma", 0.3), F.translate(clean, ".", ",")
    ).otherwise(clean)
    draw = rng.uniform("amount fate")
    amount = F.when(draw < 0.1, F.concat(localized, F.lit(" "))).when(
        draw >= 0.15, clean
    )
    category = rng.lower("category", rng.choice("category", [*CATEGORIES, None]), 0.2)
    purchased_on = rng.date_text(
        "bought", parse_day(today), 2, ["MM-dd-yyyy", "dd/MM/yyyy"], 1 / 3
    )
    return spark.range(1, count + 1).select(
        "id",
        rng.integer("buyer", 1, shoppers).alias("user_id"),
        purchased_on.alias("purchase_date"),
        amount.alias("amount"),
        rng.blank("category", category, 0.05).alias("category"),
    )


def generate_ml_users(
    spark: SparkSession, count: int = 2000, seed: int = 42
) -> DataFrame:
    """Generate ``ml_users``: spend is linear in two features, and above-median users are active."""
    rng = _RandomColumnGenerator(seed)
    users = spark.range(1, count + 1).select(
        "id",
        rng.integer("age", 18, 69).cast("int").alias("age"),
        rng.integer("income", 20_000, 149_999).cast("int").alias("income"),
        rng.integer("purchases", 1, 199).cast("int").alias("purchases_cnt"),
        (5 + 55 * rng.uniform("minutes")).alias("time_on_site"),
    )
    signal = AMOUNT_PER_INCOME * F.col("income") + AMOUNT_PER_PURCHASE * F.col(
        "purchases_cnt"
    )
    with_amount = users.withColumn(
        "purchase_amount", signal + AMOUNT_NOISE * rng.normal("noise")
    )
    labelled = label_above_median(with_amount, "purchase_amount")
    return labelled.select(*with_amount.columns, F.col("label").alias("is_active"))
