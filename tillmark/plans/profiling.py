"""Data profiling of ``shoppers_raw`` and ``purchases_raw`` before cleaning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.times import parse_time
from tillmark.operators import cleaning, distributions, quality, sampling
from tillmark.plans.sheets import SHEET_DATE, known_shopper_ids
from tillmark.session import run_concurrently
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, open_source, read_table, read_tables

AGE_BINS = 30
AMOUNT_BINS = 50

_RAW_TABLES = ("shoppers_raw", "purchases_raw")


def describe_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact summary statistics for raw shopper ages and stored purchase amounts."""
    shoppers, purchases = read_tables(spark, source, "shoppers_raw", "purchases")
    age_stats, amount_stats = run_concurrently(
        spark,
        [
            partial(distributions.describe_numeric, shoppers, ["age"]),
            partial(distributions.describe_numeric, purchases, ["amount"]),
        ],
    )
    return age_stats.unionByName(amount_stats)


def age_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics and outlier counts for raw shopper ages."""
    return distributions.box_stats(read_table(spark, source, "shoppers_raw"), "age")


def numeric_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute equal-width histograms of raw shopper ages and purchase amounts."""
    shoppers, purchases = read_tables(spark, source, *_RAW_TABLES)
    age_hist, amount_hist = run_concurrently(
        spark,
        [
            partial(distributions.histogram, shoppers, "age", AGE_BINS),
            partial(
                distributions.histogram,
                cleaning.read_amounts(purchases),
                "amount",
                AMOUNT_BINS,
            ),
        ],
    )
    return quality.union_reports(
        "column_name", {"age": age_hist, "amount": amount_hist}
    )


def top_values(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent cities, professions and purchase categories, ignoring case."""
    shoppers, purchases = read_tables(spark, source, *_RAW_TABLES)
    df_by_column = {"city": shoppers, "profession": shoppers, "category": purchases}
    reports = {
        name: distributions.top_values(df, name, k) for name, df in df_by_column.items()
    }
    return quality.union_reports("column_name", reports)


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency of each distinct profession and category to help detect typos."""
    shoppers, purchases = read_tables(spark, source, *_RAW_TABLES)
    df_by_column = {"profession": shoppers, "category": purchases}
    reports = {
        name: distributions.value_shares(df, name) for name, df in df_by_column.items()
    }
    return quality.union_reports("column_name", reports)


def monthly_purchase_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw purchases per calendar month, filling missing months with zero."""
    purchased_at = parse_time("purchase_date", cleaning.PURCHASE_DATE_FORMATS)
    purchases = read_table(spark, source, "purchases_raw").withColumn(
        "bought", purchased_at
    )
    return distributions.monthly_counts(purchases, "bought", "purchase_count")


def orphan_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Find buyers in ``purchases_raw`` missing from both ``shoppers`` and ``shoppers_raw``."""
    tables = open_source(spark, source)
    orphans = quality.check_foreign_key(
        tables["purchases_raw"], "user_id", known_shopper_ids(tables)
    )
    return orphans.withColumnRenamed("row_count", "purchase_rows")


def sheet_key_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether ``id`` is unique in each raw table and count duplicate keys."""
    raw_tables = zip(_RAW_TABLES, read_tables(spark, source, *_RAW_TABLES))
    return quality.union_reports(
        "table_name", {n: quality.check_unique(df, ["id"]) for n, df in raw_tables}
    )


def negative_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw purchases with a negative amount."""
    purchases = read_table(spark, source, "purchases_raw").select(
        "id", "user_id", "amount"
    )
    return quality.negative_amounts(purchases, "amount")


def future_dates(
    spark: SparkSession, source: Source, as_of: str = SHEET_DATE
) -> DataFrame:
    """Find raw shopper and purchase records dated after ``as_of``."""
    shoppers, purchases = read_tables(spark, source, *_RAW_TABLES)

    def find_future_dates(
        df: DataFrame, column: str, formats: tuple[str, ...]
    ) -> DataFrame:
        raw_dates = df.select("id", F.col(column).alias("date_text"))
        parsed_dates = raw_dates.withColumn(
            "dated_at", parse_time("date_text", formats)
        )
        return quality.find_future_rows(parsed_dates, "dated_at", as_of).distinct()

    return quality.union_reports(
        "table_name",
        {
            "shoppers_raw": find_future_dates(
                shoppers, "join_date", cleaning.JOIN_DATE_FORMATS
            ),
            "purchases_raw": find_future_dates(
                purchases, "purchase_date", cleaning.PURCHASE_DATE_FORMATS
            ),
        },
    )


def sample_rows(
    spark: SparkSession, source: Source, size: int = 10, seed: int = 42
) -> DataFrame:
    """Return a random sample of raw purchases, deterministic for a given ``seed``."""
    return sampling.sample_rows(read_table(spark, source, "purchases_raw"), size, seed)


def marketplace_eda_report(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Publish diagnostic reports for both raw tables and return their column profile.

    The checks are informational: no rows are rejected or modified.
    """
    tables = open_source(spark, source)
    shoppers = tables["shoppers_raw"]
    profiles = {name: quality.profile(tables[name]) for name in _RAW_TABLES}
    report = TableStore(spark, destination).publish(
        {
            "profile": quality.union_reports("table_name", profiles),
            "age_statistics": partial(
                distributions.describe_numeric, shoppers, ["age"]
            ),
            "age_outliers": partial(age_box_stats, spark, tables),
            "histograms": partial(numeric_histograms, spark, tables),
            "top_values": partial(top_values, spark, tables),
            "monthly_purchases": partial(monthly_purchase_counts, spark, tables),
            "unknown_buyers": partial(orphan_buyers, spark, tables),
            "negative_amounts": partial(negative_amounts, spark, tables),
        }
    )
    return report["profile"]
