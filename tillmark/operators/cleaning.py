"""Clean manually entered sheets. Invalid values are corrected or imputed; no rows are dropped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions import times
from tillmark.functions.numbers import parse_amount
from tillmark.functions.text import map_values, correct_typos, strip_whitespace
from tillmark.functions.times import TimeLike
from tillmark.operators.imputation import impute_medians, compute_medians

# Known date formats for each sheet.
JOIN_DATE_FORMATS = (times.ISO_DATE, times.ISO_TIME, "dd-MM-yyyy", "yyyy/MM/dd")
PURCHASE_DATE_FORMATS = (times.ISO_DATE, times.ISO_TIME, "MM-dd-yyyy", "dd/MM/yyyy")

# Valid shopper professions and age range.
PROFESSIONS = (
    "ENGINEER",
    "TEACHER",
    "DOCTOR",
    "ARTIST",
    "DEVELOPER",
    "MANAGER",
    "SCIENTIST",
)
MIN_AGE, MAX_AGE = 0, 100

# Placeholders for missing strings.
UNKNOWN_NAME = "Unknown"
UNKNOWN_PROFESSION = "UNKNOWN PROFESSION"
UNKNOWN_CATEGORY = "UNKNOWN CATEGORY"


def truncate_in_range(value: str, low: int, high: int) -> Column:
    """Truncate ``value`` toward zero as a double; null if the result is outside ``[low, high]``."""
    truncated = f"try_cast({value} AS bigint)"
    return F.expr(
        f"if({truncated} >= {low} AND {truncated} <= {high}, double({truncated}), NULL)"
    )


def nullify_invalid_time(time_col: str, as_of: TimeLike) -> Column:
    """Return ``time_col``, or null if it is after ``as_of`` or the 1970 missing-date sentinel."""
    sentinel = times.time_literal(times.EPOCH)
    cutoff = times.time_literal(as_of)
    return F.expr(
        f"if({time_col} != {sentinel} AND {time_col} <= {cutoff}, {time_col}, NULL)"
    )


def impute_out_of_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Truncate values and impute missing or out-of-range ones with the median of valid values."""
    valid_value = truncate_in_range(column, low, high)
    return impute_medians(df, [column], lambda raw: raw.withColumn(column, valid_value))


def impute_dates(
    df: DataFrame, column: str, as_of: TimeLike, include_invalid: bool = False
) -> DataFrame:
    """Impute missing and invalid timestamps with the median of the valid ones.

    With ``include_invalid``, the median is computed over all rows, treating nulls as the 1970
    sentinel. This biases it earlier and exists for compatibility with tables imputed that way.
    """
    valid_time = nullify_invalid_time(column, as_of)
    time_or_epoch = F.expr(f"coalesce({column}, {times.time_literal(times.EPOCH)})")
    median_input = time_or_epoch if include_invalid else valid_time
    medians = compute_medians(
        df, [column], lambda raw: raw.withColumn(column, median_input)
    )
    return df.withColumn(column, F.coalesce(valid_time, *medians.values()))


def fix_typos(
    df: DataFrame, column: str, corrections: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Upper-case a column, replace listed misspellings, and flag those rows as ``corrected``.

    ``corrections`` maps each correct spelling to its misspellings, case-insensitively. Raises
    ``ValueError`` if a misspelling is listed under two different words.
    """
    lookup: dict[str, str] = {}
    for correct, misspellings in corrections.items():
        for typo in map(str.upper, misspellings):
            if lookup.setdefault(typo, correct.upper()) != correct.upper():
                raise ValueError(
                    f"{typo} is listed under both {lookup[typo]} and {correct}"
                )
    replacement = map_values(column, lookup)
    return df.withColumn(column, F.upper(column)).withColumns(
        {column: F.coalesce(replacement, column), "corrected": replacement.isNotNull()}
    )


def parse_mixed_dates(df: DataFrame, column: str) -> DataFrame:
    """Add ``parsed`` and ``ambiguous`` for a date column with unknown formats.

    Month-first takes precedence over day-first, so 03/04/2024 is 4 March, flagged as ambiguous.
    """
    candidates = {
        "_year_first": times.parse_time(column, times.YEAR_FIRST_FORMATS),
        "_month_first": times.parse_time(column, times.MONTH_FIRST_FORMATS),
        "_day_first": times.parse_time(column, times.DAY_FIRST_FORMATS),
    }
    output_columns = {
        "parsed": F.coalesce(*candidates),
        "ambiguous": F.expr("coalesce(_month_first != _day_first, false)"),
    }
    return df.withColumns(candidates).withColumns(output_columns).drop(*candidates)


def read_amounts(purchases: DataFrame) -> DataFrame:
    """Parse the ``amount`` column, setting unparseable values to null."""
    return purchases.withColumn("amount", parse_amount("amount"))


def normalize_category() -> Column:
    """Upper-case ``category``, replacing nulls with a placeholder."""
    return F.coalesce(F.upper("category"), F.lit(UNKNOWN_CATEGORY))


def clean_shoppers(raw: DataFrame, as_of: TimeLike) -> DataFrame:
    """Normalize names, cities and professions; impute invalid ages and dates with the median."""

    def parse_and_validate(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("age", truncate_in_range("age", MIN_AGE, MAX_AGE))
            .withColumn("join_date", times.parse_time("join_date", JOIN_DATE_FORMATS))
            .withColumn("join_date", nullify_invalid_time("join_date", as_of))
        )

    profession = correct_typos(F.col("profession"), PROFESSIONS)
    return (
        impute_medians(raw, ["age", "join_date"], parse_and_validate)
        .withColumn("name", F.coalesce(strip_whitespace("name"), F.lit(UNKNOWN_NAME)))
        .withColumns({"city": F.upper("city"), "profession": F.upper("profession")})
        .withColumn("profession", F.coalesce(profession, F.lit(UNKNOWN_PROFESSION)))
    )


def clean_purchases(raw: DataFrame, as_of: TimeLike) -> DataFrame:
    """Parse purchases and impute invalid dates and amounts with the median. Refunds are kept."""

    def parse_and_validate(df: DataFrame) -> DataFrame:
        return (
            read_amounts(df)
            .withColumn(
                "purchase_date",
                times.parse_time("purchase_date", PURCHASE_DATE_FORMATS),
            )
            .withColumn("purchase_date", nullify_invalid_time("purchase_date", as_of))
        )

    imputed = impute_medians(raw, ["purchase_date", "amount"], parse_and_validate)
    return imputed.withColumn("category", normalize_category())
