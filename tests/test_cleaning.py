import math
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_rows
from tillmark.operators import cleaning

AS_OF = "2025-07-01"


def clean_column_values(table, table_name, column, values):
    """Return the cleaned values of one column. The malformed test inputs are synthetic."""
    clean_fn = (
        cleaning.clean_shoppers
        if table_name == "shoppers_raw"
        else cleaning.clean_purchases
    )
    raw_df = table(
        table_name,
        ({"id": row_id, column: value} for row_id, value in enumerate(values)),
    )
    return [row[column] for row in clean_fn(raw_df, AS_OF).orderBy("id").collect()]


def test_invalid_ages_are_imputed_with_median_of_valid_ages(table):
    ages = clean_column_values(
        table,
        "shoppers_raw",
        "age",
        [20.9, 31.0, 150.0, None, math.nan, -1.0, math.inf],
    )
    assert ages == [20.0, 31.0, *[25.5] * 5]


def test_ages_are_truncated_before_validation(table):
    ages = clean_column_values(table, "shoppers_raw", "age", [-0.5, 100.5, 101.0])
    assert list(map(str, ages)) == ["0.0", "100.0", "50.0"]


def test_invalid_dates_are_imputed_with_median_of_valid_dates(table):
    raw_dates = [
        "2024-01-01",
        "02-01-2024",
        None,
        "1970-01-01",
        "2025-07-01 00:00:01",
        "31-02-2024",
    ]
    dates = clean_column_values(table, "shoppers_raw", "join_date", raw_dates)
    assert dates == [
        datetime(2024, 1, 1),
        datetime(2024, 1, 2),
        *[datetime(2024, 1, 1, 12)] * 4,
    ]


def test_date_formats_are_table_specific(table):
    dates = clean_column_values(
        table, "purchases_raw", "purchase_date", ["03/04/2024", "03-04-2024", AS_OF]
    )
    assert dates == [datetime(2024, 4, 3), datetime(2024, 3, 4), datetime(2025, 7, 1)]


def test_median_amount_includes_refunds_and_rounds_away_from_zero(table):
    amounts = clean_column_values(
        table, "purchases_raw", "amount", ["-0.001", "-0,002 ", "n/a"]
    )
    assert amounts == [Decimal("-0.001"), Decimal("-0.002"), Decimal("-0.002")]


def test_imputes_arbitrary_numeric_and_timestamp_columns(spark):
    scores = spark.createDataFrame([(1,), (1,), (4,), (5,), (9,), (None,)], "x int")
    assert collect_rows(cleaning.impute_out_of_range(scores, "x", 1, 5))[4:] == [
        (2.5,),
        (2.5,),
    ]

    days = [*((datetime(2024, 1, day),) for day in (1, 3, 5)), (None,)]
    visits = spark.createDataFrame(days, "x timestamp_ntz")
    for include_invalid, day in ((False, 3), (True, 2)):
        imputed_df = cleaning.impute_dates(visits, "x", AS_OF, include_invalid)
        assert collect_rows(imputed_df) == [*days[:3], (datetime(2024, 1, day),)]


def test_column_without_valid_values_stays_null(table):
    assert clean_column_values(table, "purchases_raw", "amount", ["n/a", None]) == [
        None,
        None,
    ]


def test_only_null_strings_get_default_values(table):
    assert clean_column_values(
        table, "shoppers_raw", "name", ["\u00a0Ann\n", " ", None]
    ) == [
        "Ann",
        "",
        "Unknown",
    ]
    assert clean_column_values(table, "shoppers_raw", "city", [" straße", None]) == [
        " STRASSE",
        None,
    ]
    professions = clean_column_values(
        table, "shoppers_raw", "profession", ["docter", "techer", "", None]
    )
    assert professions == ["DOCTOR", "TECHER", "", "UNKNOWN PROFESSION"]


def test_typo_correction_is_case_insensitive(spark):
    words = spark.createDataFrame(
        [("docter",), ("doctor",), (" docter",), (None,)], "x string"
    )
    assert_same_rows(
        cleaning.fix_typos(words, "x", {"Doctor": ["Docter"]}),
        [("DOCTOR", True), ("DOCTOR", False), (" DOCTER", False), (None, False)],
    )
    assert not any(
        row.corrected for row in cleaning.fix_typos(words, "x", {}).collect()
    )


def test_rejects_conflicting_typo_corrections(spark):
    with pytest.raises(ValueError, match="MANAGPR is listed under both"):
        cleaning.fix_typos(
            spark.range(1), "id", {"TEACHER": ["MANAGPR"], "MANAGER": ["managpr"]}
        )


def test_ambiguous_dates_are_flagged(spark):
    raw_df = spark.createDataFrame(
        [("03/04/2024",), ("04/04/2024",), ("25-03-2024",), ("junk",)], "x string"
    )
    assert collect_rows(cleaning.parse_mixed_dates(raw_df, "x").drop("x")) == [
        (datetime(2024, 3, 4), True),
        (datetime(2024, 4, 4), False),
        (datetime(2024, 3, 25), False),
        (None, False),
    ]
