import itertools
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillmark.functions import numbers, text, times
from tillmark.functions.literals import inline_table


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression on column ``x`` and return a dict mapping each input to its result."""

    def run(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return dict(zip(values, (row[0] for row in df.select(expression).collect())))

    return run


def test_parse_amount_parses_valid_input(evaluate):
    cases = {
        "12,50 ": "12.5",
        "\t589.99\u00a0": "589.99",
        "-3": "-3",
        "+.5": "0.5",
        "5.": "5",
        "1.60E+02": "160",
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "0.00049999999999999999999": "0",
        "999999999999999.999": "999999999999999.999",
        "1e-999999999": "0",
        "0e99": "0",
        "0" * 60 + "7": "7",
    }
    assert evaluate(numbers.parse_amount("x"), cases) == {
        k: Decimal(v) for k, v in cases.items()
    }


def test_parse_amount_returns_null_for_invalid_input(evaluate):
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "1,234.5",
        "1 250,00",
        "12d",
        "15f",
        "nan",
        "inf",
        "$9",
        "1e",
    ]
    too_large = ["999999999999999.9995", "1e15", "1e999999999", "9" * 50]
    assert set(evaluate(numbers.parse_amount("x"), invalid + too_large).values()) == {
        None
    }


def test_rounded_ratio_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (49_999_996, 10**10),
        (1, 200),
        (-1, 200),
        (1, -200),
        (201, 200),
        (2**63 - 1, 1),
        (0, 5),
    ]
    pairs += [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**6)) for _ in range(200)
    ]
    rows = [
        (Decimal(a) / 10**scale, Decimal(b) / 10**scale)
        for a, b in pairs
        for scale in (0, 7)
    ]
    df = spark.createDataFrame(rows, "a decimal(38,7), b decimal(38,7)")
    for a, b, result in df.select("a", "b", numbers.rounded_ratio("a", "b")).collect():
        assert result * 100 == numbers.round_half_away(Fraction(a) / Fraction(b) * 100)


def test_ratios_return_null_for_zero_divisor(evaluate):
    for divide in (numbers.ratio, numbers.rounded_ratio):
        assert evaluate(divide("1", "x"), [0, None, 4], "int") == {
            0: None,
            None: None,
            4: 0.25,
        }


def test_non_finite_values_are_treated_as_missing(evaluate):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert list(evaluate(numbers.finite_or_null("x"), values, "double").values()) == [
        1.5,
        *[None] * 4,
    ]
    assert list(evaluate(numbers.all_finite(["x"]), values, "double").values()) == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_parse_time_requires_exact_format_match(evaluate):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "03/04/2024": datetime(2024, 3, 4),
        "25/03/2024": datetime(2024, 3, 25),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "2024-1-01",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T00:00:00",
    ]
    invalid += [
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01",
        "٢٠٢٤-01-01",
        "",
        None,
    ]
    parse_expr = times.parse_time(
        "x",
        [
            *times.YEAR_FIRST_FORMATS,
            *times.MONTH_FIRST_FORMATS,
            *times.DAY_FIRST_FORMATS,
        ],
    )
    assert evaluate(parse_expr, [*cases, *invalid]) == cases | dict.fromkeys(invalid)


def test_time_format_allows_any_field_order(evaluate):
    parsed = evaluate(
        times.parse_time("x", ["HH:mm dd.MM.yyyy"]),
        ["07:05 13.01.2022", "07:05 13x01x2022"],
    )
    assert list(parsed.values()) == [datetime(2022, 1, 13, 7, 5), None]
    with pytest.raises(ValueError, match="not a layout"):
        times.parse_time("x", ["yyyy-MM"])


def test_parse_event_time_accepts_up_to_microsecond_precision(evaluate):
    cases = {
        "2023-04-01 10:47:20": datetime(2023, 4, 1, 10, 47, 20),
        "2023-04-01 10:47:20.5": datetime(2023, 4, 1, 10, 47, 20, 500_000),
        "2023-04-01 10:47:20.1234567": None,
        "2023-04-01 10:47:20.": None,
        "2023-04-31 10:47:20": None,
        "2023-04-01": None,
    }
    assert evaluate(times.parse_event_time("x"), cases) == cases


@pytest.mark.parametrize(
    "day", ["2023-5-1", "20230501", "2023-02-30", "2023-05-01 00:00:00", None]
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        times.parse_day(day)


def test_time_literal_rejects_timezone_aware_values():
    assert times.time_literal(date(2024, 1, 2)) == times.time_literal(
        "2024-01-02 00:00:00"
    )
    with pytest.raises(ValueError, match="time zone"):
        times.time_literal(datetime(2024, 1, 2, tzinfo=UTC))


def test_elapsed_days_counts_full_days_ignoring_dst(evaluate):
    elapsed_expr = times.elapsed_days(times.time_literal("2024-03-09 23:00:00"), "x")
    end_times = [
        datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 22, 59, 59, 999_999),
        datetime(2024, 3, 10, 23),
    ]
    assert list(evaluate(elapsed_expr, end_times, "timestamp_ntz").values()) == [
        0,
        0,
        1,
    ]


def test_from_epoch_handles_dst_transition(evaluate):
    local_times = evaluate(
        times.from_epoch("x", "Europe/Helsinki"), [1711843200, 1711846800], "bigint"
    )
    assert list(local_times.values()) == [
        datetime(2024, 3, 31, 2),
        datetime(2024, 3, 31, 4),
    ]


def test_format_duration_does_not_wrap_at_24_hours(evaluate):
    cases = {0: "00:00:00", 3661: "01:01:01", 90_000: "25:00:00", 360_000: "100:00:00"}
    cases |= {-61: "-00:01:01", None: None}
    assert evaluate(times.format_duration("x"), cases, "bigint") == cases
    assert evaluate(times.format_duration("x", with_seconds=False), [3719], "int") == {
        3719: "01:01"
    }


def test_strip_whitespace_trims_only_leading_and_trailing(evaluate):
    inner = "a" + " " * 200_000 + "b"
    cases = {"\t\u00a0 a b\r\n\u3000": "a b", " \n": "", inner: inner, None: None}
    assert evaluate(text.strip_whitespace("x"), cases) == cases


def test_correct_typos_fixes_only_single_substitutions(evaluate):
    cases = {
        "DOCTOE": "DOCTOR",
        "DOCT\nR": "DOCTOR",
        "ДOCTOR": "DOCTOR",
        "DOCT😀R": "DOCTOR",
    }
    cases |= {word: word for word in ("DOCTOR", "DOCTO", "DOCTORS", "DOCTRO", "", None)}
    assert (
        evaluate(text.correct_typos(F.col("x"), ["ARTIST", "DOCTOR"]), cases) == cases
    )


def test_bucketize_includes_upper_bound_and_puts_null_in_last_bucket(evaluate):
    cases = {290: "low", 291: "medium", 535: "medium", 536: "high", None: "high"}
    bucket_expr = text.bucketize(F.col("x"), [290, 535], ["low", "medium", "high"])
    assert evaluate(bucket_expr, cases, "int") == cases


def test_text_literal_round_trips_special_characters(spark):
    for fragments in itertools.combinations(["it's", "\\n", "`", "${x}", '"é\n'], 2):
        value = " ".join(fragments)
        assert spark.range(1).selectExpr(text.text_literal(value)).first()[0] == value


def test_inline_table_preserves_numeric_precision(spark):
    row = {
        "a": 2**63 - 1,
        "b": 0.1 + 0.2,
        "c": Decimal("1" * 30 + ".1234567"),
        "d": None,
    }
    df = inline_table(spark, [row], "a bigint, b double, c decimal(38,7), d string")
    assert df.first().asDict() == row
