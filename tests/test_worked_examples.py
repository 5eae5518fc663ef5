"""Test reports against hand-calculated results for boundaries, ties, nulls and division by zero."""

import math
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.support import assert_same_rows
from tillmark.plans import dashboard, marketing, profiling, retail, segmentation

JANUARY, FEBRUARY, MARCH = (datetime(2022, month, 1) for month in (1, 2, 3))


def parametrize_examples(examples):
    """Parametrize a test over (report, options, expected rows) examples."""
    test_ids = [
        "-".join([report.__name__, *options]) for report, options, _ in examples
    ]
    return pytest.mark.parametrize("report, options, expected", examples, ids=test_ids)


@pytest.fixture
def platform(table):
    accounts = [
        (93, 1, JANUARY),
        (94, 1, JANUARY),
        (95, 1, datetime(2022, 1, 31, 23, 59)),
    ]
    accounts += [(96, 1, JANUARY), (97, 2, JANUARY), (98, 1, None), (99, None, MARCH)]
    metrics = [
        (93, 1000, 536, 0, 0, 0, D(0), D(0), 1, None, None),
        (94, 400, 145, 10, 0, 1, D(3), D(12), 90_000, D("1.00"), D("10.00")),
        (94, 400, 145, 10, 0, 2, D(5), D(-2), 90_001, D("1.01"), None),
        (95, None, 291, 12, None, 0, None, D(7), None, None, D("20.00")),
        (97, 1000, 535, 0, 0, 0, D(0), D(0), 1, None, None),
        (98, 0, None, 1, 2, 3, D(0), None, -59, None, None),
        (None, 1000, 291, 0, 0, 0, D(0), D(0), 1, None, None),
    ]
    visits = [
        (93, FEBRUARY),
        *[(94, FEBRUARY)] * 2,
        (94, None),
        (95, datetime(2021, 1, 1)),
    ]
    visits += [(95, MARCH), (97, FEBRUARY), (None, FEBRUARY)]
    return {
        "platform_users": table("platform_users", accounts, "id is_active date_joined"),
        "marketing_metrics": table(
            "marketing_metrics", [(n, *r) for n, r in enumerate(metrics)]
        ),
        "user_entries": table("user_entries", visits, "user_id entry_at"),
    }


RATES = tuple(map(D, ["72.63", "5.51", "0.52", "0", "9.38", "0"]))
MARKETING_EXAMPLES = [
    (
        marketing.user_marketing_totals,
        {},
        [(94, 800, 290, 20, 3, 8, 10), (95, None, 291, 12, 0, None, 7)]
        + [(98, 0, None, 1, 3, 0, None)],
    ),
    (
        marketing.user_marketing_totals,
        {"first_account": 96},
        [(98, 0, None, 1, 3, 0, None)],
    ),
    (
        marketing.cohort_conversions,
        {},
        [("2022-01", *RATES, None), (None, None, None, None, 200, 300, None, 150)],
    ),
    (
        marketing.cohort_engagement,
        {},
        [("2022-01", "25:00:01", D("1.01"), 15), (None, "-00:00:59", None, None)],
    ),
    (marketing.cohort_sessions, {}, [("2022-01", 5, 2, D("2.5"))]),
    (marketing.cohort_sessions, {"first_account": 0}, [("2022-01", 6, 3, 2)]),
    (
        marketing.click_segments,
        {},
        [(94, 290, 1, "low"), (95, 291, 1, "medium"), (None, 291, 2, "medium")]
        + [(97, 535, 2, "medium"), (93, 536, 3, "high"), (98, None, 4, "high")],
    ),
    (
        marketing.cohort_segment_counts,
        {},
        [("2022-01", "low", 1), ("2022-01", "medium", 1), (None, "high", 1)],
    ),
    (
        marketing.cohort_segment_counts,
        {"click_bounds": (10, 290)},
        [("2022-01", "medium", 1), ("2022-01", "high", 1), (None, "high", 1)],
    ),
    (
        marketing.new_users_by_month,
        {},
        [(JANUARY.date(), 4), (MARCH.date(), 1), (None, 1)],
    ),
    (
        marketing.segment_aov_roi,
        {},
        [
            ("2022-01", "low", 1, 3, 8, 10, D("3.33"), D("1.25")),
            ("2022-01", "medium", 1, 0, None, 7, 0, None),
            (None, "high", 1, 3, 0, None, None, 0),
        ],
    ),
    (
        marketing.marketing_report_suite,
        {},
        [
            ("2022-01", 4, 3, *RATES[:2], None, 5, D("33.33")),
            ("2022-03", 1, 0, None, None, None, 0, None),
            (None, 1, 1, None, None, 150, 0, None),
        ],
    ),
]


@parametrize_examples(MARKETING_EXAMPLES)
def test_marketing(spark, platform, report, options, expected):
    assert_same_rows(report(spark, platform, **options), expected)


@pytest.fixture
def grocer(table):
    products = [(1, "a", "x"), (1, "B", "x"), (2, "c", None), (3, None, "y")]
    lines = [
        (1, 1, 10, 8, 5),
        (1, 7, 10, 10, 6),
        (2, 2, 3, 3, 1),
        (2, -2, None, 3, None),
    ]
    lines += [(1, None, 1, 1, 1), (3, 50, 1, 1, 1), (9, 50, 1, 1, 1)]
    decimal_lines = [
        (product, *(None if n is None else D(n) for n in rest))
        for product, *rest in lines
    ]
    columns = "product_id quantity regular_price price cost_price"
    return {
        "products": table("products", products, "product_id level1 level2"),
        "order_lines": table("order_lines", decimal_lines, columns),
    }


MARGIN = (78, 31, 3100 / 78)
RETAIL_EXAMPLES = [
    (retail.subcategory_units, {}, [("B", "x", 8, 1), ("a", "x", 8, 2)]),
    (retail.category_margin, {}, [("a", *MARGIN), ("B", *MARGIN), ("c", 0, 4, None)]),
    (
        retail.retail_sales_report,
        {},
        [
            ("B", 8, True, *MARGIN, D("0.13")),
            ("a", 8, False, *MARGIN, D("0.13")),
            ("c", 0, False, 0, 4, None, None),
        ],
    ),
    (
        retail.subcategory_abc,
        {"abc_limits": (0.5, 0.9)},
        [("x", 16, 156, "C B"), ("y", 50, 50, "B C")],
    ),
]


@parametrize_examples(RETAIL_EXAMPLES)
def test_retail(spark, grocer, report, options, expected):
    assert_same_rows(report(spark, grocer, **options), expected)


@pytest.fixture
def sheets(table):
    shoppers = [(1, "Ëk", "a", "2025-07-01"), (2, "ëK", None, "02-07-2025")]
    shoppers += [(3, None, "A", "2026-02-30"), (4, " ëk", "", None)]
    purchases = [(1, 7, "2025-07-01 00:00:01", " -1,5 ", "x")] * 2
    purchases += [
        (2, None, "01/07/2025", "-0.0005", "y"),
        (3, 7, "07-02-2025", "-0.0004", None),
    ]
    return {
        "shoppers_raw": table("shoppers_raw", shoppers, "id city profession join_date"),
        "purchases_raw": table("purchases_raw", purchases),
    }


PROFILING_EXAMPLES = [
    (
        profiling.top_values,
        {"k": 2},
        [("city", 1, "ëk", 2), ("city", 2, " ëk", 1), ("profession", 1, "a", 2)]
        + [("profession", 2, "", 1), ("category", 1, "x", 2), ("category", 2, "y", 1)],
    ),
    (
        profiling.value_counts,
        {},
        [("profession", value, 1, 25.0) for value in ("a", "A", "", None)]
        + [
            ("category", "x", 2, 50.0),
            ("category", "y", 1, 25.0),
            ("category", None, 1, 25.0),
        ],
    ),
    (
        profiling.future_dates,
        {},
        [
            ("shoppers_raw", 2, "02-07-2025", datetime(2025, 7, 2)),
            ("purchases_raw", 1, "2025-07-01 00:00:01", datetime(2025, 7, 1, 0, 0, 1)),
            ("purchases_raw", 3, "07-02-2025", datetime(2025, 7, 2)),
        ],
    ),
    (
        profiling.negative_amounts,
        {},
        [(1, 7, " -1,5 ", D("-1.5"), 3)] * 2 + [(2, None, "-0.0005", D("-0.001"), 3)],
    ),
    (
        profiling.sheet_key_checks,
        {},
        [("shoppers_raw", 4, 0, 0, True), ("purchases_raw", 4, 1, 1, False)],
    ),
]


@parametrize_examples(PROFILING_EXAMPLES)
def test_profiling(spark, sheets, report, options, expected):
    assert_same_rows(report(spark, sheets, **options), expected)


@pytest.fixture
def marketplace(table):
    """Build tables with category a on the class A and X thresholds, and b on the B threshold."""
    shoppers = [(1, "Al", 39.5, "x", JANUARY), (2, "Al", 40.0, "x", MARCH)]
    shoppers += [(3, None, 30.0, "x", MARCH)]
    shoppers += [(4, "Bo", math.nan, None, None), (5, "Cy", -1.0, "X", None)]
    purchases = [
        (1, JANUARY, D(70), "a"),
        (2, FEBRUARY, D(100), "a"),
        (3, MARCH, D(130), "a"),
    ]
    purchases += [(1, JANUARY, D(30), "b"), (9, datetime(2023, 1, 1), D("7.5"), "b")]
    purchases += [(None, None, D("37.5"), "c"), (4, None, None, None)]
    purchases += [(1, datetime(2022, 1, 31), D(0), "b")]
    raw_purchases = [(1, 1, "01/02/2024", "1", "a")] * 2 + [
        (2, 1, "01-02-2024", "75", "A")
    ]
    raw_purchases += [(3, 6, "1970-01-01", "n/a", "a"), (4, 7, "2024-02-03", "7", None)]
    raw_purchases += [
        (5, 6, "2024-01-30 00:00:01", "", None),
        (6, 8, "2025-07-02", "4", "b"),
    ]
    return {
        "shoppers": table("shoppers", shoppers, "id name age profession join_date"),
        "purchases": table("purchases", [(n, *row) for n, row in enumerate(purchases)]),
        "shoppers_raw": table("shoppers_raw", [(6,)], "id"),
        "purchases_raw": table("purchases_raw", raw_purchases),
    }


ONE_THIRD_PERCENT = 100 / 3
UNEVEN_YEARS = ("b", 2, 18.75, 22.5 / math.sqrt(2), 1.2 / math.sqrt(2))
ACTION_GROUPS = [("promising", 1, 100, 28.0, 1.0), ("other", 2, 230, 14.5, 2.0)]
MARKETPLACE_EXAMPLES = [
    (
        segmentation.category_month_matrix,
        {},
        [("a", 70, 100, 130, *[0] * 9), ("b", D("37.5"), *[0] * 11)],
    ),
    (
        segmentation.abc_xyz_class_shares,
        {},
        [("abc", code, 1, ONE_THIRD_PERCENT) for code in "ABC"]
        + [("xyz", "X", 1, ONE_THIRD_PERCENT), ("xyz", "Z", 2, 2 * ONE_THIRD_PERCENT)]
        + [("abc_xyz", code, 1, ONE_THIRD_PERCENT) for code in ("AX", "BZ", "CZ")],
    ),
    (
        segmentation.abc_xyz_class_shares,
        {"abc_limits": (0.5, 1), "xyz_limits": (0.1, 0.2)},
        [("abc", "B", 3, 100.0), ("xyz", "Z", 3, 100.0), ("abc_xyz", "BZ", 3, 100.0)],
    ),
    (
        segmentation.xyz_by_calendar_month,
        {},
        [("a", 3, 100.0, 30.0, 0.3, "X"), (*UNEVEN_YEARS, "Z")],
    ),
    (
        segmentation.raw_to_category_abc,
        {},
        [("A", 80, 1, 80 / 95, "B"), ("UNKNOWN CATEGORY", 11, 1, 91 / 95, "C")]
        + [("B", 4, 0, 1.0, "C")],
    ),
    (segmentation.raw_to_rfm_metrics, {}, [(1, 0, 2, 76), (6, 0, 2, 8)]),
    (segmentation.rfm_distribution, {}, [("131", 1, 1), ("211", 1, 2), ("323", 1, 3)]),
    (
        segmentation.rfm_distribution,
        {"bins": 5},
        [("151", 1, 1), ("311", 1, 2), ("535", 1, 3)],
    ),
    (segmentation.rfm_groups, {}, ACTION_GROUPS),
    (segmentation.rfm_groups, {"bins": 5}, ACTION_GROUPS),
    (dashboard.age_distribution, {}, [(30, 2), (40, 1), (None, 1), (-10, 1)]),
    (
        dashboard.profession_distribution,
        {},
        [("x", 3, 60.0), ("X", 1, 20.0), (None, 1, 20.0)],
    ),
    (
        dashboard.signup_trend,
        {},
        [
            (date(2022, 1, 31), 1, 1),
            (date(2022, 2, 28), 0, 1),
            (date(2022, 3, 31), 2, 3),
        ],
    ),
    (
        dashboard.age_profession_segments,
        {},
        [
            (30, "x", 2, 2, 230),
            (40, "x", 1, 1, 100),
            (None, None, 1, 1, 0),
            (-10, "X", 1, 0, 0),
        ],
    ),
    (
        dashboard.category_distribution,
        {},
        [("a", 3, 37.5, 300, 80.0), ("b", 3, 37.5, D("37.5"), 10.0)]
        + [("c", 1, 12.5, D("37.5"), 10.0), (None, 1, 12.5, 0, 0.0)],
    ),
    (
        dashboard.top_buyers,
        {},
        [(1, 3, None, 130), (2, 1, "Al", 100), (3, 2, "Al", 100)],
    ),
]


@parametrize_examples(MARKETPLACE_EXAMPLES)
def test_marketplace(spark, marketplace, report, options, expected):
    assert_same_rows(report(spark, marketplace, **options), expected)
