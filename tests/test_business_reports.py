"""Test marketing, retail and dashboard metrics against hand-calculated values.

Also verify the datasets that each report job publishes.
"""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tillmark.plans import (
    dashboard,
    dashboard_sql,
    marketing,
    marketing_sql,
    profiling,
    profiling_sql,
    retail,
    retail_sql,
)
from tillmark.sources.store import TableStore

JANUARY = date(2022, 1, 1)
MARCH = date(2022, 3, 1)

PUBLISHED_REPORTS = {
    marketing.marketing_report_suite: {
        "user_totals": marketing_sql.USER_MARKETING_TOTALS,
        "conversions": marketing_sql.COHORT_CONVERSIONS,
        "engagement": marketing_sql.COHORT_ENGAGEMENT,
        "sessions": marketing_sql.COHORT_SESSIONS,
        "click_segments": marketing_sql.COHORT_SEGMENT_COUNTS,
        "retention": marketing_sql.COHORT_RETENTION,
        "active_share": marketing_sql.ACTIVE_USER_SHARE,
        "new_users": marketing_sql.NEW_USERS_BY_MONTH,
        "aov_roi": marketing_sql.AOV_ROI,
    },
    retail.retail_sales_report: {
        "category_sales": retail_sql.CATEGORY_REPORT,
        "subcategory_units": retail_sql.SUBCATEGORY_UNITS,
        "subcategory_abc": retail_sql.SUBCATEGORY_ABC,
        "average_receipt": retail_sql.AVERAGE_RECEIPT,
        "promo_split": retail_sql.PROMO_SPLIT,
    },
    dashboard.marketplace_dashboard: {
        "cards": dashboard_sql.HEADLINE_CARDS,
        "ages": dashboard_sql.AGE_DISTRIBUTION,
        "professions": dashboard_sql.PROFESSION_DISTRIBUTION,
        "signup_trend": dashboard_sql.SIGNUP_TREND,
        "segments": dashboard_sql.AGE_PROFESSION_SEGMENTS,
        "categories": dashboard_sql.CATEGORY_DISTRIBUTION,
        "top_buyers": dashboard_sql.TOP_BUYERS,
    },
    profiling.marketplace_eda_report: {
        "profile": profiling_sql.SHEET_PROFILES,
        "age_statistics": f"FROM ({profiling_sql.DESCRIBE_NUMERIC}) WHERE column_name = 'age'",
        "age_outliers": profiling_sql.AGE_BOX_STATS,
        "histograms": profiling_sql.NUMERIC_HISTOGRAMS,
        "top_values": profiling_sql.TOP_VALUES,
        "monthly_purchases": profiling_sql.MONTHLY_PURCHASE_COUNTS,
        "unknown_buyers": profiling_sql.ORPHAN_BUYERS,
        "negative_amounts": profiling_sql.NEGATIVE_AMOUNTS,
    },
}


@pytest.mark.parametrize("job", PUBLISHED_REPORTS, ids=lambda job: job.__name__)
def test_rerun_overwrites_all_datasets(
    spark, rough_tables, sample_tables, tmp_path, job
):
    job(spark, rough_tables, tmp_path)
    job(spark, sample_tables, tmp_path)
    published = TableStore(spark, tmp_path).snapshot()
    assert published.keys() == PUBLISHED_REPORTS[job].keys()
    for name, sql in PUBLISHED_REPORTS[job].items():
        assert_matches_sql(published[name], sample_tables, sql)


def test_retention_emits_null_month_for_users_without_matching_visits(spark, table):
    joined_at = datetime(2022, 1, 20)
    accounts = [
        (93, 1, joined_at),
        (94, 1, joined_at),
        (95, 1, joined_at),
        (96, 2, joined_at),
        (97, 1, None),
    ]
    visits = [
        (94, 2022, 1),
        (94, 2022, 3),
        (94, 2022, 3),
        (95, 2021, 12),
        (93, 2022, 1),
        (97, 2022, 1),
    ]
    source = {
        "platform_users": table("platform_users", accounts, "id is_active date_joined"),
        "user_entries": table(
            "user_entries",
            [(user_id, datetime(*year_month, 2)) for user_id, *year_month in visits],
            "user_id entry_at",
        ),
    }
    assert_same_rows(
        marketing.cohort_retention(spark, source),
        [
            (JANUARY, JANUARY, 1, 2, 50),
            (JANUARY, MARCH, 1, 2, 50),
            (JANUARY, None, 0, 2, 0),
            (None, None, 0, 1, 0),
        ],
    )


def test_active_share_is_rounded_to_two_decimals(spark, table):
    users = table(
        "platform_users",
        [(94 + n, 1 if n < 2400 else None) for n in range(2696)],
        "id is_active",
    )
    assert_same_rows(
        marketing.active_user_share(spark, {"platform_users": users}),
        [("active", 2400, Decimal("89.02")), ("inactive", 296, Decimal("10.98"))],
    )


@pytest.mark.parametrize(
    "record, returns",
    [
        ((Decimal(100), 0, Decimal(50)), (0, 2)),
        ((None, 0, Decimal(50)), (0, None)),
        ((Decimal(1), None, None), (None, None)),
    ],
)
def test_aov_and_roi_default_to_zero_only_for_zero_denominator(
    spark, table, record, returns
):
    metrics = table("marketing_metrics", [record], "revenue purchases spent")
    assert collect_rows(marketing.aov_roi(spark, {"marketing_metrics": metrics})) == [
        returns
    ]


def test_promo_requires_price_below_regular_price(spark, table):
    sales = [(1, 9), (1, 10), (1, 11), (1, None)]
    order_lines = [
        (1, Decimal(units), price and Decimal(price), Decimal(10))
        for units, price in sales
    ]
    source = {
        "order_lines": table(
            "order_lines", order_lines, "product_id quantity price regular_price"
        ),
        "products": table("products", [(1, "Tea"), (1, "Gifts")], "product_id level1"),
    }
    assert_same_rows(
        retail.promo_share(spark, source),
        [("Tea", Decimal("0.25")), ("Gifts", Decimal("0.25"))],
    )
    assert_same_rows(
        retail.promo_split(spark, source, "Tea"),
        [("promo", 1, 25.0), ("non_promo", 3, 75.0)],
    )
    assert_same_rows(
        retail.category_units(spark, source), [("Gifts", 4, 1), ("Tea", 4, 2)]
    )


def test_average_receipt_includes_only_order_lines_from_report_date(spark, table):
    sales = [(1, 13, "0.01"), (2, 13, None), (1, 14, "99"), (None, 13, "99")]
    order_lines = [
        (order_id, datetime(2022, 1, day), price and Decimal(price), Decimal(1))
        for order_id, day, price in sales
    ]
    source = {
        "order_lines": table(
            "order_lines", order_lines, "order_id accepted_at price quantity"
        )
    }
    assert collect_rows(retail.average_receipt(spark, source, "2022-01-13")) == [
        (date(2022, 1, 13), 2, Decimal("0.01"))
    ]


@pytest.mark.parametrize(
    "filters, cards",
    [
        ({}, (4, 2, 50.0, 35.0, 150, 37.5)),
        ({"start": "2024-01-01", "end": "2025-01-01"}, (4, 1, 25.0, 10.0, 90, 45.0)),
        ({"min_age": 30}, (2, 1, 50.0, 40.0, 40, 40.0)),
        ({"max_age": 30, "professions": ["ARTIST"]}, (1, 1, 100.0, 30.0, 30, 15.0)),
        ({"professions": []}, (0, 0, None, None, 0, None)),
    ],
)
def test_dashboard_filters_apply_to_every_card(spark, table, filters, cards):
    shoppers = [
        (1, 20.0, "ARTIST"),
        (2, 30.0, "DOCTOR"),
        (3, 50.0, "ARTIST"),
        (4, math.nan, None),
    ]
    purchases = [
        (1, 1, 2024, 10),
        (2, 1, 2025, 20),
        (3, 2, None, 40),
        (4, 99, 2024, 80),
    ]
    rows = [
        (*ids, year and datetime(year, 1, 1), Decimal(amount))
        for *ids, year, amount in purchases
    ]
    source = {
        "shoppers": table("shoppers", shoppers, "id age profession"),
        "purchases": table("purchases", rows, "id user_id purchase_date amount"),
    }
    assert collect_rows(dashboard.marketplace_dashboard(spark, source, **filters)) == [
        cards
    ]
