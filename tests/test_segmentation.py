import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tillmark.operators import assortment, rfm
from tillmark.operators.assortment import ASSORTMENT_RULE, REVENUE_RULE
from tillmark.plans import segmentation, segmentation_sql
from tillmark.sources.store import TableStore

METRICS_SCHEMA = (
    "user_id bigint, recency bigint, frequency bigint, monetary decimal(38,3)"
)


@pytest.mark.parametrize(
    "revenues, rule, classes",
    [
        ([50, 30, 10, 6, 4], REVENUE_RULE, "AABCC"),
        ([50, 30, 10, 6, 4], ASSORTMENT_RULE, "ABBCC"),
        ([96, 4], REVENUE_RULE, "CC"),
        (["0.1"] * 10, REVENUE_RULE, "AAAAAAAABC"),
        (["800000000000000.001", "200000000000000"], REVENUE_RULE, "BC"),
        ([5, -5], REVENUE_RULE, "CC"),
        ([1, -4, -7], REVENUE_RULE, "AAC"),
    ],
)
def test_abc_thresholds_are_exact(spark, revenues, rule, classes):
    rows = list(enumerate(map(Decimal, revenues)))
    totals = spark.createDataFrame(rows, "key int, revenue decimal(38,3)")
    classified = assortment.abc_classify(totals, "key", rule=rule).orderBy("key")
    assert "".join(row.abc for row in classified.collect()) == classes


@pytest.mark.parametrize("kind", ["int", "double"])
def test_abc_supports_non_decimal_measures(spark, kind):
    orders = spark.createDataFrame(
        [("a", 5), ("a", 3), ("b", 1), ("c", 1)], "key string, n int"
    )
    typed = orders.selectExpr("key", f"{kind}(n) AS paid")
    classified = assortment.abc_classify(
        assortment.revenue_by(typed, "key", "paid"), "key"
    )
    assert_same_rows(
        classified.select("key", "abc"), [("a", "A"), ("b", "B"), ("c", "C")]
    )


@pytest.mark.parametrize(
    "sales, cv, xyz",
    [
        ({"2024-01": 100, "2024-02": 200, "2024-03": 0}, pytest.approx(0.4714045), "Y"),
        ({"2023-01": 100, "2024-01": 100}, None, "Z"),
        (
            {"2024-01": "0.7", "2024-02": "1.0", "2024-03": "1.3"},
            pytest.approx(0.3),
            "X",
        ),
        (dict.fromkeys(["2024-01", "2024-02", "2024-03"], "0.1"), 0.0, "X"),
        ({"2024-01": "0.1", "2024-02": "0.2", "2024-03": "-0.3"}, None, "Z"),
    ],
)
def test_xyz_groups_by_calendar_month_and_skips_empty_months(table, sales, cv, xyz):
    rows = [
        {
            "category": "A",
            "purchase_date": datetime.strptime(month, "%Y-%m"),
            "amount": Decimal(amount),
        }
        for month, amount in sales.items()
    ]
    monthly = assortment.monthly_revenue(
        table("purchases", rows), "category", "purchase_date", "amount"
    )
    assert collect_rows(
        assortment.xyz_classify(monthly, "category").select("cv", "xyz")
    ) == [(cv, xyz)]


@pytest.mark.parametrize(
    "values, codes",
    [
        ([1, 2, 3, 4, 5], ["311", "311", "222", "133", "133"]),
        ([1, 2, 3, 4], ["311", "311", "222", "133"]),
        ([7, 7, 7], ["311", "321", "331"]),
        ([7], ["311"]),
    ],
)
def test_ties_get_same_score_except_for_frequency(spark, values, codes):
    rows = [
        (user_id, value, value, Decimal(value)) for user_id, value in enumerate(values)
    ]
    scored = rfm.with_action_groups(
        rfm.rfm_scores(spark.createDataFrame(rows, METRICS_SCHEMA))
    )
    assert [row.rfm for row in scored.orderBy("user_id").collect()] == codes


def test_recency_ignores_unknown_buyers(table):
    purchases = table(
        "purchases",
        [
            {
                "user_id": 1,
                "purchase_date": datetime(2024, 1, 1, 23),
                "amount": Decimal(5),
            },
            {"user_id": 1},
            {"user_id": 2, "purchase_date": datetime(2024, 1, 3, 1)},
            {"user_id": 3},
            {"user_id": 99, "purchase_date": datetime(2025, 1, 1)},
        ],
    )
    shoppers = table("shoppers", ({"id": user_id} for user_id in (1, 2, 3, 4)))
    assert_same_rows(
        rfm.rfm_metrics(purchases, shoppers),
        [(1, 1, 2, 5), (2, 0, 1, 0), (3, None, 1, 0)],
    )


def assert_near_tertiles(scored_rows):
    rankings = [
        sorted((row.recency, 4 - row.r) for row in scored_rows),
        sorted(((row.frequency, row.user_id), row.f) for row in scored_rows),
        sorted((row.monetary, row.m) for row in scored_rows),
    ]
    tolerance = len(scored_rows) / 100 + 1
    for ranking in filter(None, rankings):
        values, bins = zip(*ranking)
        assert list(bins) == sorted(bins)
        for k in (1, 2):
            bin_edge = values[bisect_right(bins, k) - 1]
            first = bisect_left(values, bin_edge)
            last = bisect_right(values, bin_edge) - 1
            assert (
                first - tolerance <= (len(scored_rows) - 1) * k // 3 <= last + tolerance
            )


def test_approximate_scores_preserve_exact_metrics(spark, any_tables):
    scored = segmentation.approx_rfm_scores(spark, any_tables)
    expected_sql = f"FROM ({segmentation_sql.RFM_METRICS}) WHERE recency IS NOT NULL"
    assert_matches_sql(scored.drop("r", "f", "m"), any_tables, expected_sql)
    assert_near_tertiles(scored.collect())


@pytest.mark.parametrize("first_id", [0, 2**62])
def test_approximate_bin_edges_split_frequency_ties(spark, first_id):
    rng = random.Random(8)
    rows = [
        (
            first_id + offset,
            rng.randint(0, 700),
            rng.choice([1] * 9 + [2]),
            Decimal(rng.getrandbits(30)),
        )
        for offset in range(20_000)
    ]
    scored = rfm.rfm_scores(
        spark.createDataFrame(rows, METRICS_SCHEMA), approximate=True
    )
    assert_near_tertiles(scored.collect())


def test_analyses_publish_expected_tables(spark, sample_tables, tmp_path):
    segmentation.abc_xyz_analysis(spark, sample_tables, tmp_path, as_of="2025-06-01")
    segmentation.rfm_analysis(spark, sample_tables, tmp_path)
    published = TableStore(spark, tmp_path).snapshot()
    for name, sql in {
        "category_classes": segmentation_sql.CATEGORY_CLASSES,
        "pareto_curve": segmentation_sql.PARETO_CURVE,
        "month_matrix": segmentation_sql.CATEGORY_MONTH_MATRIX,
        "class_shares": segmentation_sql.CLASS_SHARES,
        "scored_buyers": segmentation_sql.SCORED_BUYERS,
        "buyers_per_code": segmentation_sql.RFM_DISTRIBUTION,
    }.items():
        assert_matches_sql(published[name], sample_tables, sql)

    future_count = published["purchases_profile"].selectExpr("sum(future_values) AS n")
    assert_matches_sql(
        future_count,
        sample_tables,
        "SELECT count(*) AS n FROM purchases WHERE purchase_date > '2025-06-01'",
    )
    scored_count = published["scored_purchases_profile"].selectExpr(
        "max(row_count) AS n"
    )
    assert_matches_sql(
        scored_count,
        sample_tables,
        "SELECT count(*) AS n FROM purchases JOIN shoppers s ON s.id = user_id",
    )
