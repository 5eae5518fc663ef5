"""Check that every report expressible in plain SQL matches its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

from tests.support import assert_matches_sql
from tillmark.plans import (
    attempts,
    attempts_sql,
    dashboard,
    dashboard_sql,
    forecasts,
    forecasts_sql,
    marketing,
    marketing_sql,
    models,
    models_sql,
    profiling,
    profiling_sql,
    retail,
    retail_sql,
    segmentation,
    segmentation_sql,
    sheets,
    sheets_sql,
)

REPORTS = {
    marketing.user_marketing_totals: marketing_sql.USER_MARKETING_TOTALS,
    marketing.cohort_conversions: marketing_sql.COHORT_CONVERSIONS,
    marketing.cohort_engagement: marketing_sql.COHORT_ENGAGEMENT,
    marketing.cohort_sessions: marketing_sql.COHORT_SESSIONS,
    marketing.click_segments: marketing_sql.CLICK_SEGMENTS,
    marketing.cohort_segment_counts: marketing_sql.COHORT_SEGMENT_COUNTS,
    marketing.cohort_retention: marketing_sql.COHORT_RETENTION,
    marketing.active_user_share: marketing_sql.ACTIVE_USER_SHARE,
    marketing.new_users_by_month: marketing_sql.NEW_USERS_BY_MONTH,
    marketing.aov_roi: marketing_sql.AOV_ROI,
    marketing.segment_aov_roi: marketing_sql.SEGMENT_AOV_ROI,
    marketing.marketing_report_suite: marketing_sql.COHORT_SCORECARD,
    retail.category_units: retail_sql.CATEGORY_UNITS,
    retail.subcategory_units: retail_sql.SUBCATEGORY_UNITS,
    retail.category_margin: retail_sql.CATEGORY_MARGIN,
    retail.promo_share: retail_sql.PROMO_SHARE,
    retail.promo_split: retail_sql.PROMO_SPLIT,
    retail.average_receipt: retail_sql.AVERAGE_RECEIPT,
    retail.daily_receipts: retail_sql.DAILY_RECEIPTS,
    retail.subcategory_abc: retail_sql.SUBCATEGORY_ABC,
    retail.product_abc_xyz: retail_sql.PRODUCT_ABC_XYZ,
    retail.unlisted_products: retail_sql.UNLISTED_PRODUCTS,
    retail.retail_sales_report: retail_sql.CATEGORY_REPORT,
    profiling.describe_numeric: profiling_sql.DESCRIBE_NUMERIC,
    profiling.age_box_stats: profiling_sql.AGE_BOX_STATS,
    profiling.numeric_histograms: profiling_sql.NUMERIC_HISTOGRAMS,
    profiling.top_values: profiling_sql.TOP_VALUES,
    profiling.value_counts: profiling_sql.VALUE_COUNTS,
    profiling.monthly_purchase_counts: profiling_sql.MONTHLY_PURCHASE_COUNTS,
    profiling.orphan_buyers: profiling_sql.ORPHAN_BUYERS,
    profiling.sheet_key_checks: profiling_sql.SHEET_KEY_CHECKS,
    profiling.negative_amounts: profiling_sql.NEGATIVE_AMOUNTS,
    profiling.future_dates: profiling_sql.FUTURE_DATES,
    profiling.marketplace_eda_report: profiling_sql.SHEET_PROFILES,
    sheets.clean_shoppers: sheets_sql.CLEAN_SHOPPERS,
    sheets.clean_purchases: sheets_sql.CLEAN_PURCHASES,
    sheets.parse_mixed_dates: sheets_sql.PARSE_MIXED_DATES,
    sheets.fix_typos: sheets_sql.FIX_TYPOS,
    sheets.export_tables: sheets_sql.EXPORT_CONTROL_TOTALS,
    sheets.upsert_shoppers: sheets_sql.MERGED_SHOPPERS,
    sheets.upsert_purchases: sheets_sql.MERGED_PURCHASES,
    sheets.marketplace_load: sheets_sql.LOAD_REPORT,
    segmentation.category_month_matrix: segmentation_sql.CATEGORY_MONTH_MATRIX,
    segmentation.pareto_curve: segmentation_sql.PARETO_CURVE,
    segmentation.xyz_by_calendar_month: segmentation_sql.XYZ_BY_CALENDAR_MONTH,
    segmentation.abc_xyz_class_shares: segmentation_sql.CLASS_SHARES,
    segmentation.abc_xyz_analysis: segmentation_sql.CATEGORY_CLASSES,
    segmentation.buyer_abc: segmentation_sql.BUYER_ABC,
    segmentation.raw_to_category_abc: segmentation_sql.SHEET_CATEGORY_ABC,
    segmentation.rfm_metrics: segmentation_sql.RFM_METRICS,
    segmentation.raw_to_rfm_metrics: segmentation_sql.SHEET_RFM_METRICS,
    segmentation.rfm_distribution: segmentation_sql.RFM_DISTRIBUTION,
    segmentation.rfm_groups: segmentation_sql.RFM_GROUPS,
    segmentation.rfm_analysis: segmentation_sql.SCORED_BUYERS,
    dashboard.age_distribution: dashboard_sql.AGE_DISTRIBUTION,
    dashboard.profession_distribution: dashboard_sql.PROFESSION_DISTRIBUTION,
    dashboard.signup_trend: dashboard_sql.SIGNUP_TREND,
    dashboard.buyer_kpis: dashboard_sql.BUYER_KPIS,
    dashboard.age_profession_segments: dashboard_sql.AGE_PROFESSION_SEGMENTS,
    dashboard.purchase_kpis: dashboard_sql.PURCHASE_KPIS,
    dashboard.category_distribution: dashboard_sql.CATEGORY_DISTRIBUTION,
    dashboard.top_buyers: dashboard_sql.TOP_BUYERS,
    dashboard.marketplace_dashboard: dashboard_sql.HEADLINE_CARDS,
    attempts.assign_attempt_ids: attempts_sql.NUMBERED_DELIVERIES,
    attempts.attempts_quality_checks: attempts_sql.PULL_CHECKS,
    attempts.attempts_domain_violations: attempts_sql.DOMAIN_VIOLATIONS,
    attempts.daily_attempt_metrics: attempts_sql.DAILY_METRICS,
    forecasts.read_forecasts: forecasts_sql.RESPONSE_LOG,
    forecasts.latest_forecast: forecasts_sql.LATEST_FORECAST,
    forecasts.intraday_profile: forecasts_sql.INTRADAY_PROFILE,
    forecasts.forecast_etl: forecasts_sql.FORECAST_STEPS,
    models.label_above_median: models_sql.LABEL_ABOVE_MEDIAN,
    models.standard_scale: models_sql.STANDARD_SCALE,
    models.univariate_fits: models_sql.UNIVARIATE_FITS,
}


def assert_reports_match_sql(spark, tables, subtests):
    """Compare reports with their reference SQL concurrently, as planning dominates small jobs."""

    def compare(report):
        assert_matches_sql(report(spark, tables), tables, REPORTS[report])

    with ThreadPoolExecutor(4) as pool:
        for report, future in [
            (report, pool.submit(compare, report)) for report in REPORTS
        ]:
            with subtests.test(report.__name__):
                future.result()


def test_on_sample_tables(spark, sample_tables, subtests):
    assert_reports_match_sql(spark, sample_tables, subtests)


def test_with_nulls_duplicates_and_skewed_keys(
    spark, rough_tables, many_partitions, subtests
):
    assert_reports_match_sql(spark, rough_tables, subtests)


def test_with_extreme_values(spark, extreme_tables, subtests):
    assert_reports_match_sql(spark, extreme_tables, subtests)


def test_on_empty_tables(spark, empty_tables, subtests):
    assert_reports_match_sql(spark, empty_tables, subtests)
