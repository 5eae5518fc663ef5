"""Check query plans for scalability problems that would not show up on small datasets."""

from itertools import pairwise

import pytest

from tillmark.operators import quality, rfm
from tillmark.plans import (
    attempts,
    dashboard,
    forecasts,
    marketing,
    profiling,
    retail,
    segmentation,
)
from tillmark.sources import store
from tillmark.sources.tables import read_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture DataFrames before checkpointing removes their lineage from downstream plans."""
    dataframe_cls, captured = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        captured.append(df.select("*"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return captured


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each store table, keyed by table name."""
    original_write_dataset = store.write_dataset
    captured = {}

    def spy_write_dataset(df, path, *options):
        captured[path.split("/")[-2]] = df
        original_write_dataset(df, path, *options)

    monkeypatch.setattr(store, "write_dataset", spy_write_dataset)
    return captured


@pytest.mark.parametrize(
    "report",
    [
        marketing.click_segments,
        marketing.cohort_retention,
        marketing.active_user_share,
        retail.promo_split,
        retail.product_abc_xyz,
        profiling.monthly_purchase_counts,
        profiling.orphan_buyers,
        profiling.sample_rows,
        segmentation.buyer_abc,
        dashboard.signup_trend,
        attempts.assign_attempt_ids,
    ],
    ids=lambda report: report.__name__,
)
def test_plans_avoid_cross_joins_broadcasts_python_udfs_and_single_partition_windows(
    spark, rough_tables, many_partitions, plan_of, checkpointed, report
):
    for plan in map(plan_of, [report(spark, rough_tables), *checkpointed]):
        assert not any(
            op in plan for op in ("CartesianProduct", "Broadcast", "BatchEvalPython")
        )
        assert not ("Window" in plan and "SinglePartition" in plan)


def test_duplicates_are_counted_without_shuffling_whole_rows(
    spark, sample_tables, plan_of
):
    nodes = plan_of(attempts.attempts_quality_checks(spark, sample_tables)).splitlines()
    assert not any("Aggregate" in node and "passback_params" in node for node in nodes)
    [purchases_df] = read_tables(spark, sample_tables, "purchases")
    _, expand_node, upstream = plan_of(quality.profile(purchases_df)).partition(
        "Expand"
    )
    assert expand_node and "Exchange" not in upstream


def test_quality_checks_scan_once_and_aggregate_times_before_shuffle(
    spark, sample_tables, plan_of
):
    nodes = plan_of(attempts.attempts_quality_checks(spark, sample_tables)).splitlines()
    assert sum("FileScan" in node for node in nodes) == 1
    shuffles = [(node, child) for node, child in pairwise(nodes) if "Exchange" in node]
    assert shuffles and all(
        "time#" not in node and "partial_" in child for node, child in shuffles
    )


def test_attempt_ids_are_computed_after_last_shuffle(
    spark, rough_tables, tmp_path, plan_of, checkpointed, written
):
    for start, end in [("2023-04-01", "2023-06-01"), ("2023-05-01", "2023-07-01")]:
        attempts.attempts_etl(spark, rough_tables, tmp_path, start=start, end=end)
        downstream, _, upstream = plan_of(written["attempts"]).partition("Exchange")
        assert "sha2" in downstream and "sha2" not in upstream
    assert not any("sha2" in plan for plan in map(plan_of, checkpointed))


def test_batch_checks_do_not_reshuffle_by_key(spark, rough_tables, plan_of, written):
    attempts.attempts_etl(spark, rough_tables)
    assert plan_of(written["batch_checks"]).count("Exchange hashpartitioning") == 1


def known_buyers(spark, source):
    return rfm.known_buyer_totals(*read_tables(spark, source, "purchases", "shoppers"))


@pytest.mark.parametrize(
    "report",
    [
        marketing.cohort_conversions,
        marketing.cohort_sessions,
        retail.category_margin,
        dashboard.age_profession_segments,
        known_buyers,
    ],
    ids=lambda report: report.__name__,
)
def test_facts_are_aggregated_by_key_before_join(spark, rough_tables, plan_of, report):
    _, _, join_inputs = plan_of(report(spark, rough_tables)).partition("Join")
    assert "partial_" in join_inputs


def test_average_receipt_pushes_down_date_filter_and_prunes_columns(
    spark, sample_tables, plan_of
):
    plan = plan_of(
        retail.average_receipt(spark, sample_tables, "2022-01-13"), "formatted"
    )
    assert "GreaterThanOrEqual(accepted_at,2022-01-13" in plan
    assert "LessThan(accepted_at,2022-01-14" in plan
    assert not any(
        name in plan for name in ("product_id", "regular_price", "cost_price")
    )


def test_category_distribution_reuses_exchange_for_total(spark, sample_tables, plan_of):
    shares_df = dashboard.category_distribution(spark, sample_tables)
    shares_df.collect()
    assert "ReusedExchange" in plan_of(shares_df)


@pytest.mark.parametrize(
    "report, parser",
    [
        (attempts.daily_attempt_metrics, "RLIKE"),
        (forecasts.intraday_profile, "from_json"),
    ],
)
def test_text_is_parsed_in_single_plan_node(
    spark, sample_tables, plan_of, report, parser
):
    nodes = plan_of(report(spark, sample_tables)).splitlines()
    assert sum(parser in node for node in nodes) == 1
