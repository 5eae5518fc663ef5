import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.operators.sampling import with_split
from tillmark.plans import models
from tillmark.sources import synthetic
from tillmark.sources.store import TableStore


def test_coefficients_and_predictions_match_numpy(spark, filled_tables):
    users = read_rows(filled_tables, "ml_users")
    slopes, intercept = brute_force.fit_least_squares(
        brute_force.filter_complete_users(users, "purchase_amount")
    )
    coefficients = dict(collect_rows(models.fit_linear(spark, filled_tables)))
    assert coefficients == pytest.approx(
        {**dict(zip(FEATURES, slopes)), "intercept": intercept}, rel=1e-7
    )

    new_users = [user for user in users if user["purchase_amount"] is None]
    expected = dict.fromkeys(user["id"] for user in new_users)
    for user in brute_force.filter_complete_users(new_users):
        expected[user["id"]] = (
            brute_force.feature_matrix([user])[0] @ slopes + intercept
        )
    assert_same_rows(
        models.predict_new_users(spark, filled_tables), list(expected.items())
    )


@pytest.mark.parametrize(
    "features",
    [
        [(20, 50_000, 3, 0.1)],
        [(20, 50_000, 3, 0.1), (31, 91_000, 70, 12.5)],
        [(20 + n, 1000 * (20 + n), n * n, 0.1) for n in range(30)],
    ],
    ids=["one row", "two rows", "collinear and constant"],
)
def test_rank_deficient_fit_returns_minimum_norm_solution(spark, table, features):
    users = [
        {
            "id": n,
            **dict(zip(FEATURES, row)),
            "purchase_amount": 3.0 * row[0] + math.sin(n),
        }
        for n, row in enumerate(features)
    ]
    slopes, intercept = brute_force.fit_least_squares(users)
    coefficients = dict(
        collect_rows(models.fit_linear(spark, {"ml_users": table("ml_users", users)}))
    )
    assert list(coefficients.values()) == pytest.approx(
        [*slopes, intercept], rel=1e-6, abs=1e-11
    )


def test_no_model_is_fitted_without_training_rows(spark, table, empty_tables):
    source = {"ml_users": table("ml_users", [(1, 20, 1, 1, 1.0, None, None)])}
    assert [row.coefficient for row in models.fit_linear(spark, source).collect()] == [
        None
    ] * 5
    assert collect_rows(models.predict_new_users(spark, source)) == [(1, None)]
    assert collect_rows(models.standard_scale(spark, source)) == [
        (1, None, None, None, None)
    ]
    assert models.purchase_amount_regression(spark, empty_tables).isEmpty()


def test_job_fits_on_train_split_and_evaluates_on_test_split(
    spark, filled_tables, tmp_path
):
    labelled = brute_force.filter_complete_users(
        read_rows(filled_tables, "ml_users"), "purchase_amount"
    )
    results_by_id = {
        row.id: row
        for row in models.purchase_amount_regression(
            spark, filled_tables, tmp_path
        ).collect()
    }
    assert results_by_id.keys() == {user["id"] for user in labelled}
    train, test = (
        [user for user in labelled if results_by_id[user["id"]].split == split]
        for split in ("train", "test")
    )
    assert len(test) == math.ceil(len(labelled) / 5)

    slopes, intercept = brute_force.fit_least_squares(train)
    predicted = brute_force.feature_matrix(labelled) @ slopes + intercept
    assert [results_by_id[user["id"]].predicted for user in labelled] == pytest.approx(
        predicted
    )
    actual = np.array([user["purchase_amount"] for user in test])
    errors = actual - brute_force.feature_matrix(test) @ slopes - intercept
    mse = (errors**2).mean()
    [metrics] = {(row.mae, row.mse, row.r2) for row in results_by_id.values()}
    assert metrics == pytest.approx((abs(errors).mean(), mse, 1 - mse / actual.var()))

    snapshot = TableStore(spark, tmp_path).snapshot()
    assert snapshot.keys() == {
        "coefficients",
        "test_metrics",
        "feature_lines",
        "new_user_estimates",
    }
    income_fit = snapshot["feature_lines"].filter("feature = 'income'").first()
    assert [income_fit.slope, income_fit.intercept] == pytest.approx(
        np.polyfit([user["income"] for user in test], actual, 1)
    )


def test_recovers_true_coefficients_from_synthetic_users(spark, tmp_path):
    source = {"ml_users": synthetic.generate_ml_users(spark)}
    result = models.purchase_amount_regression(spark, source, tmp_path).first()
    assert 7 < result.mae < 9 and 80 < result.mse < 120 and result.r2 > 0.9999
    coefficients = dict(
        collect_rows(TableStore(spark, tmp_path).snapshot()["coefficients"])
    )
    assert [coefficients[name] for name in FEATURES] == pytest.approx(
        [0, 0.5, 2, 0], abs=0.06
    )


@pytest.mark.parametrize("size, tested", [(0, 0), (1, 1), (5, 1), (15, 3), (1001, 201)])
def test_split_has_exact_test_size(spark, size, tested):
    split_df = with_split(spark.range(size))
    assert (split_df.count(), split_df.filter("split = 'test'").count()) == (
        size,
        tested,
    )


def test_split_is_random_and_depends_only_on_seed(spark):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in with_split(df, seed=seed).filter("split = 'test'").collect()
        }

    ids_df = spark.range(10_000)
    test_ids = get_test_ids(ids_df, 42)
    assert test_ids == get_test_ids(ids_df.orderBy(F.desc("id")).repartition(3), 42)
    assert 300 < len(test_ids & get_test_ids(ids_df, 43)) < 500
    assert all(150 < count < 250 for count in np.histogram(list(test_ids), 10)[0])


def test_stored_models_score_every_user(spark, any_tables):
    users = read_rows(any_tables, "ml_users")
    fitted_coefficients = dict(models.fit_linear(spark, any_tables).collect())
    stored_models = {
        "fitted": fitted_coefficients,
        "supplied": models.BASELINE_COEFFICIENTS,
    }
    complete_ids = {user["id"] for user in brute_force.filter_complete_users(users)}

    def predict(coefficients, user):
        if user["id"] in complete_ids:
            return float(
                coefficients["intercept"]
                + sum(coefficients[n] * user[n] for n in models.FEATURES)
            )

    assert_same_rows(
        models.score_with_stored_model(spark, any_tables),
        [
            (name, user["id"], predict(stored_models[name], user))
            for name in stored_models
            for user in users
        ],
    )


def test_scoring_does_not_refit_and_rejects_incomplete_model(
    spark, table, tmp_path, monkeypatch
):
    source = {"ml_users": table("ml_users", [(1, 10, 100, 1, 0.5, None, None)])}
    monkeypatch.delattr(models.regression, "fit_linear")
    with pytest.raises(KeyError, match="no table mine"):
        models.score_users(spark, source, tmp_path, tmp_path, "mine")
    models.publish_model(spark, source, tmp_path, "mine", {"age": 1, "intercept": 0})
    with pytest.raises(ValueError, match="instead of"):
        models.score_users(spark, source, tmp_path, tmp_path, "mine")
    for intercept in (0.1 + 0.2, 7.0):
        coefficients = dict.fromkeys(models.FEATURES, 0) | {"intercept": intercept}
        models.publish_model(spark, source, tmp_path, "mine", coefficients)
        scores_df = models.score_users(spark, source, tmp_path, tmp_path, "mine")
        assert collect_rows(scores_df) == [(1, intercept)]
