"""Purchase amount regression and activity classification on ``ml_users``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.literals import inline_table
from tillmark.functions.numbers import all_finite, finite_or_null
from tillmark.ml import classifier, features, regression
from tillmark.ml.classifier import NeighborClassifier
from tillmark.operators.quality import union_reports
from tillmark.operators.sampling import with_split
from tillmark.session import materialize_with_metrics
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, read_table

FEATURES = ("age", "income", "purchases_cnt", "time_on_site")
AMOUNT = "purchase_amount"
ACTIVE = "is_active"

# Default baseline to compare the fitted model against.
BASELINE_COEFFICIENTS = {
    "intercept": 100,
    "age": 3,
    "income": 0.5,
    "purchases_cnt": 2,
    "time_on_site": 4,
}

_IS_TEST = "split = 'test'"
_IS_TRAIN = "split = 'train'"


def _load_users(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "ml_users")


def _select_unlabelled(users: DataFrame) -> DataFrame:
    return users.filter(F.col(ACTIVE).isNull()).select("id", *FEATURES)


def _predict_missing_amounts(
    users: DataFrame, model: regression.LinearModel
) -> DataFrame:
    unlabelled = users.filter(~all_finite([AMOUNT]))
    return unlabelled.select("id", model.prediction().alias("predicted_amount"))


def label_above_median(spark: SparkSession, source: Source) -> DataFrame:
    """Label each user 1 if their purchase amount is above the median, otherwise 0."""
    labelled = features.label_above_median(_load_users(spark, source), AMOUNT)
    return labelled.select("id", F.col("median").alias("median_amount"), "label")


def train_test_split(
    spark: SparkSession, source: Source, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Randomly assign each user to 'train' or 'test', reproducibly for a given seed."""
    return with_split(_load_users(spark, source).select("id"), "id", test_share, seed)


def standard_scale(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each user's features to z-scores, fitting the scaler on labelled users only."""
    users = _load_users(spark, source)
    scaler = features.fit_scaler(users.filter(F.isnotnull(ACTIVE)), FEATURES)
    return users.select("id", *scaler.z_scores())


def fit_linear(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear model of purchase amount on all complete rows and return its coefficients."""
    return regression.fit_linear(
        _load_users(spark, source), FEATURES, AMOUNT
    ).coefficients(spark)


def predict_new_users(spark: SparkSession, source: Source) -> DataFrame:
    """Predict missing purchase amounts with the linear model."""
    users = _load_users(spark, source)
    return _predict_missing_amounts(
        users, regression.fit_linear(users, FEATURES, AMOUNT)
    )


def publish_model(
    spark: SparkSession,
    source: Source,
    destination: str,
    model: str = "fitted",
    coefficients: Mapping[str, float] | None = None,
) -> DataFrame:
    """Save a linear model of purchase amount to the table named by ``model`` for later scoring.

    The model is fitted on all complete rows unless ``coefficients`` supplies the intercept and
    every feature coefficient.
    """
    if coefficients is None:
        coefficients_df = fit_linear(spark, source)
    else:
        rows = [
            {"term": term, "coefficient": value} for term, value in coefficients.items()
        ]
        supplied_df = inline_table(spark, rows, "term string, coefficient double")
        coefficients_df = supplied_df.withColumn(
            "coefficient", finite_or_null("coefficient")
        )
    return TableStore(spark, destination).publish({model: coefficients_df})[model]


def score_users(
    spark: SparkSession,
    source: Source,
    models: str,
    destination: str,
    model: str = "fitted",
) -> DataFrame:
    """Score all users with a stored model and overwrite the ``<model>_scores`` table.

    ``models`` is the destination of ``publish-model``, or of ``purchase-amount-regression``, which
    saves its model as ``coefficients``. No model is fitted. Raises an error if the stored model is
    missing or incomplete.
    """
    coefficients_df = TableStore(spark, models).snapshot()[model]
    prediction = regression.LinearModel.from_coefficients(
        coefficients_df, FEATURES
    ).prediction()
    scores = _load_users(spark, source).select(
        "id", prediction.alias("predicted_amount")
    )
    return TableStore(spark, destination).publish({f"{model}_scores": scores})[
        f"{model}_scores"
    ]


def score_with_stored_model(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    supplied: Mapping[str, float] = BASELINE_COEFFICIENTS,
) -> DataFrame:
    """Save the fitted and ``supplied`` models, then score all users with both for comparison."""
    store_path = TableStore(spark, destination).folder.path
    models = {"fitted": None, "supplied": supplied}
    for name, coefficients in models.items():
        publish_model(spark, source, store_path, name, coefficients)
    return union_reports(
        "model",
        {
            name: score_users(spark, source, store_path, store_path, name)
            for name in models
        },
    )


def univariate_fits(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a univariate linear regression of purchase amount on each feature."""
    return regression.univariate_fits(_load_users(spark, source), FEATURES, AMOUNT)


def purchase_amount_regression(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Fit the linear model on the training split and evaluate it on the test split.

    Publishes the coefficients, test metrics, univariate fits on the test split, and predictions
    for users with a missing amount. Returns the actual and predicted amounts for all users with
    complete data, with the test metrics on each row.
    """
    users = _load_users(spark, source)
    labelled = with_split(
        users.filter(all_finite([*FEATURES, AMOUNT])), "id", test_share, seed
    )
    model = regression.fit_linear(labelled.filter(_IS_TRAIN), FEATURES, AMOUNT)
    predictions = labelled.select(
        "id",
        "split",
        F.col(AMOUNT).alias("actual"),
        model.prediction().alias("predicted"),
    )
    metrics_df = regression.regression_metrics(
        predictions.filter(_IS_TEST), "actual", "predicted"
    )
    published = TableStore(spark, destination).publish(
        {
            "coefficients": model.coefficients(spark),
            "test_metrics": metrics_df,
            "feature_lines": regression.univariate_fits(
                labelled.filter(_IS_TEST), FEATURES, AMOUNT
            ),
            "new_user_estimates": _predict_missing_amounts(users, model),
        }
    )
    metrics = published["test_metrics"].first().asDict()
    return predictions.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def knn_classify_new_users(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Predict each unlabelled user's activity by majority vote of the ``k`` nearest labelled users."""
    users = _load_users(spark, source)
    predictions = NeighborClassifier(users, FEATURES, ACTIVE).predict(
        _select_unlabelled(users), k
    )
    return predictions.select("id", "predicted", "votes")


def approx_nearest_users(
    spark: SparkSession, source: Source, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find ``k`` approximate nearest labelled neighbors for each unlabelled user.

    ``recall`` is the minimum fraction of results that are true nearest neighbors.
    """
    users = _load_users(spark, source)
    neighbors = NeighborClassifier(users, FEATURES, ACTIVE).neighbors(
        _select_unlabelled(users), k, recall
    )
    return neighbors.select(
        "id", F.posexplode("neighbors").alias("index", "neighbor")
    ).select(
        "id",
        (F.col("index") + 1).alias("position"),
        F.col("neighbor.id").alias("neighbor_id"),
        "neighbor.distance",
        F.col("neighbor.label").alias("neighbor_label"),
    )


def knn_select_k(
    spark: SparkSession, source: Source, max_k: int = 20, folds: int = 5
) -> DataFrame:
    """Compute cross-validated accuracy for each k up to ``max_k`` and flag the best one."""
    model = NeighborClassifier(_load_users(spark, source), FEATURES, ACTIVE)
    return classifier.k_search_table(
        spark, model.accuracy_by_k(range(1, max_k + 1), folds)
    )


def knn_confusion_matrix(
    spark: SparkSession, source: Source, k: int = 5, folds: int = 5
) -> DataFrame:
    """Compute the confusion matrix from out-of-fold predictions for all labelled users."""
    model = NeighborClassifier(_load_users(spark, source), FEATURES, ACTIVE)
    matrix = classifier.confusion_matrix(model.cross_predict([k], folds))
    return matrix.withColumnRenamed("row_count", "user_count")


def activity_knn_classification(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
    max_k: int = 20,
    folds: int = 5,
) -> DataFrame:
    """Select k by cross-validation on the training split, then classify the test split.

    Publishes the k search results, the selected k with its test accuracy, and the test confusion
    matrix. Returns each labelled user's split, label and prediction (test users only), along with
    k and the accuracy.
    """
    labelled = _load_users(spark, source).filter(all_finite([*FEATURES, ACTIVE]))
    users = with_split(
        labelled.withColumnRenamed(ACTIVE, "actual"), "id", test_share, seed
    )
    train, test = (
        users.drop(AMOUNT).filter(condition) for condition in (_IS_TRAIN, _IS_TEST)
    )

    model = NeighborClassifier(train, FEATURES, "actual")
    accuracies = model.accuracy_by_k(range(1, max_k + 1), folds)
    k = classifier.select_best_k(accuracies) or 1
    test_predictions, metrics = materialize_with_metrics(
        model.predict(test, k).select("id", "split", "actual", "predicted"),
        accuracy=classifier.ACCURACY,
    )
    TableStore(spark, destination).publish(
        {
            "k_search": classifier.k_search_table(spark, accuracies),
            "evaluation": inline_table(
                spark, [{"k": k, **metrics}], "k int, accuracy double"
            ),
            "confusion_matrix": lambda: classifier.confusion_matrix(test_predictions),
        }
    )
    combined_splits = test_predictions.unionByName(
        train.drop(*FEATURES), allowMissingColumns=True
    )
    return combined_splits.withColumns(
        {"k": F.lit(k), "accuracy": F.lit(metrics["accuracy"]).cast("double")}
    )
