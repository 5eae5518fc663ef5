"""Nearest-neighbour classification: voting, choosing k by cross-validation, and evaluation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from statistics import mean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.literals import inline_table
from tillmark.functions.numbers import all_finite, ratio
from tillmark.ml.features import fit_scaler, with_folds
from tillmark.ml.neighbors import CELL_ROWS, find_nearest_neighbors
from tillmark.session import materialize

# The fraction of non-null predictions that are correct.
ACCURACY = "try_divide(count_if(predicted = actual), count(predicted))"


def majority_vote(labels: str) -> Column:
    """Return an array's most frequent label, or null if it is empty. Ties go to the smallest."""

    def votes_against(label: str) -> str:
        return f"size(array_remove({labels}, {label}))"

    min_label = f"array_min({labels})"
    max_label = f"array_max({labels})"
    label_scores = f"transform(array_distinct({labels}), c -> struct({votes_against('c')}, c AS label))"
    # The first two branches handle all two-class votes, avoiding the slower lambda.
    return F.expr(
        f"""CASE WHEN 2 * {votes_against(min_label)} <= size({labels}) THEN {min_label}
                 WHEN 2 * {votes_against(max_label)} < size({labels}) THEN {max_label}
                 ELSE array_min({label_scores}).label END"""
    )


class NeighborClassifier:
    """A k-nearest-neighbour classifier with unweighted majority voting.

    Rows with a missing label or feature are excluded from training. Distances are Euclidean on
    features standardized with the training statistics. Distance ties go to the smaller ``key``.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        key: str = "id",
        cell_rows: int = CELL_ROWS,
    ) -> None:
        self.features = list(features)
        self.label = label
        self.key = key
        is_complete = all_finite(features) & F.col(label).isNotNull()
        self.train = rows.filter(is_complete).select(key, *features, label)
        self.scaler = fit_scaler(self.train, features)
        self._cell_rows = cell_rows

    def _search(
        self, train_df: DataFrame, queries: DataFrame, k: int, **options
    ) -> DataFrame:
        options |= {"key": self.key, "cell_rows": self._cell_rows}
        return find_nearest_neighbors(
            train_df, queries, self.scaler.deviations, self.label, k, **options
        )

    def neighbors(self, queries: DataFrame, k: int, recall: float = 1.0) -> DataFrame:
        """Run :func:`find_nearest_neighbors` on the queries with no missing features."""
        return self._search(
            self.train, queries.filter(all_finite(self.features)), k, recall=recall
        )

    def predict(self, queries: DataFrame, k: int) -> DataFrame:
        """Add the ``predicted`` label and its number of ``votes``.

        Both are null if a feature is missing or the training set is empty.
        """
        votes = F.expr(
            "array_size(labels) - array_size(array_remove(labels, predicted))"
        )
        predictions_df = (
            self.neighbors(queries, k)
            .withColumn("labels", F.col("neighbors.label"))
            .withColumn("predicted", majority_vote("labels"))
            .select(*queries.columns, "predicted", votes.alias("votes"))
        )
        return predictions_df.unionByName(
            queries.filter(~all_finite(self.features)), allowMissingColumns=True
        )

    def cross_predict(self, k_values: Sequence[int], num_folds: int = 5) -> DataFrame:
        """Compute out-of-fold predictions for each training row and each k.

        Returns ``fold``, ``k``, ``actual`` and ``predicted``. A single search with the largest k
        is reused for every fold and every smaller k.
        """
        folds_df = with_folds(self.train, self.label, num_folds, self.key)
        return (
            self._search(folds_df, folds_df, max(k_values), fold="fold")
            .select(
                "fold",
                F.col(self.label).alias("actual"),
                F.col("neighbors.label").alias("all"),
            )
            .withColumn("k", F.explode(F.lit(list(k_values))))
            .withColumn("labels", F.slice("all", 1, F.col("k")))
            .select("fold", "k", "actual", majority_vote("labels").alias("predicted"))
        )

    def accuracy_by_k(
        self, k_values: Sequence[int], num_folds: int = 5
    ) -> dict[int, Fraction]:
        """Return each k's exact mean accuracy across folds, or ``{}`` without training rows."""
        correct_count = F.count_if(F.col("predicted") == F.col("actual"))
        scores_df = (
            self.cross_predict(k_values, num_folds)
            .groupBy("k", "fold")
            .agg(correct_count, F.count("*"))
        )
        fold_accuracies = defaultdict(list)
        for k, _, correct, total in scores_df.collect():
            fold_accuracies[k].append(Fraction(correct, total))
        return {k: mean(fold_accuracies[k]) for k in sorted(fold_accuracies)}


def select_best_k(accuracies: Mapping[int, Fraction]) -> int | None:
    """Return the smallest k with the highest accuracy."""
    return min(accuracies, key=lambda k: (-accuracies[k], k), default=None)


def k_search_table(
    spark: SparkSession, accuracies: Mapping[int, Fraction]
) -> DataFrame:
    """Convert :meth:`NeighborClassifier.accuracy_by_k` results to a table, flagging the best k."""
    best_k = select_best_k(accuracies)
    rows = [
        {"k": k, "mean_accuracy": float(accuracy), "is_best": k == best_k}
        for k, accuracy in accuracies.items()
    ]
    return inline_table(spark, rows, "k int, mean_accuracy double, is_best boolean")


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return ``row_count`` per (``actual``, ``predicted``) class pair, with overall ``accuracy``.

    Zero-count pairs are included. A row without a prediction adds its class but is not counted.
    """
    counts_df = materialize(predictions_df.groupBy("actual", "predicted").count())
    prediction_count = "sum(if(predicted IS NULL, 0, count))"
    summary_df = counts_df.agg(
        F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias(
            "classes"
        ),
        ratio("sum(if(predicted = actual, count, 0))", prediction_count).alias(
            "accuracy"
        ),
    )
    class_pairs_df = summary_df.withColumn("actual", F.explode("classes"))
    class_pairs_df = class_pairs_df.withColumn("predicted", F.explode("classes"))
    return class_pairs_df.join(counts_df, ["actual", "predicted"], "left").select(
        "actual",
        "predicted",
        F.coalesce("count", F.lit(0)).alias("row_count"),
        "accuracy",
    )
