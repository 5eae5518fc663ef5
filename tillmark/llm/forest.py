"""Train a random forest with Spark ML and compile it to a SQL expression for inference."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

NUM_TREES = 24
MAX_DEPTH = 10

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def fit_forest(
    train_df: DataFrame, features: Sequence[str], label: str, seed: int = 42
) -> RandomForestRegressionModel:
    """Fit a random forest to a 0/1 label.

    Regression trees give the same splits as Gini impurity, and each leaf predicts its fraction of
    positive labels.
    """
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    regressor = RandomForestRegressor(
        labelCol=label,
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=2,
        seed=seed,
    )
    return regressor.fit(assembled_df)


def _tree_to_sql(nodes: Iterator[re.Match], features: Sequence[str]) -> str:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction:
        return f"{prediction}D"
    left_sql = _tree_to_sql(nodes, features)
    right_sql = _tree_to_sql(nodes, features)
    return (
        f"if({features[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"
    )


def forest_to_sql(model: RandomForestRegressionModel, features: Sequence[str]) -> str:
    """Return a SQL expression over the feature columns for the predicted probability of label 1."""
    tree_exprs = [
        _tree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString), features)
        for tree in model.trees
    ]
    return f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}"
