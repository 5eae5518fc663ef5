"""Minimum covariance determinant (MCD) estimates of mean and covariance, for many groups at once.

The estimate is the mean and covariance of the fixed-size subset of a group whose covariance has the
smallest determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999):
select the rows nearest to the current estimate, then refit on those rows.

Each step is one aggregation over all rows. It sums their moments by group and shell (a narrow
distance bin), so a task receives only a few hundred shells regardless of group size.

Every covariance is regularised by adding the identity matrix. Scale each feature so that 1 is the
smallest meaningful standard deviation; a feature that is constant in most rows is then safe to use.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal
from tillmark.llm.frames import LookupTable, make_rowwise_udf

SUPPORT_FRACTION = 0.6

_MODEL_TYPE = "centre array<double>, whitening array<double>, log_determinant double"
_SHELLS_PER_DOUBLING = 8
_DOUBLINGS = 12
_MEDIAN_GRID = 16
_MAX_ITERATIONS = 20
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_COVERAGE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    if value <= 0:
        return 0.0
    half = value / 2
    powers = (dof / 2 + term for term in range(int(value) + 60))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(share: float, dof: int) -> float:
    """Return the inverse of :func:`chi_square_cdf`, to four decimal places."""
    grid = range(10_000 * (100 + 3 * dof))
    return (
        bisect_left(grid, share, key=lambda x: chi_square_cdf(x / 10_000, dof)) / 10_000
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of column ``vector`` under column ``model``."""

    def build_whitened_expr(i: int) -> str:
        return " + ".join(
            f"model.whitening[{i * dimensions + j}] * (vector[{j}] - model.centre[{j}])"
            for j in range(i + 1)
        )

    return F.expr(
        " + ".join(f"pow({build_whitened_expr(i)}, 2)" for i in range(dimensions))
    )


def build_model_lookup(
    models: DataFrame, dimensions: int, **measures: str
) -> LookupTable:
    """Build a lookup table of ``model`` with ``group`` as the join key."""
    return LookupTable(
        models, ["group"], str(128 + 8 * dimensions * (dimensions + 1)), **measures
    )


def _init_models_from_medians(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Initialise each group's model with approximate feature medians and identity covariance."""
    histogram = (
        vectors.select("group", F.posexplode("vector").alias("axis", "value"))
        .groupBy("group", "axis", F.expr(f"round(value * {_MEDIAN_GRID}) AS cell"))
        .count()
    )
    window = Window.partitionBy("group", "axis")
    is_upper_half = 2 * F.sum("count").over(window.orderBy("cell")) >= F.sum(
        "count"
    ).over(window)
    medians = (
        f"min(cell) FILTER (WHERE axis = {i}) / {_MEDIAN_GRID}"
        for i in range(dimensions)
    )
    model = F.struct(
        F.array(*map(F.expr, medians)).alias("centre"),
        array_literal(np.eye(dimensions).ravel().tolist(), "double").alias("whitening"),
        F.lit(math.inf).alias("log_determinant"),
    )
    upper_bins = histogram.withColumn("past_half", is_upper_half).filter("past_half")
    return upper_bins.groupBy("group").agg(model.alias("model"))


def _estimate_model(
    shells: list[list[float]], dimensions: int, share: float, inflation: float
) -> dict:
    """Fit a model to the nearest ``share`` of rows, giving the boundary shell fractional weight."""
    counts = np.array([shell[0] for shell in shells])
    remaining = math.ceil(share * counts.sum()) - (np.cumsum(counts) - counts)
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.triu_indices(dimensions + 1)] = (
        np.clip(remaining / counts, 0, 1) @ shells
    )
    moments = (moments + np.triu(moments, 1).T) / moments[0, 0]
    centre = moments[0, 1:]
    covariance = inflation * (moments[1:, 1:] - np.outer(centre, centre)) + np.eye(
        dimensions
    )
    cholesky_factor = np.linalg.cholesky(covariance)
    # Round away floating-point differences caused by the order of partial aggregation.
    return {
        "centre": centre.round(8),
        "whitening": np.linalg.inv(cholesky_factor).ravel().round(8),
        "log_determinant": 2 * np.log(cholesky_factor.diagonal()).sum(),
    }


def _refit_models(
    distances: DataFrame, dimensions: int, share: float, coverage: float
) -> DataFrame:
    """Refit each group's model on the nearest ``share`` of its rows.

    The covariance is corrected assuming those rows span ``coverage`` of a normal distribution.
    """
    threshold = chi_square_quantile(coverage, dimensions)
    inflation = coverage / chi_square_cdf(threshold, dimensions + 2)
    estimator = partial(
        _estimate_model, dimensions=dimensions, share=share, inflation=inflation
    )
    estimate_udf = make_rowwise_udf(estimator, _MODEL_TYPE)

    terms = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    log_distance = F.least(
        F.log2(F.col("distance") + 2.0**-_DOUBLINGS), F.lit(_DOUBLINGS)
    )
    return (
        distances.groupBy(
            "group", F.floor(log_distance * _SHELLS_PER_DOUBLING).alias("shell")
        )
        .agg(
            F.expr(f"array({sums}) AS moments"),
            F.expr("max(model.log_determinant) AS before"),
        )
        .groupBy("group")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(shell, moments))).moments AS shells"
            ),
            F.max("before").alias("before"),
        )
        .select("group", "before", estimate_udf("shells").alias("model"))
    )


def fit_mcd(
    vectors: DataFrame, dimensions: int, support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Fit a reweighted MCD ``model`` to the ``vector`` arrays of each ``group``.

    The estimate tolerates an outlier fraction of up to ``1 - support`` per group. It has converged
    when no determinant decreases by 1%. ``vectors`` is read once per step, so materialize it first.
    """

    def compute_distances(models: LookupTable) -> DataFrame:
        joined = models.attach(vectors, "vector", "inner")
        return joined.withColumn("distance", squared_mahalanobis_distance(dimensions))

    models = build_model_lookup(
        _init_models_from_medians(vectors, dimensions), dimensions
    )
    for _ in range(_MAX_ITERATIONS):
        refitted = _refit_models(
            compute_distances(models), dimensions, support, support
        )
        models = build_model_lookup(
            refitted, dimensions, gain="max(before - model.log_determinant)"
        )
        if (models.measures["gain"] or 0) < _CONVERGENCE_TOLERANCE:
            break
    threshold = chi_square_quantile(_REWEIGHTING_COVERAGE, dimensions)
    inliers = compute_distances(models).filter(F.col("distance") <= threshold)
    return _refit_models(inliers, dimensions, 1.0, _REWEIGHTING_COVERAGE).drop("before")
