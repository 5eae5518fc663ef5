"""Ordinary least squares in a single distributed pass.

Spark aggregates the rows into means and covariances, and only that small system is solved on the
driver. Unlike MLlib's solver, this gives a well-defined result for constant or collinear features:
the solution whose slopes have the minimum Euclidean norm.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.literals import inline_table
from tillmark.functions.numbers import all_finite, finite_or_null
from tillmark.functions.text import text_literal
from tillmark.ml.features import is_constant

# Eigenvalues of the correlation matrix at or below this threshold indicate collinearity.
_COLLINEAR_VARIANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Slopes in the original feature units and the intercept, ``None`` without training rows."""

    slopes: dict[str, float | None]
    intercept: float | None

    def prediction(self) -> Column:
        """Return the prediction column, which is null if any feature is missing."""
        terms = (
            finite_or_null(name) * F.lit(slope).cast("double")
            for name, slope in self.slopes.items()
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of ``term`` and ``coefficient``."""
        terms = {**self.slopes, "intercept": self.intercept}
        rows = [{"term": term, "coefficient": value} for term, value in terms.items()]
        return inline_table(spark, rows, "term string, coefficient double")

    @classmethod
    def from_coefficients(
        cls, coefficients: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        """Load a model from a :meth:`coefficients` table, which must list each term exactly once."""
        expected = sorted([*features, "intercept"])
        rows = coefficients.select("term", "coefficient").take(len(expected) + 1)
        if (found := sorted(str(row.term) for row in rows)) != expected:
            raise ValueError(f"the model has the terms {found} instead of {expected}")
        terms = dict(rows)
        return cls({name: terms[name] for name in features}, terms["intercept"])


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Regress ``target`` on the features with an intercept, using only complete rows."""
    columns = [*features, target]
    upper_triangle = np.triu_indices(len(columns))
    summary_exprs = [
        [f"avg(double({name}))" for name in columns],
        [is_constant(name) for name in columns],
        [f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(*upper_triangle)],
    ]
    array_exprs = (f"array({', '.join(aggregates)})" for aggregates in summary_exprs)
    complete_df = df.filter(all_finite(columns))
    count, means, constant_mask, pair_covariances = complete_df.selectExpr(
        "count(*)", *array_exprs
    ).first()
    if not count:
        return LinearModel(dict.fromkeys(features), None)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_triangle] = covariance.T[upper_triangle] = pair_covariances
    covariance[constant_mask, :] = covariance[:, constant_mask] = 0.0
    slopes = _least_norm_solution(covariance[:-1, :-1], covariance[:-1, -1])
    intercept = means[-1] - slopes @ means[:-1]
    return LinearModel(dict(zip(features, slopes.tolist())), float(intercept))


def _least_norm_solution(
    covariance: np.ndarray, target_covariance: np.ndarray
) -> np.ndarray:
    # Determine rank from the correlation matrix so small-scale features are not mistaken for noise.
    stddevs = np.sqrt(np.diag(covariance))
    stddevs[stddevs == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    eigenvectors = eigenvectors / stddevs[:, None]
    is_nonzero = eigenvalues > _COLLINEAR_VARIANCE

    components = eigenvectors[:, is_nonzero]
    slopes = components @ (components.T @ target_covariance / eigenvalues[is_nonzero])
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero])
    return slopes - null_basis @ (null_basis.T @ slopes)


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return one row of ``mae``, ``mse`` and ``r2``. ``r2`` is null if ``actual`` is constant."""
    mse = f"avg(pow({actual} - {predicted}, 2))"
    return df.selectExpr(
        f"avg(abs({actual} - {predicted})) AS mae",
        f"{mse} AS mse",
        f"if({is_constant(actual)}, NULL, 1 - try_divide({mse}, var_pop({actual}))) AS r2",
    )


def univariate_fits(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Fit a simple linear regression per feature, using rows where it and the target are finite."""
    masked_columns, fit_exprs = {}, []
    for index, name in enumerate(features):
        x = f"_x{index}"
        y = f"_y{index}"
        is_complete = all_finite([name, target])
        masked_columns |= {
            x: F.when(is_complete, F.col(name)),
            y: F.when(is_complete, F.col(target)),
        }
        slope = f"if({is_constant(x)}, 0, regr_slope({y}, {x}))"
        fit_exprs.append(
            f"""struct({text_literal(name)} AS feature, count({x}) AS row_count,
                       {slope} AS slope, avg({y}) - {slope} * avg({x}) AS intercept)"""
        )
    fits_df = df.withColumns(masked_columns).selectExpr(
        f"array({', '.join(fit_exprs)}) AS fits"
    )
    return fits_df.selectExpr("inline(fits)")
