"""Preprocessing for model training: complete cases, scaling, labels and folds.

Null, NaN and infinite values are all treated as missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal
from tillmark.functions.numbers import all_finite, finite_or_null
from tillmark.operators.ordering import rank_rows
from tillmark.operators.quantiles import exact_quantiles

MAX_CLASSES = 10_000


def is_constant(column: str) -> str:
    """Return a SQL aggregate that checks whether all values are equal.

    Compares min and max because the computed variance of equal values may not be exactly 0.
    """
    return f"min({column}) = max({column})"


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and standard deviations. Means are ``None`` for an empty training set."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    def z_scores(self) -> list[Column]:
        """Return a standardized ``<feature>_z`` column per feature, null for missing values."""

        def standardize(name: str) -> Column:
            centred = finite_or_null(name) - F.lit(self.means[name]).cast("double")
            return (centred / self.deviations[name]).alias(f"{name}_z")

        return [standardize(name) for name in self.means]


def fit_scaler(train_df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit means and population standard deviations on complete rows. A zero deviation becomes 1."""

    def mean_and_stddev(name: str) -> Column:
        stats_sql = f"array(avg({name}), stddev_pop({name}))"
        return F.expr(
            f"if({is_constant(name)}, array(double(min({name})), 1), {stats_sql})"
        )

    feature_stats = dict(
        zip(
            features,
            train_df.filter(all_finite(features))
            .agg(*map(mean_and_stddev, features))
            .first(),
        )
    )
    return Scaler(
        means={name: mean for name, (mean, _) in feature_stats.items()},
        deviations={name: stddev or 1.0 for name, (_, stddev) in feature_stats.items()},
    )


def label_above_median(df: DataFrame, column: str) -> DataFrame:
    """Add the column's exact ``median`` and a ``label`` that is 1 strictly above it, else 0."""
    [median_value] = exact_quantiles(df, [column], [0.5])[column]
    median = F.lit(None if median_value is None else float(median_value)).cast("double")
    is_above = ~F.isnan(column) & (F.col(column) > median)
    return df.withColumns({"median": median, "label": F.when(is_above, 1).otherwise(0)})


def with_folds(
    df: DataFrame, label: str, num_folds: int = 5, key: str = "id"
) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin within each class in ``key`` order."""
    ranked_df = rank_rows(df, [label, key], position="_position").rows
    class_offsets = (
        ranked_df.groupBy(label).agg(F.min("_position")).take(MAX_CLASSES + 1)
    )
    if len(class_offsets) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    offset_by_label = F.map_from_arrays(
        array_literal((row[0] for row in class_offsets), dict(df.dtypes)[label]),
        array_literal((row[1] for row in class_offsets), "bigint"),
    )
    fold = (F.col("_position") - F.try_element_at(offset_by_label, label)) % num_folds
    return ranked_df.select(*df.columns, fold.cast("int").alias("fold"))
