"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm import mcd
from tillmark.llm.frames import (
    LookupTable,
    pack_columns,
    make_rowwise_udf,
    unpack_columns,
    to_utf8_bytes,
    write_scratch,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Maps each variance-stabilised statistic to its minimum standard deviation. Without that floor,
# a single symbol would be an outlier in a group where most texts have none.
# The line count is smoothed by adding 2, so that one duplicate among very few lines is not extreme.
STATISTICS = {
    "ln(counts.word_chars / counts.n_words)": 0.08,
    "sqrt(counts.n_symbols / counts.n_words)": 0.08,
    "asin(sqrt(counts.n_dup_lines / (counts.n_lines + 2)))": 0.16,
    "asin(sqrt(counts.n_repeat_words / counts.n_words))": 0.16,
    "asin(sqrt(counts.n_capitals / counts.word_chars))": 0.08,
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    The base rules require at least ``min_words``, with at most ``max_repeat_percent`` in repeated
    trigrams. Documents that pass must also lie in the ellipsoid containing ``coverage`` of a normal
    distribution with their group's robust mean and covariance. A group with under ``min_group``
    distinct documents falls back to the estimate for its language, then for the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.99999
    support: float = mcd.SUPPORT_FRACTION
    min_group: int = 30
    group_by: tuple[str, ...] = ("lang", "source")

    def base_failed(self) -> Column:
        """Return whether the ``counts`` column violates a base rule."""
        n_words = F.col("counts.n_words")
        n_repeated = F.col("counts.n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def group(self) -> Column:
        """Return the grouping key as an array whose prefixes identify the parent groups."""
        return F.array(*(F.col(name).cast("string") for name in self.group_by))


DEFAULT_RULES = QualityRules()


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def text_counts(column: str = "text") -> Column:
    """Return a :data:`COUNT_FIELDS` struct for a full text, splitting words on ASCII whitespace."""
    counts_udf = make_rowwise_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )
    # Mark as nondeterministic so Spark does not run the UDF for both a filter and a projection.
    return counts_udf.asNondeterministic()(to_utf8_bytes(column))


def _build_feature_vector() -> Column:
    return F.array(
        *(F.expr(statistic) / min_std for statistic, min_std in STATISTICS.items())
    )


def _measure_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    doc_stats = docs.select(
        "doc_id",
        F.hash("text").alias("text_hash"),
        rules.group().alias("group"),
        text_counts().alias("counts"),
    )
    return write_scratch(doc_stats, "text-counts")


def _fit_group_models(doc_stats: DataFrame, rules: QualityRules) -> LookupTable:
    """Fit a model per group. Small groups fall back to the nearest parent that is large enough."""
    valid_stats = doc_stats.filter(~rules.base_failed())
    group_prefixes = F.expr(
        "explode(transform(sequence(0, size(own)), n -> slice(own, 1, n))) AS group"
    )
    # Deduplicate so that a heavily duplicated text does not dominate its group's estimate.
    features = valid_stats.select(
        F.col("group").alias("own"),
        "text_hash",
        _build_feature_vector().alias("vector"),
    )
    features = write_scratch(features.distinct().drop("text_hash"), "text-statistics")
    vectors = features.select(group_prefixes, "vector")

    eligible_groups = (
        vectors.groupBy("group")
        .count()
        .filter(f"count >= {rules.min_group} OR size(group) = 0")
    )
    models = mcd.fit_mcd(vectors, len(STATISTICS), rules.support).join(
        eligible_groups, "group", "semi"
    )
    selected_models = (
        mcd.build_model_lookup(models, len(STATISTICS))
        .attach(
            features.select("own").distinct().select("own", group_prefixes),
            "own",
            "inner",
        )
        .groupBy("own")
        .agg(F.max_by("model", F.size("group")))
    )
    return mcd.build_model_lookup(
        selected_models.toDF("group", "model"), len(STATISTICS)
    )


def _evaluate_rules(
    doc_stats: DataFrame, models: LookupTable, rules: QualityRules
) -> DataFrame:
    max_distance = mcd.chi_square_quantile(rules.coverage, len(STATISTICS)) ** 0.5
    return (
        models.attach(doc_stats, "doc_id")
        .withColumn("base_failed", rules.base_failed())
        .withColumn("vector", F.when(~F.col("base_failed"), _build_feature_vector()))
        .withColumn(
            "distance", F.sqrt(mcd.squared_mahalanobis_distance(len(STATISTICS)))
        )
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
    )


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``distance`` per document.

    ``distance`` is the robust Mahalanobis distance, or null if a base rule failed. A null or empty
    text has zero counts and fails. A null language or source forms its own group. Duplicate rows
    get identical results and are all returned. Other columns are ignored.
    """
    doc_stats = _measure_documents(docs, rules)
    results = _evaluate_rules(doc_stats, _fit_group_models(doc_stats, rules), rules)
    return results.select("doc_id", "counts.*", "base_failed", "kept", "distance")


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns.

    The text counts are recomputed, which is cheaper than shuffling the texts to join the results.
    """
    models = _fit_group_models(_measure_documents(docs, rules), rules)
    packed = pack_columns(
        docs, doc_id=F.col("doc_id"), group=rules.group(), counts=text_counts()
    )
    return unpack_columns(_evaluate_rules(packed, models, rules).filter("kept"))
