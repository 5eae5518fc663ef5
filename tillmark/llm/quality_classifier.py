"""A supervised classifier that scores document quality from text alone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.frames import (
    LookupTable,
    pack_columns,
    sample_distinct,
    make_rowwise_udf,
    unpack_columns,
    to_utf8_bytes,
)
from tillmark.llm.network import Network, fit_network
from tillmark.llm.word_vectors import (
    POOLED_DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size (16 MB) word vector table and a network trained on the pooled vectors."""

    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, overwriting any column of that name.

        The score depends only on the full ``text``, so identical texts get identical scores. A
        null text, or one without words, scores 0. No shuffle is required.
        """
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.vectors)
        network = self.network

        def score_text(text: bytes) -> float:
            features = pool_word_vectors(text, broadcast_vectors.value)
            return (
                0.0
                if features is None
                else network.probabilities(features[None]).item()
            )

        return unpack_columns(
            pack_columns(
                docs, score=make_rowwise_udf(score_text, "double")(to_utf8_bytes())
            ),
            "score",
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 42,
) -> QualityClassifier:
    """Learn word vectors from all of ``docs`` and train the network on the labelled documents.

    ``labels`` has ``doc_id`` and a ``label_col`` of 0 or 1. Other values, ids without a document
    and texts without words are ignored. The network is fitted on at most ``max_training_rows``,
    sampled by a hash of the id. With no training rows, every text with words scores 0.5.
    """
    vectors = learn_word_vectors(docs, seed)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    features = make_rowwise_udf(
        lambda text: pool_word_vectors(text, broadcast_vectors.value), "array<double>"
    )(to_utf8_bytes())

    valid_labels = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = LookupTable(
        sample_distinct(matched_labels, max_training_rows, seed), ["doc_id"]
    )
    examples = (
        sampled_labels.attach(docs.select("doc_id", "text"), None, "inner")
        .filter(F.col("text").rlike(r"\S"))
        .select("doc_id", "label", features.alias("features"))
        .distinct()
        .orderBy("doc_id", "label", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    flat_features = examples["features"].combine_chunks().flatten().to_numpy()
    network = fit_network(
        flat_features.reshape(-1, POOLED_DIMENSIONS), examples["label"].to_numpy(), seed
    )
    return QualityClassifier(vectors, network)
