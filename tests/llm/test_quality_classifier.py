import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.llm import network, quality_classifier, queries, word_vectors


def test_word_vectors_are_normalized_sums_of_neighbor_index_vectors(documents):
    texts = ["a b a, c", "b", None, prose(1, 70_000), prose(2, 50)]
    indices, signs = word_vectors.build_index_vectors(42)
    sums = np.zeros((word_vectors.NUM_BUCKETS, word_vectors.DIMENSIONS))
    for buckets in (word_vectors.hash_words((text or "").encode()) for text in texts):
        for left, right in zip(buckets, buckets[1:]):
            np.add.at(sums[right], indices[0, left], signs[0, left])
            np.add.at(sums[left], indices[1, right], signs[1, right])
    expected = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1)
    assert np.allclose(
        word_vectors.learn_word_vectors(documents(list(enumerate(texts)))), expected
    )


def test_network_learns_nonlinear_boundary_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 2))
    true_probs = np.where(features.prod(axis=1) > 0, 0.9, 0.1)
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    scores = network.fit_network(features[:8000], labels[:8000]).probabilities(
        features[8000:]
    )
    assert np.mean((scores > 0.5) == (true_probs[8000:] > 0.5)) > 0.93
    assert labels[8000:][scores > 0.5].mean() == pytest.approx(
        scores[scores > 0.5].mean(), abs=0.1
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    scored = queries.quality_scores(spark, str(sample_tables)).collect()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_tables, "labels")
    }
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0

    is_held_out = F.col("doc_id").isin([row.doc_id for row in scored if row.held_out])
    flipped_labels = {
        "quality": F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    }
    blank_metadata = dict.fromkeys(["lang", "source"], F.lit(""))
    for name, overrides in [("labels", flipped_labels), ("documents", blank_metadata)]:
        df = queries.read_table(spark, str(sample_tables), name).withColumns(overrides)
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), list(map(tuple, scored))
    )


def test_handles_edge_case_texts_and_labels(spark, documents):
    positives = [(n, prose(n, 80)) for n in range(30)]
    negatives = [(n, prose(n, 80).replace(" ", "!! ")) for n in range(30, 60)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, prose(1, 100_000)),
        positives[0],
    ]
    label_rows = [(n, int(n < 30)) for n in range(5, 55)] + [
        (5, 1),
        (0, None),
        (1, 7),
        (100, 1),
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (999, 0), (None, 0)], "doc_id long, quality int"
    )
    docs = with_clashing_columns(
        documents(positives + negatives + edge_cases), "score label features row"
    )

    scored_df = quality_classifier.train_classifier(
        docs, labels_df, max_training_rows=40
    ).score(docs)
    rows = scored_df.select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] > 0.5 for n in range(60)] == [n < 30 for n in range(60)]
    assert [scores[n] for n in (100, 101, 102)] == [0, 0, 0]


def test_handles_empty_labels_and_documents(spark, documents):
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    classifier = quality_classifier.train_classifier(documents([]), empty_labels_df)
    assert collect_rows(classifier.score(documents([]))) == []
    assert classifier.score(documents([(1, "some words")])).first().score == 0.5
