import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.llm import mcd, quality_rules, queries
from tillmark.session import materialize


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-3)


def test_mcd_estimate_is_robust_to_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 7000)
    outliers = rng.normal([35, -35], 2, (3000, 2))
    rows = [("mixed", point) for point in np.vstack([inliers, outliers]).tolist()]
    rows += [("constant", [3.0, 4.0])] * 5
    vectors_df = materialize(
        spark.createDataFrame(rows, "group string, vector array<double>")
    )
    models = dict(mcd.fit_mcd(vectors_df, 2).collect())

    whitening = np.reshape(models["mixed"].whitening, (2, 2))
    assert models["mixed"].centre == pytest.approx([5, -5], abs=0.6)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)
    assert models["constant"][:2] == ([3, 4], [1, 0, 0, 1])


def test_sample_corpus_matches_reference_counts_and_labels(spark, sample_tables):
    quality_df = queries.quality_outliers(spark, str(sample_tables))
    results_by_id = {row.doc_id: row for row in quality_df.collect()}
    for row in read_rows(sample_tables, "documents"):
        counts = support.base_counts(row["text"])
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert results_by_id[row["doc_id"]][1:7] == (*counts, failed)
    for label in read_rows(sample_tables, "labels"):
        result = results_by_id[label["doc_id"]]
        assert result.kept == (label["quality"] == 1 and not result.base_failed)


def test_base_rules_handle_boundary_values_and_edge_case_texts(documents):
    def make_words(count, start=0):
        return " ".join(f"word{n}" for n in range(start, start + count))

    half_repeated = f"{make_words(25)} {make_words(50, 100)} {make_words(25)}"
    texts = [
        make_words(49),
        make_words(50),
        half_repeated,
        half_repeated.replace("word100 ", ""),
    ]
    texts += [*EDGE_CASE_TEXTS, "a<b\n \n \na<b\na<b \n#*$%&|>", prose(1, 100_000)]
    docs = with_clashing_columns(
        documents(list(enumerate(texts))), "counts group kept n_words"
    )
    results = sorted(quality_rules.evaluate_quality(docs).collect())
    assert [row[1:6] for row in results] == list(map(support.base_counts, texts))
    assert [row.base_failed for row in results[:5]] == [True, False, False, True, True]
    assert not any(row.kept or row.distance for row in results if row.base_failed)


def test_detects_outliers_per_source(documents, no_broadcasts):
    def make_tabular_text(seed):
        return prose(seed, 100).replace(" ", " | ")

    inliers = [(n, prose(n, 150), "en", "books") for n in range(80)]
    inliers += [(100 + n, make_tabular_text(n), "en", None) for n in range(35)]
    inliers += [
        (200, prose(200, 90), "en", "rare"),
        (None, prose(201, 90), None, "rare"),
    ]
    outliers = [(300, make_tabular_text(300), "en", "books")] * 200
    outliers.append((301, prose(301, 150).upper(), "en", "books"))
    outliers.append((302, make_tabular_text(302), "en", "rare"))
    docs = with_clashing_columns(documents(inliers + outliers), "model row kept vector")

    filtered_df = quality_rules.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert support.physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), inliers)


def test_empty_input_returns_no_rows(documents):
    assert collect_rows(quality_rules.evaluate_quality(documents([]))) == []
