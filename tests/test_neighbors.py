import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import FEATURES, BruteForceKNN, majority_vote
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.ml import cells, neighbors
from tillmark.ml.classifier import NeighborClassifier
from tillmark.plans import models
from tillmark.sources import synthetic
from tillmark.sources.store import TableStore

SMALL_CELL_SIZE = 200


def make_edge_case_users(shape, count=1500):
    """Generate users in three classes, 20% unlabelled, with the distribution named by ``shape``."""
    rng = np.random.default_rng(4)
    points = rng.normal([40, 70_000, 60, 25], [12, 24_000, 40, 12], (count, 4))
    unlabelled_mask = np.arange(count) % 5 == 0
    if shape == "a third alike":
        points[::3] = points[0]
    elif shape == "ties on a line":
        points[:, 1:] = 7
    elif shape == "queries far away":
        points[unlabelled_mask] += [500, 0, -900, 0]
    elif shape == "two clumps":
        points[::2] = points[::2] / 100 + 5000
    return [
        {
            "id": 2**62 + int(id_offset),
            **dict(zip(FEATURES, [*map(int, point[:3]), float(point[3])])),
            "is_active": None if is_unlabelled else int(rng.integers(3)),
        }
        for id_offset, point, is_unlabelled in zip(
            rng.permutation(count), points, unlabelled_mask
        )
    ]


@pytest.mark.parametrize(
    "shape",
    ["normal", "a third alike", "ties on a line", "queries far away", "two clumps"],
)
def test_multi_cell_search_matches_brute_force(table, shape):
    users = make_edge_case_users(shape)
    df = table("ml_users", users)
    reference = BruteForceKNN(users)
    model = NeighborClassifier(df, FEATURES, "is_active", cell_rows=SMALL_CELL_SIZE)

    results = model.neighbors(df.filter("is_active IS NULL"), 7).collect()
    assert len(results) == 300
    for query in results:
        expected = reference.neighbors(query, 7)
        assert [n[1:] for n in query.neighbors] == [n[1:] for n in expected]
        assert [n[0] for n in query.neighbors] == pytest.approx(
            [n[0] for n in expected]
        )
    assert model.accuracy_by_k(range(1, 21)) == reference.accuracy_by_k(20)


def test_returns_k_neighbors_when_cells_are_smaller_than_k(table):
    users = make_edge_case_users("normal", 60)
    df = table("ml_users", users)
    reference = BruteForceKNN(users)
    model = NeighborClassifier(df, FEATURES, "is_active", cell_rows=10)
    for query in model.neighbors(
        df.filter("is_active IS NULL"), 20, recall=0.5
    ).collect():
        assert [n.id for n in query.neighbors] == [
            n[1] for n in reference.neighbors(query, 20)
        ]


@pytest.mark.parametrize("shape", ["normal", "two clumps"])
def test_approximate_search_meets_recall_target(table, shape):
    users = make_edge_case_users(shape, 4000)
    df = table("ml_users", users)
    reference = BruteForceKNN(users)
    model = NeighborClassifier(df, FEATURES, "is_active", cell_rows=500)
    hits = []
    for query in model.neighbors(
        df.filter("is_active IS NULL"), 5, recall=0.9
    ).collect():
        assert len({n.id for n in query.neighbors}) == 5
        max_distance = reference.neighbors(query, 5)[-1][0] * (1 + 1e-9)
        hits += [n.distance <= max_distance for n in query.neighbors]
    assert len(hits) == 800 * 5 and np.mean(hits) >= 0.9


def test_approximate_search_is_single_pass_and_independent_of_parallelism(
    spark, monkeypatch
):
    df = synthetic.generate_ml_users(spark, 40_000, seed=1)

    def search(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        train_df, query_df = (
            df.repartition(cores).filter(f"id % 20 {cond}") for cond in ("> 0", "= 0")
        )
        model = NeighborClassifier(train_df, FEATURES, "is_active", cell_rows=5000)
        return collect_rows(
            model.neighbors(query_df, 5, recall=0.9).select("id", "neighbors.id")
        )

    monkeypatch.delattr(neighbors, "_search_exactly")
    assert_same_rows(search(4), search(16))


@pytest.mark.parametrize("recall", [1.0, 0.9])
def test_oversized_cells_are_split_at_max_tree_depth(table, monkeypatch, recall):
    monkeypatch.setattr(cells, "MAX_DEPTH", 1)
    users = make_edge_case_users("normal", 1000)
    df = table("ml_users", users)
    reference = BruteForceKNN(users)
    tree = cells.fit_cells(df, FEATURES, np.ones(4), 1000, 8, 5)
    assert (
        max(count for _, count in tree.assign(df).groupBy("cell").count().collect())
        < 200
    )

    model = NeighborClassifier(df, FEATURES, "is_active", cell_rows=100)
    for query in model.neighbors(df.filter("is_active IS NULL"), 5, recall).collect():
        assert [n.id for n in query.neighbors] == [
            n[1] for n in reference.neighbors(query, 5)
        ]


def test_new_user_classification_matches_brute_force(spark, filled_tables):
    users = read_rows(filled_tables, "ml_users")
    reference = BruteForceKNN(users)
    new_users = [user for user in users if user["is_active"] is None]
    exact = {
        user["id"]: reference.neighbors(user, 5)
        for user in brute_force.filter_complete_users(new_users)
    }
    expected = [
        (user["id"], *majority_vote(exact.get(user["id"], []))) for user in new_users
    ]
    assert_same_rows(models.knn_classify_new_users(spark, filled_tables), expected)

    approx = defaultdict(list)
    for row in (
        models.approx_nearest_users(spark, filled_tables).orderBy("position").collect()
    ):
        approx[row.id].append((row.distance, row.neighbor_id))
    assert approx.keys() == exact.keys()
    assert all(len(pairs) == 5 and pairs == sorted(pairs) for pairs in approx.values())
    hits = [
        pair[0] <= exact[user_id][-1][0] + 1e-9
        for user_id in approx
        for pair in approx[user_id]
    ]
    assert np.mean(hits) >= 0.9


def test_cross_validation_matches_brute_force(spark, filled_tables):
    reference = BruteForceKNN(read_rows(filled_tables, "ml_users"))
    accuracies = reference.accuracy_by_k(20)
    best_k = max(accuracies, key=accuracies.get)
    expected = [(k, float(accuracy), k == best_k) for k, accuracy in accuracies.items()]
    assert_same_rows(models.knn_select_k(spark, filled_tables), expected)

    counts = Counter(
        (label, majority_vote(nearest)[0])
        for _, label, nearest in reference.held_out(5)
    )
    accuracy = (counts[0, 0] + counts[1, 1]) / counts.total()
    matrix = [
        (actual, predicted, counts[actual, predicted], accuracy)
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    assert_same_rows(models.knn_confusion_matrix(spark, filled_tables), matrix)


def test_classification_job_does_not_leak_test_data(spark, filled_tables, tmp_path):
    labelled = brute_force.filter_complete_users(
        read_rows(filled_tables, "ml_users"), "is_active"
    )
    results_by_id = {
        row.id: row
        for row in models.activity_knn_classification(
            spark, filled_tables, tmp_path
        ).collect()
    }
    train, test = (
        [user for user in labelled if results_by_id[user["id"]].split == split]
        for split in ("train", "test")
    )
    assert (len(results_by_id), len(test)) == (
        len(labelled),
        math.ceil(len(labelled) / 5),
    )

    reference = BruteForceKNN(train)
    accuracies = reference.accuracy_by_k(20)
    k = max(accuracies, key=accuracies.get)
    predictions = {
        user["id"]: majority_vote(reference.neighbors(user, k))[0] for user in test
    }
    accuracy = np.mean([predictions[user["id"]] == user["is_active"] for user in test])
    for user in labelled:
        assert results_by_id[user["id"]][2:] == (
            user["is_active"],
            predictions.get(user["id"]),
            k,
            pytest.approx(accuracy),
        )

    snapshot = TableStore(spark, tmp_path).snapshot()
    assert_same_rows(snapshot["evaluation"], [(k, accuracy)])
    assert sum(row.row_count for row in snapshot["confusion_matrix"].collect()) == len(
        test
    )


def test_classifier_is_accurate_on_synthetic_users(spark):
    source = {"ml_users": synthetic.generate_ml_users(spark)}
    assert models.activity_knn_classification(spark, source).first().accuracy > 0.95


def test_tied_vote_selects_smaller_label(spark, table):
    users = [
        (1, 20, 1, 1, 1.0, None, 1),
        (2, 30, 1, 1, 1.0, None, 0),
        (3, 20, 1, 1, 1.0, None, None),
    ]
    source = {"ml_users": table("ml_users", users)}
    assert collect_rows(models.knn_classify_new_users(spark, source)) == [(3, 0, 1)]


def test_rows_in_same_fold_are_not_neighbors(spark, table):
    users = [(1, 20, 1, 1, 1.0, None, 1), (2, 30, 1, 1, 1.0, None, 0)]
    source = {"ml_users": table("ml_users", users)}
    assert_same_rows(
        models.knn_select_k(spark, source), [(k, 0.0, k == 1) for k in range(1, 21)]
    )
    matrix = [(actual, predicted, 0, None) for actual in (0, 1) for predicted in (0, 1)]
    assert_same_rows(models.knn_confusion_matrix(spark, source), matrix)


def test_no_predictions_without_labels(spark, table):
    source = {"ml_users": table("ml_users", [(1, 20, 1, 1, 1.0, None, None)])}
    assert collect_rows(models.knn_classify_new_users(spark, source)) == [
        (1, None, None)
    ]
    assert models.approx_nearest_users(spark, source).isEmpty()
    assert models.knn_select_k(spark, source).isEmpty()
    assert models.knn_confusion_matrix(spark, source).isEmpty()
    assert models.activity_knn_classification(spark, source).isEmpty()
