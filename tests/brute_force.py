"""Brute-force, single-machine reference implementations for results that SQL cannot express."""

import ast
import math
import re
import warnings
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction

import numpy as np

FEATURES = ("age", "income", "purchases_cnt", "time_on_site")
ATTEMPT_FIELDS = (
    "user_id",
    "oauth_consumer_key",
    "lis_result_sourcedid",
    "lis_outcome_service_url",
    "is_correct",
    "attempt_type",
    "created_at",
)


def parse_event_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.strptime(
            text if "." in text else f"{text}.0", "%Y-%m-%d %H:%M:%S.%f"
        )
    except ValueError:
        return None


def flatten_attempt(raw):
    try:
        with warnings.catch_warnings(action="ignore"):
            parameters = ast.literal_eval(raw.get("passback_params"))
    except Exception:
        parameters = None
    record = {name: raw.get(name) for name in ATTEMPT_FIELDS}
    for name, value in parameters.items() if isinstance(parameters, dict) else ():
        if name == "is_correct":
            record[name] = float(value) if type(value) in (int, float) else None
        elif name in record:
            record[name] = value if isinstance(value, str) else None
    return {
        **record,
        "created_at": parse_event_time(record["created_at"]),
        "pulled_at": raw.get("pulled_at"),
    }


def deduplicate_attempts(raw_rows):
    versions = defaultdict(list)
    for row in map(flatten_attempt, raw_rows):
        if row["created_at"]:
            key_columns = (
                "user_id",
                "created_at",
                "attempt_type",
                "lis_result_sourcedid",
            )
            versions[tuple(map(row.get, key_columns))].append(row)

    def sort_key(row):
        sort_columns = (
            "pulled_at",
            "is_correct",
            "oauth_consumer_key",
            "lis_outcome_service_url",
        )
        return [(row[name] is not None, row[name]) for name in sort_columns]

    return [max(rows, key=sort_key) for rows in versions.values()]


def daily_summary(attempts):
    attempts_by_day = defaultdict(list)
    for row in attempts:
        attempts_by_day[row["created_at"].date()].append(row)
    return [
        (
            day,
            len(rows),
            sum(row["is_correct"] == 1 for row in rows),
            len({row["user_id"] for row in rows} - {None}),
        )
        for day, rows in attempts_by_day.items()
    ]


def filter_complete_users(users, *extra_columns):
    def is_finite(value):
        return value is not None and math.isfinite(value)

    return [
        user
        for user in users
        if all(is_finite(user[name]) for name in (*FEATURES, *extra_columns))
    ]


def feature_matrix(users):
    return np.array([[user[name] for name in FEATURES] for user in users], float)


def fit_least_squares(users):
    """Return the minimum-norm least-squares coefficients and the intercept."""
    features = feature_matrix(users)
    target = np.array([user["purchase_amount"] for user in users])
    means = features.mean(axis=0)
    coefficients = np.linalg.lstsq(
        features - means, target - target.mean(), rcond=1e-11
    )[0]
    return coefficients, target.mean() - coefficients @ means


class BruteForceKNN:
    """Exact k-nearest-neighbor search that computes the distance to every training row."""

    def __init__(self, users):
        self.train = sorted(
            filter_complete_users(users, "is_active"), key=lambda user: user["id"]
        )
        self.points = feature_matrix(self.train)
        self.scale = np.where(
            np.ptp(self.points, axis=0) > 0, self.points.std(axis=0), 1.0
        )
        label_counts, folds = Counter(), []
        for user in self.train:
            folds.append(label_counts[user["is_active"]] % 5)
            label_counts[user["is_active"]] += 1
        self.folds = np.array(folds)

    def neighbors(self, user, k, excluded_fold=None):
        """Return (distance, id, label) for the k nearest training rows."""
        offsets = (self.points - feature_matrix([user])) / self.scale
        distances = np.sqrt((offsets**2).sum(axis=1))
        order = np.argsort(distances, kind="stable")
        nearest = order[self.folds[order] != excluded_fold][:k]
        return [
            (distances[i], self.train[i]["id"], self.train[i]["is_active"])
            for i in nearest
        ]

    def held_out(self, k):
        """Return (fold, label, out-of-fold neighbors) for every training row."""
        return [
            (fold, user["is_active"], self.neighbors(user, k, fold))
            for user, fold in zip(self.train, self.folds)
        ]

    def accuracy_by_k(self, max_k):
        held_out, accuracies = self.held_out(max_k), {}
        fold_sizes = Counter(self.folds)
        for k in range(1, max_k + 1):
            correct = Counter(
                fold
                for fold, label, neighbors in held_out
                if majority_vote(neighbors[:k])[0] == label
            )
            accuracies[k] = sum(
                Fraction(correct[fold], fold_sizes[fold]) for fold in fold_sizes
            ) / len(fold_sizes)
        return accuracies


def majority_vote(neighbors):
    """Return the most common label and its vote count."""
    votes = Counter(label for _, _, label in neighbors)
    return min(
        votes.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
    )
