"""Gradient-boosted trees over span features, fitted on a bounded sample and applied as plain SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.frames import text_or_empty
from lakeferry.llm.pii.candidates import (
    POSSIBLE_GENERATORS,
    features,
    candidate_spans_sql,
)
from lakeferry.llm.pii.spans import indexed_text_sql, let, sql_literal

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5
_BINS = 32


class Split(NamedTuple):
    """An internal node of a decision tree. Leaves are plain floats."""

    feature: int
    limit: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class SpanModel:
    """A span classifier with a probability threshold per kind. Log-odds are `slope` * sum of trees + `intercept`."""

    trees: Sequence[Split | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, feature_vector: str) -> str:
        """Return SQL for the calibrated probability, given the name of a feature array."""
        margin = " + ".join(_tree_to_sql(tree, feature_vector) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def threshold(self, kind: str) -> str:
        """Return SQL for the minimum probability at which a span of this kind is redacted."""
        entries = ", ".join(
            f"{sql_literal(name)}, {value!r}D"
            for name, value in self.thresholds.items()
        )
        return f"map({entries})[{kind}]"


def train_span_model(
    labelled: DataFrame,
    max_spans: int = 100_000,
    min_precision: float = 0.97,
    num_trees: int = 40,
    max_depth: int = 5,
) -> SpanModel:
    """Fit a model on texts (`text`) labelled with ground-truth `spans` (`kind`, `start`, `end`).

    Candidate spans are generated for every text, and at most `max_spans`, sampled by hash, are collected to the driver.
    The trees are fitted on three quarters of the texts. The holdout set calibrates the probabilities (Platt, 1999)
    and sets each kind's threshold: the lowest value of at least 0.5 at which precision reaches `min_precision`.
    """
    label_sql = "exists(spans, known -> (known.kind, known.start, known.end) = (span.kind, span.start, span.end))"
    example_sql = f"struct(span.kind, span.start, {features('wide')} AS features, coalesce({label_sql}, false) AS is_true)"
    candidates_sql = let(
        "wide",
        indexed_text_sql("text"),
        f"transform({candidate_spans_sql('text', POSSIBLE_GENERATORS)}, span -> {example_sql})",
    )
    sample = (
        labelled.select(text_or_empty().alias("text"), "spans")
        .selectExpr("xxhash64(text) AS draw", f"inline_outer({candidates_sql})")
        .filter("kind IS NOT NULL")
        .orderBy(F.xxhash64("draw", "kind", "start"))
        .take(max_spans)
    )
    is_holdout = np.array([row.draw % 4 == 0 for row in sample], bool)
    labels = np.array([row.is_true for row in sample], float)
    if any(len(set(labels[mask])) < 2 for mask in (is_holdout, ~is_holdout)):
        raise ValueError(
            "Training needs more texts with true spans and with false ones"
        )
    feature_matrix, kinds = np.array([row.features for row in sample]), np.array(
        [row.kind for row in sample]
    )

    trees = _fit_boosted_trees(
        feature_matrix[~is_holdout], labels[~is_holdout], num_trees, max_depth
    )
    feature_matrix, labels, kinds = (
        feature_matrix[is_holdout],
        labels[is_holdout],
        kinds[is_holdout],
    )
    margins = sum(_predict(tree, feature_matrix) for tree in trees)
    slope, intercept = _calibrate(margins, labels)
    scores = _sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind, *_ in POSSIBLE_GENERATORS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int
) -> list[Split | float]:
    """Fit trees by Newton boosting on the logistic loss, using each feature's quantiles as candidate splits."""
    quantiles = np.quantile(
        feature_matrix, np.linspace(0, 1, _BINS, endpoint=False), axis=0, method="lower"
    )
    splits = [
        (feature, float(threshold))
        for feature, column in enumerate(quantiles.T)
        for threshold in np.unique(column)
    ]
    goes_left = np.stack(
        [feature_matrix[:, feature] <= threshold for feature, threshold in splits],
        axis=1,
    )

    def grow_tree(
        rows: np.ndarray, derivatives: np.ndarray, remaining_depth: int
    ) -> Split | float:
        node_sums = derivatives[:, rows].sum(axis=1)
        if remaining_depth:
            left_sums = derivatives[:, rows] @ goes_left[rows]
            gains = (
                _structure_score(left_sums)
                + _structure_score(node_sums[:, np.newaxis] - left_sums)
                - _structure_score(node_sums)
            )
            # Round the gains so that ties between splits are broken the same way on every machine.
            if gains[best := int(gains.round(6).argmax())] >= _MIN_SPLIT_GAIN:
                children = rows[goes_left[rows, best]], rows[~goes_left[rows, best]]
                return Split(
                    *splits[best],
                    *(
                        grow_tree(child_rows, derivatives, remaining_depth - 1)
                        for child_rows in children
                    ),
                )
        return float(-_LEARNING_RATE * node_sums[0] / (node_sums[1] + _L2_PENALTY))

    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        scores = _sigmoid(margins)
        trees.append(
            grow_tree(
                np.arange(len(labels)),
                np.stack([scores - labels, scores * (1 - scores)]),
                max_depth,
            )
        )
        margins += _predict(trees[-1], feature_matrix)
    return trees


def _structure_score(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums
    return gradient**2 / (hessian + _L2_PENALTY)


def _predict(tree: Split | float, feature_matrix: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(feature_matrix), tree)
    return np.where(
        feature_matrix[:, tree.feature] <= tree.limit,
        _predict(tree.at_most, feature_matrix),
        _predict(tree.above, feature_matrix),
    )


def _tree_to_sql(tree: Split | float, feature_vector: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = f"{_tree_to_sql(tree.at_most, feature_vector)}, {_tree_to_sql(tree.above, feature_vector)}"
    return f"IF({feature_vector}[{tree.feature}] <= {tree.limit!r}D, {branches})"


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins with Platt's smoothed targets, and return its slope and intercept."""
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(design @ weights)
        hessian = design.T * (scores * (1 - scores)) @ design + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(hessian, design.T @ (scores - targets))
    return float(weights[0]), float(weights[1])


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.unique([0.5, *scores[scores > 0.5]]):
        accepted_labels = labels[scores >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
