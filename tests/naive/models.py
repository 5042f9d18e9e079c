"""Reference implementations of the models that have a unique solution."""

from itertools import product

import numpy as np

from tests.naive.gait import features
from tests.naive.maths import group_by_key
from tests.naive.statistics import symmetry_index
from tests.naive.studies import ALPHAS, pair_pvalues


def build_examples(tables, kind: str) -> dict[tuple, list[float]]:
    """Return absolute symmetry indices, as fractions, for each (folder, cohort, trial) that has all three axes."""
    abs_indices = group_by_key(
        (row[1:4], abs(row[8]) / 100)
        for row in symmetry_index(tables)
        if row[0] == kind and row[8] is not None
    )
    return {key: values for key, values in abs_indices.items() if len(values) == 3}


def gait_principal_components(tables):
    vectors = features(tables.walks)
    if len(vectors) < 3:
        return [(*key, None, None, None) for key in vectors]
    centred = np.array(list(vectors.values())) - np.mean(list(vectors.values()), axis=0)
    basis = np.array(
        [
            v if max(v, key=abs) > 0 else -v
            for v in np.linalg.svd(centred, full_matrices=False).Vh[:2]
        ]
    )
    return [
        (*key, *basis @ x, np.linalg.norm(x - basis @ x @ basis))
        for key, x in zip(vectors, centred)
    ]


def gait_anomaly_scores(tables):
    baseline = np.array(
        list(features([r for r in tables.labelled if r.cohort == "normal"]).values())
    )
    for key, vector in features(tables.walks).items():
        if len(baseline) < 2:
            yield *key, None, None
        else:
            centred = vector - baseline.mean(axis=0)
            score = float(
                centred
                @ np.linalg.solve(np.cov(baseline.T) + 0.001 * np.eye(9), centred)
            )
            yield *key, score, score > 27.877


def _balanced_accuracies(
    pairs: list[tuple[str, list[float]]], grid: np.ndarray
) -> np.ndarray | None:
    correct = group_by_key(
        (cohort, (grid >= p_values).any(axis=1) == (cohort == "injury"))
        for cohort, p_values in pairs
    )
    if len(correct) < 2:
        return None
    normal = correct["normal"]
    injury = correct["injury"]
    return (
        np.sum(normal, axis=0) * len(injury) + np.sum(injury, axis=0) * len(normal)
    ) / (2 * len(normal) * len(injury))


def learn_verdict_thresholds(tables):
    grid = np.array(list(product(ALPHAS, repeat=3)))
    pairs = [
        ((study + pair_no) % 5, (cohort, p_values))
        for (study, cohort, pair_no), p_values in pair_pvalues(tables).items()
        if None not in p_values
    ]
    for fold in range(5):
        train, test = (
            [pair for fold_id, pair in pairs if (fold_id == fold) == held_out]
            for held_out in (False, True)
        )
        train_acc = _balanced_accuracies(train, grid)
        test_acc = _balanced_accuracies(test, grid)
        if train_acc is None:
            yield fold, len(train), len(test), *[None] * 5
        else:
            best = train_acc.argmax()
            yield fold, len(train), len(test), *grid[best], train_acc[best], (
                None if test_acc is None else test_acc[best]
            )


def subject_injury_scores(tables):
    labelled = build_examples(tables, "study")
    x = np.array([[1, *vector] for vector in labelled.values()])
    y = np.array([key[1] == "injury" for key in labelled])
    weights = np.zeros(4)
    for _ in range(50_000 if len(set(y)) == 2 else 0):
        weights -= (
            (1 / (1 + np.exp(-x @ weights)) - y) @ x / len(y)
            + 0.01 * weights * [0, 1, 1, 1]
        ) / 2
    for subject, trials in group_by_key(
        (key[0], [1, *vector])
        for key, vector in build_examples(tables, "subject").items()
    ).items():
        scores = 1 / (1 + np.exp(-np.array(trials) @ weights))
        yield subject, len(trials), *(
            (scores.mean(), scores.min(), scores.max())
            if len(set(y)) == 2
            else [None] * 3
        )
