"""Fit the verdict's three p-value thresholds on labelled walks.

A rule's prediction depends only on the first threshold that flags an example on each axis. Spark therefore aggregates
the examples into a fixed-size histogram over those three threshold indices, and cumulative sums score every rule.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXES
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import explode_literals, named_exprs
from evenstep.learning.injury import FOLD_EXPR, N_FOLDS
from evenstep.operators.grids import fill_grid
from evenstep.operators.symmetry import pvalues_by_pair
from evenstep.operators.tuning import THRESHOLDS, first_flagging_threshold

_N_STEPS = len(THRESHOLDS) + 1
_RESULT_SCHEMA = (
    "n_train bigint, n_test bigint, alpha_x double, alpha_y double, alpha_z double, "
    "train_accuracy double, test_accuracy double"
)


def _balanced_accuracies(
    normal: np.ndarray, injury: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the balanced accuracies of all rules as exact integer numerators and a common denominator."""

    def count_unflagged(counts: np.ndarray) -> np.ndarray:
        return np.flip(np.flip(counts).cumsum(0).cumsum(1).cumsum(2))[
            1:, 1:, 1:
        ].astype(object)

    n_normal = int(normal.sum())
    n_injury = int(injury.sum())
    return (
        count_unflagged(normal) * n_injury
        + (n_injury - count_unflagged(injury)) * n_normal,
        2 * n_normal * n_injury,
    )


def _best_rule(cells: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    histogram = np.zeros((2, 2, _N_STEPS, _N_STEPS, _N_STEPS), dtype=np.int64)
    histogram.flat[cells] = counts
    train_hist, test_hist = histogram
    sizes = train_hist.sum(), test_hist.sum()
    (train_scores, train_denom), (test_scores, test_denom) = _balanced_accuracies(
        *train_hist
    ), _balanced_accuracies(*test_hist)
    if not train_denom:
        yield sizes
        return
    best_rule = np.unravel_index(train_scores.argmax(), train_scores.shape)
    test_accuracy = test_scores[best_rule] / test_denom if test_denom else None
    yield *sizes, *(THRESHOLDS[index] for index in best_rule), train_scores[
        best_rule
    ] / train_denom, test_accuracy


def learn_thresholds(tests: DataFrame) -> DataFrame:
    """For each fold, fit the best rule on the other folds and report its test accuracy. Lowest thresholds win ties."""
    cell_expr = "int(own_fold = fold) * 2 + int(cohort = 'injury')"
    for axis in AXES:
        cell_expr = f"({cell_expr}) * {_N_STEPS} + step_{axis} - 1"
    histogram = (
        pvalues_by_pair(tests)
        .selectExpr(
            "cohort",
            f"{FOLD_EXPR} AS own_fold",
            *(
                f"{first_flagging_threshold(f'p_{a.lower()}')} AS step_{a}"
                for a in AXES
            ),
        )
        .selectExpr("*", f"{explode_literals(range(N_FOLDS))} AS fold")
        .groupBy("fold", *named_exprs(cell=cell_expr))
        .count()
    )
    fold_histograms = (
        fill_grid(histogram, fold=range(N_FOLDS))
        .groupBy("fold")
        .agg(
            *named_exprs(
                cells="collect_list(if(cell IS NULL, NULL, struct(cell, count)))"
            )
        )
        .selectExpr("fold", "cells.count AS counts", "cells.cell AS cells")
    )
    return flat_map_rows(fold_histograms, ["fold"], _best_rule, _RESULT_SCHEMA)
