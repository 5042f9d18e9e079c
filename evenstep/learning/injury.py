"""Logistic regression that predicts injury from a walk's per-axis asymmetry."""

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXES, PAIR_KEYS
from evenstep.functions.sql import (
    pivot_axes,
    double,
    double_array,
    explode_literals,
    named_exprs,
)
from evenstep.sources.sinks import save_table
from evenstep.workspace import materialize

N_FOLDS = 5
FOLD_EXPR = f"int(pmod(pmod(folder_id, {N_FOLDS}) + pair_no, {N_FOLDS}))"

FEATURES = tuple(f"asymmetry_{axis.lower()}" for axis in AXES)
TERMS = ("1d", *FEATURES)

# Maps each model id to its coefficients for TERMS. Models that could not be trained are omitted.
Models = dict[int, np.ndarray]

_MAX_ITERATIONS = 100


def build_injury_examples(symmetry_indices: DataFrame) -> DataFrame:
    """Build one example per pair with a symmetry index on all axes; features are the absolute indices as fractions."""
    features = symmetry_indices.groupBy(*PAIR_KEYS, "cohort").agg(
        *named_exprs(**pivot_axes("asymmetry", "abs(sym_index) / 100"))
    )
    return features.dropna(subset=list(FEATURES))


def _with_logit(examples: DataFrame, models: Models) -> DataFrame:
    cases = " ".join(
        f"WHEN {model_id} THEN {double_array(weights)}"
        for model_id, weights in models.items()
    )
    weights = f"CASE model {cases} END" if models else "cast(NULL AS array<double>)"
    logit = " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(TERMS))
    return examples.selectExpr("*", f"{weights} AS weights", f"{logit} AS logit").drop(
        "weights"
    )


def predict(examples: DataFrame, models: Models) -> DataFrame:
    """Add ``score``, the probability of injury under each row's ``model``; null if that model is missing."""
    return _with_logit(examples, models).selectExpr(
        "*", "1 / (1 + exp(-logit)) AS score"
    )


def train(examples: DataFrame, l2_penalty: float) -> Models:
    """Fit each ``model`` that has both cohorts, minimising mean log loss plus ``l2_penalty`` times the squared weights.

    Newton's method converges to full precision in a few iterations, each a single aggregation across all models.
    The intercept is not regularised.
    """
    labelled = examples.selectExpr(
        "model", *FEATURES, "double(cohort = 'injury') AS label"
    )
    priors = labelled.groupBy("model").avg("label").collect()
    models = {
        model_id: np.r_[np.log(p / (1 - p)), np.zeros(len(FEATURES))]
        for model_id, p in sorted(priors)
        if 0 < p < 1
    }
    ridge = np.diag([0, *[2 * l2_penalty] * len(FEATURES)])
    agg_exprs = named_exprs(
        loss="avg(greatest(logit, 0) + log1p(exp(-abs(logit))) - label * logit)",
        gradient=f"array({', '.join(f'avg((score - label) * {a})' for a in TERMS)})",
        curvature=f"array({', '.join(f'avg(score * (1 - score) * {a} * {b})' for a in TERMS for b in TERMS)})",
    )
    best = dict.fromkeys(models, (np.inf, None))
    for _ in range(_MAX_ITERATIONS):
        max_step = 0.0
        model_stats = (
            predict(labelled, models).dropna().groupBy("model").agg(*agg_exprs)
        )
        for model_id, loss, gradient, hessian in model_stats.collect():
            weights = models[model_id]
            objective = loss + weights @ ridge @ weights / 2
            if objective > best[model_id][0] + 1e-12:
                step = (weights - best[model_id][1]) / 2
            else:
                best[model_id] = objective, weights
                step = np.linalg.solve(
                    np.reshape(hessian, ridge.shape) + ridge, gradient + ridge @ weights
                )
            models[model_id] = weights - step
            max_step = max(max_step, np.abs(step).max())
        # Convergence is quadratic, so the error after this step is far below the tolerance.
        if max_step < 1e-6:
            return models
    raise ArithmeticError("the injury model did not converge")


def cross_validate(examples: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Score every labelled example with a model trained on the other folds.

    Features are log-transformed so that a single flatlined axis, which has the maximum index, cannot dominate.
    """
    log_features = (f"ln({feature} + 0.1) AS {feature}" for feature in FEATURES)
    with_folds = materialize(
        examples.selectExpr(*PAIR_KEYS, "cohort", *log_features, f"{FOLD_EXPR} AS fold")
    )
    models = train(
        with_folds.selectExpr(
            "*", f"{explode_literals(range(N_FOLDS))} AS model"
        ).filter("model != fold"),
        l2_penalty,
    )
    scored = predict(with_folds.selectExpr("*", "fold AS model"), models)
    return scored.selectExpr(
        "*",
        "CASE WHEN score >= 0.5 THEN 'injury' WHEN score < 0.5 THEN 'normal' END AS predicted",
    )


def find_label_issues(scored: DataFrame) -> DataFrame:
    """Return the misclassified examples whose out-of-fold score is at or beyond the other cohort's mean score.

    This is the confident learning criterion (Northcutt, Jiang and Chuang, 2021).
    """
    mean_scores = dict(scored.groupBy("cohort").avg("score").dropna().collect())
    if len(mean_scores) < 2:
        return scored.filter("false")
    return scored.filter(
        f"predicted != cohort AND if(cohort = 'normal', score >= {double(mean_scores['injury'])}, "
        f"score <= {double(mean_scores['normal'])})"
    )


def train_and_store(examples: DataFrame, path: str, l2_penalty: float = 0.005) -> None:
    """Fit one model on all labelled examples and save its coefficients as a one-row table (empty if untrainable)."""
    models = train(materialize(examples.selectExpr("*", "0 AS model")), l2_penalty)
    weights = double_array(models.get(0, np.zeros(len(TERMS))))
    columns = (
        f"{weights}[{i}] AS {name}" for i, name in enumerate(("intercept", *FEATURES))
    )
    save_table(
        examples.sparkSession.range(len(models), numPartitions=1).selectExpr(*columns),
        path,
    )


def score_with_stored_model(examples: DataFrame, path: str) -> DataFrame:
    """Add ``score`` using the model that ``train_and_store`` saved at ``path``."""
    weights = (
        examples.sparkSession.read.parquet(path).select("intercept", *FEATURES).first()
    )
    return predict(
        examples.selectExpr("*", "0 AS model"),
        {0: np.array(weights)} if weights else {},
    )
