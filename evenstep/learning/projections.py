"""Anomaly scores and principal components, computed from the mean and covariance of recording features."""

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import RECORDING_KEYS
from evenstep.functions.sql import double
from evenstep.functions.vectors import dot, minus, squared_norm
from evenstep.operators.features import FEATURES
from evenstep.workspace import materialize

# The 99.9th percentile of chi-squared with nine degrees of freedom, one for each feature.
ANOMALY_THRESHOLD = 27.877


def _mean_and_covariance(
    features: DataFrame, min_rows: int
) -> tuple[list[float], np.ndarray] | None:
    upper_indices = np.triu_indices(len(FEATURES))
    n_rows, mean, upper_values = features.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({feature})' for feature in FEATURES)})",
        f"array({', '.join(f'covar_samp({FEATURES[i]}, {FEATURES[j]})' for i, j in zip(*upper_indices))})",
    ).first()
    if n_rows < min_rows:
        return None
    covariance = np.empty((len(FEATURES), len(FEATURES)))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_values
    return mean, covariance


def anomaly_scores(
    features: DataFrame, baseline: DataFrame, ridge: float = 0.001
) -> DataFrame:
    """Return each recording's squared Mahalanobis distance from ``baseline``, or null with under two baseline rows."""
    moments = _mean_and_covariance(baseline, min_rows=2)
    score_expr = "double(NULL)"
    if moments:
        mean, covariance = moments
        covariance += ridge * np.eye(len(FEATURES))
        # Decompose the correlation matrix so small-scale features stay accurate when bad data inflates another feature.
        stddevs = np.sqrt(covariance.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        whitening = (
            eigenvectors.T
            / stddevs
            / np.sqrt(eigenvalues.clip(min=np.finfo(float).eps))[:, None]
        )
        score_expr = squared_norm(dot(minus(FEATURES, mean), row) for row in whitening)
    return features.selectExpr(
        *RECORDING_KEYS,
        f"{score_expr} AS score",
        f"score > {double(ANOMALY_THRESHOLD)} AS is_unusual",
    )


def principal_components(features: DataFrame) -> DataFrame:
    """Return each recording's PCA scores ``pc1`` and ``pc2``, and its ``residual`` distance from their plane."""
    feature_vectors = materialize(features)
    moments = _mean_and_covariance(feature_vectors, min_rows=3)
    pc_exprs = ["double(NULL)"] * len(FEATURES)
    if moments:
        mean, covariance = moments
        components = np.linalg.eigh(covariance).eigenvectors.T[::-1]
        pc_exprs = [
            dot(minus(FEATURES, mean), pc * np.sign(pc[np.abs(pc).argmax()]))
            for pc in components
        ]
    return feature_vectors.selectExpr(
        *RECORDING_KEYS,
        f"{pc_exprs[0]} AS pc1",
        f"{pc_exprs[1]} AS pc2",
        f"sqrt{squared_norm(pc_exprs[2:])} AS residual",
    )
