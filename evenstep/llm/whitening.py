"""PCA whitening of embeddings using Chebyshev-filtered subspace iteration (Zhou et al., 2006).

The covariance matrix is never materialized. Each pass over the stored vectors X multiplies it by a tall-skinny matrix Q
by summing (X - mean)^T (X - mean) Q over row blocks, so only matrices of the shape of Q are collected to the driver.
Repeated passes evaluate a Chebyshev polynomial, which stays small on the unwanted part of the spectrum and grows faster
than any comparable polynomial outside it. The filtered block is orthonormalized and rotated onto its best eigenvector
approximations (Rayleigh-Ritz). This is repeated until the residuals are within tolerance.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.functions.sql import is_finite
from evenstep.llm.arrays import Batches, blocks
from evenstep.llm.frames import store

# Number of vector entries per block. Each block is stored and multiplied as one matrix.
_BLOCK_ENTRIES = 1 << 17
# Each reduce task sums the partial products for this many input entries.
_ENTRIES_PER_REDUCER = 1 << 32
# Maximum amplification of one target direction relative to another before the weaker is lost to rounding error.
_MAX_AMPLIFICATION = 1e7
# Variances below this fraction of the largest are treated as rounding noise.
_ZERO_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SolverConfig:
    """Eigensolver settings. Only ``tolerance`` affects the result.

    Attributes:
        spare_vectors: number of oversampling vectors. They widen the gap to the damped spectrum, saving passes.
        max_degree: maximum polynomial degree, which limits the number of passes per filter.
        tolerance: a component has converged once ``|Vq - eq|`` is at most this fraction of the largest eigenvalue.
        max_passes: a fit that has not converged after this many passes raises ``ArithmeticError``.
    """

    spare_vectors: int = 16
    max_degree: int = 12
    tolerance: float = 1e-13
    max_passes: int = 1000
    seed: int = 0


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _is_valid_vector(column: str) -> str:
    """Build a SQL validity predicate without lambdas, which bypass codegen. A null entry makes the NaN check null."""
    finite_checks = (
        is_finite(f"double(array_{bound}(`{column}`))") for bound in ("min", "max")
    )
    return " AND ".join(
        [*finite_checks, f"NOT array_contains(`{column}`, double('NaN'))"]
    )


def _most_common_shape(df: DataFrame, column: str) -> tuple[int, int]:
    """Return ``(count, length)`` for the most common length of valid vectors, breaking ties by greatest length."""
    length_counts = (
        df.filter(_is_valid_vector(column))
        .selectExpr(f"size(`{column}`) AS length")
        .groupBy("length")
        .count()
    )
    return tuple(
        length_counts.selectExpr("max(struct(count, length))").first()[0] or (0, 0)
    )


def _filter_valid_vectors(df: DataFrame, column: str, length: int) -> DataFrame:
    return df.filter(f"size(`{column}`) = {length} AND {_is_valid_vector(column)}")


def usable(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Return the rows whose vector is non-null, non-empty, finite and of the most common length among such vectors."""
    return _filter_valid_vectors(df, column, _most_common_shape(df, column)[1])


class Covariance:
    """The population covariance (divisor n) of a DataFrame of vectors, as a matrix-free linear operator."""

    def __init__(self, vectors: DataFrame, n_vectors: int, n_dimensions: int) -> None:
        def serialize_blocks(batches: Batches) -> Batches:
            for block in blocks(batches, "vector", _BLOCK_ENTRIES):
                yield pa.record_batch(
                    {"matrix": [_as_matrix(block["vector"]).tobytes()]}
                )

        self.n_vectors = n_vectors
        self.n_dimensions = n_dimensions
        self.n_passes = 0
        self._blocks = store(
            vectors.mapInArrow(serialize_blocks, "matrix binary"), "vector-blocks"
        )
        approx_mean = self._mean_of(lambda rows: rows.sum(axis=0))
        # Sums lose precision far from the origin. A second pass centered on the approximate mean recovers it.
        shift, mean_squares = self._mean_of(
            lambda rows: np.array(
                [((rows - approx_mean) ** k).sum(axis=0) for k in (1, 2)]
            )
        )
        self.mean = approx_mean + shift
        self.trace = float((mean_squares - shift**2).sum())

    def __call__(self, block: np.ndarray) -> np.ndarray:
        mean = self.mean
        return self._mean_of(
            lambda rows: (centered := rows - mean).T @ (centered @ block)
        )

    def _mean_of(self, sum_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the results of ``sum_block`` over all row blocks in one pass and divide by the row count."""
        n_dimensions = self.n_dimensions
        shape = sum_block(np.empty((0, n_dimensions))).shape

        def sum_partition(batches: Batches) -> Batches:
            matrices = (
                np.frombuffer(blob.as_buffer())
                for batch in batches
                for blob in batch["matrix"]
            )
            total = sum(
                (sum_block(matrix.reshape(-1, n_dimensions)) for matrix in matrices),
                np.zeros(shape),
            )
            yield pa.record_batch(
                {"entry": np.arange(total.size), "value": total.ravel()}
            )

        self.n_passes += 1
        totals = (
            self._blocks.mapInArrow(sum_partition, "entry long, value double")
            .groupBy("entry")
            .agg(F.sum("value"))
        )
        collected = totals.coalesce(
            math.ceil(self.n_vectors * n_dimensions / _ENTRIES_PER_REDUCER)
        ).toArrow()
        return collected.sort_by("entry")[1].to_numpy().reshape(shape) / self.n_vectors


@dataclass(frozen=True)
class _Ritz:
    """Ritz pairs (approximate eigenpairs) of a subspace in descending order; ``images`` is covariance times ``vectors``."""

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray

    @staticmethod
    def within(block: np.ndarray, covariance: Covariance) -> "_Ritz":
        basis = np.linalg.qr(block).Q
        images = covariance(basis)
        projected = basis.T @ images
        values, rotation = np.linalg.eigh((projected + projected.T) / 2)
        return _Ritz(
            values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]
        )

    def __getitem__(self, part: slice) -> "_Ritz":
        return _Ritz(self.values[part], self.vectors[:, part], self.images[:, part])

    @property
    def residuals(self) -> np.ndarray:
        """Residual norms, which bound the distance from each Ritz value to the nearest eigenvalue."""
        return np.linalg.norm(self.images - self.vectors * self.values, axis=0)


def _apply_chebyshev_filter(
    covariance: Covariance,
    ritz: _Ritz,
    locked: np.ndarray,
    center: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Multiply the Ritz vectors by the Chebyshev polynomial that damps eigenvalues within ``radius`` of ``center``."""

    def shift_and_deflate(block: np.ndarray, images: np.ndarray) -> np.ndarray:
        # Project out the converged directions: rounding error keeps reintroducing them, and they would grow fastest.
        shifted = (images - center * block) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous, block = ritz.vectors, shift_and_deflate(ritz.vectors, ritz.images)
    for _ in range(degree - 1):
        previous, block = (
            block,
            2 * shift_and_deflate(block, covariance(block)) - previous,
        )
    return block


def leading_eigenpairs(
    covariance: Covariance, n_components: int, config: SolverConfig
) -> _Ritz:
    """Compute the ``n_components`` largest eigenvalues and their eigenvectors to the configured tolerance."""
    subspace_size = min(
        n_components + max(config.spare_vectors, 1), covariance.n_dimensions
    )
    initial_guess = np.random.default_rng(config.seed).standard_normal(
        (covariance.n_dimensions, subspace_size)
    )
    # One Lanczos step initializes the subspace and estimates the lower bound of the spectrum.
    ritz = _Ritz.within(
        np.hstack([initial_guess, covariance(initial_guess)]), covariance
    )
    low = math.inf
    while (
        is_unconverged := ritz.residuals[:n_components]
        > (abs_tol := config.tolerance * abs(ritz.values[0]))
    ).any():
        if covariance.n_passes >= config.max_passes:
            raise ArithmeticError(
                f"the components are not certified after {covariance.n_passes} passes"
            )
        low = max(0, min(low, (ritz.values - ritz.residuals).min()))
        n_locked = int(is_unconverged.argmax())
        high = ritz.values[subspace_size - 1]
        radius = max((high - low) / 2, abs_tol)
        # Cap the radius: an eigenvalue cluster spanning the whole block would leave no spectral gap and stall the filter.
        radius = max(min(radius, 0.49 * (ritz.values[n_components - 1] - low)), abs_tol)
        center = low + radius
        max_growth, min_growth = np.arccosh(
            np.maximum(
                (ritz.values[[n_locked, n_components - 1]] - center) / radius, 1.0001
            )
        )
        required_degree = math.ceil(
            math.log(20 * ritz.residuals[:n_components].max() / abs_tol) / min_growth
        )
        degree = max(
            1,
            min(
                required_degree,
                config.max_degree,
                int(math.log(_MAX_AMPLIFICATION) / max_growth),
            ),
        )
        locked = ritz.vectors[:, :n_locked]
        block = _apply_chebyshev_filter(
            covariance, ritz[n_locked:subspace_size], locked, center, radius, degree
        )
        ritz = _Ritz.within(np.hstack([locked, block]), covariance)
    return ritz[:n_components]


@dataclass(frozen=True)
class Whitening:
    """A fitted transform that maps vectors to uncorrelated components with unit variance.

    Attributes:
        components: unit eigenvectors of the covariance as columns, each with its largest-magnitude entry positive.
        variances: the corresponding eigenvalues in descending order; 0 for directions with no variance.
        explained: the explained variance ratio of each component.
        identity_error: the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    n_passes: int

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows with a finite vector of the fitted length, and add or replace the ``whitened`` array column.

        Zero-variance components cannot be scaled and are set to null. No shuffle is required.
        """
        mean, is_constant = self.mean, self.variances == 0
        projection = self.components / np.sqrt(np.where(is_constant, 1, self.variances))

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            values = pa.array(
                ((_as_matrix(vectors) - mean) @ projection).ravel(),
                mask=np.tile(is_constant, len(vectors)),
            )
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1, dtype=np.int32) * len(is_constant), values
            )

        vector = F.col(f"`{column}`").cast("array<double>")
        return _filter_valid_vectors(df, column, len(mean)).withColumn(
            "whitened", whitened(vector)
        )


def fit(
    df: DataFrame,
    n_components: int,
    column: str = "embedding",
    config: SolverConfig = SolverConfig(),
) -> Whitening:
    """Fit a whitening transform on the ``usable`` vectors of ``df``, capping ``n_components`` at the vector length.

    Rows are not deduplicated, and other columns are ignored. For repeated eigenvalues any orthonormal basis is valid,
    and the same one is used for all rows. If there are no usable vectors, the result has no components.
    """
    if n_components < 1:
        raise ValueError("at least one component is needed")
    n_vectors, n_dimensions = _most_common_shape(df, column)
    if not n_vectors:
        return Whitening(
            0, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0), 0.0, 0
        )
    vectors = _filter_valid_vectors(df, column, n_dimensions).selectExpr(
        f"cast(`{column}` AS array<double>) AS vector"
    )
    covariance = Covariance(vectors, n_vectors, n_dimensions)
    eigenpairs = leading_eigenpairs(covariance, min(n_components, n_dimensions), config)
    largest_entries = np.take_along_axis(
        eigenpairs.vectors,
        abs(eigenpairs.vectors).argmax(axis=0, keepdims=True),
        axis=0,
    )
    components = eigenpairs.vectors * np.sign(largest_entries)
    variances = np.where(
        eigenpairs.values > _ZERO_VARIANCE_TOLERANCE * eigenpairs.values[0],
        eigenpairs.values,
        0,
    )
    scaled = components[:, variances > 0] / np.sqrt(variances[variances > 0])
    error = abs(scaled.T @ covariance(scaled) - np.eye(scaled.shape[1])).max(initial=0)
    explained = variances / (covariance.trace or 1)
    return Whitening(
        n_vectors,
        covariance.mean,
        components,
        variances,
        explained,
        float(error),
        covariance.n_passes,
    )
