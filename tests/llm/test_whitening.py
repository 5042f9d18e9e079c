import math

import numpy as np
import pytest

from evenstep.llm import queries, whitening
from evenstep.llm.whitening import SolverConfig, leading_eigenpairs
from tests.helpers import collect_rows, sample_dir
from tests.llm.made_up import embeddings, query_sample_tables

SPECTRA = {
    "flat": np.linspace(1.05, 1, 200),
    "falling": 1 / np.arange(1, 201),
    "steep": 10.0 ** -np.arange(200),
    "one giant": np.r_[1e9, np.linspace(2, 1, 199)],
    "tied": np.r_[np.full(40, 2.0), np.linspace(1, 0, 160)],
    "all equal": np.ones(200),
    "one far below": np.r_[np.linspace(1.05, 1, 199), 0],
    "rank three": np.r_[3, 2, 1, np.zeros(197)],
    "nothing": np.zeros(200),
}


class KnownCovariance:
    def __init__(self, spectrum):
        basis = np.linalg.qr(
            np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
        ).Q
        self.matrix = basis * spectrum @ basis.T
        self.n_dimensions = len(spectrum)
        self.n_passes = 0

    def __call__(self, block):
        self.n_passes += 1
        return self.matrix @ block


def assert_whitened(result_df, rows):
    """Assert that the result matches a dense eigendecomposition of ``rows``, which must be valid and sorted by ID."""
    x = np.array(
        [[math.floor(1024 * entry) + 100_000 for entry in vector] for _, vector in rows]
    )
    eigenvalues, eigenvectors = (
        part[..., :-9:-1] for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    table = result_df.orderBy("component", "vec_id").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(eigenvalues), -1).T
        for name in table.column_names
    }
    expected = (x - x.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    assert table["vec_id"].to_pylist() == [vec_id for vec_id, _ in rows] * len(
        eigenvalues
    )
    assert (actual["component"] == np.arange(len(eigenvalues)) + 1).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        abs(
            actual["whitened"]
            - expected * np.sign((expected * actual["whitened"]).sum(axis=0))
        ).max()
        < 1e-9
    )
    assert np.allclose(
        actual["explained"], eigenvalues / x.var(axis=0).sum(), rtol=1e-10, atol=0
    )
    assert 0 <= actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def run_whitening_query(spark, data_dir, rows):
    embeddings(spark, rows).write.parquet(str(data_dir / "embeddings.parquet"))
    return queries.whitened_embeddings(spark, str(data_dir))


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_leading_eigenpairs_converge_on_difficult_spectra(spectrum):
    covariance = KnownCovariance(spectrum)
    result = leading_eigenpairs(covariance, 8, SolverConfig())
    assert abs(result.values - spectrum[:8]).max() <= 1e-13 * spectrum[0]
    assert (
        abs(covariance.matrix @ result.vectors - result.vectors * result.values).max()
        <= 1e-13 * spectrum[0]
    )
    assert abs(result.vectors.T @ result.vectors - np.eye(8)).max() < 1e-13


def test_polynomial_filter_reduces_passes_and_non_convergence_raises():
    filtered = KnownCovariance(SPECTRA["flat"])
    unfiltered = KnownCovariance(SPECTRA["flat"])
    leading_eigenpairs(filtered, 8, SolverConfig())
    leading_eigenpairs(unfiltered, 8, SolverConfig(max_degree=1))
    assert filtered.n_passes < unfiltered.n_passes / 2
    with pytest.raises(ArithmeticError):
        leading_eigenpairs(
            KnownCovariance(SPECTRA["flat"]), 8, SolverConfig(max_passes=5)
        )


def test_drops_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    valid_rows = list(
        enumerate(
            np.random.default_rng(0).normal(size=(90, 5)).astype(np.float32).tolist()
        )
    )
    valid_rows = [(None, [1.0] * 5), *[valid_rows[0]] * 45, *valid_rows]
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        *([1.0, 2.0, entry, 4.0, 5.0] for entry in (None, math.nan, -math.inf)),
    ]
    assert_whitened(
        run_whitening_query(
            spark, tmp_path, [*valid_rows, *enumerate(invalid_vectors, 100)]
        ),
        valid_rows,
    )


def test_zero_variance_components_and_overflowing_deviations_are_null(spark, tmp_path):
    result_df = run_whitening_query(
        spark, tmp_path, [(1, [3e38, 1.0]), (2, [-3e38, 1.0])]
    )
    assert sorted(
        collect_rows(
            result_df.select(
                "vec_id", "component", "deviation", "whitened", "explained"
            )
        )
    ) == [
        (1, 1, None, pytest.approx(1), pytest.approx(1)),
        (1, 2, None, None, 0),
        (2, 1, None, pytest.approx(-1), pytest.approx(1)),
        (2, 2, None, None, 0),
    ]


def test_model_fit_on_high_dimensional_offset_vectors_applies_to_new_rows(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(40, 3))
        @ np.random.default_rng(1).normal(size=(3, 5000))
        + 1e6
    )
    train_df = spark.createDataFrame(
        [(v, "old") for v in vectors.tolist()], "vector array<double>, whitened string"
    )
    model = whitening.fit(train_df, 3, "vector")
    whitened = np.array(
        collect_rows(model.apply(train_df, "vector").select("whitened"))
    )[:, 0]
    assert abs(np.cov(whitened.T, bias=True) - np.eye(3)).max() < 1e-9
    test_df = spark.createDataFrame(
        [(vectors.mean(axis=0).tolist(),), ([1.0],)], "embedding array<double>"
    )
    assert collect_rows(model.apply(test_df).select("whitened")) == [
        (pytest.approx([0, 0, 0], abs=1e-8),)
    ]


def test_handles_empty_table_and_single_vector(spark, tmp_path):
    assert run_whitening_query(spark, tmp_path / "empty", []).isEmpty()
    assert collect_rows(
        run_whitening_query(spark, tmp_path / "single", [(7, [0.5])])
    ) == [(7, 1, 1, 0, None, 0.0, 0.0)]


def test_whitened_sample_embeddings_match_dense_eigendecomposition(spark):
    rows = query_sample_tables(
        "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id"
    )
    assert_whitened(queries.whitened_embeddings(spark, sample_dir()), rows)
