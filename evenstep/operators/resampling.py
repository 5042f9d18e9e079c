"""Chunked permutation tests and bootstrap confidence intervals for the variances of each pair.

Both statistics need only the sum of the sampled variances. Each replicate's draws are first allocated across the pair's
chunks using a seed shared by all of them. Each chunk then samples from its own values, and Spark aggregates the
partial sums. The result has exactly the same distribution as resampling the whole pair at once.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import PAIR_AXIS_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import named_exprs, symmetry_index
from evenstep.functions.vectors import sum_of_arrays
from evenstep.operators.chunks import chunk_size
from evenstep.operators.pairs import by_side
from evenstep.operators.skew import spread, with_totals
from evenstep.settings import WHOLE_WALK, Protocol
from evenstep.workspace import materialize

N_REPLICATES = 1000
_TIE_TOLERANCE = 1e-9
_SUMMARY_COLUMNS = (*PAIR_AXIS_KEYS, "n_left", "n_right", "mean_left", "mean_right")


def _without_replacement(
    random: np.random.Generator, first: int, second: int, draws: np.ndarray
) -> np.ndarray:
    return random.hypergeometric(first, second, draws)


def _with_replacement(
    random: np.random.Generator, first: int, second: int, draws: np.ndarray
) -> np.ndarray:
    return random.binomial(draws, first / (first + second))


def _allocate_draws(
    draws: np.ndarray,
    split_fn: Callable,
    sizes: Sequence[int],
    slices_per_chunk: int,
    chunk: int,
    seed: list[int],
) -> np.ndarray:
    """Return the number of ``draws`` from samples of ``sizes`` allocated to ``chunk``, by bisecting the chunk range."""
    low, high = 0, -(-max(sizes) // slices_per_chunk)
    while high - low > 1:
        mid = (low + high) // 2
        offsets = [
            sum(min(boundary * slices_per_chunk, size) for size in sizes)
            for boundary in (low, mid, high)
        ]
        lower_draws = split_fn(
            np.random.default_rng([*seed, low, high]), *np.diff(offsets), draws
        )
        low, high, draws = (
            (low, mid, lower_draws) if chunk < mid else (mid, high, draws - lower_draws)
        )
    return draws


def _resample(
    paired: DataFrame,
    min_slices: int,
    sample_fn: Callable[..., Iterator[tuple]],
    seed: int,
) -> DataFrame:
    """Return ``_SUMMARY_COLUMNS`` and the ``sums`` across chunks for each pair and axis with enough inner slices."""
    inner_slices = paired.filter(
        f"n_slices > {min_slices} AND first_slice < n_slices - 1"
    ).selectExpr(
        "*",
        "slice(variances, 1, int(least(size(variances), n_slices - 1 - first_slice))) AS sample",
    )
    chunks = inner_slices.groupBy(*PAIR_AXIS_KEYS, "chunk").agg(
        *named_exprs(
            **{
                side: f"flatten({expr})"
                for side, expr in by_side("collect_list(sample)").items()
            }
        )
    )
    aggregates = {}
    for side in ("left", "right"):
        aggregates[f"n_{side}"] = f"sum(size({side}))"
        aggregates[f"mean_{side}"] = (
            f"try_divide(sum(aggregate({side}, 0d, (a, b) -> a + b)), sum(size({side})))"
        )
    seeded_chunks = (
        with_totals(materialize(chunks), PAIR_AXIS_KEYS, "chunk", **aggregates)
        .filter("n_left > 0 AND n_right > 0")
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({seed}, {', '.join(PAIR_AXIS_KEYS)}), 1) AS pair_seed",
        )
    )
    return (
        flat_map_rows(
            spread(seeded_chunks, *PAIR_AXIS_KEYS, "chunk"),
            _SUMMARY_COLUMNS,
            sample_fn,
            "sums array<double>",
        )
        .groupBy(*_SUMMARY_COLUMNS)
        .agg(sum_of_arrays("sums"))
    )


def permutation_pvalues(
    paired: DataFrame,
    protocol: Protocol = WHOLE_WALK,
    n_replicates: int = N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute two-sided permutation p-values for the left-right difference in mean variance, from paired chunks."""
    slices_per_chunk = chunk_size(paired, protocol) // protocol.slice_size

    def sample_permutation_sums(
        pair_seed: int,
        chunk: int,
        n_left: int,
        n_right: int,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple]:
        draws = np.full(n_replicates, n_left)
        remaining_draws = _allocate_draws(
            draws,
            _without_replacement,
            [n_left, n_right],
            slices_per_chunk,
            chunk,
            [pair_seed, 0],
        )
        pooled = np.concatenate([left, right])
        variates = np.random.default_rng([pair_seed, 1, chunk]).random(
            (len(pooled), n_replicates)
        )
        variates *= np.arange(len(pooled), 0, -1)[:, None]
        # Selection sampling: P(select) = remaining draws / remaining values. Each row is overwritten with its 0/1 mask.
        for row in variates:
            remaining_draws = remaining_draws - np.less(row, remaining_draws, out=row)
        yield (pooled @ variates,)

    def compute_p_value(
        sums: np.ndarray, expected: float, needed: float
    ) -> Iterator[tuple]:
        yield (
            (np.count_nonzero(np.abs(sums - expected) >= needed) + 1) / (len(sums) + 1),
        )

    # The difference in means equals the left sum's deviation from its expectation, times (1 / n_left + 1 / n_right).
    replicates = _resample(paired, 2, sample_permutation_sums, seed).selectExpr(
        "*",
        "(n_left * mean_left + n_right * mean_right) * n_left / (n_left + n_right) AS expected",
        f"(abs(mean_left - mean_right) - {_TIE_TOLERANCE}) / (1 / n_left + 1 / n_right) - 1e-13 * expected AS needed",
    )
    p_values = flat_map_rows(
        replicates, _SUMMARY_COLUMNS, compute_p_value, "p_value double"
    )
    return p_values.selectExpr("*", "mean_left - mean_right AS mean_diff")


def bootstrap_intervals(
    paired: DataFrame,
    protocol: Protocol = WHOLE_WALK,
    confidence: float = 0.95,
    n_replicates: int = N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute percentile intervals for the symmetry index from paired chunks with at least five inner slices per side."""
    slices_per_chunk = chunk_size(paired, protocol) // protocol.slice_size

    def sample_bootstrap_means(
        pair_seed: int,
        chunk: int,
        n_left: int,
        n_right: int,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple]:
        partial_means = np.zeros((2, n_replicates))
        for side_index, (values, size) in enumerate([(left, n_left), (right, n_right)]):
            if len(values):
                draws = np.full(n_replicates, size)
                chunk_draws = _allocate_draws(
                    draws,
                    _with_replacement,
                    [size],
                    slices_per_chunk,
                    chunk,
                    [pair_seed, 0, side_index],
                )
                sampled = np.random.default_rng(
                    [pair_seed, 1, side_index, chunk]
                ).choice(values, (chunk_draws.max(), n_replicates))
                partial_means[side_index] = (
                    sampled.sum(
                        axis=0,
                        where=np.arange(chunk_draws.max())[:, None] < chunk_draws,
                    )
                    / size
                )
        yield (partial_means.ravel(),)

    def compute_percentile_interval(sums: np.ndarray) -> Iterator[tuple]:
        left, right = sums.reshape(2, -1)
        sym_indices = np.sort(
            200
            * np.divide(
                left - right,
                left + right,
                out=np.zeros_like(left),
                where=left + right > 0,
            )
        )
        tail_size = int((1 - confidence) / 2 * (len(sym_indices) - 1))
        yield max(sym_indices[tail_size], -200.0), min(
            sym_indices[-1 - tail_size], 200.0
        )

    intervals = flat_map_rows(
        _resample(paired, 5, sample_bootstrap_means, seed),
        _SUMMARY_COLUMNS,
        compute_percentile_interval,
        "low double, high double",
    )
    estimates = intervals.selectExpr(
        "*", f"{symmetry_index('mean_left', 'mean_right')} AS sym_index"
    )
    return estimates.filter("sym_index IS NOT NULL")
