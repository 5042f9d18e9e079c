"""Left/right waveform similarity: cross-correlation and dynamic time warping (DTW).

Both measures only compare values in a band around the diagonal of the alignment matrix. The band is split into
tiles, each holding one chunk of the ``lead`` trace and the range of the ``other`` trace within its band.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import PAIR_KEYS, PAIR_AXIS_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import named_exprs
from evenstep.functions.vectors import best_of, sum_of_arrays
from evenstep.operators.chunks import (
    chunk_size,
    recordings_from_chunks,
    scatter_to_chunks,
    concat_chunk_parts,
)
from evenstep.operators.pairs import pair_recordings, with_pair
from evenstep.operators.series import filtered_with_moments
from evenstep.operators.skew import spread
from evenstep.operators.strides import FORWARD, IS_MOVING, MIN_RHYTHM_LENGTH
from evenstep.settings import WHOLE_WALK, Protocol
from evenstep.workspace import materialize

# Maximum lag between the two feet, in samples.
MAX_SHIFT = 20

_BAND_WIDTH = 2 * MAX_SHIFT + 1
_TILES_PER_MERGE = 64


def _build_tiles(chunks: DataFrame, tile_size: int, keys: list[str]) -> DataFrame:
    """Regroup paired chunks into tiles. Requires the columns ``is_lead`` and ``slope`` (of the band's diagonal)."""
    radius = f"if(is_lead, 0, {MAX_SHIFT + 2})"
    target_tiles = f"""if(is_lead, array(first div {tile_size}), sequence(
        greatest(floor((first - {radius}) / slope / {tile_size}) - 1, 0), floor((piece_end + {radius}) / slope / {tile_size})))"""
    lower_bound = f"floor(chunk * {tile_size} * if(is_lead, 1, slope)) - {radius}"
    upper_bound = f"ceil((chunk + 1) * {tile_size} * if(is_lead, 1, slope)) + {radius}"
    source_chunks = chunks.select(
        *keys, "is_lead", "slope", "first", "values", "mean", "squares", "length"
    )
    agg_exprs = {}
    for name, condition in (("lead", "is_lead"), ("other", "NOT is_lead")):
        agg_exprs[name] = concat_chunk_parts(where=condition)
        agg_exprs[f"about_{name}"] = (
            f"min(struct(first, mean, sqrt(squares / length) AS sd)) FILTER (WHERE {condition})"
        )
    parts = spread(
        scatter_to_chunks(source_chunks, target_tiles, lower_bound, upper_bound),
        *keys,
        "chunk",
    )
    return (
        parts.groupBy(*keys, "chunk")
        .agg(*named_exprs(**agg_exprs))
        .dropna(subset=["about_lead", "about_other"])
    )


def _standardize(values: np.ndarray, metadata: dict) -> tuple[np.ndarray, int]:
    """Return a tile's z-scores, using the full trace's mean and standard deviation, and their start offset."""
    return (values - metadata["mean"]) / metadata["sd"], metadata["first"]


def _shifted_products(
    lead: np.ndarray, about_lead: dict, other: np.ndarray, about_other: dict
) -> Iterator[tuple]:
    """Yield the sum and count of the products of a tile's standardised values at each lag."""
    (lead, lead_start), (other, other_start) = _standardize(
        lead, about_lead
    ), _standardize(other, about_other)
    indices = (
        np.arange(lead_start - MAX_SHIFT, lead_start + len(lead) + MAX_SHIFT)
        - other_start
    )
    in_bounds = (indices >= 0) & (indices < len(other))
    cumulative_counts = np.concatenate([[0], np.cumsum(in_bounds)])
    yield np.correlate(
        other.take(indices, mode="clip") * in_bounds, lead
    ), cumulative_counts[len(lead) :] - cumulative_counts[:_BAND_WIDTH]


def correlate_feet(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Compute the normalised cross-correlation at the best lag and at zero lag for each pair and axis."""
    filtered = materialize(filtered_with_moments(samples, protocol))
    series = filtered.filter(f"length >= {MIN_RHYTHM_LENGTH} AND {IS_MOVING}")
    pairs = pair_recordings(recordings_from_chunks(filtered), protocol)
    chunks = with_pair(series, pairs).selectExpr(
        "*", "side = 'L' AS is_lead", "1d AS slope"
    )
    tiles = _build_tiles(chunks, chunk_size(samples, protocol), list(PAIR_AXIS_KEYS))
    return (
        flat_map_rows(
            tiles,
            PAIR_AXIS_KEYS,
            _shifted_products,
            "total array<double>, n array<bigint>",
        )
        .groupBy(*PAIR_AXIS_KEYS)
        .agg(sum_of_arrays("total"), sum_of_arrays("n"))
        .selectExpr("*", "zip_with(total, n, (t, k) -> t / k) AS scores")
        .selectExpr(
            "*", f"{best_of('scores')} AS best", f"scores[{MAX_SHIFT}] AS zero_score"
        )
        .selectExpr(
            *PAIR_AXIS_KEYS,
            f"best.index - {MAX_SHIFT} AS best_shift",
            "best.score AS best_score",
            "zero_score",
        )
    )


def _cross_tile(
    n: int,
    m: int,
    lead: np.ndarray,
    about_lead: dict,
    other: np.ndarray,
    about_other: dict,
) -> Iterator[tuple]:
    """Yield the minimum DTW cost from each band cell in the row before a tile to each cell in its last row.

    Cell ``k`` of row ``i`` is column ``floor(i * (m - 1) / (n - 1)) - MAX_SHIFT + k``. The first tile has a single
    entry point, the origin just before the first cell.
    """
    (lead, lead_start), (other, other_start) = _standardize(
        lead, about_lead
    ), _standardize(other, about_other)
    base, base_remainder = divmod((lead_start - 1) * (m - 1), n - 1)
    centres, remainders = np.divmod(
        base_remainder + np.arange(len(lead) + 1) * (m - 1), n - 1
    )
    columns = (base + centres[1:, None]) + np.arange(-MAX_SHIFT, MAX_SHIFT + 1)
    costs = np.abs(lead[:, None] - other.take(columns - other_start, mode="clip"))
    # Vectorise horizontal moves: a cell's cost is the row's prefix sum plus the running minimum of the entry costs.
    prefix_sums = costs.cumsum(axis=1)
    entry_costs = np.where(columns < 0, np.inf, costs - prefix_sums)
    entry_costs[remainders[1:] > 0, 0] = np.inf
    # One column of minimum costs per entry point, padded with infinity so the band can shift by one cell.
    entry_points = [MAX_SHIFT] if lead_start == 0 else range(_BAND_WIDTH)
    min_costs = np.full((_BAND_WIDTH + 2, len(entry_points)), np.inf)
    band = min_costs[1:-1]
    band[entry_points, range(len(entry_points))] = 0
    predecessors = [
        (
            min_costs[step : step + _BAND_WIDTH],
            min_costs[step + 1 : step + 1 + _BAND_WIDTH],
        )
        for step in (0, 1)
    ]
    for step, entry_cost, prefix_sum in zip(
        np.diff(centres).tolist(), entry_costs[:, :, None], prefix_sums[:, :, None]
    ):
        np.add(
            np.minimum.accumulate(np.minimum(*predecessors[step]) + entry_cost),
            prefix_sum,
            out=band,
        )
    yield (band.T.ravel(),)


def _chain_tiles(values: np.ndarray) -> Iterator[tuple]:
    """Yield the min-plus product of the cost matrices of consecutive tiles."""
    rows = values.reshape(-1, _BAND_WIDTH)
    n_entry_points = len(rows) % _BAND_WIDTH or _BAND_WIDTH
    min_costs = rows[:n_entry_points]
    for matrix in rows[n_entry_points:].reshape(-1, _BAND_WIDTH, _BAND_WIDTH):
        min_costs = (min_costs[:, :, None] + matrix).min(axis=1)
    yield (min_costs.ravel(),)


def dtw_distances(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Compute the exact banded DTW distance between the standardised forward traces of each pair.

    Each tile's minimum costs are computed independently for every possible entry point. Adjacent tiles are then
    merged, using a tree reduction for very long walks.
    """
    tile_size = chunk_size(samples, protocol)
    filtered = materialize(filtered_with_moments(samples, protocol, FORWARD))
    pairs = pair_recordings(
        recordings_from_chunks(filtered, "length"), protocol, ["length"]
    )
    keys = [*PAIR_KEYS, "length_left", "length_right"]
    max_length = "greatest(length_left, length_right)"
    min_length = "least(length_left, length_right)"
    series = filtered.filter(IS_MOVING)
    chunks = with_pair(series, pairs.filter(f"{min_length} > 0"), keys).selectExpr(
        "*",
        "(side = 'L') = (length_left >= length_right) AS is_lead",
        f"try_divide({min_length} - 1, {max_length} - 1) AS slope",
    )
    tiles = _build_tiles(chunks, tile_size, keys).selectExpr(
        f"{max_length} AS n", f"{min_length} AS m", "*"
    )
    tile_keys = [*keys, "chunk"]
    tile_costs = materialize(
        flat_map_rows(tiles, tile_keys, _cross_tile, "values array<double>")
    )
    max_tile_index = tile_costs.selectExpr("max(chunk)").first()[0]
    while max_tile_index:
        parts = tile_costs.selectExpr(
            *keys, "values", "chunk AS first", f"chunk div {_TILES_PER_MERGE} AS chunk"
        )
        merge_groups = parts.groupBy(*tile_keys).agg(
            *named_exprs(values=concat_chunk_parts())
        )
        tile_costs = flat_map_rows(
            merge_groups, tile_keys, _chain_tiles, "values array<double>"
        )
        max_tile_index //= _TILES_PER_MERGE
    min_cost = f"greatest(values[{MAX_SHIFT}], 0)"
    return tile_costs.selectExpr(
        *keys, f"{min_cost} / (length_left + length_right) AS warp_distance"
    )
