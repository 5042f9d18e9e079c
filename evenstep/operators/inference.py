"""Alternative left/right comparisons and diagnostics for the t-test's assumptions."""

from pyspark.sql import DataFrame

from evenstep.columns import PAIR_AXIS_KEYS, SERIES_KEYS
from evenstep.functions.distributions import normal_p, student_p
from evenstep.functions.sql import double, explode_literals, named_exprs, symmetry_index
from evenstep.operators.chunks import recordings_from_chunks
from evenstep.operators.groups import Groups, apply_per_group
from evenstep.operators.pairs import IS_PAIR, by_side, pair_recordings, with_pair
from evenstep.operators.skew import over_clause
from evenstep.operators.slices import sliced_chunks, unpack_slices, with_folder_context
from evenstep.operators.symmetry import sample_summary, with_t_test
from evenstep.settings import STANDARD, WHOLE_WALK, Limits, Protocol
from evenstep.workspace import materialize

# Huber's tuning constant, and the factor that converts a median absolute deviation to a normal standard deviation.
HUBER_CLIP = 1.345
MAD_TO_SD = 1.4826

MIN_NORMALITY_SAMPLE = 8
RANK_DECIMALS = 8


def paired_chunks(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Return the sliced chunks of all paired recordings, labelled with their pair and ``side``."""
    sliced = materialize(sliced_chunks(samples, protocol))
    return with_pair(sliced, pair_recordings(recordings_from_chunks(sliced), protocol))


def paired_variances(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Return one variance row per pair, axis, ``side`` and inner slice."""
    slices = unpack_slices(paired_chunks(samples, protocol), [*PAIR_AXIS_KEYS, "side"])
    return slices.filter("is_inner").drop("is_inner")


def welch_test(tests: DataFrame) -> DataFrame:
    """Recompute the pair tests with Welch's t-test, which does not assume equal spread for both feet."""
    return (
        tests.filter("n_left > 1 AND n_right > 1")
        .selectExpr(
            *PAIR_AXIS_KEYS,
            "n_left",
            "n_right",
            "left.squares / (n_left - 1) / n_left AS error_left",
            "right.squares / (n_right - 1) / n_right AS error_right",
            "nullif(error_left + error_right, 0) AS error",
            "(left.mean - right.mean) / sqrt(error) AS t_stat",
            "1 / (pow(error_left / error, 2) / (n_left - 1) + pow(error_right / error, 2) / (n_right - 1)) AS df",
        )
        .withColumn("p_value", student_p("t_stat", "df"))
        .drop("error_left", "error_right", "error")
    )


def rank_sum_test(variances: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test on each pair's variances, using cumulative counts over the distinct values."""

    def compute_u_statistic(value_counts: DataFrame, pairs: Groups) -> DataFrame:
        return (
            pairs.with_preceding(value_counts, ["value"], right_below=("sum", "right"))
            .groupBy(*PAIR_AXIS_KEYS)
            .agg(
                *named_exprs(
                    n_left="sum(left)",
                    n_right="sum(right)",
                    u_stat="sum(left * (right_below + right / 2))",
                    ties="if(count(*) > 1, sum(pow(left + right, 3) - left - right), NULL)",
                )
            )
        )

    value_counts = variances.groupBy(
        *PAIR_AXIS_KEYS, *named_exprs(value=f"round(variance, {RANK_DECIMALS})")
    ).agg(*named_exprs(**by_side("count(*)")))
    return (
        apply_per_group(value_counts, PAIR_AXIS_KEYS, compute_u_statistic)
        .filter("n_left > 0 AND n_right > 0")
        .selectExpr(
            "*",
            "double(n_left + n_right) AS n",
            "double(n_left) * n_right AS n_matches",
            "(u_stat - n_matches / 2) / sqrt(n_matches / 12 * (n + 1 - ties / (n * (n - 1)))) AS z_score",
        )
        .withColumn("p_value", normal_p("z_score"))
        .drop("ties", "n", "n_matches")
    )


def check_assumptions(variances: DataFrame) -> DataFrame:
    """Compute the Brown-Forsythe test of equal spread and each foot's lag-1 autocorrelation, per pair and axis."""

    def compute_diagnostics(rows: DataFrame, pairs: Groups) -> DataFrame:
        sides = pairs.by("side")
        rows = sides.with_preceding(rows, ["slice_no"], previous=("last", "variance"))
        rows = sides.with_totals(
            sides.with_median(rows, "variance", "median"), mean="avg(variance)"
        )
        autocorr = "try_divide(sum((variance - mean) * (previous - mean)), sum(pow(variance - mean, 2)))"
        return rows.groupBy(*sides.keys).agg(
            *named_exprs(
                spread=sample_summary("abs(variance - median)"),
                lag1=f"if(min(variance) < max(variance), {autocorr}, NULL)",
            )
        )

    pair_stats = (
        apply_per_group(variances, PAIR_AXIS_KEYS, compute_diagnostics)
        .groupBy(*PAIR_AXIS_KEYS)
        .agg(*named_exprs(**by_side("max(spread)"), **by_side("max(lag1)", "lag1_")))
        .filter("left.n >= 3 AND right.n >= 3")
    )
    return with_t_test(pair_stats).selectExpr(
        *PAIR_AXIS_KEYS, "p_value AS spread_p", "lag1_left", "lag1_right"
    )


def tests_without_pauses(variances: DataFrame, min_fraction: float = 0.25) -> DataFrame:
    """Run the t-test on the slices with at least ``min_fraction`` of their foot's median variance.

    Pauses during a walk increase the spread for both feet and can mask a difference that is clear while walking.
    """

    def summarise_walking(rows: DataFrame, pairs: Groups) -> DataFrame:
        sides = pairs.by("side")
        is_walking = f"variance >= {double(min_fraction)} * median"
        aggregates = named_exprs(
            summary=sample_summary("variance", is_walking),
            n_paused=f"count_if(NOT {is_walking})",
        )
        return (
            sides.with_median(rows, "variance", "median")
            .groupBy(*sides.keys)
            .agg(*aggregates)
        )

    pair_stats = (
        apply_per_group(variances, PAIR_AXIS_KEYS, summarise_walking)
        .groupBy(*PAIR_AXIS_KEYS)
        .agg(*named_exprs(n_paused="sum(n_paused)", **by_side("max(summary)")))
    )
    return with_t_test(pair_stats.filter(IS_PAIR))


def _huber_locations(rows: DataFrame, pairs: Groups) -> DataFrame:
    """Compute the exact Huber location estimate of each foot's variances, without iteration.

    The sum of clipped, scaled residuals is piecewise linear and non-increasing in the location. Each value adds two
    breakpoints: the slope decreases where it enters the clipping range and increases where it leaves. Cumulative
    sums evaluate the function at each breakpoint, and the root is interpolated on the segment where the sign changes.
    """
    sides, clip = pairs.by("side"), double(HUBER_CLIP)
    rows = sides.with_median(
        sides.with_median(rows, "variance", "median"), "abs(variance - median)", "mad"
    )
    # The root is within clip of the median, so clamping residuals to 3 * clip does not change it.
    residual = f"greatest(-3 * {clip}, least(3 * {clip}, try_divide(variance - median, scale)))"
    breakpoints = rows.selectExpr(
        "*",
        f"{double(MAD_TO_SD)} * mad AS scale",
        f"{explode_literals([1, -1])} AS turn",
    )
    breakpoints = breakpoints.selectExpr(
        *sides.keys, "median", "scale", "turn", f"{residual} - turn * {clip} AS place"
    )
    breakpoints = sides.with_preceding(
        breakpoints, ["place"], slope=("sum", "turn"), moment=("sum", "turn * place")
    )
    residual_sums = sides.with_totals(breakpoints, n_bends="count(*)").selectExpr(
        "*", f"n_bends / 2 * {clip} + moment - slope * place AS height"
    )
    root = "before + (after - before) * try_divide(height_before, height_before - height_after)"
    return (
        residual_sums.groupBy(*sides.keys)
        .agg(
            *named_exprs(
                median="max(median)",
                scale="max(scale)",
                before="max(place) FILTER (WHERE height > 0)",
                height_before="min(height) FILTER (WHERE height > 0)",
                after="min(place) FILTER (WHERE height <= 0)",
                height_after="max(height) FILTER (WHERE height <= 0)",
            )
        )
        .selectExpr(
            *sides.keys, f"if(scale = 0, median, median + scale * ({root})) AS level"
        )
    )


def robust_indices(variances: DataFrame) -> DataFrame:
    """Compute the symmetry index from Huber location estimates, which are robust to pauses and impact spikes."""
    return (
        apply_per_group(variances.drop("slice_no"), PAIR_AXIS_KEYS, _huber_locations)
        .groupBy(*PAIR_AXIS_KEYS)
        .agg(*named_exprs(**by_side("max(level)", "level_")))
        .filter("level_left IS NOT NULL AND level_right IS NOT NULL")
        .selectExpr(
            "*", f"{symmetry_index('level_left', 'level_right')} AS robust_index"
        )
    )


def rolling_indices(variances: DataFrame, n_slices: int = 10) -> DataFrame:
    """Compute the symmetry index over rolling windows of ``n_slices`` slices present for both feet.

    Each window is keyed by its last slice. A walk is split into overlapping partitions so windows can span boundaries.
    """
    partition_size = max(Limits.GROUP_ROWS.of(variances), n_slices)
    partition_keys = [*PAIR_AXIS_KEYS, "stretch"]
    window = over_clause(partition_keys, ["slice_no"], f"ROWS {n_slices - 1} PRECEDING")
    return (
        variances.selectExpr(
            "*",
            f"explode(sequence(slice_no div {partition_size}, (slice_no + {n_slices - 1}) div {partition_size})) AS stretch",
        )
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "slice_no")
        .agg(*named_exprs(**by_side("max(variance)")))
        .filter("left IS NOT NULL AND right IS NOT NULL")
        .selectExpr(
            *partition_keys,
            "slice_no",
            f"avg(left) {window} AS mean_left",
            f"avg(right) {window} AS mean_right",
        )
        .filter(
            f"slice_no >= {n_slices - 1} AND slice_no div {partition_size} = stretch"
        )
        .selectExpr("*", f"{symmetry_index('mean_left', 'mean_right')} AS sym_index")
        .drop("stretch")
    )


def check_normality(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Run the D'Agostino-Pearson test on the ``tested`` and on the ``inner`` variances of each validly named series.

    The z-scores follow D'Agostino, Belanger and D'Agostino (1990).
    """
    sliced = with_folder_context(sliced_chunks(samples, protocol), protocol).filter(
        "side IS NOT NULL AND length > 0"
    )
    moments = (
        unpack_slices(sliced)
        .selectExpr(
            *SERIES_KEYS,
            "stack(2, 'tested', if(is_tested, variance, NULL), 'inner', if(is_inner, variance, NULL)) AS (coverage, v)",
        )
        .groupBy(*SERIES_KEYS, "coverage")
        .agg(
            *named_exprs(
                n="count(v)",
                m=f"if(count(v) >= {MIN_NORMALITY_SAMPLE} AND min(v) < max(v), double(count(v)), NULL)",
                # Skewness is scale-invariant; rescale so its sixth powers do not overflow on corrupt values.
                skew="skewness(v * pow(2, -96))",
                peak="kurtosis(v) + 3",
            )
        )
    )
    z_scores = moments.selectExpr(
        "*",
        "skew * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y",
        "3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS beta2",
        "sqrt(2 * (beta2 - 1)) - 1 AS w2",
        "asinh(abs(y) * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2) AS z_skew",
        "(peak - 3 * (m - 1) / (m + 1)) * (m + 1) / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 3) * (m + 5))) AS x",
        "6 * (m * m - 5 * m + 2) / (m + 7) / (m + 9) * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS beta1",
        "6 + 8 / beta1 * (2 / beta1 + sqrt(1 + 4 / (beta1 * beta1))) AS a",
        "(1 - 2 / (9 * a) - cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z_peak",
    )
    return z_scores.selectExpr(
        *SERIES_KEYS,
        "coverage",
        "n",
        "z_skew * z_skew + z_peak * z_peak AS k2",
        "exp(-k2 / 2) AS p_value",
    )
