"""Parameter sweeps and diagnostics for tuning the protocol's cutoffs, trims, slice length and thresholds."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from evenstep.columns import AXES, COHORTS, FOLDER_KEYS, RECORDING_KEYS, SERIES_KEYS
from evenstep.functions import butterworth
from evenstep.functions.sql import double, double_array, named_exprs
from evenstep.operators.chunks import Chunk, map_chunks
from evenstep.operators.cohorts import filter_study_recordings
from evenstep.operators.grids import fill_grid
from evenstep.operators.series import SERIES_SQUARES, map_filtered, moments
from evenstep.operators.skew import over_clause
from evenstep.operators.slices import (
    SLICE_FIELDS,
    measure_slices,
    sliced_chunks,
    with_folder_context,
)
from evenstep.operators.symmetry import (
    axis_findings,
    compare_sides,
    summarise_series,
    verdicts,
)
from evenstep.settings import SAMPLE_RATE_HZ, STANDARD, WHOLE_WALK, Protocol
from evenstep.workspace import materialize

# Candidate p-value thresholds: 1, 2 and 5 times each power of ten from 1e-12 to 1e-1.
THRESHOLDS = tuple(
    float(f"{mantissa}e{exponent}")
    for exponent in range(-12, 0)
    for mantissa in (1, 2, 5)
)


def first_flagging_threshold(p_value: str) -> str:
    """Build SQL for the 1-based index of the smallest threshold >= ``p_value``, or one past the last if none."""
    return f"(1 + {' + '.join(f'int({p_value} > {double(alpha)})' for alpha in THRESHOLDS)})"


def threshold_curve(tests: DataFrame) -> DataFrame:
    """Compute ROC curve points from the number of injured and normal walks flagged per axis and threshold."""
    bucketed = tests.selectExpr(
        "axis", "cohort", f"{first_flagging_threshold('p_value')} AS step_no"
    )
    counts = (
        fill_grid(bucketed, axis=AXES, step_no=range(1, len(THRESHOLDS) + 1))
        .groupBy("axis", "step_no")
        .agg(
            *named_exprs(
                **{
                    cohort: f"count(if(cohort = '{cohort}', step_no, NULL))"
                    for cohort in COHORTS
                }
            )
        )
    )
    return (
        counts.selectExpr(
            "axis",
            "step_no",
            *(
                f"sum({cohort}) {over_clause(['axis'])} AS n_{cohort}"
                for cohort in COHORTS
            ),
            *(
                f"sum({cohort}) {over_clause(['axis'], ['step_no'])} AS {cohort}_flagged"
                for cohort in COHORTS
            ),
        )
        .filter(f"step_no <= {len(THRESHOLDS)}")
        .selectExpr(
            "*",
            f"element_at({double_array(THRESHOLDS)}, step_no) AS alpha",
            "try_divide(injury_flagged, n_injury) AS sensitivity",
            "try_divide(n_normal - normal_flagged, n_normal) AS specificity",
        )
    )


def sweep_cutoffs(
    samples: DataFrame,
    cutoff_pcts: Sequence[int] = (10, 20, 35, 50, 70, 90),
    protocol: Protocol = STANDARD,
) -> DataFrame:
    """Compute the filter's residual RMS and retained variance per cohort, axis and cutoff (percent of Nyquist)."""

    def evaluate_cutoffs(chunk: Chunk) -> tuple:
        raw = chunk.values[chunk.own]
        values_by_cutoff = {None: raw} | {
            pct: butterworth.zero_phase_filter(chunk.values, pct / 100)[chunk.own]
            for pct in cutoff_pcts
        }
        return (
            [
                (pct, *moments(values), (raw - values) @ (raw - values))
                for pct, values in values_by_cutoff.items()
            ],
        )

    schema = "versions array<struct<cutoff_pct int, mean double, squares double, removed double>>"
    margin = max(butterworth.reach(pct / 100) for pct in cutoff_pcts)
    unfiltered_squares = (
        f"max(if(cutoff_pct IS NULL, squares, NULL)) {over_clause(['cohort', 'axis'])}"
    )
    return (
        filter_study_recordings(
            map_chunks(samples, evaluate_cutoffs, schema, protocol, margin=margin)
        )
        .selectExpr("*", "inline(versions)")
        .groupBy(*SERIES_KEYS, "cohort", "cutoff_pct")
        .agg(
            *named_exprs(
                n="max(length)", squares=SERIES_SQUARES, removed="sum(removed)"
            )
        )
        .groupBy("cohort", "axis", "cutoff_pct")
        .agg(
            *named_exprs(
                n_series="count(*)",
                n_values="sum(n)",
                residual_rms="sqrt(sum(removed) / sum(n))",
                squares="sum(squares)",
            )
        )
        .selectExpr(
            "* EXCEPT (squares)",
            f"try_divide(squares, {unfiltered_squares}) AS kept_share",
        )
        .filter("cutoff_pct IS NOT NULL")
    )


def sweep_trims_and_slices(
    samples: DataFrame,
    trims: Sequence[int] = (50, 80, 120),
    slice_sizes: Sequence[int] = (20, 50, 100),
    alpha: float = 0.05,
) -> DataFrame:
    """Compute the fraction of whole-walk tests significant at ``alpha`` per trim, slice size, cohort and axis.

    The filter runs once per trim for all slice sizes. Pairs are the same as with the standard trim.
    """

    def evaluate_slice_sizes(chunk: Chunk) -> tuple:
        return ([(size, *measure_slices(chunk, size)) for size in slice_sizes],)

    def slice_with_trim(trim: int) -> DataFrame:
        protocol = replace(
            WHOLE_WALK,
            head_rows=trim,
            tail_values=trim,
            slice_size=int(np.lcm.reduce(slice_sizes)),
        )
        schema = f"by_size array<struct<slice_size int, {SLICE_FIELDS}>>"
        chunks = map_filtered(
            samples, evaluate_slice_sizes, schema, protocol, counts=row_counts
        )
        # Keep files without a series in every configuration, or another file of the same trial would be paired instead.
        explode_sizes = f"posexplode(array({', '.join(map(str, slice_sizes))})) AS (size_no, slice_size)"
        exploded = chunks.selectExpr("*", explode_sizes)
        fields = (
            f"by_size[size_no].{name} AS {name}"
            for name in ("n_slices", "first_slice", "variances")
        )
        return exploded.selectExpr(
            *SERIES_KEYS, "n_rows", f"{trim} AS trim_rows", "slice_size", *fields
        )

    row_counts = materialize(samples.groupBy(*RECORDING_KEYS).count())
    sweep_keys = ["trim_rows", "slice_size"]
    chunks = filter_study_recordings(
        reduce(DataFrame.unionByName, map(slice_with_trim, trims))
    )
    comparisons = compare_sides(
        summarise_series(chunks, WHOLE_WALK, sweep_keys), sweep_keys
    )
    tests = comparisons.select(*sweep_keys, "cohort", "axis", "p_value")
    return (
        fill_grid(
            tests, trim_rows=trims, slice_size=slice_sizes, cohort=COHORTS, axis=AXES
        )
        .groupBy(*sweep_keys, "cohort", "axis")
        .agg(
            *named_exprs(
                n_tests="count(p_value)",
                n_significant=f"count_if(p_value <= {double(alpha)})",
            )
        )
        .selectExpr("*", "try_divide(n_significant, n_tests) AS significant_share")
    )


def verdict_variants(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Return each folder's outcome in four ``<coverage>_<pairing>`` columns, with ``is_stable`` true if all agree."""
    variants = {
        f"{coverage}_{pairing}": replace(protocol, coverage=coverage, pairing=pairing)
        for coverage in ("tested", "inner")
        for pairing in ("ordinal", "trial")
    }
    chunks = with_folder_context(sliced_chunks(samples, protocol), protocol)
    summaries = (
        summarise_series(chunks, variant).selectExpr("*", f"'{name}' AS variant")
        for name, variant in variants.items()
    )
    comparisons = compare_sides(reduce(DataFrame.unionByName, summaries), ["variant"])
    return (
        verdicts(
            axis_findings(comparisons, protocol, ["variant"]), protocol, ["variant"]
        )
        .groupBy(*FOLDER_KEYS)
        .pivot("variant", list(variants))
        .agg(*named_exprs(outcome="max(outcome)"))
        .selectExpr(
            "*",
            f"least({', '.join(variants)}) = greatest({', '.join(variants)}) AS is_stable",
        )
    )


def power_spectrum(
    samples: DataFrame, segment_size: int = 64, protocol: Protocol = STANDARD
) -> DataFrame:
    """Estimate the power spectrum of the unfiltered series per cohort, side and axis (Welch's method, 50% overlap)."""
    hop = segment_size // 2
    hann = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(segment_size) / segment_size)

    def sum_periodograms(chunk: Chunk) -> tuple:
        values = chunk.values[chunk.around(0, segment_size - 1)][-chunk.start % hop :]
        if len(values) < segment_size:
            return ()
        segments = sliding_window_view(values, segment_size)[::hop]
        spectra = np.fft.rfft((segments - segments.mean(axis=1, keepdims=True)) * hann)
        return len(segments), (np.abs(spectra) ** 2).sum(axis=0) / (hann @ hann)

    keys = ["cohort", "side", "axis"]
    return (
        filter_study_recordings(
            map_chunks(
                samples,
                sum_periodograms,
                "n bigint, powers array<double>",
                protocol,
                margin=segment_size,
            )
        )
        .selectExpr(*keys, "n", "posexplode(powers) AS (bin_no, power)")
        .groupBy(*keys, "bin_no")
        .agg(*named_exprs(n_segments="sum(n)", mean_power="sum(power) / sum(n)"))
        .selectExpr(
            "*",
            f"bin_no * {SAMPLE_RATE_HZ} / {segment_size} AS hz",
            f"try_divide(sum(mean_power) {over_clause(keys, ['bin_no'])}, sum(mean_power) {over_clause(keys)}) AS cumulative_share",
        )
    )
