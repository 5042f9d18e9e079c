"""Statistical comparisons of walks in the injury and normal cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenstep.columns import AXES, COHORTS, FOLDER_KEYS
from evenstep.functions.names import with_name_parts
from evenstep.functions.sql import (
    case_by_axis,
    double,
    double_array,
    explode_literals,
    named_exprs,
)
from evenstep.operators.grids import fill_grid
from evenstep.operators.groups import exact_quantiles
from evenstep.operators.series import filtered_chunks, unpack_chunks
from evenstep.operators.slices import sliced_chunks, unpack_slices
from evenstep.operators.symmetry import (
    outcome,
    pvalues_by_pair,
    sample_summary,
    with_t_test,
)
from evenstep.settings import ZERO_VARIANCE_THRESHOLD, STANDARD, Protocol
from evenstep.workspace import materialize

ROLLUP_LEVELS = ("axis", "cohort", "side", "folder_id")

_MAX_NEWTON_STEPS = 100


def filter_study_recordings(df: DataFrame) -> DataFrame:
    """Keep rows of recordings that follow the study naming convention, and add the parsed name parts."""
    return with_name_parts(df).filter("cohort IS NOT NULL")


def confusion_matrix(tests: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Apply the verdict rule to each pair and return outcome counts and label agreement per study and cohort."""
    counts = {
        f"n_{name}": f"count_if(outcome = '{name}')"
        for name in ("symmetric", "asymmetric", "inconclusive")
    }
    return (
        pvalues_by_pair(tests)
        .selectExpr("*", f"{outcome('p', protocol.verdict_limits)} AS outcome")
        .groupBy(*FOLDER_KEYS, "cohort")
        .agg(*named_exprs(n_pairs="count(*)", **counts))
        .selectExpr(
            "*",
            "try_divide(if(cohort = 'normal', n_symmetric, n_asymmetric), n_symmetric + n_asymmetric) AS agreement",
        )
    )


def _summarise_cohorts(symmetry_indices: DataFrame) -> DataFrame:
    """Summarise each cohort's absolute symmetry indices per study and axis."""
    summaries = {
        cohort: sample_summary("abs(sym_index)", f"cohort = '{cohort}'")
        for cohort in COHORTS
    }
    return symmetry_indices.groupBy(*FOLDER_KEYS, "axis").agg(*named_exprs(**summaries))


def compare_cohorts(symmetry_indices: DataFrame) -> DataFrame:
    """Run a t-test per study and axis to check whether the injury cohort is more asymmetric than the normal cohort."""
    tests = with_t_test(
        _summarise_cohorts(symmetry_indices).selectExpr(
            "*", "injury AS left", "normal AS right"
        )
    )
    summary_exprs = (
        f"{cohort}.{field} AS {field}_{cohort}"
        for field in ("n", "mean")
        for cohort in COHORTS
    )
    return tests.selectExpr(*FOLDER_KEYS, "axis", *summary_exprs, "t_stat", "p_value")


def _pool_study_effects(
    studies: DataFrame, tau2: dict[str, float], centres: dict[str, float]
) -> DataFrame:
    """Compute per axis the pooled effect, the heterogeneity ``q`` and its negative derivative in ``tau2`` (``fall``).

    Effects are shifted by ``centres`` close to the pooled effects to avoid precision loss in the sums of squares.
    """
    terms = studies.selectExpr(
        "axis",
        f"{case_by_axis(tau2)} AS tau2",
        "1 / (v + tau2) AS w",
        f"{case_by_axis(centres)} AS centre",
        "y - centre AS d",
    )
    shift = "sum(w * d) / sum(w)"
    return terms.groupBy("axis").agg(
        *named_exprs(
            n_studies="count(w)",
            tau2="if(count(w) > 0, max(tau2), NULL)",
            pooled_effect=f"max(centre) + {shift}",
            std_error="1 / sqrt(sum(w))",
            q=f"sum(w * d * d) - sum(w * d) * {shift}",
            fall=f"sum(w * w * d * d) - 2 * sum(w * w * d) * {shift} + sum(w * w) * pow({shift}, 2)",
        )
    )


def meta_analysis(symmetry_indices: DataFrame) -> DataFrame:
    """Estimate the random-effects mean of the injury effect across studies per axis, using the Paule-Mandel ``tau2``.

    ``tau2`` is found by Newton's method on the reciprocal of the heterogeneity, which is nearly linear in ``tau2``.
    Each iteration runs one aggregation that reduces the studies to three rows.
    """
    variance_expr = " + ".join(
        f"try_divide({cohort}.squares, {cohort}.n * ({cohort}.n - 1d))"
        for cohort in COHORTS
    )
    effects = _summarise_cohorts(symmetry_indices).selectExpr(
        "axis", "injury.mean - normal.mean AS y", f"{variance_expr} AS v"
    )
    studies = materialize(
        fill_grid(effects.filter(f"v > {double(ZERO_VARIANCE_THRESHOLD)}"), axis=AXES)
    )
    tau2 = dict.fromkeys(AXES, 0.0)
    centres = dict.fromkeys(AXES, 0.0)
    for iteration in range(_MAX_NEWTON_STEPS):
        previous_tau2 = dict(tau2)
        for fit in (
            _pool_study_effects(studies, tau2, centres)
            .filter("n_studies > 1")
            .collect()
        ):
            centres[fit.axis] = fit.pooled_effect
            if fit.q > 0 and fit.fall > 0:
                tau2[fit.axis] = max(
                    fit.tau2 + (fit.q / (fit.n_studies - 1) - 1) * fit.q / fit.fall, 0.0
                )
        if iteration and all(
            abs(tau2[axis] - previous_tau2[axis]) <= 1e-7 * tau2[axis] for axis in AXES
        ):
            return _pool_study_effects(studies, tau2, centres).drop("q", "fall")
    raise ArithmeticError("the between-study variance did not converge")


def variance_rollup(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Aggregate inner-slice variances at each ``depth`` of ``ROLLUP_LEVELS``, including exact medians."""
    sliced = materialize(filter_study_recordings(sliced_chunks(samples, protocol)))
    level_exprs = ", ".join(
        f"if(depth > {i}, {level}, NULL) AS {level}"
        for i, level in enumerate(ROLLUP_LEVELS)
    )
    by_depth = sliced.selectExpr(
        "*", f"{explode_literals(range(1, len(ROLLUP_LEVELS) + 1))} AS depth"
    )
    slices = unpack_slices(
        by_depth.selectExpr("*", f"struct(depth, {level_exprs}) AS cell"), ["cell"]
    ).filter("is_inner")
    moments = slices.groupBy("cell").agg(
        *named_exprs(
            n_recordings="count_if(slice_no = 0)",
            n_slices="count(*)",
            mean_variance="avg(variance)",
            sd_variance="stddev_samp(variance)",
        )
    )
    medians = exact_quantiles(slices, ["cell"], "variance", median_variance=0.5)
    return moments.join(medians, "cell").selectExpr("cell.*", "* EXCEPT (cell)")


def acceleration_quantiles(
    samples: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0004,
    protocol: Protocol = STANDARD,
) -> DataFrame:
    """Estimate percentiles of the filtered values per cohort, side and axis, using mergeable sketches with ``rank_error``."""
    group_keys = ["cohort", "side", "axis"]
    percentile_expr = f"percentile_approx(value, {double_array(p / 100 for p in percentiles)}, {round(1 / rank_error)})"
    return (
        unpack_chunks(
            filter_study_recordings(filtered_chunks(samples, protocol)), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            *named_exprs(
                n_values="count(*)",
                pct=f"array({', '.join(map(str, percentiles))})",
                accel=percentile_expr,
            )
        )
        .selectExpr(*group_keys, "n_values", "inline(arrays_zip(pct, accel))")
    )
