"""Left/right gait symmetry analysis: t-tests on slice variances and the resulting verdicts.

Each stage aggregates the previous one: slices, series, pairs, axes, folders. Unpaired recordings are retained
through every stage, so each folder gets a verdict without a join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from evenstep.columns import (
    AXES,
    COHORTS,
    FOLDER_KEYS,
    PAIR_KEYS,
    PAIR_AXIS_KEYS,
    SERIES_KEYS,
    SIDES,
)
from evenstep.functions.distributions import student_p
from evenstep.functions.names import with_name_parts
from evenstep.functions.sql import (
    pivot_axes,
    case_by_axis,
    double,
    named_exprs,
    symmetry_index,
)
from evenstep.operators.pairs import (
    IS_PAIR,
    by_side,
    side_struct_aggregates,
    pair_number,
)
from evenstep.operators.slices import sliced_chunks, unpack_slices, with_folder_context
from evenstep.settings import STANDARD, WHOLE_WALK, Limits, Protocol

PVALUE_COLUMNS = {
    f"{cohort}_{axis}": (cohort, axis) for cohort in COHORTS for axis in AXES
}

# Totals within this relative tolerance are a tie, so floating-point summation order never decides the dominant side.
_TIE_TOLERANCE = 1e-9


def sample_summary(value_expr: str, condition: str = "true") -> str:
    """Build a SQL aggregate returning a struct of count ``n``, ``mean`` and sum of squared deviations ``squares``.

    Constant input yields an exact mean and exactly zero ``squares``, because the t-test special-cases zero variance.
    """
    v = f"if({condition}, {value_expr}, NULL)"
    return (
        f"named_struct('n', count({v}), 'mean', if(min({v}) = max({v}), min({v}), avg({v})), "
        f"'squares', if(min({v}) = max({v}), 0d, var_pop({v}) * count({v})))"
    )


def with_t_test(summaries: DataFrame) -> DataFrame:
    """Add Student's pooled-variance t-test of the ``left`` and ``right`` sample summaries.

    The result is null unless there is at least one value per side and three in total. With zero pooled variance,
    ``t_stat`` is null, and ``p_value`` is 0 if the means differ.
    """
    return summaries.selectExpr(
        "*",
        "left.n AS n_left",
        "right.n AS n_right",
        "if(left.n > 0 AND right.n > 0 AND left.n + right.n > 2, left.n + right.n - 2, NULL) AS df",
        "sqrt((left.squares + right.squares) / df) AS pooled_sd",
        "try_divide(left.mean - right.mean, pooled_sd) AS effect_size",
        "effect_size * sqrt(left.n * (right.n / (df + 2))) AS t_stat",
    ).withColumn(
        "p_value",
        student_p(
            "if(pooled_sd = 0 AND left.mean != right.mean, double('inf'), t_stat)", "df"
        ),
    )


def summarise_series(
    chunks: DataFrame, protocol: Protocol = STANDARD, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sliced chunks with parsed file names to one row per series: its ``pair_no``, the ``summary`` of the
    compared slices, and the ``total`` variance of those slices plus the last one."""
    keys = [*SERIES_KEYS, "side", "cohort", "pair_no", *extra_keys]
    total_condition = "is_covered" if protocol.coverage == "tested" else "true"
    return (
        unpack_slices(
            chunks.selectExpr("*", f"{pair_number(protocol)} AS pair_no"), keys
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                summary=sample_summary("variance", f"is_{protocol.coverage}"),
                total=f"sum(if({total_condition}, variance, 0))",
            )
        )
    )


def compare_sides(summaries: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per axis and pair number with both totals and, where ``is_pair``, the left/right t-test."""
    keys = [*FOLDER_KEYS, "cohort", "pair_no", "axis", *extra_keys]
    pair_summaries = summaries.groupBy(*keys).agg(
        *named_exprs(
            **side_struct_aggregates("summary"), **by_side("sum(total)", "total_")
        )
    )
    return with_t_test(
        pair_summaries.selectExpr(
            *keys,
            "total_left",
            "total_right",
            f"{IS_PAIR} AS is_pair",
            "left.file_name AS left_file",
            "left.summary AS left",
            "right.summary AS right",
        )
    )


def compare_slices(chunks: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Summarise sliced chunks and run ``compare_sides``, adding folder context only if the protocol requires it."""
    needs_folder_context = (
        protocol.coverage == "tested" or protocol.pairing == "ordinal"
    )
    enriched = (
        with_folder_context(chunks, protocol)
        if needs_folder_context
        else with_name_parts(chunks)
    )
    return compare_sides(summarise_series(enriched, protocol))


def compare_feet(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Slice and summarise raw samples, then run ``compare_sides``."""
    return compare_slices(sliced_chunks(samples, protocol), protocol)


def pair_tests(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Return a t-test of left against right slice variances per pair and axis, including pairs without data."""
    return compare_feet(samples, protocol).filter("is_pair")


def symmetry_indices(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Compute ``sym_index`` per pair and axis, from -200 to 200 and positive if the left mean variance is higher."""
    return (
        pair_tests(samples, protocol)
        .filter("n_left > 0 AND n_right > 0")
        .selectExpr(
            *PAIR_AXIS_KEYS,
            "cohort",
            "left.mean AS mean_left",
            "right.mean AS mean_right",
            f"{symmetry_index('left.mean', 'right.mean')} AS sym_index",
            "effect_size",
        )
    )


def defined_indices(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Return the non-null symmetry indices, i.e. those where at least one foot has non-zero variance."""
    return (
        symmetry_indices(samples, protocol)
        .filter("sym_index IS NOT NULL")
        .select(*PAIR_AXIS_KEYS, "cohort", "sym_index")
    )


def pvalues_by_pair(tests: DataFrame) -> DataFrame:
    """Pivot p-values to one row per pair with columns ``p_x``, ``p_y`` and ``p_z``."""
    return tests.groupBy(*PAIR_KEYS, "cohort").agg(
        *named_exprs(**pivot_axes("p", "p_value"))
    )


def pvalue_matrix(tests: DataFrame) -> DataFrame:
    """Pivot p-values to one row per study and pair number, with one column per cohort and axis."""
    pivot_exprs = {
        name: f"max(if(cohort = '{cohort}' AND axis = '{axis}', p_value, NULL))"
        for name, (cohort, axis) in PVALUE_COLUMNS.items()
    }
    return (
        tests.groupBy(*FOLDER_KEYS, "pair_no")
        .agg(*named_exprs(**pivot_exprs))
        .selectExpr("folder_id AS study_id", "pair_no", *pivot_exprs)
    )


def pvalue_vectors(tests: DataFrame) -> DataFrame:
    """Collect p-values into one array per folder, cohort and axis in pair order, keeping undefined tests as nulls.

    Buckets of consecutive pairs are sorted and collected in parallel, so the final aggregation only concatenates
    arrays of doubles.
    """
    keys = [*FOLDER_KEYS, "cohort", "axis"]
    return (
        tests.groupBy(
            *keys, *named_exprs(stretch=f"pair_no div {Limits.GROUP_ROWS.of(tests)}")
        )
        .agg(
            *named_exprs(
                part="sort_array(collect_list(struct(pair_no, p_value))).p_value"
            )
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                p_values="flatten(sort_array(collect_list(struct(stretch, part))).part)"
            )
        )
        .selectExpr(
            "*",
            "size(p_values) AS n_pairs",
            "n_pairs - size(array_compact(p_values)) AS n_undefined",
        )
    )


def axis_findings(
    comparisons: DataFrame,
    protocol: Protocol = STANDARD,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the maximum p-value, each foot's total variance and the dominant side per folder and axis.

    ``max_p`` is null if there are no tests or any test is undefined. Totals include unpaired recordings,
    and ties resolve to the right foot.
    """
    return (
        comparisons.groupBy(*FOLDER_KEYS, "axis", *extra_keys)
        .agg(
            *named_exprs(
                n_pairs="int(count_if(is_pair))",
                max_p="if(count(p_value) = count_if(is_pair), max(p_value), NULL)",
                **{
                    f"total_{side}": f"coalesce(sum(total_{side}), 0)" for side in SIDES
                },
            )
        )
        .selectExpr(
            "*",
            f"if(total_left - total_right > {double(_TIE_TOLERANCE)} * total_right, 'left', 'right') AS dominant_side",
            f"if(max_p > {case_by_axis(protocol.finding_limits)}, 'symmetric', dominant_side) AS finding",
        )
    )


def outcome(prefix: str, thresholds: Mapping[str, float]) -> str:
    """Build SQL classifying the p-values ``<prefix>_x`` to ``<prefix>_z`` as symmetric, asymmetric or inconclusive."""
    columns = {axis: f"{prefix}_{axis.lower()}" for axis in AXES}
    any_null = " OR ".join(f"{column} IS NULL" for column in columns.values())
    all_above_threshold = " AND ".join(
        f"{column} > {double(thresholds[axis])}" for axis, column in columns.items()
    )
    return f"CASE WHEN {any_null} THEN 'inconclusive' WHEN {all_above_threshold} THEN 'symmetric' ELSE 'asymmetric' END"


def verdicts(
    findings: DataFrame, protocol: Protocol = STANDARD, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one verdict per folder: symmetric if the maximum p-value exceeds the threshold on all three axes."""
    agg_exprs = {
        "n_pairs": "max(n_pairs)",
        **pivot_axes("max_p", "max_p"),
        **pivot_axes("finding", "finding"),
    }
    return (
        findings.groupBy(*FOLDER_KEYS, *extra_keys)
        .agg(*named_exprs(**agg_exprs))
        .selectExpr(
            "*",
            f"{outcome('max_p', protocol.verdict_limits)} AS outcome",
            "outcome = 'symmetric' AS is_symmetric",
            "outcome = 'inconclusive' AS is_inconclusive",
        )
    )


def subject_verdicts(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Compute a verdict for every folder from raw samples, including folders without a usable recording."""
    return verdicts(axis_findings(compare_feet(samples, protocol), protocol), protocol)
