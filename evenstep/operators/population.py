"""Asymmetry statistics across a subject's trials and across all subjects."""

from pyspark.sql import DataFrame

from evenstep.columns import AXES, FOLDER_KEYS, PAIR_AXIS_KEYS, STUDY, SUBJECT
from evenstep.functions.distributions import chi_squared_p
from evenstep.functions.sql import double, named_exprs
from evenstep.operators.grids import fill_grid
from evenstep.operators.groups import Groups, apply_per_group
from evenstep.operators.skew import over_clause

FOLDER_AXIS = (*FOLDER_KEYS, "axis")

INDEX_DECIMALS = 6
_MIN_P_VALUE = 1e-300


def adjust_for_false_discoveries(tests: DataFrame, fdr: float = 0.05) -> DataFrame:
    """Compute the Benjamini-Hochberg ``q_value`` for each non-null p-value, treating each axis as one test family."""
    descending_order = ["-p_value", *FOLDER_KEYS, "left_file"]

    def compute_q_values(df: DataFrame, families: Groups) -> DataFrame:
        df = families.with_totals(
            families.with_preceding(df, descending_order, n_larger=("sum", "1")),
            m="count(*)",
        )
        df = df.selectExpr(
            *PAIR_AXIS_KEYS, "p_value", "m / (m - n_larger) * p_value AS scaled"
        )
        df = families.with_preceding(
            df, descending_order, least_so_far=("min", "scaled")
        )
        return df.selectExpr(
            *PAIR_AXIS_KEYS, "p_value", "least(scaled, least_so_far) AS q_value"
        )

    valid_tests = tests.select(*PAIR_AXIS_KEYS, "p_value").filter("p_value IS NOT NULL")
    return apply_per_group(valid_tests, ["axis"], compute_q_values).selectExpr(
        "*", f"q_value <= {double(fdr)} AS is_discovery"
    )


def combine_trials(tests: DataFrame) -> DataFrame:
    """Combine the non-null p-values per folder and axis using Fisher's method."""
    log_p = f"ln(if(p_value < {_MIN_P_VALUE}, {_MIN_P_VALUE}, p_value))"
    return (
        tests.groupBy(*FOLDER_AXIS)
        .agg(*named_exprs(n_tests="count(p_value)", chi2=f"abs(2 * sum({log_p}))"))
        .filter("n_tests > 0")
        .withColumn("combined_p", chi_squared_p("chi2", "2 * n_tests"))
    )


def fit_trends(indices: DataFrame) -> DataFrame:
    """Fit the least-squares ``slope`` of the absolute index over successive trials, per folder and axis."""

    def fit_slope(df: DataFrame, subjects: Groups) -> DataFrame:
        return (
            subjects.with_preceding(df, ["pair_no"], step=("sum", "1"))
            .groupBy(*FOLDER_AXIS)
            .agg(
                *named_exprs(
                    n_trials="count(*)",
                    first_index="min_by(abs(sym_index), step)",
                    last_index="max_by(abs(sym_index), step)",
                    slope="regr_slope(abs(sym_index), step)",
                )
            )
        )

    return apply_per_group(indices, FOLDER_AXIS, fit_slope).filter("n_trials > 1")


def most_asymmetric(indices: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` folders per axis by absolute median index. Each task shuffles only its local top rows."""

    def compute_median_index(df: DataFrame, subjects: Groups) -> DataFrame:
        medians = subjects.with_median(df, "sym_index", "median").groupBy(*FOLDER_AXIS)
        return medians.agg(
            *named_exprs(
                n_trials="count(*)",
                median_index=f"round(max(median), {INDEX_DECIMALS})",
            )
        )

    return (
        apply_per_group(indices, FOLDER_AXIS, compute_median_index)
        .selectExpr(
            "*",
            f"row_number() {over_clause(['axis'], ['abs(median_index) DESC', *FOLDER_KEYS])} AS place",
        )
        .filter(f"place <= {top_n}")
        .selectExpr(
            "*",
            "CASE WHEN median_index > 0 THEN 'right' WHEN median_index < 0 THEN 'left' END AS quieter_side",
        )
    )


def rank_against_normal(indices: DataFrame) -> DataFrame:
    """Compute the exact percentile of each subject trial's absolute index among the study walks labelled normal.

    Subject and reference rows are sorted together with a running count of the reference rows, which avoids a join.
    """

    def compute_ranks(df: DataFrame, axes: Groups) -> DataFrame:
        df = axes.with_preceding(
            df, ["abs_index", "-in_norm"], n_at_or_below=("sum", "in_norm")
        )
        return (
            axes.with_totals(df, n_norm="sum(in_norm)")
            .filter("in_norm = 0")
            .drop("in_norm")
        )

    abs_indices = indices.filter(f"kind = '{SUBJECT}' OR cohort = 'normal'").selectExpr(
        *PAIR_AXIS_KEYS,
        f"round(abs(sym_index), {INDEX_DECIMALS}) AS abs_index",
        f"int(kind = '{STUDY}') AS in_norm",
    )
    return apply_per_group(abs_indices, ["axis"], compute_ranks).selectExpr(
        "*", "try_divide(100 * n_at_or_below, n_norm) AS norm_percentile"
    )


def repeatability(indices: DataFrame) -> DataFrame:
    """Compute the intraclass correlation (ICC) of the index per axis, over folders with multiple trials."""
    subjects = (
        indices.groupBy(*FOLDER_AXIS)
        .agg(
            *named_exprs(
                n="count(*)",
                mean="avg(sym_index)",
                squares="var_pop(sym_index) * count(*)",
            )
        )
        .filter("n > 1")
    )
    ss_between = "if(min(mean) = max(mean), 0d, greatest(sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), 0))"
    return (
        fill_grid(subjects, axis=AXES)
        .groupBy("axis")
        .agg(
            *named_exprs(
                n_subjects="count(n)",
                n_trials="coalesce(sum(n), 0)",
                ms_between=f"if(count(n) > 1, {ss_between} / (count(n) - 1), NULL)",
                ms_within="if(count(n) > 1, sum(squares) / (sum(n) - count(n)), NULL)",
                k="if(count(n) > 1, (sum(n) - sum(pow(n, 2)) / sum(n)) / (count(n) - 1), NULL)",
            )
        )
        .selectExpr(
            "*",
            "try_divide(ms_between - ms_within, ms_between + (k - 1) * ms_within) AS icc",
        )
        .drop("k")
    )
