"""Effect sizes, significance and reliability of left-right differences over whole walks, paired by trial number."""

from pyspark.sql import DataFrame, SparkSession

from evenstep.operators import inference, population, resampling, symmetry, tuning
from evenstep.plans import STUDY_ID, SUBJECT_ID, TRIAL
from evenstep.plans.core import TEST_COLUMNS
from evenstep.settings import WHOLE_WALK
from evenstep.sources.tables import STUDY_SAMPLES, WALK_SAMPLES, read_all_samples

_PAIR_KEY = ("kind", "folder_id", "cohort", TRIAL, "left_file")
_TRIAL_AXIS_KEY = (SUBJECT_ID, TRIAL, "axis")


def _subject_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return symmetry.pair_tests(WALK_SAMPLES.read(spark, data_dir), WHOLE_WALK)


def _subject_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return symmetry.defined_indices(WALK_SAMPLES.read(spark, data_dir))


def _subject_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.paired_variances(WALK_SAMPLES.read(spark, data_dir))


def full_coverage_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run left-versus-right tests over whole recordings, for subjects and studies."""
    return symmetry.pair_tests(
        read_all_samples(spark, data_dir), WHOLE_WALK
    ).selectExpr(*_PAIR_KEY, *TEST_COLUMNS)


def symmetry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symmetry index and effect size of the left-right difference in each trial."""
    indices_df = symmetry.symmetry_indices(read_all_samples(spark, data_dir))
    return indices_df.selectExpr(
        *_PAIR_KEY, "axis", "mean_left", "mean_right", "sym_index", "effect_size"
    )


def verdict_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each verdict depends on analysing only the start of each walk or on pairing files by position."""
    variants_df = tuning.verdict_variants(WALK_SAMPLES.read(spark, data_dir))
    return variants_df.selectExpr(
        SUBJECT_ID,
        "tested_ordinal",
        "tested_trial",
        "inner_ordinal",
        "inner_trial",
        "is_stable",
    )


def normality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the study slice variances used in the t-test are normally distributed."""
    checks_df = inference.check_normality(STUDY_SAMPLES.read(spark, data_dir))
    return checks_df.selectExpr(
        STUDY_ID, "file_name", "axis", "coverage", "n", "k2", "p_value"
    )


def ttest_assumption_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trial's slice variances for equal spread between feet and for lag-1 autocorrelation."""
    checks_df = inference.check_assumptions(_subject_variances(spark, data_dir))
    return checks_df.selectExpr(*_TRIAL_AXIS_KEY, "spread_p", "lag1_left", "lag1_right")


def welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feet with Welch's t-test, which does not assume that their slice variances have equal spread."""
    return inference.welch_test(_subject_tests(spark, data_dir)).selectExpr(
        *_TRIAL_AXIS_KEY, "n_left", "n_right", "t_stat", "df", "p_value"
    )


def rank_sum_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feet with a rank-sum test, which is robust to slice variances skewed by spikes or pauses."""
    tests_df = inference.rank_sum_test(_subject_variances(spark, data_dir))
    return tests_df.selectExpr(
        *_TRIAL_AXIS_KEY, "n_left", "n_right", "u_stat", "z_score", "p_value"
    )


def pause_free_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feet after excluding pauses, which could mask a limp."""
    tests_df = inference.tests_without_pauses(_subject_variances(spark, data_dir))
    return tests_df.selectExpr(SUBJECT_ID, TRIAL, *TEST_COLUMNS, "n_paused")


def permutation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute left-versus-right permutation p-values, which assume no distribution for the slice variances."""
    tests_df = resampling.permutation_pvalues(
        inference.paired_chunks(WALK_SAMPLES.read(spark, data_dir))
    )
    return tests_df.selectExpr(
        *_TRIAL_AXIS_KEY, "n_left", "n_right", "mean_diff", "p_value"
    )


def bootstrap_symmetry_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each trial's symmetry index."""
    intervals_df = resampling.bootstrap_intervals(
        inference.paired_chunks(WALK_SAMPLES.read(spark, data_dir))
    )
    return intervals_df.selectExpr(*_TRIAL_AXIS_KEY, "sym_index", "low", "high")


def robust_symmetry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a symmetry index that is robust to pauses and sensor spikes."""
    indices_df = inference.robust_indices(_subject_variances(spark, data_dir))
    return indices_df.selectExpr(
        *_TRIAL_AXIS_KEY, "level_left", "level_right", "robust_index"
    )


def rolling_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each walk's asymmetry over a rolling twenty-second window, to reveal fatigue or a transient limp."""
    indices_df = inference.rolling_indices(_subject_variances(spark, data_dir))
    return indices_df.selectExpr(
        *_TRIAL_AXIS_KEY, "slice_no", "mean_left", "mean_right", "sym_index"
    )


def fdr_adjusted_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the p-values of all subject trials to control the false discovery rate at 5%."""
    adjusted_df = population.adjust_for_false_discoveries(
        _subject_tests(spark, data_dir)
    )
    return adjusted_df.selectExpr(
        *_TRIAL_AXIS_KEY, "p_value", "q_value", "is_discovery"
    )


def combined_trial_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each subject's trials into one p-value per axis, so that one symmetric trial cannot mask asymmetry."""
    return population.combine_trials(_subject_tests(spark, data_dir)).selectExpr(
        SUBJECT_ID, "axis", "n_tests", "chi2", "combined_p"
    )


def asymmetry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each subject's asymmetry trend across trials. A negative slope indicates recovery."""
    trends_df = population.fit_trends(_subject_indices(spark, data_dir))
    return trends_df.selectExpr(
        SUBJECT_ID, "axis", "n_trials", "first_index", "last_index", "slope"
    )


def most_asymmetric_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 subjects per axis by median asymmetry, for follow-up."""
    ranked_df = population.most_asymmetric(_subject_indices(spark, data_dir))
    return ranked_df.selectExpr(
        "axis", "place", SUBJECT_ID, "n_trials", "median_index", "quieter_side"
    )


def normal_cohort_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each subject trial's asymmetry relative to all walks labelled normal."""
    percentiles_df = population.rank_against_normal(
        symmetry.defined_indices(read_all_samples(spark, data_dir))
    )
    return percentiles_df.selectExpr(
        *_TRIAL_AXIS_KEY, "abs_index", "n_norm", "n_at_or_below", "norm_percentile"
    )


def retest_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the test-retest reliability of the symmetry index across trials of the same subject."""
    return population.repeatability(_subject_indices(spark, data_dir))
