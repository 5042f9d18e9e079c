"""Queries that use the labelled studies to measure injury effects and tune the protocol parameters."""

from pyspark.sql import DataFrame, SparkSession

from evenstep.operators import cohorts, power, symmetry, tuning
from evenstep.plans import STUDY_ID
from evenstep.sources.tables import STUDY_SAMPLES


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much signal each candidate cutoff retains and removes, for tuning the filter."""
    return tuning.sweep_cutoffs(STUDY_SAMPLES.read(spark, data_dir))


def trim_and_slice_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep trim and slice lengths to find which best separate injured from normal walks."""
    return tuning.sweep_trims_and_slices(STUDY_SAMPLES.read(spark, data_dir))


def threshold_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each axis's ROC curve for classifying walks as injured or normal by p-value threshold."""
    return tuning.threshold_curve(
        symmetry.pair_tests(STUDY_SAMPLES.read(spark, data_dir))
    ).select(
        "axis",
        "step_no",
        "alpha",
        "n_injury",
        "n_normal",
        "injury_flagged",
        "normal_flagged",
        "sensitivity",
        "specificity",
    )


def cohort_power_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean power spectrum per cohort, side and axis, to distinguish gait frequencies from noise."""
    spectrum_df = tuning.power_spectrum(STUDY_SAMPLES.read(spark, data_dir))
    return spectrum_df.select(
        "cohort",
        "side",
        "axis",
        "bin_no",
        "hz",
        "n_segments",
        "mean_power",
        "cumulative_share",
    )


def verdict_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the subject verdict rule against the study cohort labels."""
    confusion_df = cohorts.confusion_matrix(
        symmetry.pair_tests(STUDY_SAMPLES.read(spark, data_dir))
    )
    return confusion_df.selectExpr(
        STUDY_ID,
        "cohort",
        "n_pairs",
        "n_symmetric",
        "n_asymmetric",
        "n_inconclusive",
        "agreement",
    )


def cohort_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether injured walks are more asymmetric than normal walks in each study."""
    tests_df = cohorts.compare_cohorts(
        symmetry.defined_indices(STUDY_SAMPLES.read(spark, data_dir))
    )
    return tests_df.selectExpr(
        STUDY_ID,
        "axis",
        "n_normal",
        "n_injury",
        "mean_normal",
        "mean_injury",
        "t_stat",
        "p_value",
    )


def study_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the effect of injury on asymmetry across all studies with a random-effects meta-analysis."""
    return cohorts.meta_analysis(
        symmetry.defined_indices(STUDY_SAMPLES.read(spark, data_dir))
    )


def plan_recording_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the verdict's statistical power to detect the studies' limps, by walk duration and trial count."""
    injured_df = STUDY_SAMPLES.read(spark, data_dir).filter(
        "contains(file_name, '_injury_')"
    )
    return power.plan_protocols(symmetry.symmetry_indices(injured_df))


def cohort_variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up movement variance by axis, cohort, side and study, with subtotals."""
    return cohorts.variance_rollup(
        STUDY_SAMPLES.read(spark, data_dir)
    ).withColumnRenamed("folder_id", "study_id")


def approx_acceleration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of filtered acceleration per cohort, side and axis."""
    quantiles_df = cohorts.acceleration_quantiles(STUDY_SAMPLES.read(spark, data_dir))
    return quantiles_df.select("cohort", "side", "axis", "pct", "n_values", "accel")
