"""Queries for the standard analysis pipeline, from the recording catalog to symmetry verdicts."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from evenstep.columns import FOLDER_KEYS
from evenstep.operators import charts, pairs, series, slices, symmetry
from evenstep.operators.layout import count_lines
from evenstep.plans import STUDY_ID, SUBJECT_ID, TRIAL
from evenstep.settings import STANDARD, WHOLE_WALK
from evenstep.sources.tables import STUDY_SAMPLES, WALK_SAMPLES, read_all_samples

TEST_COLUMNS = ("axis", "n_left", "n_right", "df", "t_stat", "p_value")
VERDICT_COLUMNS = (
    "n_pairs",
    "max_p_x",
    "max_p_y",
    "max_p_z",
    "is_symmetric",
    "is_inconclusive",
)


def recording_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every recording with its pairing ordinal and the side, cohort and trial parsed from its file name."""
    catalog = pairs.build_catalog(count_lines(read_all_samples(spark, data_dir)))
    return catalog.select(
        "kind", "folder_id", "file_name", "n_rows", "side", "cohort", "trial", "ordinal"
    )


def pair_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match left and right recordings by ordinal and by trial number, to show where a missing file shifts pairs."""
    catalog = recording_catalog(spark, data_dir)
    matches = (
        pairs.match_sides(catalog, replace(STANDARD, pairing=pairing)).selectExpr(
            "kind",
            "folder_id",
            "cohort",
            f"'{pairing}' AS pairing",
            "pair_no",
            "left_file",
            "right_file",
            "same_trial",
        )
        for pairing in ("ordinal", "trial")
    )
    return reduce(DataFrame.unionByName, matches)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample three trial pairs per study and cohort for manual review of the filter."""
    sampled_pairs = pairs.sample_pairs(
        pairs.find_pairs(STUDY_SAMPLES.read(spark, data_dir), WHOLE_WALK),
        [*FOLDER_KEYS, "cohort"],
        size=3,
    )
    return sampled_pairs.selectExpr(
        STUDY_ID, "cohort", "draw_no", "n_pairs", TRIAL, "left_file", "right_file"
    )


def trimmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gap-free series per recording and axis, with the unsteady first and last eight seconds trimmed."""
    values = series.unpack_lines(
        series.trimmed_chunks(WALK_SAMPLES.read(spark, data_dir))
    )
    return values.selectExpr(
        SUBJECT_ID, "file_name", "axis", "pos", "line_no", "value AS accel"
    )


def lowpass_per_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the axis-specific zero-phase Butterworth low-pass filter to each trimmed series."""
    values = series.unpack_chunks(
        series.filtered_chunks(WALK_SAMPLES.read(spark, data_dir))
    )
    return values.selectExpr(
        SUBJECT_ID, "file_name", "axis", "pos", "value AS filtered"
    )


def pivot_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six filtered traces of each pair into columns, aligned by position."""
    pivoted = charts.pivot_pairs(WALK_SAMPLES.read(spark, data_dir))
    return pivoted.selectExpr(
        SUBJECT_ID,
        "pair_no",
        "pos",
        "left_x",
        "left_y",
        "left_z",
        "right_x",
        "right_y",
        "right_z",
    )


def trace_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each filtered trace to at most 200 chart points, preserving minima and maxima."""
    return charts.compute_envelopes(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID,
        "file_name",
        "axis",
        "bucket_no",
        "first_pos",
        "n_values",
        "low",
        "high",
        "mean AS mean_accel",
    )


def slice_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of every two-second slice and flag the slices used by the standard analysis."""
    return slices.slice_variances(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID,
        "file_name",
        "axis",
        "slice_no",
        "n",
        "variance",
        "is_inner",
        "is_covered",
        "is_tested",
    )


def ttest_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test of left against right slice variances for every study pair and axis."""
    return symmetry.pair_tests(STUDY_SAMPLES.read(spark, data_dir)).selectExpr(
        STUDY_ID, "cohort", "pair_no", *TEST_COLUMNS
    )


def pvalue_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect p-values into one array per study, cohort and axis, in pair order."""
    vectors = symmetry.pvalue_vectors(
        symmetry.pair_tests(STUDY_SAMPLES.read(spark, data_dir))
    )
    return vectors.selectExpr(
        STUDY_ID, "cohort", "axis", "n_pairs", "n_undefined", "p_values"
    )


def axis_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum p-value, each foot's total variance and the dominant side per subject and axis."""
    findings = symmetry.axis_findings(
        symmetry.compare_feet(WALK_SAMPLES.read(spark, data_dir))
    )
    return findings.selectExpr(
        SUBJECT_ID,
        "axis",
        "max_p",
        "total_left",
        "total_right",
        "dominant_side",
        "finding",
    )


def symmetry_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's symmetry verdict, flagged as inconclusive when the data is insufficient."""
    return symmetry.subject_verdicts(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID, *VERDICT_COLUMNS
    )
