"""Intermediate results of the standard analysis, for inspecting the effect of each step."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.columns import AXES, AXIS_COLUMNS, COHORTS, RECORDING_KEYS, SIDES
from evenstep.functions.names import with_name_parts
from evenstep.functions.sql import named_exprs
from evenstep.operators import lines, pairs, reports, series, slices, symmetry
from evenstep.operators.layout import count_lines, compute_layout, series_lengths
from evenstep.plans import STUDY_ID, SUBJECT_ID, core
from evenstep.plans.jobs import export_uploads
from evenstep.settings import STANDARD
from evenstep.sources import sinks
from evenstep.sources.folders import read_sensor_files, scan_lines
from evenstep.sources.tables import (
    STUDY_FILES,
    STUDY_SAMPLES,
    WALK_FILES,
    WALK_SAMPLES,
    read_all_samples,
)
from evenstep.sources.uploads import SENSOR_SCHEMA
from evenstep.workspace import new_temp_path

_LINE_COLUMNS = ("line_no", *AXIS_COLUMNS.values())
_SERIES_KEY = (SUBJECT_ID, "file_name", "axis")
_SLICE_COLUMNS = ("subject_id", "file_name", "axis", "slice_no", "variance")


def scan_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the subject files into four typed columns. Malformed fields become null."""
    samples_df = read_sensor_files(
        spark, export_uploads(spark, data_dir, WALK_FILES), WALK_FILES.kind
    )
    return samples_df.selectExpr(
        "bigint(folder_id) AS subject_id", "file_name", "line_no", *SENSOR_SCHEMA.names
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the study files with its ``source_file`` path, relative to the input directory."""
    samples_df = read_sensor_files(
        spark, export_uploads(spark, data_dir, STUDY_FILES), STUDY_FILES.kind
    )
    return samples_df.selectExpr(
        "concat(folder_id, '/', file_name) AS source_file",
        "line_no",
        *SENSOR_SCHEMA.names,
    )


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of the subject files, numbered in byte offset order within each file."""
    lines_df = scan_lines(
        spark, export_uploads(spark, data_dir, WALK_FILES), WALK_FILES.kind
    )
    return lines_df.selectExpr(
        "bigint(folder_id) AS subject_id", "file_name", "line_no", "line"
    )


def recording_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the side, cohort and trial from each recording's file name."""
    keys_df = with_name_parts(
        read_all_samples(spark, data_dir).select(*RECORDING_KEYS).distinct()
    )
    return keys_df.select("kind", "folder_id", "file_name", "side", "cohort", "trial")


def _filter_recordings(
    samples_df: DataFrame, part: str, choices: Collection[str], value: str | None
) -> DataFrame:
    """Return the deduplicated lines of files whose side or cohort is ``value``, or any of ``choices`` if it is None."""
    if value not in (None, *choices):
        raise ValueError(f"the {part} must be one of {', '.join(choices)}")
    filtered_df = (
        with_name_parts(samples_df)
        .filter(F.col(part).isin(value or list(choices)))
        .select(samples_df.columns)
    )
    return with_name_parts(lines.distinct_lines(filtered_df))


def filter_cohort(
    spark: SparkSession, data_dir: str, cohort: str | None = None
) -> DataFrame:
    """Filter the study lines by ``cohort`` (``normal`` or ``injury``), keeping both by default."""
    filtered_df = _filter_recordings(
        STUDY_SAMPLES.read(spark, data_dir), "cohort", COHORTS, cohort
    )
    return filtered_df.selectExpr(STUDY_ID, "cohort", "file_name", *_LINE_COLUMNS)


def filter_side(
    spark: SparkSession, data_dir: str, side: str | None = None
) -> DataFrame:
    """Filter the subject lines by ``side`` (``L`` or ``R``), keeping both by default."""
    filtered_df = _filter_recordings(
        WALK_SAMPLES.read(spark, data_dir), "side", SIDES.values(), side
    )
    return filtered_df.selectExpr(SUBJECT_ID, "side", "file_name", *_LINE_COLUMNS)


def sample_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the received lines and add ``seq``, their row number within each recording."""
    return lines.number_lines(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID, "file_name", "seq", *_LINE_COLUMNS
    )


def trim_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first eight seconds of each recording."""
    return lines.trim_head(sample_rank(spark, data_dir))


def split_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the head-trimmed lines to one row per axis, keeping missing values."""
    return lines.split_axes(trim_head(spark, data_dir))


def drop_null_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the missing values on each axis."""
    return split_axes(spark, data_dir).dropna(subset="value")


def compact_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the non-null values consecutively from 0, removing the gaps."""
    chunks_df = series.trimmed_chunks(
        WALK_SAMPLES.read(spark, data_dir),
        replace(STANDARD, tail_values=0, min_length=1),
    )
    return series.unpack_lines(chunks_df).selectExpr(
        *_SERIES_KEY, "pos", "line_no", "value"
    )


def trim_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the last eight seconds of each reindexed axis, without enforcing the minimum series length."""
    chunks_df = series.trimmed_chunks(
        WALK_SAMPLES.read(spark, data_dir), replace(STANDARD, min_length=1)
    )
    return series.unpack_lines(chunks_df).selectExpr(
        *_SERIES_KEY, "pos", "line_no", "value"
    )


def lowpass_filter(
    spark: SparkSession, data_dir: str, cutoff: float = 0.5
) -> DataFrame:
    """Apply a low-pass filter to each trimmed series, using the same ``cutoff`` for all axes."""
    protocol = replace(STANDARD, cutoffs=dict.fromkeys(AXES, cutoff))
    filtered_df = series.unpack_chunks(
        series.filtered_chunks(WALK_SAMPLES.read(spark, data_dir), protocol)
    )
    return filtered_df.selectExpr(*_SERIES_KEY, "pos", "value AS filtered")


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recordings with a value per subject, axis and position, omitting empty positions."""
    counts_df = series.count_recordings(WALK_SAMPLES.read(spark, data_dir))
    return counts_df.selectExpr(SUBJECT_ID, "axis", "pos", "n_recordings")


def frame_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum series length per subject and axis, which determines how many slices are covered."""
    lengths_df = series_lengths(
        compute_layout(WALK_SAMPLES.read(spark, data_dir))
    ).filter("length > 0")
    return lengths_df.groupBy(*named_exprs(subject_id="folder_id"), "axis").agg(
        *named_exprs(frame_length="max(length)")
    )


def assign_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each filtered value to a numbered two-second slice."""
    return core.lowpass_per_axis(spark, data_dir).selectExpr(
        "*", f"pos div {STANDARD.slice_size} AS slice_no"
    )


def drop_undefined_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop slices with fewer than two values, whose variance is undefined."""
    slices_df = slices.unpack_slices(
        slices.sliced_chunks(WALK_SAMPLES.read(spark, data_dir))
    )
    return slices_df.dropna(subset="variance").selectExpr(
        *_SERIES_KEY, "slice_no", "variance"
    )


def cap_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the slices covered by the standard analysis: about the first fifth of the folder's longest walk."""
    return (
        core.slice_variance(spark, data_dir)
        .filter("is_covered")
        .select(*_SLICE_COLUMNS)
    )


def drop_last_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the last covered slice of each series, leaving the t-test samples."""
    return (
        core.slice_variance(spark, data_dir).filter("is_tested").select(*_SLICE_COLUMNS)
    )


def recording_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study recording's rank by file name, which is used to pair left and right recordings."""
    catalog_df = pairs.build_catalog(
        count_lines(STUDY_SAMPLES.read(spark, data_dir))
    ).filter("ordinal IS NOT NULL")
    return catalog_df.selectExpr(STUDY_ID, "cohort", "side", "file_name", "ordinal")


def ttest_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled-variance t-statistic and degrees of freedom per study pair and axis."""
    return core.ttest_pvalue(spark, data_dir).drop("p_value")


def pvalue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each study's p-values to one row per pair and one column per cohort and axis."""
    return symmetry.pvalue_matrix(
        symmetry.pair_tests(STUDY_SAMPLES.read(spark, data_dir))
    )


def sink_pvalue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the p-value matrices to CSV and read them back."""
    return sinks.save_pvalues(
        pvalue_matrix(spark, data_dir), new_temp_path(spark, "pvalues")
    )


def max_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum p-value across pairs per subject and axis, or null if any is undefined."""
    return core.axis_findings(spark, data_dir).select("subject_id", "axis", "max_p")


def total_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the covered slice variances of each foot, per subject and axis."""
    return core.axis_findings(spark, data_dir).select(
        "subject_id", "axis", "total_left", "total_right"
    )


def dominant_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foot with the larger total variance, per subject and axis."""
    return core.axis_findings(spark, data_dir).select(
        "subject_id", "axis", "dominant_side"
    )


def _build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_reports(
        symmetry.subject_verdicts(WALK_SAMPLES.read(spark, data_dir))
    )


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report lines for every archived subject."""
    return reports.report_lines(_build_reports(spark, data_dir))


def sink_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports to one text file per subject and read them back."""
    path = new_temp_path(spark, "reports")
    sinks.save_report_files(_build_reports(spark, data_dir), path)
    return sinks.read_report_files(spark, path).selectExpr(
        "bigint(subject_id) AS subject_id", "report"
    )
