"""Data quality checks on the archive: sampling rates, gaps, stuck sensors, spikes, duplicates and activity."""

from pyspark.sql import DataFrame, SparkSession

from evenstep.operators import duplicates, faults, timing, traffic
from evenstep.plans import SUBJECT_ID
from evenstep.sources.tables import WALK_SAMPLES

_SERIES_KEY = (SUBJECT_ID, "file_name", "axis")


def sampling_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each recording's timestamps against the 10 Hz sampling rate that the analysis assumes."""
    return timing.audit_rates(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID,
        "file_name",
        "n_rows",
        "n_unreadable",
        "n_backward",
        "median_step_ms",
        "max_step_ms",
        "is_10hz",
    )


def resample_to_10hz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each recording to a uniform 100 ms grid, interpolating short gaps instead of collapsing them."""
    return timing.resample(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        *_SERIES_KEY, "time_ms", "accel", "is_interpolated"
    )


def missing_value_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing or invalid values, which the analysis silently drops."""
    return faults.find_missing_runs(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        *_SERIES_KEY, "first_line", "last_line", "n_lines", "n_lost"
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a sensor repeats one value for at least a second, which understates foot movement."""
    return faults.find_stuck_runs(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        *_SERIES_KEY, "first_line", "last_line", "n_lines", "accel"
    )


def spike_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated sensor spikes, which inflate the variance of their slice."""
    return faults.spikes(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        *_SERIES_KEY, "line_no", "accel", "local_median", "local_mad"
    )


def recording_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, stuck values and spikes per recording, to identify trials to record again."""
    totals_df = faults.fault_totals(WALK_SAMPLES.read(spark, data_dir))
    return totals_df.selectExpr(
        SUBJECT_ID,
        "file_name",
        "n_expected",
        "n_missing",
        "n_stuck",
        "n_spikes",
        "sound_share",
    )


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings duplicated across feet, file names or subjects."""
    return duplicates.find_duplicates(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        "a.folder_id AS subject_a",
        "a.file_name AS file_a",
        "b.folder_id AS subject_b",
        "b.file_name AS file_b",
        "n_shared",
        "overlap_share",
    )


def approx_active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing counts of active subjects and recordings in the archive."""
    return traffic.daily_activity(WALK_SAMPLES.read(spark, data_dir))
