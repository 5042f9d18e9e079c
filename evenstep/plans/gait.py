"""Gait analysis queries: walking bouts, strides, cadence and waveform similarity."""

from pyspark.sql import DataFrame, SparkSession

from evenstep.columns import SIDES
from evenstep.operators import activity, features, insoles, strides, waveforms
from evenstep.plans import SUBJECT_ID, TRIAL
from evenstep.sources.tables import INSOLE_SAMPLES, WALK_SAMPLES


def walking_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect walking bouts in each recording, to validate the fixed trims and identify pauses."""
    bouts = activity.detect_bouts(WALK_SAMPLES.read(spark, data_dir))
    return bouts.selectExpr(
        SUBJECT_ID,
        "file_name",
        "bout_no",
        "first_line",
        "last_line",
        "n_blocks",
        "mean_energy",
    )


def gait_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each recording at change points in the variance of its forward acceleration."""
    segments = activity.detect_change_points(WALK_SAMPLES.read(spark, data_dir))
    return segments.selectExpr(
        SUBJECT_ID,
        "file_name",
        "segment_no",
        "first_slice",
        "last_slice",
        "mean_variance",
    )


def stride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each recording into strides at the peaks of its forward acceleration."""
    events = strides.detect_strides(WALK_SAMPLES.read(spark, data_dir))
    return events.selectExpr(
        SUBJECT_ID, "file_name", "start_pos", "end_pos", "duration_s", "peak", "trough"
    )


def stride_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare left and right stride count, duration, variability and swing per trial."""
    return strides.compare_strides(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID,
        TRIAL,
        "n_left",
        "n_right",
        "duration_left",
        "duration_right",
        "cv_left",
        "cv_right",
        "swing_ratio",
    )


def stride_length_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each foot's distance and speed per trial by integrating forward acceleration over each stride."""
    metric_columns = (
        f"{metric}_{side}"
        for metric in ("distance", "length", "speed", "peak_speed")
        for side in SIDES
    )
    return strides.compare_speeds(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID, TRIAL, *metric_columns
    )


def stride_smoothness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each foot's amplitude-independent smoothness per trial, to distinguish jerky from weak movement."""
    metric_columns = (
        f"{metric}_{side}" for metric in ("n", "smoothness") for side in SIDES
    )
    comparisons = strides.compare_smoothness(WALK_SAMPLES.read(spark, data_dir))
    return comparisons.selectExpr(SUBJECT_ID, TRIAL, *metric_columns, "smoothness_gap")


def stride_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each foot's drift in stride duration and length per trial, to detect a limp that develops over time."""
    metric_columns = (
        f"{metric}_drift_{side}" for metric in ("duration", "length") for side in SIDES
    )
    comparisons = strides.compare_fatigue(WALK_SAMPLES.read(spark, data_dir))
    return comparisons.selectExpr(
        SUBJECT_ID, TRIAL, *metric_columns, "length_drift_gap"
    )


def insole_load_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare left and right ground contact time and force per insole trial, as a direct measure of limping."""
    metric_columns = (
        f"{metric}_{side}"
        for metric in ("n_contacts", "contact_s", "peak_force", "impulse")
        for side in SIDES
    )
    loads = insoles.compare_loads(INSOLE_SAMPLES.read(spark, data_dir))
    return loads.selectExpr(SUBJECT_ID, TRIAL, *metric_columns, "load_index")


def mean_stride_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean stride cycle per subject and foot, to show the phases at which the feet differ."""
    cycles = strides.mean_cycles(WALK_SAMPLES.read(spark, data_dir))
    return cycles.selectExpr(
        SUBJECT_ID, "side", "phase_pct", "n_strides", "mean_accel", "sd_accel"
    )


def cadence_and_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cadence and stride-to-stride regularity of each recording."""
    periodicity = strides.estimate_periodicity(WALK_SAMPLES.read(spark, data_dir))
    return periodicity.selectExpr(
        SUBJECT_ID, "file_name", "stride_lag", "strides_per_minute", "regularity"
    )


def left_right_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-correlation of the left and right waveforms at the best lag and at zero lag."""
    scores = waveforms.correlate_feet(WALK_SAMPLES.read(spark, data_dir))
    return scores.selectExpr(
        SUBJECT_ID, TRIAL, "axis", "best_shift", "best_score", "zero_score"
    )


def left_right_warp_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dynamic time warping distance between the left and right forward traces."""
    distances = waveforms.dtw_distances(WALK_SAMPLES.read(spark, data_dir))
    return distances.selectExpr(
        SUBJECT_ID,
        TRIAL,
        "length_left AS n_left",
        "length_right AS n_right",
        "warp_distance",
    )


def recording_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nine features describing the magnitude and sharpness of movement in each recording."""
    return features.recording_features(WALK_SAMPLES.read(spark, data_dir)).selectExpr(
        SUBJECT_ID, "file_name", *features.FEATURES
    )
