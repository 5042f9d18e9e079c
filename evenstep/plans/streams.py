"""Streaming jobs run as backfills over the full history of their source tables, in several micro-batches.

To resume a stopped run, pass the same ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from evenstep.plans import SUBJECT_ID
from evenstep.plans.core import VERDICT_COLUMNS
from evenstep.sources.tables import LIVE_SAMPLES, WALK_FILES, WALK_SAMPLES, Table
from evenstep.sources.uploads import SENSOR_SCHEMA
from evenstep.streaming import archive, live
from evenstep.streaming.job import StreamJob, replay_as_stream
from evenstep.workspace import new_temp_path


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: Table,
    job_type: type[StreamJob],
) -> DataFrame:
    job = job_type(spark, output_dir or new_temp_path(spark, "stream"))
    job.start(
        replay_as_stream(spark, table, data_dir, f"{job.folder}/landing")
    ).awaitTermination()
    return job.result()


def _run_live_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_type: type[StreamJob],
) -> DataFrame:
    return _run_backfill(
        spark, data_dir, output_dir, LIVE_SAMPLES, job_type
    ).withColumnRenamed("folder_id", "subject_id")


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the parsed lines of each file up to date as subjects upload and re-upload files."""
    lines_df = _run_backfill(
        spark, data_dir, output_dir, WALK_FILES, archive.FileIngest
    )
    return lines_df.selectExpr(
        SUBJECT_ID, "file_name", "line_no", "upload_id", *SENSOR_SCHEMA.names
    )


def stream_subject_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each subject's verdict as new recording lines arrive."""
    return _run_backfill(
        spark, data_dir, output_dir, WALK_SAMPLES, archive.SubjectVerdicts
    ).selectExpr(SUBJECT_ID, "n_rows", *VERDICT_COLUMNS)


def stream_recording_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each recording's completeness and whether it is long enough to analyse."""
    return _run_backfill(
        spark, data_dir, output_dir, WALK_SAMPLES, archive.RecordingProgress
    ).selectExpr(
        SUBJECT_ID,
        "file_name",
        "n_received",
        "n_lines",
        "last_line",
        "n_lost",
        "first_received",
        "last_received",
        "is_long_enough",
    )


def stream_causal_lowpass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Smooth incoming recordings with the forward pass of the low-pass filter, which needs no future samples."""
    filtered_df = _run_backfill(
        spark, data_dir, output_dir, WALK_SAMPLES, archive.CausalLowpass
    )
    return filtered_df.selectExpr(
        SUBJECT_ID, "file_name", "axis", "line_no", "value AS filtered"
    )


def stream_live_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live feed, flag late readings and quarantine invalid ones."""
    return _run_live_backfill(spark, data_dir, output_dir, live.LiveIngest)


def stream_window_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each foot's variance over two-second windows, the streaming equivalent of slice variance."""
    return _run_live_backfill(spark, data_dir, output_dir, live.WindowVariance)


def stream_foot_imbalance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report for each window which foot moves more, or that one foot has no data."""
    return _run_live_backfill(spark, data_dir, output_dir, live.FootImbalance)


def stream_asymmetry_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when one foot moves substantially more than the other for ten seconds of walking."""
    return _run_live_backfill(spark, data_dir, output_dir, live.AsymmetryAlerts)


def stream_walk_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the live feed into walks, since it has no file boundaries to delimit trials."""
    return _run_live_backfill(spark, data_dir, output_dir, live.WalkSessions)
