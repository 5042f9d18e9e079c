"""End-to-end batch jobs that analyse folders of sensor files and maintain the stored archives."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS, STUDY, SUBJECT
from evenstep.operators import alignment, history, readings, symmetry
from evenstep.operators.charts import (
    assign_panels,
    lay_out_figures,
    estimate_max_points,
)
from evenstep.operators.chunks import Chunk
from evenstep.operators.cleaning import clean_lines, find_short_recordings
from evenstep.operators.layout import block_index
from evenstep.operators.lines import deduplicate_lines
from evenstep.operators.lookups import KeySet
from evenstep.operators.pairs import find_rejects
from evenstep.operators.reports import build_reports
from evenstep.operators.series import filtered_chunks, map_filtered
from evenstep.operators.slices import SLICE_FIELDS, measure_slices
from evenstep.settings import STANDARD, Protocol
from evenstep.sources import sinks
from evenstep.sources.folders import read_recordings, write_sensor_lines
from evenstep.sources.tables import WALK_SAMPLES
from evenstep.sources.uploads import (
    get_latest_uploads,
    parse_uploads,
    filter_non_empty_uploads,
)
from evenstep.sources.versions import ReplaceTable
from evenstep.workspace import materialize, new_temp_path, run_concurrently

# The columns of the stored archive.
_LINE_COLUMNS = (*RECORDING_KEYS, "line_no", "time_text", *AXIS_COLUMNS.values())


def _with_subject_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("folder_id", "subject_id").drop("kind")


def _analyse_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    kind: str,
    protocol: Protocol,
    write_results: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter the signals once, write ``traces`` and ``rejects``, and pass the L/R comparisons to ``write_results``."""

    def extract_trace_and_slices(chunk: Chunk) -> tuple:
        return chunk.values[chunk.own], *measure_slices(chunk, protocol.slice_size)

    recordings = read_recordings(spark, input_dir, kind)
    chunks = map_filtered(
        recordings,
        extract_trace_and_slices,
        f"values array<double>, {SLICE_FIELDS}",
        protocol,
    )
    chunks = sinks.save_table(chunks, new_temp_path(spark, "chunks"))
    slice_stats = chunks.drop("values")
    return run_concurrently(
        spark,
        lambda: write_results(symmetry.compare_slices(slice_stats, protocol)),
        lambda: sinks.save_figure_table(assign_panels(chunks), f"{output_dir}/traces"),
        lambda: sinks.save_table(
            find_rejects(slice_stats, protocol), f"{output_dir}/rejects"
        ),
    )[0]


def run_study(
    spark: SparkSession, input_dir: str, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Analyse a study's folder of sensor files, or a folder of such folders, and return the stored p-values.

    Writes ``pvalues`` (one CSV file per study), ``traces`` (the points of each figure) and ``rejects`` (unusable
    files with their rejection reasons) to ``output_dir``, overwriting previous output.
    """

    def write_pvalues(comparisons: DataFrame) -> DataFrame:
        return sinks.save_pvalues(
            symmetry.pvalue_matrix(comparisons.filter("is_pair")),
            f"{output_dir}/pvalues",
        )

    return _analyse_folders(
        spark, input_dir, output_dir, STUDY, protocol, write_pvalues
    )


def run_reports(
    spark: SparkSession, input_dir: str, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Analyse a subject's folder of sensor files, or a folder of such folders, and return the reports.

    Writes ``reports`` (one text file per subject) to ``output_dir``, plus ``traces`` and ``rejects`` as in ``run_study``.
    """

    def write_reports(comparisons: DataFrame) -> DataFrame:
        reports = materialize(
            build_reports(
                symmetry.verdicts(
                    symmetry.axis_findings(comparisons, protocol), protocol
                )
            )
        )
        sinks.save_report_files(reports, f"{output_dir}/reports")
        return reports

    return _analyse_folders(
        spark, input_dir, output_dir, SUBJECT, protocol, write_reports
    )


def write_traces(
    samples: DataFrame, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Write the points of the figures as ``traces``, for ``sinks.read_figure``, and return the stored table."""
    counts = materialize(samples.groupBy(*RECORDING_KEYS).count())
    panels = assign_panels(filtered_chunks(samples, protocol, counts))
    return sinks.save_figure_table(
        panels, f"{output_dir}/traces", estimate_max_points(counts)
    )


def write_figure_tables(
    samples: DataFrame, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Write the figures' ``traces`` and ``layout``, for ``sinks.read_panels``, and return the stored layout."""
    return sinks.save_table(
        lay_out_figures(write_traces(samples, output_dir, protocol)),
        f"{output_dir}/layout",
    )


def clean_archive(
    samples: DataFrame, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Clean the subjects' recordings and return the stored result.

    ``output_dir`` can be used as the data directory for subject analyses. Recordings that are too short after cleaning
    go to its ``quarantine`` table instead, with their raw lines. Both tables are overwritten on each run.
    """
    cleaned = sinks.save_table(
        clean_lines(samples), new_temp_path(samples.sparkSession, "cleaned")
    )
    short_recordings = find_short_recordings(cleaned, protocol)
    sinks.save_table(
        _with_subject_id(short_recordings.within(samples)), f"{output_dir}/quarantine"
    )
    return sinks.save_table(
        _with_subject_id(short_recordings.outside(cleaned)),
        WALK_SAMPLES.path(output_dir),
    )


def realign_archive(
    samples: DataFrame, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Rotate each subject recording onto its principal axes of movement and return the stored result.

    ``output_dir`` can be used as the data directory for subject analyses. It also holds ``frames`` (each recording's
    axes) and ``set_aside`` (recordings with too few lines to fit them). All tables are overwritten on each run.
    """
    frames = materialize(alignment.fit_frames(samples, protocol))
    is_fitted = F.col("n_fitting") >= protocol.min_length
    sinks.save_table(_with_subject_id(frames.filter(is_fitted)), f"{output_dir}/frames")
    sinks.save_table(
        _with_subject_id(
            frames.filter(~is_fitted).select(*RECORDING_KEYS, "n_fitting")
        ),
        f"{output_dir}/set_aside",
    )
    lines = alignment.realign(samples, frames.filter(is_fitted))
    return sinks.save_table(_with_subject_id(lines), WALK_SAMPLES.path(output_dir))


def record_verdict_history(
    uploads: DataFrame, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Write and return ``verdict_history``, an SCD Type 2 table of each subject's verdict across all their uploads."""
    versions = _with_subject_id(
        history.verdict_versions(history.daily_verdicts(uploads, protocol))
    )
    return sinks.save_table(
        versions.sortWithinPartitions("subject_id", "version_no"),
        f"{output_dir}/verdict_history",
    )


def read_verdicts_as_of(spark: SparkSession, output_dir: str, day: date) -> DataFrame:
    """Read each subject's verdict as of the end of ``day`` (UTC), omitting subjects with no uploads by then."""
    versions = spark.read.parquet(f"{output_dir}/verdict_history")
    return versions.filter(
        (F.col("valid_from") <= day)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    )


def export_live_feed(
    feed: DataFrame, output_dir: str, protocol: Protocol = STANDARD
) -> DataFrame:
    """Export the walks in the live feed as folders of sensor files for ``run_reports``, and return their lines.

    Writes ``recordings`` (the folders), ``lines`` and ``short_sessions`` (sessions in which a foot has too few
    readings for a trial) to ``output_dir``, overwriting previous output.
    """
    valid_readings = materialize(
        readings.deduplicate_readings(feed.filter(readings.IS_VALID))
    )
    sessions = materialize(readings.number_trials(valid_readings, protocol))
    lines = sinks.save_table(
        _with_subject_id(readings.as_sensor_lines(valid_readings, sessions)),
        f"{output_dir}/lines",
    )
    write_sensor_lines(
        lines.withColumnRenamed("subject_id", "folder_id"), f"{output_dir}/recordings"
    )
    short_sessions = readings.with_session_times(sessions.filter("trial IS NULL"))
    sinks.save_table(_with_subject_id(short_sessions), f"{output_dir}/short_sessions")
    return lines


def open_archive(samples: DataFrame, path: str) -> ReplaceTable:
    """Open the sample archive at ``path``, initialising it from the deduplicated ``samples`` if it does not exist."""
    archive = ReplaceTable(samples.sparkSession, path, RECORDING_KEYS)
    if not archive.versions():
        lines = deduplicate_lines(
            samples.select(*_LINE_COLUMNS), block_index(samples)
        ).drop("block")
        archive.write(0, lines.selectExpr("*", "'archive' AS origin"))
    return archive


def merge_uploads(archive: ReplaceTable, uploads: DataFrame) -> None:
    """Upsert whole recordings from their latest uploads in a single commit, skipping those that are empty."""
    latest_uploads = filter_non_empty_uploads(get_latest_uploads(uploads))
    lines = parse_uploads(latest_uploads).selectExpr(
        *_LINE_COLUMNS, "'upload' AS origin"
    )
    archive.write(archive.next_version(), lines, replaced=latest_uploads)


def open_pvalues(
    samples: DataFrame, path: str, protocol: Protocol = STANDARD
) -> ReplaceTable:
    """Open the p-value table for all studies at ``path``, computing it from ``samples`` if it does not exist."""
    table = ReplaceTable(samples.sparkSession, path, ["study_id"])
    if not table.versions():
        matrix = symmetry.pvalue_matrix(symmetry.pair_tests(samples, protocol))
        table.write(0, matrix.selectExpr("*", "false AS refreshed"))
    return table


def refresh_pvalues(
    table: ReplaceTable,
    samples: DataFrame,
    uploads: DataFrame,
    protocol: Protocol = STANDARD,
) -> None:
    """Recompute p-values only for studies in which ``uploads`` replace or add a recording of ``samples``.

    Each affected study is recomputed in full, since one file can change its pairing and slice coverage. Uploads from
    earlier refreshes must therefore still be in ``uploads``, or have been merged into ``samples``.
    """
    latest_uploads = filter_non_empty_uploads(get_latest_uploads(uploads))
    upsert_keys = materialize(latest_uploads.select(*RECORDING_KEYS))
    unchanged = KeySet(upsert_keys).outside(
        KeySet(upsert_keys.select("folder_id")).within(samples)
    )
    tests = symmetry.pair_tests(
        unchanged.select(*_LINE_COLUMNS).unionByName(parse_uploads(latest_uploads)),
        protocol,
    )
    matrix = symmetry.pvalue_matrix(tests).selectExpr("*", "true AS refreshed")
    table.write(
        table.next_version(),
        matrix,
        replaced=upsert_keys.selectExpr("folder_id AS study_id"),
    )
