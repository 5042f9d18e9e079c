"""Queries that run a job end to end and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from evenstep import jobs
from evenstep.operators import pairs, reports, symmetry, validation
from evenstep.operators.layout import compute_layout, series_lengths
from evenstep.plans import SUBJECT_ID
from evenstep.sources import sinks
from evenstep.sources.folders import read_sensor_files, write_sensor_files
from evenstep.sources.tables import (
    LIVE_SAMPLES,
    STUDY_FILES,
    STUDY_SAMPLES,
    WALK_FILES,
    WALK_SAMPLES,
    Table,
    read_all_samples,
    read_all_uploads,
)
from evenstep.sources.uploads import SENSOR_SCHEMA, get_latest_uploads
from evenstep.workspace import new_temp_path, run_concurrently

_PVALUE_SELECT_EXPRS = tuple(
    f"{column} AS {column.lower()}" for column in symmetry.PVALUE_COLUMNS
)


def export_uploads(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Export the latest uploads in ``table`` as CSV, one directory per subject or study, and return the root path."""
    root = new_temp_path(spark, table.name)
    write_sensor_files(get_latest_uploads(table.read(spark, data_dir)), root)
    return root


def cohort_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study job on the uploads and return each study's left-versus-right p-values by pair, cohort and axis."""
    pvalues_df = jobs.run_study(
        spark,
        export_uploads(spark, data_dir, STUDY_FILES),
        output_dir or new_temp_path(spark, "study"),
    )
    return pvalues_df.selectExpr(
        "bigint(study_id) AS study_id", "pair_no", *_PVALUE_SELECT_EXPRS
    )


def subject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the subject job on the uploads and return the lines of each subject's gait symmetry report."""
    reports_df = jobs.run_reports(
        spark,
        export_uploads(spark, data_dir, WALK_FILES),
        output_dir or new_temp_path(spark, "reports"),
    )
    return reports.report_lines(reports_df).selectExpr(
        "bigint(subject_id) AS subject_id", "line_no", "code", "line_text"
    )


def archive_cohort_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the p-value table of each archived study to its own CSV file."""
    pvalues_df = symmetry.pvalue_matrix(
        symmetry.pair_tests(STUDY_SAMPLES.read(spark, data_dir))
    )
    saved_df = sinks.save_pvalues(
        pvalues_df, f"{output_dir or new_temp_path(spark, 'study')}/pvalues"
    )
    return saved_df.selectExpr("study_id", "pair_no", *_PVALUE_SELECT_EXPRS)


def archive_subject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reports of all archived subjects to a table sorted for lookup by subject."""
    reports_df = reports.build_reports(
        symmetry.subject_verdicts(WALK_SAMPLES.read(spark, data_dir))
    )
    return sinks.save_report_table(
        reports_df, f"{output_dir or new_temp_path(spark, 'reports')}/reports"
    )


def trace_panels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plot data for the filtered traces: one figure per subject, and one per study and cohort."""
    points_df = jobs.write_traces(
        read_all_samples(spark, data_dir), output_dir or new_temp_path(spark, "figures")
    )
    return points_df.drop("axis", "foot")


def figure_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the title, legend and value range of each figure panel alongside the traces."""
    return jobs.write_figure_tables(
        read_all_samples(spark, data_dir), output_dir or new_temp_path(spark, "figures")
    )


def clean_sample_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the subject archive with spikes, stuck values and unusable recordings removed and short gaps filled."""
    return jobs.clean_archive(
        WALK_SAMPLES.read(spark, data_dir), output_dir or new_temp_path(spark, "clean")
    )


def realign_sensor_axes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the subject archive with each recording rotated onto its own principal axes of movement."""
    return jobs.realign_archive(
        WALK_SAMPLES.read(spark, data_dir),
        output_dir or new_temp_path(spark, "realigned"),
    )


def verdict_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the validity intervals of each subject's verdicts from all uploads, including superseded ones."""
    return jobs.record_verdict_history(
        WALK_FILES.read(spark, data_dir), output_dir or new_temp_path(spark, "history")
    )


def export_live_recordings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the walks in the live feed as left and right sensor files and return their lines."""
    return jobs.export_live_feed(
        LIVE_SAMPLES.read(spark, data_dir), output_dir or new_temp_path(spark, "export")
    )


def ingest_sensor_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest uploads from CSV directories into a single table of typed rows with line numbers."""

    def export_and_read(table: Table) -> DataFrame:
        return read_sensor_files(
            spark, export_uploads(spark, data_dir, table), table.kind
        )

    subjects_df, studies_df = run_concurrently(
        spark, lambda: export_and_read(WALK_FILES), lambda: export_and_read(STUDY_FILES)
    )
    samples_df = subjects_df.unionByName(studies_df).selectExpr(
        "kind",
        "bigint(folder_id) AS folder_id",
        "file_name",
        "line_no",
        *SENSOR_SCHEMA.names,
    )
    return sinks.save_table(
        samples_df, f"{output_dir or new_temp_path(spark, 'ingest')}/samples"
    )


def validate_sensor_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every upload and return the results. Unusable uploads are copied unchanged to a quarantine table."""
    output_dir = output_dir or new_temp_path(spark, "validation")
    uploads_df = read_all_uploads(spark, data_dir)
    validation_df = sinks.save_table(
        validation.validate_uploads(uploads_df), f"{output_dir}/checks"
    )
    sinks.save_table(
        validation.quarantine(uploads_df, validation_df), f"{output_dir}/quarantine"
    )
    return validation_df.select(
        "kind",
        "upload_id",
        "folder_id",
        "file_name",
        "is_current",
        "n_lines",
        "n_short",
        "n_long",
        "n_complete",
        "status",
    )


def unusable_recordings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of the archived recordings that have an invalid name, are too short or are unpaired."""
    rejects_df = pairs.find_rejects(
        series_lengths(compute_layout(read_all_samples(spark, data_dir)))
    )
    output_df = rejects_df.select("kind", "folder_id", "file_name", "reason", "axis")
    return sinks.save_table(
        output_df, f"{output_dir or new_temp_path(spark, 'rejects')}/rejects"
    )


def merge_uploads_into_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert whole recordings from the uploads into the subject archive and return the merged table."""
    archive = jobs.open_archive(
        WALK_SAMPLES.read(spark, data_dir),
        f"{output_dir or new_temp_path(spark, 'merge')}/archive",
    )
    jobs.merge_uploads(archive, WALK_FILES.read(spark, data_dir))
    return archive.read().selectExpr(
        SUBJECT_ID, "file_name", "line_no", *SENSOR_SCHEMA.names, "origin"
    )


def refresh_cohort_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the p-values of studies with new uploads, flag them as ``refreshed`` and return the full table."""
    samples_df = STUDY_SAMPLES.read(spark, data_dir)
    pvalue_table = jobs.open_pvalues(
        samples_df, f"{output_dir or new_temp_path(spark, 'refresh')}/pvalue_table"
    )
    jobs.refresh_pvalues(pvalue_table, samples_df, STUDY_FILES.read(spark, data_dir))
    return pvalue_table.read().selectExpr(
        "study_id", "pair_no", *_PVALUE_SELECT_EXPRS, "refreshed"
    )
