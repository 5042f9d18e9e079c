"""Write and read job outputs for users and dashboards. Each write fully overwrites the previous result."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenstep.columns import COHORTS, SIDES
from evenstep.operators.charts import FIGURE_KEYS, TRACE_KEYS, panel_points
from evenstep.operators.skew import spread, repartition_skewed_keys
from evenstep.settings import Limits
from evenstep.sources.filesystems import (
    split_byte_ranges,
    list_files,
    percent_decode_sql,
    qualify_path,
    read_ranges,
)

# Each shard directory holds the figures of 2**10 consecutive ids.
_SHARD_BITS = 10
# Number of hash shards for non-numeric folder ids.
_NAMED_SHARDS = 64
# Directory holding the file listing of a multi-file output. Spark's built-in readers ignore it.
_MANIFEST = "_manifest"


def overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites the entire output, regardless of the session's partition overwrite mode."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    overwrite_writer(df, *partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _save_manifest(spark: SparkSession, path: str, partition_col: str) -> None:
    """List the output files on the executors and save a manifest for readers. An output without one is incomplete."""
    files = list_files(spark, qualify_path(spark, path), prefix=f"{partition_col}=")
    value_sql = percent_decode_sql(
        f"substr(substring_index(path, '/', 1), {len(partition_col) + 2})"
    )
    files.selectExpr(f"{value_sql} AS {partition_col}", "path", "size").hint(
        "rebalance"
    ).write.parquet(f"{path}/{_MANIFEST}/files")


def read_manifest(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Return each file's ``partition_col`` (the study or subject id, as a string), relative ``path`` and ``size``."""
    return spark.read.schema(f"{partition_col} string, path string, size long").parquet(
        f"{path}/{_MANIFEST}/files"
    )


def save_pvalues(matrix: DataFrame, path: str) -> DataFrame:
    """Write one CSV file with a header per ``study_id``, in pair order, and return the rows of those files."""
    spark = matrix.sparkSession
    sorted_matrix = spread(matrix, "study_id").sortWithinPartitions(
        "study_id", "pair_no"
    )
    overwrite_writer(sorted_matrix, "study_id").csv(
        path, header=True, compression="none"
    )
    _save_manifest(spark, path, "study_id")
    ranges = split_byte_ranges(
        read_manifest(spark, path, "study_id"), Limits.WHOLE_FILE_BYTES.of(matrix)
    )
    lines = read_ranges(ranges, qualify_path(spark, path)).selectExpr(
        "study_id", r"explode(split(string(content), '\n'))"
    )
    csv_schema = StructType(
        [field for field in matrix.schema.toNullable() if field.name != "study_id"]
    )
    parsed = lines.filter(~F.col("col").isin("", ",".join(csv_schema.names))).select(
        F.col("study_id").cast(matrix.schema["study_id"].dataType),
        F.inline(F.array(F.from_csv("col", csv_schema.toDDL()))),
    )
    return parsed.select(*matrix.columns)


def save_report_files(reports: DataFrame, path: str) -> None:
    """Write each ``report`` as a text file, one per ``subject_id``."""
    overwrite_writer(
        spread(reports.select("subject_id", "report"), "subject_id"), "subject_id"
    ).text(path, "none")
    _save_manifest(reports.sparkSession, path, "subject_id")


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``save_report_files`` without listing directories. ``subject_id`` is returned as a string."""
    files = read_manifest(spark, path, "subject_id").selectExpr(
        "*", "0L AS start", "size AS stop"
    )
    contents = read_ranges(files, qualify_path(spark, path))
    return contents.selectExpr(
        "subject_id", r"trim(TRAILING '\n' FROM string(content)) AS report"
    )


def save_report_table(reports: DataFrame, path: str) -> DataFrame:
    """Write reports sorted by ``subject_id``, so that point lookups can skip data using Parquet statistics."""
    return save_table(reports.orderBy("subject_id"), path)


def read_report(spark: SparkSession, path: str, subject_id: int) -> str | None:
    """Return a subject's report from the table written by ``save_report_table``, or None if it is missing."""
    row = (
        spark.read.parquet(path)
        .filter(F.col("subject_id") == subject_id)
        .select("report")
        .first()
    )
    return row.report if row else None


def _shard_id(folder_id: Column) -> Column:
    hash_shard = F.crc32(folder_id.cast("string").cast("binary")) % _NAMED_SHARDS
    return F.coalesce(
        F.shiftright(folder_id.try_cast("bigint"), _SHARD_BITS), hash_shard
    )


def save_figure_table(
    panels: DataFrame, path: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Write the trace points of ``panels`` for ``read_figure``, and return the stored table.

    One partition per figure would create too many small files, so consecutive ids share a shard and are sorted within
    its files. Traces are sorted as chunks, before being exploded into points. Spark still sorts each task's points by
    output partition, so tasks are sized by point count, and even a single large figure is split across tasks.
    Pass ``sizes`` from ``charts.estimate_max_points`` to avoid an extra scan of ``panels`` to count the points.
    """
    partition_cols = ["kind", "figure", "shard"]
    shard = _shard_id(F.col("folder_id")).alias("shard")
    sizes = (
        panels.selectExpr(*FIGURE_KEYS, "stop - start AS n_rows")
        if sizes is None
        else sizes
    )
    chunks = repartition_skewed_keys(
        panels.select(*TRACE_KEYS, "start", "values", shard),
        sizes.select("*", shard),
        partition_cols,
        [*TRACE_KEYS, "start"],
    ).sortWithinPartitions(
        *partition_cols, "folder_id", "file_name", "panel_row", "start"
    )
    return save_table(panel_points(chunks, "shard"), path, *partition_cols).drop(
        "shard"
    )


def read_figure(
    spark: SparkSession, path: str, kind: str, folder_id: int | str, figure: str
) -> DataFrame:
    """Read one figure's points, scanning only the ``save_figure_table`` partition that contains it."""
    shard = spark.range(1).select(_shard_id(F.lit(folder_id))).first()[0]
    points = spark.read.option("basePath", path).parquet(
        f"{path}/kind={kind}/figure={figure}/shard={shard}"
    )
    return points.filter(
        F.col("folder_id") == F.lit(folder_id).cast(points.schema["folder_id"].dataType)
    ).drop("shard")


def read_panels(
    spark: SparkSession,
    output_dir: str,
    cohort: str | None = None,
    foot: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the ``layout`` and ``traces`` tables in ``output_dir``, optionally filtered by ``cohort`` and ``foot``."""
    if cohort not in (None, *COHORTS) or foot not in (None, *SIDES):
        raise ValueError(
            f"the cohort must be one of {COHORTS}, and the foot one of {tuple(SIDES)}"
        )
    layout, traces = (
        spark.read.parquet(f"{output_dir}/{name}").drop("shard")
        for name in ("layout", "traces")
    )
    for column, filter_value in (("figure", cohort), ("foot", foot)):
        if filter_value:
            layout, traces = (
                table.filter(F.col(column) == filter_value)
                for table in (layout, traces)
            )
    return layout, traces
