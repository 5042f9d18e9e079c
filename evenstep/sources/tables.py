"""Input table definitions. Each table is stored as ``<name>.parquet`` in a common data directory."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from evenstep.columns import STUDY, SUBJECT

_AXES_DDL = "x_axis float, y_axis float, z_axis float"
_LINES_DDL = f"file_name string, line_no bigint, time_text string, {_AXES_DDL}, received_at timestamp"
_UPLOADS_DDL = (
    "upload_id bigint, file_name string, uploaded_at timestamp, csv_text string"
)
_READINGS_DDL = f"side string, sampled_at timestamp, {_AXES_DDL}, received_at timestamp"


def with_kind(df: DataFrame, kind: str) -> DataFrame:
    """Add a ``kind`` column indicating whether the folders in ``df`` belong to subjects or studies."""
    # Spark constant-folds a plain literal out of join keys but not grouping keys, which causes an extra shuffle.
    return df.selectExpr("*", f"if(folder_id IS NULL, '', '{kind}') AS kind")


@dataclass(frozen=True)
class Table:
    """An input table for one ``kind`` of folder. ``arrival`` names its arrival timestamp column."""

    name: str
    kind: str
    fields: str
    arrival: str = "received_at"

    @property
    def schema(self) -> str:
        """The storage schema as a DDL string."""
        return f"{self.kind}_id bigint, {self.fields}"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path(data_dir))
        return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
            hadoop_path
        )

    def as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its stored column names."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def keyed(self, raw_df: DataFrame) -> DataFrame:
        """Return a batch or streaming DataFrame with the ``folder_id`` and ``kind`` columns that operators expect."""
        return with_kind(
            raw_df.withColumnRenamed(f"{self.kind}_id", "folder_id"), self.kind
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the key columns that operators expect."""
        return self.keyed(self.as_stored(spark, data_dir))


WALK_SAMPLES = Table("walk_samples", SUBJECT, _LINES_DDL)
STUDY_SAMPLES = Table("study_samples", STUDY, _LINES_DDL)
WALK_FILES = Table("walk_files", SUBJECT, _UPLOADS_DDL, "uploaded_at")
STUDY_FILES = Table("study_files", STUDY, _UPLOADS_DDL, "uploaded_at")
LIVE_SAMPLES = Table("live_samples", SUBJECT, _READINGS_DDL)
INSOLE_SAMPLES = Table(
    "insole_samples", SUBJECT, "file_name string, line_no bigint, force_n float"
)


def _union_tables(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (table.read(spark, data_dir) for table in tables)
    )


def read_all_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of archived subject and study samples."""
    return _union_tables(spark, data_dir, WALK_SAMPLES, STUDY_SAMPLES)


def read_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of subject and study uploads."""
    return _union_tables(spark, data_dir, WALK_FILES, STUDY_FILES)
