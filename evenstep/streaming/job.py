"""Base class for streaming jobs, and helpers to read stored tables as streams."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenstep.sources.tables import Table
from evenstep.sources.versions import AppendTable
from evenstep.workspace import get_shuffle_partitions

# Output tables are compacted after this many batches, and again each time the batch count doubles.
_FIRST_COMPACTION = 8
_BATCH_BYTES = 4 << 30


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``base_dir``.

    Writes are idempotent: each micro-batch is stored under its batch ID, so a batch replayed after a restart replaces
    its first attempt. To resume, start a job on the same directory. Jobs do not use Spark's state store; each batch
    looks up the history it needs in the job's tables. The tables in ``outputs`` are read in full, so they are
    compacted periodically.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir
        self.outputs: list[AppendTable] = []

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on ``stream_df``. Without a ``trigger``, process all available data and stop."""
        return (
            self.updates(stream_df)
            .writeStream.foreachBatch(self._store_and_compact)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _store_and_compact(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)
        if batch_id + 1 >= _FIRST_COMPACTION and (batch_id + 1).bit_count() == 1:
            for table in self.outputs:
                table.compact()


def read_file_stream(
    spark: SparkSession, table: Table, path: str, bytes_per_batch: int = _BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the declared schema of ``table``.

    Each micro-batch reads whole files up to ``bytes_per_batch``, and always at least one file.
    """
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return table.keyed(reader.parquet(path))


def replay_as_stream(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    landing_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a job, in about ``n_batches`` batches (more for a large table).

    A table with enough files is streamed in place. Otherwise it is range-partitioned by arrival time and written to
    ``landing_dir``. This happens only once, so a resumed stream sees the same files.
    """
    source_df = table.as_stored(spark, data_dir)
    path = table.path(data_dir)
    if len(source_df.inputFiles()) < n_batches:
        landing_table = AppendTable(spark, landing_dir)
        if not landing_table.versions():
            n_partitions = n_batches * get_shuffle_partitions(spark)
            landing_table.write(
                0,
                source_df.repartitionByRange(
                    n_partitions, table.arrival, F.xxhash64(*source_df.columns)
                ),
            )
        path = landing_table.folder_of(0)
    # Batches end on file boundaries, so add headroom to the per-batch byte limit.
    batch_bytes_sql = f"coalesce(bigint((sum(length) + avg(length) * {n_batches - 1}) / {n_batches}), 1)"
    batch_bytes = (
        spark.read.load(path, "binaryFile").selectExpr(batch_bytes_sql).first()[0]
    )
    return read_file_stream(spark, table, path, min(batch_bytes, _BATCH_BYTES))
