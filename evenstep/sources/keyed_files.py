"""A Parquet layout that supports point lookups by key.

Late-arriving rows affect a few keys in nearly every earlier file, hour and bucket, so partition pruning would skip
little. Instead, each key's rows are packed into a dedicated row group, and tasks read only the row groups they need.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenstep.operators.skew import spread
from evenstep.sources.filesystems import resolve_file_system, qualify_path

# Write one row group per packed row, and cap rows per file so footers stay fast to read. Dictionary encoding costs
# more than it saves on such small row groups, while Parquet v2 delta-encodes increasing numbers.
WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.column.statistics.enabled": False,
    "parquet.enable.dictionary": False,
    "parquet.writer.version": "v2",
    "maxRecordsPerFile": 512,
}
# Disable vectored I/O: dispatching such a small row group to another thread takes longer than reading it.
READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": False}


def pack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by non-null ``keys`` and nest the other columns in ``_rows``, with at most one Arrow batch per row."""

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            run_starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
            runs = pa.ListArray.from_arrays(
                np.append(run_starts, len(batch)).astype(np.int32), batch["_rows"]
            )
            yield batch.select(keys).take(run_starts).append_column("_rows", runs)

    nested = df.select(*keys, F.struct(*df.drop(*keys).columns).alias("_rows"))
    schema = nested.withColumn("_rows", F.array("_rows")).schema.toNullable()
    return (
        nested.hint("rebalance", *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(pack_runs, schema)
    )


def unpack(df: DataFrame) -> DataFrame:
    """Reverse ``pack`` by exploding ``_rows``. A DataFrame that is not packed is returned unchanged."""
    return (
        df.selectExpr("* EXCEPT (_rows)", "inline(_rows)")
        if "_rows" in df.columns
        else df
    )


def fetch_row_groups(
    locations: DataFrame, root: str, schema: StructType, n_fetched: Accumulator
) -> DataFrame:
    """Read the packed row at each ``file`` and ``row_group`` under ``root``, as ``schema`` plus its ``version``."""
    root, arrow_schema = qualify_path(locations.sparkSession, root), to_arrow_schema(
        schema
    )

    def read_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(root)
        requested = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        for (version, file_name), file_locations in groupby(
            requested, itemgetter(0, 1)
        ):
            with file_system.open_input_file(
                f"{base_path}/version={version}/{file_name}"
            ) as stream:
                parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
                if parquet_file.num_row_groups != parquet_file.metadata.num_rows:
                    raise OSError(
                        f"{file_name} was not written with a row group per row"
                    )
                for *_, row_group in file_locations:
                    packed = parquet_file.read_row_group(
                        row_group, use_threads=False
                    ).cast(arrow_schema)
                    n_fetched.add(len(packed["_rows"][0]))
                    yield from packed.append_column(
                        "version", pa.array([version], pa.int32())
                    ).to_batches()

    sorted_locations = spread(
        locations.select("version", "file", "row_group"), "file"
    ).sortWithinPartitions("file", "row_group")
    return sorted_locations.mapInArrow(
        read_row_groups, StructType([*schema]).add("version", "integer")
    )
