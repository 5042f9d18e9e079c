"""Shuffle token-sized records in packed form, so Spark moves one compressed cell instead of thousands of rows.

A record consists of a few 64-bit integers. A cell table has the columns ``bucket`` and ``cell``; each cell stores
records as a matrix with one row per field. The bucket count scales with the data, so a bucket always fits in a task.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from evenstep.llm.arrays import Batches, run_starts, splitmix64
from evenstep.settings import Limit
from evenstep.workspace import get_shuffle_partitions

CELL_SCHEMA = "bucket long, cell binary"

# Target average number of records per bucket.
BUCKET_RECORDS = Limit("spark.evenstep.llm.bucketRecords", 1 << 20)
# Maximum cells per block of records. Higher bucket counts use multiple shuffle rounds to keep cells large.
FAN_OUT = Limit("spark.evenstep.llm.fanOut", 1024)

_HEADER_FORMAT = "<II"
_BUCKETS_PER_TASK = 16
_MAX_COMPRESSION_RATIO = 4
_BLOCK_RECORDS = 1 << 20


def _pack_cells(fields: Iterable[np.ndarray], offsets: Sequence[int]) -> pa.Array:
    """Serialize the records between each pair of consecutive ``offsets`` into a cell.

    Records are compressed by byte plane and all-zero planes are omitted, so small or sorted values take very little
    space.
    """
    is_used, planes = [], []
    for field in fields:
        field = np.ascontiguousarray(field, np.int64)
        is_used.append(np.bitwise_or.reduce(field, keepdims=True).view(np.uint8) > 0)
        planes += (
            field.view(np.uint8)[byte::8] for byte in np.flatnonzero(is_used[-1])
        )
    planes, mask = (
        np.array(planes, np.uint8).reshape(len(planes), offsets[-1]),
        np.packbits(is_used).tobytes(),
    )
    cells = (
        struct.pack(_HEADER_FORMAT, len(mask), stop - start)
        + mask
        + pa.compress(planes[:, start:stop].flatten(), "zstd", True)
        for start, stop in pairwise(offsets)
    )
    return pa.array(list(cells), pa.binary())


def _unpack_cell(cell: bytes) -> np.ndarray:
    (n_fields, n_records), header_size = struct.unpack_from(
        _HEADER_FORMAT, cell
    ), struct.calcsize(_HEADER_FORMAT)
    is_used = (
        np.unpackbits(np.frombuffer(cell, np.uint8, n_fields, header_size)).reshape(
            n_fields, 8
        )
        > 0
    )
    n_planes = int(is_used.sum())
    records = np.zeros((n_fields, n_records, 8), np.uint8)
    planes = pa.decompress(
        memoryview(cell)[header_size + n_fields :], n_planes * n_records, "zstd"
    )
    records.transpose(0, 2, 1)[is_used] = np.frombuffer(planes, np.uint8).reshape(
        n_planes, n_records
    )
    return records.view(np.int64).reshape(n_fields, n_records)


def pack_single_cell(bucket: int, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into a single cell for ``bucket``, preserving their order."""
    return pa.record_batch(
        {"bucket": [bucket], "cell": _pack_cells(fields, [0, len(fields[0])])}
    )


class BucketReader:
    """Reader for one bucket's records across several cell tables. Each table is read once, in the order given."""

    def __init__(self, cells: Iterator[tuple[int, int, pa.Scalar]]) -> None:
        self._cells = cells
        self._next = next(cells, None)
        self._table = -1

    def blocks(self, n_records: float = _BLOCK_RECORDS) -> Iterator[np.ndarray]:
        """Yield the next table's records in blocks of about ``n_records``."""
        self._table += 1
        buffer, n_buffered = [], 0
        while self._next is not None and self._next[1] == self._table:
            buffer.append(_unpack_cell(self._next[2].as_py()))
            n_buffered += buffer[-1].shape[1]
            self._next = next(self._cells, None)
            if (
                n_buffered >= n_records
                or self._next is None
                or self._next[1] != self._table
            ):
                block = np.hstack(buffer)
                buffer = []
                n_buffered = 0
                yield block

    def whole(self, n_fields: int) -> np.ndarray:
        """Read all records of the next table."""
        return next(self.blocks(math.inf), np.empty((n_fields, 0), np.int64))


@dataclass(frozen=True)
class Buckets:
    """A partitioning of records into ``count`` buckets, processed by ``n_tasks`` tasks."""

    count: int
    n_tasks: int
    fan_out: int

    @staticmethod
    def for_records(n_records: int, df: DataFrame) -> "Buckets":
        """Choose bucket and task counts for ``n_records``, using the configuration of ``df``'s session.

        Buckets shrink to use all cores, but only up to a limit, because a shuffle creates a cell per pair of buckets.
        """
        required_buckets = max(n_records, 1) / BUCKET_RECORDS.of(df)
        parallelism = min(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(required_buckets * _MAX_COMPRESSION_RATIO),
        )
        n_tasks = max(parallelism, int(required_buckets / _BUCKETS_PER_TASK))
        return Buckets(
            math.ceil(required_buckets / n_tasks) * n_tasks,
            n_tasks,
            max(2, FAN_OUT.of(df)),
        )

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the bucket that each value hashes to."""
        return splitmix64(values) % self.count

    def deal(self, bucket_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Partition records into cells by ``bucket_ids`` for the first shuffle round; ``delivered`` runs the rest."""
        return self._cut([bucket_ids, *fields], self._strides()[0])

    def delivered(self, cells: DataFrame) -> DataFrame:
        """Apply any remaining shuffle rounds to the cells from ``deal``, routing each record to its target bucket."""
        for stride in self._strides()[1:]:
            cells = self._hop(cells, stride)
        return cells

    def each(
        self,
        func: Callable[[int, BucketReader], Batches],
        schema: str,
        *tables: DataFrame,
    ) -> DataFrame:
        """Call ``func`` once for each bucket that has a cell in any of ``tables``."""

        def process_partition(batches: Batches) -> Batches:
            cells = (
                cell
                for batch in batches
                for cell in zip(
                    batch["bucket"].to_pylist(),
                    batch["origin"].to_pylist(),
                    batch["cell"],
                )
            )
            for bucket, bucket_cells in groupby(cells, itemgetter(0)):
                yield from func(bucket, BucketReader(bucket_cells))

        tagged = (
            table.selectExpr("bucket", f"{i} AS origin", "cell")
            for i, table in enumerate(tables)
        )
        cells = reduce(DataFrame.unionByName, tagged)
        partitioned = cells.repartitionById(
            self.n_tasks, (cells["bucket"] % self.n_tasks).cast("int")
        )
        return partitioned.sortWithinPartitions("bucket", "origin").mapInArrow(
            process_partition, schema
        )

    def _strides(self) -> list[int]:
        """Return the number of buckets per cell in each shuffle round, using the fewest rounds with equal fan-out."""
        n_rounds = next(n for n in range(1, 64) if self.fan_out**n >= self.count)
        radix = next(
            radix
            for radix in range(1, self.fan_out + 1)
            if radix**n_rounds >= self.count
        )
        return [radix**exponent for exponent in reversed(range(n_rounds))]

    def _hop(self, cells: DataFrame, stride: int) -> DataFrame:
        return self.each(
            lambda _, reader: (self._cut(block, stride) for block in reader.blocks()),
            CELL_SCHEMA,
            cells,
        )

    def _cut(self, records: Sequence[np.ndarray], stride: int) -> pa.RecordBatch:
        """Partition records into cells by their first field, the target bucket. The final round drops that field."""
        # The next bucket depends on the partition id rather than row order, so task retries are deterministic.
        next_bucket = (
            records[0] // stride * stride + TaskContext.get().partitionId() % stride
        )
        order = np.argsort(
            (next_bucket // stride % self.fan_out).astype(
                np.min_scalar_type(self.fan_out)
            ),
            kind="stable",
        )
        starts = run_starts(next_bucket := next_bucket[order])
        fields = records[1:] if stride == 1 else records
        cells = _pack_cells((field[order] for field in fields), [*starts, len(order)])
        return pa.record_batch({"bucket": next_bucket[starts], "cell": cells})
