"""The bridge from rows with array columns to NumPy, in Arrow batches."""

import inspect
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

# Results can be far larger than their inputs, so they are handed back a few at a time.
_OUTPUT_ROWS = 512
# Arrow batches whose rows are grouped together.
_GROUPED_BATCHES = 32


def _cells(column: pa.Array) -> Sequence:
    """The cells of a column. Arrays of numbers become views of one buffer, and empty where they are null."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def flat_map_rows(
    rows: DataFrame,
    keep: Sequence[str],
    kernel: Callable[..., Iterable[tuple]],
    fields: str,
) -> DataFrame:
    """The rows of ``fields`` that ``kernel`` yields for each input row, beside that row's ``keep`` columns.

    The kernel receives the columns that its parameters are named after; a ``**`` parameter takes all the rest that
    are not kept. Fields that it leaves off the end of a row are null.
    """
    declared = inspect.getfullargspec(kernel)
    arguments = [
        name
        for name in rows.columns
        if name in declared.args or declared.varkw and name not in keep
    ]
    added = StructType.fromDDL(fields)
    schema = StructType([*(rows.schema[name] for name in keep), *added])
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = enumerate(zip(*(_cells(batch[name]) for name in arguments)))
            outputs = (
                (source, result)
                for source, cells in inputs
                for result in kernel(**dict(zip(arguments, cells)))
            )
            for some in batched(outputs, _OUTPUT_ROWS):
                kept = batch.select(keep).take([source for source, _ in some]).columns
                columns = zip(
                    *(
                        result + (None,) * (len(types) - len(result))
                        for _, result in some
                    )
                )
                yield pa.record_batch(
                    [*kept, *map(pa.array, columns, types)], names=schema.names
                )

    run.__name__ = kernel.__name__
    return rows.select(*dict.fromkeys([*keep, *arguments])).mapInArrow(run, schema)


def _collected_schema(rows: DataFrame, keys: Sequence[str]) -> StructType:
    lists = (
        StructField(field.name, ArrayType(field.dataType))
        for field in rows.drop(*keys).schema
    )
    return StructType([*(rows.schema[name] for name in keys), *lists]).toNullable()


def _collect_batches(rows: pa.Table, keys: Sequence[str]) -> list[pa.RecordBatch]:
    others = rows.drop_columns(list(keys)).column_names
    packed = rows.group_by(list(keys), use_threads=False).aggregate(
        [(name, "list") for name in others]
    )
    in_order = packed.select([*keys, *(f"{name}_list" for name in others)])
    return in_order.rename_columns([*keys, *others]).combine_chunks().to_batches()


def collect_within_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``keys`` with their other columns as aligned arrays, one row per key in each bounded stretch of the input."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, _GROUPED_BATCHES):
            yield from _collect_batches(pa.Table.from_batches(some), keys)

    return rows.mapInArrow(collect, _collected_schema(rows, keys))


def _compress(rows: pa.Table) -> tuple[bytes, int]:
    """``rows`` as compressed bytes, and the size that those expand to."""
    # Repeated text compresses well, but the offsets of its cells do not.
    columns = [
        column.dictionary_encode() if pa.types.is_string(column.type) else column
        for column in rows.columns
    ]
    coded = pa.table(columns, names=rows.column_names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, coded.schema) as writer:
        writer.write_table(coded)
    plain = sink.getvalue()
    return pa.compress(plain, "zstd", asbytes=True), plain.size


def _expand(data: bytes, size: int) -> pa.Table:
    return pa.ipc.open_stream(pa.decompress(data, size, "zstd")).read_all()


def _spill_to_disk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same ``batches``, which wait in a temporary file until the last one has been made."""
    if (first := next(batches, None)) is None:
        return
    with tempfile.TemporaryFile() as waiting:
        with pa.ipc.new_stream(waiting, first.schema) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
        waiting.seek(0)
        yield from pa.ipc.open_stream(waiting)


def _apply_kernel(
    batch: pa.RecordBatch, keys: Sequence[str], kernel: Callable[..., tuple]
) -> pa.RecordBatch:
    """``batch`` with the arrays of each row replaced by those that ``kernel`` makes of them."""
    arrays = batch.select([name for name in batch.schema.names if name not in keys])
    results = (
        kernel(**dict(zip(arrays.schema.names, cells)))
        for cells in zip(*map(_cells, arrays.columns))
    )
    columns = map(pa.array, zip(*results), arrays.schema.types)
    return pa.record_batch(
        [*batch.select(keys).columns, *columns], names=batch.schema.names
    )


def collect_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    kernel: Callable[..., tuple] | None = None,
) -> DataFrame:
    """One row per key with its other columns as aligned arrays. Each of ``n_tasks`` must be able to hold its share.

    A task that feeds many others buffers all that it sends. So each bounded stretch of the input becomes one compressed
    bundle per receiving task, which is small even where no two neighbouring rows have the same key.

    A ``kernel`` receives each key's arrays by name and returns their replacements in order. It runs in the worker that
    has collected them, so that a task's share need not stream through a second one.
    """
    schema = to_arrow_schema(rows.schema.toNullable())

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, _GROUPED_BATCHES):
            stretch = pa.Table.from_batches(some).combine_chunks().sort_by("_task")
            tasks, starts, counts = np.unique(
                stretch["_task"].to_numpy(), return_index=True, return_counts=True
            )
            data, sizes = zip(
                *map(
                    _compress, map(stretch.drop_columns("_task").slice, starts, counts)
                )
            )
            yield pa.record_batch(
                [tasks, pa.array(data), pa.array(sizes)], names=["task", "data", "size"]
            )

    def unbundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded = (
            map(_expand, batch["data"].to_pylist(), batch["size"].to_pylist())
            for batch in batches
        )
        if share := [
            pa.concat_tables(bundles).cast(schema).combine_chunks()
            for bundles in expanded
        ]:
            for batch in _collect_batches(pa.concat_tables(share), keys):
                yield batch if kernel is None else _apply_kernel(batch, keys, kernel)

    addressed = rows.withColumn("_task", F.pmod(F.hash(*keys), F.lit(n_tasks)))
    # A worker that sends megabytes while it is still being fed fills its socket both ways, and can then hang for good.
    bundles = addressed.mapInArrow(
        lambda batches: _spill_to_disk(bundle(batches)),
        "task int, data binary, size bigint",
    )
    return bundles.repartitionById(n_tasks, "task").mapInArrow(
        unbundle, _collected_schema(rows, keys)
    )
