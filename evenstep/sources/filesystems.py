"""List and read files on the executors, so that the driver never holds an archive's full file listing."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from evenstep.operators.skew import aggregate_preceding, spread
from evenstep.workspace import materialize

# Staging directory for files that are still being written.
TEMP_DIR_NAME = "_temporary"
# Matches the staging directories and metadata files that tools create alongside the data.
_METADATA_PATH_PATTERN = (
    rf"(\A|/)({TEMP_DIR_NAME}/|(_SUCCESS|\.DS_Store|\.[^/]*\.crc)\Z)"
)
_RANGES_PER_BATCH = 16
_READ_AHEAD_BYTES = 1 << 16

_LINE_END = re.compile(rb"[\r\n]")
_NON_BLANK_LINE = re.compile(rb"[^ \t\r\n][^\r\n]*")
_BYTE_ORDER_MARK = "\ufeff".encode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the scheme of the file system that Spark resolves it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system of a qualified ``path`` and the path within that file system."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))


def percent_decode_sql(expr: str) -> str:
    """Build SQL that percent-decodes ``expr``, leaving plus signs and unencoded text unchanged."""
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def _expand_directories(
    entries_df: DataFrame, root: str, recursive: bool = False
) -> DataFrame:
    """Replace each directory row (null ``size``) in ``entries_df`` with its contents, excluding metadata paths."""
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})
    filesystem, base_path = resolve_file_system(root)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_null().cast(schema)
            for directory in batch.filter(batch["size"].is_null())["path"].to_pylist():
                children = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{directory}", recursive=recursive)
                )
                children = [
                    entry
                    for entry in children
                    if entry.is_file or entry.type == fs.FileType.Directory
                ]
                paths = [entry.path[len(base_path) :].lstrip("/") for entry in children]
                yield from pa.table(
                    [paths, [entry.size for entry in children]], schema=schema
                ).to_batches(1 << 16)

    expanded_df = entries_df.mapInArrow(expand_batches, "path string, size long")
    return expanded_df.filter(
        f"if(size IS NULL, path || '/', path) NOT RLIKE r'{_METADATA_PATH_PATTERN}'"
    )


def _list_top_level_entries(spark: SparkSession, root: str) -> DataFrame:
    filesystem, base_path = resolve_file_system(root)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{root} is not a folder")
    return _expand_directories(
        spark.sql("SELECT '' AS path, bigint(NULL) AS size"), root
    )


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the relative ``path`` and ``size`` of each file under the qualified ``root``, filtered by path ``prefix``.

    Unlike Spark's own listing, this includes empty files and files whose names start with ``_`` or ``.``. A single
    task lists the top-level entries of ``root``, which are then repartitioned across tasks. This suits the flat
    directories that jobs write; use ``Listing`` for arbitrary directory trees.
    """
    top_level_df = _list_top_level_entries(spark, root)
    matching_df = (
        top_level_df.filter(top_level_df["path"].startswith(prefix))
        if prefix
        else top_level_df
    )
    return _expand_directories(
        spread(matching_df, "path"), root, recursive=True
    ).filter("size IS NOT NULL")


@dataclass(frozen=True)
class Listing:
    """A snapshot of the ``files`` under a qualified ``root``, as in ``list_files``, with the maximum file size.

    The listing is materialized, so a retried task reads the same files even if new ones have arrived.
    """

    root: str
    files: DataFrame
    max_size: int

    @staticmethod
    def of(spark: SparkSession, root: str) -> "Listing":
        """Eagerly list ``root`` breadth-first, repartitioning at each level so that no task gets a whole subtree."""
        root = qualify_path(spark, root)
        pending_df = _list_top_level_entries(spark, root)
        has_directories = True
        level_dfs = []
        max_size = 0
        while has_directories:
            level_df = materialize(
                _expand_directories(spread(pending_df, "path"), root)
            )
            has_directories, level_max_size = level_df.selectExpr(
                "any(size IS NULL)", "max(size)"
            ).first()
            pending_df = level_df.filter("size IS NULL")
            max_size = max(max_size, level_max_size or 0)
            level_dfs.append(level_df.filter("size IS NOT NULL"))
        return Listing(root, reduce(DataFrame.union, level_dfs), max_size)


def split_byte_ranges(files_df: DataFrame, max_bytes: int) -> DataFrame:
    """Split each file from ``list_files`` into ``[start, stop)`` byte ranges. An empty file produces one range."""
    offsets_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0), {max_bytes})) AS start"
    )
    return offsets_df.selectExpr("*", f"least(start + {max_bytes}, size) AS stop")


def _read_lines_in_range(
    stream: pa.NativeFile, start: int, stop: int, file_size: int
) -> bytes:
    """Read the complete lines that start in a byte range. Ranges after the first keep the preceding line terminator."""
    parts = [stream.read_at(stop - max(start - 1, 0), max(start - 1, 0))]
    if start:
        first_line_end = _LINE_END.search(parts[0], endpos=stop - start)
        if not first_line_end:
            return b""
        parts[0] = parts[0][first_line_end.start() :]
    while stop < file_size and not _LINE_END.match(parts[-1][-1:]):
        buffer = stream.read_at(_READ_AHEAD_BYTES, stop)
        stop = stop + _READ_AHEAD_BYTES
        parts.append(
            buffer[: line_end.end()]
            if (line_end := _LINE_END.search(buffer))
            else buffer
        )
    return b"".join(parts)


def _iter_range_contents(
    root: str, ranges: pa.RecordBatch, skip_last: bool = False
) -> Iterator[bytes]:
    filesystem, base_path = resolve_file_system(root)
    for path, start, stop, file_size in zip(
        *ranges.select(["path", "start", "stop", "size"]).to_pydict().values()
    ):
        if skip_last and stop == file_size:
            yield b""
            continue
        with filesystem.open_input_file(f"{base_path}/{path}") as stream:
            yield _read_lines_in_range(stream, start, stop, file_size)


def read_ranges(ranges_df: DataFrame, root: str) -> DataFrame:
    """Add ``content``, the lines starting in each range from ``split_byte_ranges``. Large files are read in parallel."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, contents in enumerate(
                batched(_iter_range_contents(root, batch), _RANGES_PER_BATCH)
            ):
                yield batch.slice(i * _RANGES_PER_BATCH, len(contents)).append_column(
                    "content", pa.array(contents)
                )

    return spread(ranges_df, "path", "start").mapInArrow(
        read_batches, f"{ranges_df.schema.toDDL()}, content binary"
    )


def with_preceding_line_count(ranges_df: DataFrame, root: str) -> DataFrame:
    """Add ``n_before``, the number of non-blank lines in a file's earlier ranges. Single-range files are not opened."""

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                text.removeprefix(_BYTE_ORDER_MARK)
                for text in _iter_range_contents(root, batch, skip_last=True)
            )
            yield batch.append_column(
                "n_lines",
                pa.array([len(_NON_BLANK_LINE.findall(text)) for text in texts]),
            )

    counts_df = spread(ranges_df, "path", "start").mapInArrow(
        count_lines, f"{ranges_df.schema.toDDL()}, n_lines long"
    )
    return counts_df.selectExpr(
        *ranges_df.columns,
        f"{aggregate_preceding(('sum', 'n_lines'), ['path'], ['start'])} AS n_before",
    )
