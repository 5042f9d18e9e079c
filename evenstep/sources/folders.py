"""Read and write sensor CSV files laid out as ``<root>/<folder>/<file name>``, one folder per subject or study.

A folder is identified by its full path relative to the root, so nested folders never collide. Files directly under
the root are assigned to a folder named after the root.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.sql import named_exprs
from evenstep.operators.lines import Recordings
from evenstep.operators.skew import spread
from evenstep.settings import Limits
from evenstep.sources.filesystems import (
    TEMP_DIR_NAME,
    Listing,
    split_byte_ranges,
    resolve_file_system,
    list_files,
    percent_decode_sql,
    qualify_path,
    read_ranges,
    with_preceding_line_count,
)
from evenstep.sources.sinks import overwrite_writer, save_table
from evenstep.sources.tables import with_kind
from evenstep.sources.uploads import pack_files, parse_lines, split_lines
from evenstep.workspace import new_temp_path

# Splits a name that is too long for one path segment. It cannot occur in percent-encoded text.
_CONTINUATION_SEPARATOR = "%/%"
_MAX_SEGMENT_LENGTH = 200


def _encode_file_name(name: str) -> str:
    """Percent-encode ``name`` so any file system accepts it and Spark does not treat it as hidden or compressed."""
    encoded = re.sub(
        r"\A[._]|\.(?!csv\Z)",
        lambda match: f"%{ord(match[0]):02X}",
        quote(name, safe=""),
    )
    return (
        _CONTINUATION_SEPARATOR.join(
            encoded[i : i + _MAX_SEGMENT_LENGTH]
            for i in range(0, len(encoded), _MAX_SEGMENT_LENGTH)
        )
        or _CONTINUATION_SEPARATOR
    )


def _verify_file_count(counts: DataFrame, root: str) -> None:
    """Run the write job and check its ``n_files`` against ``root``, to detect storage that executors do not share."""
    n_written = counts.agg(F.sum("n_files")).first()[0] or 0
    if (n_found := list_files(counts.sparkSession, root).count()) != n_written:
        raise OSError(
            f"{n_written} files were written to {root} but {n_found} are there; do all executors share it?"
        )


def write_sensor_files(files: DataFrame, root: str) -> None:
    """Write each ``csv_text`` to its file under the new directory ``root``, concatenating a file's consecutive rows.

    Each file is written to a temporary path and then renamed, so a retried or lost task leaves no partial file.
    """
    root = qualify_path(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(root)
        file_system.create_dir(f"{base_path}/{TEMP_DIR_NAME}")
        rows = (row for batch in batches for row in zip(*batch.columns))
        n_files = 0
        for (folder, name), parts in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            path = f"{base_path}/{_encode_file_name(folder)}/{_encode_file_name(name)}"
            temp_path = f"{base_path}/{TEMP_DIR_NAME}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                for *_, text in parts:
                    stream.write(text.as_buffer())
            file_system.create_dir(posixpath.dirname(path))
            file_system.move(temp_path, path)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    file_system, base_path = resolve_file_system(root)
    file_system.create_dir(base_path)
    contents = files.selectExpr(
        "string(folder_id) AS folder_id",
        "file_name",
        "binary(coalesce(csv_text, '')) AS text",
    )
    _verify_file_count(contents.mapInArrow(write_partition, "n_files long"), root)


def write_sensor_lines(lines: DataFrame, root: str) -> None:
    """Write stored, numbered sensor lines as headerless CSV files, overwriting ``root``.

    Lines are formatted in parallel and written by Spark's standard writer, one output partition per file. Spark cannot
    set file names, so the executors then move each part file from its partition directory to its final path.
    """
    root = qualify_path(lines.sparkSession, root)

    def rename_part_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(root)
        for batch in batches:
            for folder, name, partition_value in zip(*batch.to_pydict().values()):
                path = (
                    f"{base_path}/{_encode_file_name(folder)}/{_encode_file_name(name)}"
                )
                partition_dir = f"{base_path}/unnamed={partition_value}"
                # On a task retry, some files may already have been renamed.
                if (
                    file_system.get_file_info(partition_dir).type
                    == fs.FileType.Directory
                ):
                    file_system.create_dir(posixpath.dirname(path))
                    for entry in file_system.get_file_info(
                        fs.FileSelector(partition_dir)
                    ):
                        if entry.extension == "txt":
                            file_system.move(entry.path, path)
                    file_system.delete_dir(partition_dir)
            yield pa.record_batch({"n_files": [len(batch)]})

    fields_sql = ", ".join(
        f"coalesce(string({column}), '')"
        for column in ("time_text", *AXIS_COLUMNS.values())
    )
    text_sql = rf"concat_ws('\n', sort_array(collect_list(struct(line_no, concat_ws(',', {fields_sql}) AS line))).line)"
    # The per-run UUID prefix ensures the rename step only deletes partition directories created by this run.
    partition_sql = (
        f"concat('{uuid.uuid4().hex}-', md5(to_json(struct(folder_id, file_name))))"
    )
    parts = lines.groupBy(
        "folder_id",
        "file_name",
        *named_exprs(part=f"line_no div {Limits.CHUNK_SIZE.of(lines)}"),
    )
    by_file = spread(
        parts.agg(*named_exprs(unnamed=partition_sql, text=text_sql)), "unnamed"
    ).sortWithinPartitions("unnamed", "part")
    overwrite_writer(by_file.select("unnamed", "text"), "unnamed").option(
        "maxRecordsPerFile", 0
    ).text(root, "none")
    files = lines.select("folder_id", "file_name").distinct()
    files = spread(
        files.selectExpr(
            "string(folder_id) AS folder", "file_name", f"{partition_sql} AS unnamed"
        ),
        "unnamed",
    )
    _verify_file_count(files.mapInArrow(rename_part_files, "n_files long"), root)


def _with_recording_key(df: DataFrame, root: str, kind: str) -> DataFrame:
    """Replace the ``path`` column, which is relative to ``root``, with the recording key columns."""
    joined_path = F.replace("path", F.lit(_CONTINUATION_SEPARATOR))
    path_with_folder = F.when(joined_path.contains("/"), joined_path).otherwise(
        F.concat(F.lit(f"{posixpath.basename(root)}/"), joined_path)
    )
    keyed = df.withColumn("path", path_with_folder).selectExpr(
        "*",
        "substring_index(path, '/', -1) AS name",
        f"{percent_decode_sql('left(path, length(path) - length(name) - 1)')} AS folder_id",
        f"{percent_decode_sql('name')} AS file_name",
    )
    return with_kind(keyed.drop("path", "name"), kind)


def _read_csv_text(ranges: DataFrame, root: str, kind: str) -> DataFrame:
    """Return the recording key and ``csv_text`` of each range from ``split_byte_ranges``."""
    return _with_recording_key(read_ranges(ranges, root), root, kind).selectExpr(
        "*", "string(content) AS csv_text"
    )


def _lines(listing: Listing, kind: str, keep_empty: bool) -> DataFrame:
    max_bytes = Limits.WHOLE_FILE_BYTES.of(listing.files)
    ranges = split_byte_ranges(listing.files, max_bytes)
    all_unsplit = listing.max_size <= max_bytes
    ranges = (
        ranges.selectExpr("*", "0L AS n_before")
        if all_unsplit
        else with_preceding_line_count(ranges, listing.root)
    )
    lines = split_lines(
        _read_csv_text(ranges, listing.root, kind),
        [*RECORDING_KEYS, "n_before", "stop", "size"],
        rebalance=False,
    )
    filtered = lines.filter(
        f"line IS NOT NULL OR {keep_empty} AND stop = size AND n_before = 0"
    )
    return filtered.selectExpr(*RECORDING_KEYS, "n_before + line_no AS line_no", "line")


def scan_lines(
    spark: SparkSession, root: str, kind: str, keep_empty: bool = False
) -> DataFrame:
    """Read each non-blank ``line`` under ``root``, including hidden files, with its ``line_no`` in byte order.

    ``folder_id`` is the folder path as a string. Large files are read in byte ranges by parallel tasks that exchange
    only line counts, so no text is shuffled. With ``keep_empty``, a file with no lines is preserved as a single row
    with a null ``line`` and ``line_no`` 0.
    """
    return _lines(Listing.of(spark, root), kind, keep_empty)


def read_sensor_files(
    spark: SparkSession, root: str, kind: str, keep_empty: bool = False
) -> DataFrame:
    """Read lines with ``scan_lines`` and parse them into sensor columns."""
    return parse_lines(scan_lines(spark, root, kind, keep_empty)).drop("line")


def read_recordings(spark: SparkSession, root: str, kind: str) -> Recordings:
    """Read all files under ``root``, including empty and hidden ones, for ``map_chunks``, parsing each only once.

    An unsplit file is packed into a single row, so its samples are neither materialized nor shuffled. The lines of
    larger files are materialized because chunking them takes several scans.
    """
    listing = Listing.of(spark, root)
    max_bytes = Limits.WHOLE_FILE_BYTES.of(listing.files)
    small_file_ranges = split_byte_ranges(
        listing.files.filter(f"size <= {max_bytes}"), max_bytes
    )
    packed = pack_files(_read_csv_text(small_file_ranges, listing.root, kind))
    if listing.max_size <= max_bytes:
        return Recordings(packed, None)
    large_file_listing = replace(
        listing, files=listing.files.filter(f"size > {max_bytes}")
    )
    lines = parse_lines(_lines(large_file_listing, kind, keep_empty=True)).drop(
        "line", "time_text"
    )
    return Recordings(packed, save_table(lines, new_temp_path(spark, "samples")))
