"""Streaming jobs for uploaded files and archived lines.

A line may arrive days late and still shift every position after it, so these jobs use no time window. They persist
all input and recompute only the recordings and subjects affected by each micro-batch.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.columns import AXIS_COLUMNS, FOLDER_KEYS, RECORDING_KEYS, SERIES_KEYS
from evenstep.functions.sql import named_exprs
from evenstep.operators.chunks import chunk_size, recordings_from_chunks
from evenstep.operators.groups import split_by_size
from evenstep.operators.layout import line_masks
from evenstep.operators.lines import Recordings
from evenstep.operators.lookups import Lookup
from evenstep.operators.series import causal_chunks, filter_margin, unpack_lines
from evenstep.operators.skew import over_clause
from evenstep.operators.slices import sliced_chunks
from evenstep.operators.symmetry import axis_findings, compare_slices, verdicts
from evenstep.settings import STANDARD, Protocol
from evenstep.sources.keyed_files import unpack
from evenstep.sources.uploads import get_latest_uploads, parse_uploads
from evenstep.sources.versions import AppendTable, ReplaceTable, UpsertTable
from evenstep.streaming.job import StreamJob
from evenstep.workspace import materialize


class FileIngest(StreamJob):
    """Maintains the parsed lines of each file's latest upload. Late-arriving older uploads are ignored."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.uploads = AppendTable(spark, f"{job_dir}/uploads", lookup=RECORDING_KEYS)
        self.samples = ReplaceTable(spark, f"{job_dir}/samples", RECORDING_KEYS)
        self.outputs = [self.samples]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upload_keys = [*RECORDING_KEYS, "upload_id"]
        self.uploads.write(batch_id, batch_df.drop("csv_text"))
        new_uploads = self.uploads.written(batch_id)
        latest_uploads = get_latest_uploads(self.uploads.touched_by(batch_id))
        uploads_to_apply = latest_uploads.join(
            new_uploads, upload_keys, "left_semi"
        ).select(*upload_keys)
        lines = parse_uploads(
            get_latest_uploads(batch_df).join(
                uploads_to_apply, upload_keys, "left_semi"
            ),
            upload_keys,
        )
        self.samples.write(batch_id, lines, replaced=uploads_to_apply)

    def result(self) -> DataFrame:
        return self.samples.read()


class RecordingProgress(StreamJob):
    """Tracks the completeness of each recording, storing each micro-batch as bitmasks with one bit per line."""

    def __init__(
        self, spark: SparkSession, job_dir: str, protocol: Protocol = STANDARD
    ) -> None:
        super().__init__(spark, job_dir)
        self.min_lines = protocol.head_rows + protocol.min_values
        self.words = AppendTable(spark, f"{job_dir}/words", lookup=RECORDING_KEYS)
        self.progress = UpsertTable(spark, f"{job_dir}/progress", RECORDING_KEYS)
        self.outputs = [self.progress]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_specs = {
            "n_received": ("sum", "1"),
            "last_line": ("max", "line_no"),
            "first_received": ("min", "received_at"),
            "last_received": ("max", "received_at"),
        }
        batch_aggs = {
            name: f"{function}({argument})"
            for name, (function, argument) in agg_specs.items()
        }
        self.words.write(batch_id, line_masks(batch_df, axes=(), **batch_aggs))
        merge_aggs = {
            name: f"{function}({name})" for name, (function, _) in agg_specs.items()
        }
        recording_stats = (
            self.words.touched_by(batch_id)
            .groupBy(*RECORDING_KEYS, "word")
            .agg(*named_exprs(present="bit_or(present)", **merge_aggs))
            .groupBy(*RECORDING_KEYS)
            .agg(*named_exprs(n_lines="sum(bit_count(present))", **merge_aggs))
        )
        self.progress.write(
            batch_id,
            recording_stats.selectExpr(
                "*",
                "last_line - n_lines AS n_lost",
                f"n_lines >= {self.min_lines} AS is_long_enough",
            ),
        )

    def result(self) -> DataFrame:
        return self.progress.read()


class _RecordingJob(StreamJob):
    """Base job that stores all lines and one derived row per chunk. Series only grow, so no deletes are needed."""

    def __init__(
        self, spark: SparkSession, job_dir: str, protocol: Protocol = STANDARD
    ) -> None:
        super().__init__(spark, job_dir)
        self.protocol = protocol
        self.lines = AppendTable(spark, f"{job_dir}/lines", lookup=RECORDING_KEYS)
        self.chunks = UpsertTable(
            spark, f"{job_dir}/chunks", [*SERIES_KEYS, "chunk"], lookup=RECORDING_KEYS
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("time_text", "received_at")

    def add_lines(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch and return all lines of the affected recordings, materialized for repeated reads."""
        self.lines.write(batch_id, batch_df)
        return (
            materialize(self.lines.touched_by(batch_id))
            if batch_id
            else self.lines.written(0)
        )


class SubjectVerdicts(_RecordingJob):
    """Maintains each subject's verdict. Only affected recordings are refiltered; the rest reuse stored slices."""

    def __init__(
        self, spark: SparkSession, job_dir: str, protocol: Protocol = STANDARD
    ) -> None:
        super().__init__(spark, job_dir, protocol)
        self.verdicts = UpsertTable(spark, f"{job_dir}/verdicts", FOLDER_KEYS)
        self.outputs = [self.verdicts]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.chunks.write(
            batch_id, sliced_chunks(self.add_lines(batch_df, batch_id), self.protocol)
        )
        subject_chunks = self.chunks.touched_by(batch_id, ["folder_id"])
        row_counts = (
            recordings_from_chunks(subject_chunks)
            .groupBy(*FOLDER_KEYS)
            .agg(*named_exprs(n_rows="sum(n_rows)"))
        )
        updated_verdicts = verdicts(
            axis_findings(compare_slices(subject_chunks, self.protocol), self.protocol),
            self.protocol,
        )
        self.verdicts.write(
            batch_id, updated_verdicts.join(row_counts, list(FOLDER_KEYS))
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()


class CausalLowpass(_RecordingJob):
    """Maintains the causal (forward-only) low-pass filter output for each recording.

    Normal-sized recordings are refiltered in full from their stored arrays. For long recordings, chunks that end
    before the micro-batch's first line are left unchanged. Filtering restarts from a stored chunk just far enough
    back for the filter to warm up, rather than from the start of the recording.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, protocol: Protocol = STANDARD
    ) -> None:
        super().__init__(spark, job_dir, protocol)
        self.outputs = [self.chunks]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.write(batch_id, batch_df)
        packed_lines = self.lines.packed_history(batch_id)
        rows_per_chunk = chunk_size(batch_df, self.protocol)
        line_counts = packed_lines.groupBy(*RECORDING_KEYS).agg(
            *named_exprs(count="sum(size(_rows.line_no))")
        )
        short_recordings, long_recordings = split_by_size(
            packed_lines, RECORDING_KEYS, rows_per_chunk, line_counts
        )
        chunks = causal_chunks(self._joined(short_recordings), self.protocol).filter(
            "length > 0"
        )
        if long_recordings is not None:
            chunks = chunks.unionByName(
                self._revised(unpack(materialize(long_recordings)), batch_id)
            )
        start_sql = f"chunk * {rows_per_chunk} AS start"
        self.chunks.write(
            batch_id,
            chunks.selectExpr(
                *SERIES_KEYS,
                "chunk",
                start_sql,
                "line_nos[0] AS line_no",
                "line_nos",
                "values",
            ),
        )

    @staticmethod
    def _joined(packed_lines: DataFrame) -> Recordings:
        """Concatenate the packed rows of each recording into a single row."""
        axis_exprs = {
            axis: f"transform(_rows.{c}, v -> coalesce(v, float('NaN')))"
            for axis, c in AXIS_COLUMNS.items()
        }
        arrays = packed_lines.select(
            *RECORDING_KEYS, *named_exprs(line_nos="_rows.line_no", **axis_exprs)
        ).repartition(*RECORDING_KEYS)
        concat_aggs = {
            name: f"flatten(collect_list({name}))" for name in ("line_nos", *axis_exprs)
        }
        return Recordings(
            arrays.groupBy(*RECORDING_KEYS).agg(*named_exprs(**concat_aggs)), None
        )

    def _revised(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the chunks of long recordings that a micro-batch affects."""
        new_lines = lines.filter(f"version = {batch_id}")
        changes = new_lines.groupBy(*RECORDING_KEYS).agg(
            *named_exprs(changed_from="min(line_no)")
        )
        restarts = Lookup.of(self._with_restarts(changes, batch_id))
        axis_predicates = {
            c: f"line_no >= coalesce(restart['{axis}'].line_no, line_no)"
            for axis, c in AXIS_COLUMNS.items()
        }
        lines_to_refilter = (
            restarts.join_to(lines, RECORDING_KEYS)
            .filter(" OR ".join(axis_predicates.values()))
            .selectExpr(
                *RECORDING_KEYS,
                "line_no",
                *(
                    f"if({axis_predicates[c]}, {c}, NULL) AS {c}"
                    for c in axis_predicates
                ),
            )
        )
        return (
            restarts.join_to(
                causal_chunks(lines_to_refilter, self.protocol), RECORDING_KEYS
            )
            .filter("element_at(line_nos, -1) >= changed_from")
            .withColumn("chunk", F.expr("chunk + coalesce(restart[axis].chunk, 0)"))
            .drop("changed_from", "restart")
        )

    def _with_restarts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Add ``restart``, mapping each axis to its restart chunk's number and first line. Chunk 0 is omitted."""
        if batch_id == 0:
            return changes.selectExpr(
                "*",
                "cast(NULL AS map<string, struct<chunk bigint, line_no bigint>>) AS restart",
            )
        n_warmup_chunks = math.ceil(
            filter_margin(self.protocol) / chunk_size(changes, self.protocol)
        )
        stored_chunks = self.chunks.part(changes.select(*RECORDING_KEYS), batch_id - 1)
        chunk_starts = stored_chunks.filter("chunk > 0").select(
            *SERIES_KEYS, "chunk", "line_no"
        )
        restarts = (
            chunk_starts.join(changes, list(RECORDING_KEYS))
            .filter("line_no < changed_from")
            .selectExpr(
                "*", f"row_number() {over_clause(SERIES_KEYS, ['chunk DESC'])} AS place"
            )
            .filter(f"place = {n_warmup_chunks + 1}")
            .groupBy(*RECORDING_KEYS)
            .agg(
                *named_exprs(
                    restart="map_from_entries(collect_list((axis, (chunk, line_no))))"
                )
            )
        )
        return changes.join(restarts, list(RECORDING_KEYS), "left")

    def result(self) -> DataFrame:
        return unpack_lines(self.chunks.read())
