"""Streaming jobs must recover from a failure, and late rows must update the stored results."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from evenstep.sources.tables import LIVE_SAMPLES, WALK_FILES, WALK_SAMPLES
from evenstep.streaming import archive, live
from evenstep.streaming.job import read_file_stream
from tests import made_up
from tests.helpers import assert_result, track_input_rows, collect_rows
from tests.naive import streams as naive
from tests.naive.tables import Tables


class FileStreamSource:
    """A file-based streaming source that tests write batches of rows to."""

    def __init__(self, spark, table, folder):
        self.spark = spark
        self.table = table
        self.folder = folder
        self.n_files = 0

    def send(self, rows):
        made_up.write_rows(
            self.folder / "feed" / f"{self.n_files}.parquet", self.table.name, rows
        )
        self.n_files += 1

    def run(self, job_type):
        job = job_type(self.spark, str(self.folder / "job"))
        job.start(
            read_file_stream(
                self.spark, self.table, str(self.folder / "feed"), bytes_per_batch=1
            )
        ).awaitTermination()
        return job.result()


def make_failing_job(job_type):
    """Return a job subclass that fails after storing its second batch, before Spark commits that batch."""

    class FailingJob(job_type):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("made-up failure")

    return FailingJob


@pytest.mark.parametrize(
    ("job_type", "table", "brute_force", "columns"),
    [
        (
            archive.FileIngest,
            WALK_FILES,
            naive.stream_file_ingest,
            "folder_id file_name line_no upload_id",
        ),
        (
            archive.RecordingProgress,
            WALK_SAMPLES,
            naive.stream_recording_progress,
            "folder_id file_name n_received n_lines",
        ),
        (
            archive.CausalLowpass,
            WALK_SAMPLES,
            naive.stream_causal_lowpass,
            "folder_id file_name axis line_no value",
        ),
        (
            archive.SubjectVerdicts,
            WALK_SAMPLES,
            naive.stream_subject_verdicts,
            "folder_id n_rows n_pairs max_p_x max_p_y",
        ),
        (live.LiveIngest, LIVE_SAMPLES, naive.stream_live_ingest, "*"),
        (live.WindowVariance, LIVE_SAMPLES, naive.stream_window_variance, "*"),
        (live.FootImbalance, LIVE_SAMPLES, naive.stream_foot_imbalance, "*"),
        (live.AsymmetryAlerts, LIVE_SAMPLES, naive.stream_asymmetry_alerts, "*"),
        (live.WalkSessions, LIVE_SAMPLES, naive.stream_walk_sessions, "*"),
    ],
)
def test_recovers_from_failure_with_out_of_order_rows(
    spark, odd_tables, tmp_path, job_type, table, brute_force, columns
):
    rows = odd_tables.rows(table.name, *made_up.SCHEMAS[table.name])
    source = FileStreamSource(spark, table, tmp_path)
    source.send(rows[::2])
    source.send(rows[1::2])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        source.run(make_failing_job(job_type))
    result = source.run(job_type).select(*columns.split())
    assert_result(
        result, [row[: len(result.columns)] for row in brute_force(odd_tables)]
    )


@pytest.mark.usefixtures("tight_limits")
def test_lowpass_recomputes_only_from_first_changed_chunk(spark, tmp_path):
    lines = made_up.replace_field(
        made_up.replace_field(made_up.walk("growing", 6000), "y", None, range(900)),
        "z",
        None,
        range(9, 5500),
    )
    rows = made_up.make_archive_rows({1: {"a": lines}})
    source = FileStreamSource(spark, WALK_SAMPLES, tmp_path)
    for line_numbers in (
        {*range(4000)} - {3000},
        range(4000, 5000),
        {3000, *range(5000, 6001)},
    ):
        source.send([row for row in rows if row[2] in line_numbers])
        result = source.run(archive.CausalLowpass)
    made_up.write_tables(tmp_path / "whole", walk_samples=rows)
    expected = naive.stream_causal_lowpass(Tables(str(tmp_path / "whole")))
    assert_result(
        result.select("folder_id", "file_name", "axis", "line_no", "value"), expected
    )
    second_batch_chunks = archive.CausalLowpass(
        spark, str(tmp_path / "job")
    ).chunks.written(1)
    assert_result(
        second_batch_chunks.groupBy("axis").min("chunk"), [("X", 8), ("Y", 6)]
    )


def readings(side, windows, amplitude, offset_ms=0, subject=1):
    times = (
        made_up.START + timedelta(seconds=2 * w, milliseconds=100 * n + offset_ms)
        for w in windows
        for n in range(20)
    )
    return [
        (subject, side, time, *[amplitude * (-1) ** n] * 3, time)
        for n, time in enumerate(times)
    ]


def test_late_readings_raise_and_retract_alert(spark, tmp_path):
    source = FileStreamSource(spark, LIVE_SAMPLES, tmp_path)
    source.send(readings("L", range(7), 4.0) + readings("R", (0, 1, 2, 4, 5, 6), 2.0))
    assert source.run(live.AsymmetryAlerts).isEmpty()
    source.send(readings("R", [3], 2.0))
    assert collect_rows(
        source.run(live.AsymmetryAlerts).select("dominant_side", "n_windows")
    ) == [("left", 7)]
    source.send(readings("R", [3], 5.3, offset_ms=50))
    assert source.run(live.AsymmetryAlerts).isEmpty()


def test_window_variance_handles_clock_skew_and_readings_days_late(spark, tmp_path):
    windows_per_day = 43_200
    source = FileStreamSource(spark, LIVE_SAMPLES, tmp_path)
    source.send(
        readings("L", [30 * windows_per_day], 1.0, subject=2)
        + readings("L", [0, 3 * windows_per_day], 1.0)
    )
    source.send(
        readings("L", [3 * windows_per_day + 1], 1.0)
        + readings("L", [0], 1.0, offset_ms=50)[:1]
    )
    windows = source.run(live.WindowVariance).filter("folder_id = 1 AND axis = 'X'")
    assert collect_rows(windows.orderBy("window_start").select("n")) == [
        (21,),
        (20,),
        (20,),
    ]
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_sessions_are_recomputed_only_near_new_readings(spark, tmp_path):
    source = FileStreamSource(spark, LIVE_SAMPLES, tmp_path)
    # Four multi-minute walks. The second starts in the minute the first ends; a late reading merges the middle two.
    walks = (
        range(0, 91, 10),
        range(110, 301, 10),
        range(320, 500, 10),
        range(5000, 5100, 10),
    )
    batches = [
        readings("L", [window for walk in walks for window in walk], 1.0),
        readings("R", [310], 1.0),
    ]
    for batch in batches:
        source.send(batch)
    made_up.write_tables(tmp_path / "whole", live_samples=batches[0] + batches[1])
    expected = list(naive.stream_walk_sessions(Tables(str(tmp_path / "whole"))))
    assert len(expected) == 3
    assert_result(source.run(live.WalkSessions), expected)
    changes = live.WalkSessions(spark, str(tmp_path / "job")).runs.written(1)
    expected_changes = [
        (made_up.START + timedelta(seconds=2 * window), window == 320)
        for window in (110, 320)
    ]
    assert_result(
        changes.selectExpr("timestamp_micros(first)", "is_withdrawn").distinct(),
        expected_changes,
    )


def test_batch_reads_only_affected_rows_regardless_of_history_size(spark, tmp_path):
    scanned, fetched = {}, {}

    class InstrumentedJob(live.WindowVariance):
        def store(self, batch_df, batch_id):
            self.arrivals.n_fetched.value = 0
            with track_input_rows(spark) as counts:
                super().store(batch_df, batch_id)
            scanned[batch_id], fetched[batch_id] = (
                sum(counts),
                self.arrivals.n_fetched.value,
            )

    # The same subjects report every minute; about 2% of readings go to a random batch from that minute onward.
    rng = random.Random(0)
    batches = [[] for _ in range(20)]
    for minute, subject in (
        (minute, subject) for minute in range(20) for subject in range(-12, 12)
    ):
        for row in readings(
            "L", range(30 * minute, 30 * minute + 5), 1.0, subject=subject
        ):
            batches[rng.randint(minute, 19) if rng.random() < 0.02 else minute].append(
                row
            )
    source, stored_counts, expected_fetched = (
        FileStreamSource(spark, LIVE_SAMPLES, tmp_path),
        Counter(),
        {},
    )
    for batch_id, batch in enumerate(batches):
        source.send(batch)
        batch_counts = Counter(
            (subject, time.replace(second=0, microsecond=0))
            for subject, _, time, *_ in batch
        )
        expected_fetched[batch_id] = sum(stored_counts[key] for key in batch_counts)
        stored_counts += batch_counts
        if batch_id == 9:
            source.run(InstrumentedJob)
    result = source.run(InstrumentedJob)
    assert (
        fetched == expected_fetched
        and 0 < expected_fetched[19] < stored_counts.total() / 3
    )
    assert all(
        scanned[n] + fetched[n] < 1.5 * (len(batch) + expected_fetched[n])
        for n, batch in enumerate(batches)
    )
    assert not any("/version=3/" in path for path in result.inputFiles())
    made_up.write_tables(
        tmp_path / "whole", live_samples=[row for batch in batches for row in batch]
    )
    assert_result(result, naive.stream_window_variance(Tables(str(tmp_path / "whole"))))


def test_late_lines_fetch_only_affected_recordings_once(spark, tmp_path):
    recordings = {
        f"{side}_sensor_{n}.csv": made_up.walk((side, n), 380)
        for side in "LR"
        for n in range(3)
    }
    rows = made_up.make_archive_rows(dict.fromkeys(range(3), recordings))
    source = FileStreamSource(spark, WALK_SAMPLES, tmp_path)
    source.send(
        on_time_rows := [row for row in rows if row[1:3] != ("L_sensor_1.csv", 100)]
    )
    source.send([row for row in rows if row[1:3] == ("L_sensor_1.csv", 100)])
    job = archive.SubjectVerdicts(spark, str(tmp_path / "job"))
    source.run(lambda *_: job)
    assert job.lines.n_fetched.value == sum(
        row[1] == "L_sensor_1.csv" for row in on_time_rows
    )
