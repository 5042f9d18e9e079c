"""Streaming jobs for the live feed: readings that phones send directly during a walk rather than as files.

Readings can be duplicated or arrive days late, and device clock skew is unbounded, so these jobs use neither
watermarks nor Spark's state store. Incoming readings are stored by subject and minute, and each micro-batch recomputes
only the affected minutes, reading just the stored arrivals for those minutes.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from evenstep.functions.sql import floor_div
from evenstep.operators import readings
from evenstep.operators.readings import (
    ALERT_WINDOWS,
    IS_VALID,
    READING_KEYS,
    VALUES,
    WINDOW_MICROS,
    RunSpec,
)
from evenstep.sources.versions import AppendTable, UpsertTable
from evenstep.streaming.job import StreamJob
from evenstep.workspace import materialize

# The key starts with time so that a batch scans the index only for the affected days.
MINUTE_KEY = ("minute", "folder_id")

# Readings with a null timestamp are hashed by value into this many synthetic minute buckets.
_NULL_TIME_BUCKETS = 1 << 20


def _epoch_minute_sql(micros: str) -> str:
    return floor_div(micros, 60_000_000)


class LiveJob(StreamJob):
    """Base class for live feed jobs. Filters out invalid readings unless a subclass overrides ``updates``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.arrivals = AppendTable(spark, f"{base_dir}/arrivals", lookup=MINUTE_KEY)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(IS_VALID)

    def add_arrivals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return the deduplicated readings, existing and new, for the affected minutes."""
        null_bucket_sql = f"pmod(xxhash64({', '.join(VALUES)}), {_NULL_TIME_BUCKETS})"
        minute_sql = f"coalesce({_epoch_minute_sql('unix_micros(sampled_at)')}, {null_bucket_sql}) AS minute"
        self.arrivals.write(
            batch_id, batch_df.selectExpr(*READING_KEYS, "received_at", minute_sql)
        )
        return readings.deduplicate_readings(self.arrivals.touched_by(batch_id))


class LiveIngest(LiveJob):
    """Deduplicates readings by earliest arrival, stores valid ones as ``ok`` or ``late`` and quarantines the rest."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.readings = UpsertTable(spark, f"{base_dir}/readings", READING_KEYS)
        self.quarantine = UpsertTable(spark, f"{base_dir}/quarantine", READING_KEYS)
        self.outputs = [self.readings, self.quarantine]

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = self.add_arrivals(batch_df, batch_id).persist()
        try:
            self.readings.write(batch_id, readings_df.filter("status != 'invalid'"))
            self.quarantine.write(batch_id, readings_df.filter("status = 'invalid'"))
        finally:
            readings_df.unpersist()

    def result(self) -> DataFrame:
        return self.readings.read().unionByName(self.quarantine.read())


class WindowVariance(LiveJob):
    """Maintains the variance per foot and axis over two-second event-time windows (device clock)."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.windows = UpsertTable(
            spark, f"{base_dir}/windows", ["folder_id", "side", "window_start", "axis"]
        )
        self.outputs = [self.windows]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.write(
            batch_id, readings.window_variances(self.add_arrivals(batch_df, batch_id))
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class FootImbalance(LiveJob):
    """Maintains each foot's energy per window. A window stored with one foot is updated when the other arrives."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.windows = UpsertTable(
            spark, f"{base_dir}/windows", ["folder_id", "window_start"]
        )
        self.outputs = [self.windows]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.write(
            batch_id, readings.foot_energies(self.add_arrivals(batch_df, batch_id))
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class _RunsJob(LiveJob):
    """Maintains runs of consecutive reading summaries. Late data can extend, merge, split or retract a run.

    A run is stored once for each minute it spans. Only runs within one minute of a change are recomputed, using the
    summaries of the minutes they spanned.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, run_spec: RunSpec, period_col: str
    ) -> None:
        super().__init__(spark, base_dir)
        self.rule = run_spec
        self.summaries = UpsertTable(
            spark, f"{base_dir}/summaries", [*MINUTE_KEY, period_col], lookup=MINUTE_KEY
        )
        self.runs = UpsertTable(
            spark, f"{base_dir}/runs", [*MINUTE_KEY, "first"], lookup=MINUTE_KEY
        )
        self.outputs = [self.runs]

    @abstractmethod
    def summarise(self, readings_df: DataFrame) -> DataFrame:
        """Aggregate all readings of the affected minutes into summaries with a ``minute`` column."""

    def stretches(self, summaries_df: DataFrame) -> DataFrame:
        """Return the summaries that are eligible to form runs."""
        return summaries_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summaries.write(
            batch_id, self.summarise(self.add_arrivals(batch_df, batch_id))
        )
        updated_df = self.summaries.written(batch_id)
        nearby_keys_df = updated_df.selectExpr(
            "folder_id", "explode(sequence(minute - 1, minute + 1)) AS minute"
        )
        old_runs_df, lookup_keys_df = None, nearby_keys_df
        if batch_id:
            active_runs_df = self.runs.part(nearby_keys_df, batch_id - 1).filter(
                "NOT is_withdrawn"
            )
            old_runs_df = materialize(
                self._by_minute(
                    active_runs_df.select("folder_id", "first", "last").distinct()
                )
            )
            lookup_keys_df = nearby_keys_df.unionByName(old_runs_df.select(*MINUTE_KEY))
        runs_df = materialize(
            self._by_minute(
                self.rule.of(
                    self.stretches(self.summaries.part(lookup_keys_df, batch_id))
                )
            )
        )
        # Keep only runs near a change: other runs overlap the scanned minutes too, but may be truncated.
        new_runs_df = runs_df.join(
            runs_df.join(nearby_keys_df, list(MINUTE_KEY), "left_semi"),
            ["folder_id", "first"],
            "left_semi",
        )
        changes_df = new_runs_df.selectExpr("*", "false AS is_withdrawn")
        if old_runs_df is not None:
            tombstones_df = old_runs_df.join(
                new_runs_df, self.runs.key, "left_anti"
            ).selectExpr("*", "true AS is_withdrawn")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.runs.write(batch_id, changes_df)

    def standing_runs(self) -> DataFrame:
        """Return one row per run, excluding retracted runs."""
        return self.runs.read().filter(
            f"NOT is_withdrawn AND minute = {_epoch_minute_sql('first')}"
        )

    @staticmethod
    def _by_minute(runs_df: DataFrame) -> DataFrame:
        return runs_df.selectExpr(
            "*",
            f"explode(sequence({_epoch_minute_sql('first')}, {_epoch_minute_sql('last')})) AS minute",
        )


class AsymmetryAlerts(_RunsJob):
    """Maintains asymmetry alerts: runs of windows in which the same foot is clearly dominant."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, readings.IMBALANCE_RUNS, "window_start")

    def summarise(self, readings_df: DataFrame) -> DataFrame:
        return readings.foot_energies(readings_df).selectExpr(
            "*", f"{_epoch_minute_sql('unix_micros(window_start)')} AS minute"
        )

    def stretches(self, summaries_df: DataFrame) -> DataFrame:
        return readings.find_imbalanced_windows(summaries_df)

    def result(self) -> DataFrame:
        alerts_df = self.standing_runs().filter(f"n_windows >= {ALERT_WINDOWS}")
        return alerts_df.selectExpr(
            "folder_id",
            "timestamp_micros(first) AS alert_start",
            f"timestamp_micros(last + {WINDOW_MICROS}) AS alert_end",
            "dominant_side",
            "n_windows",
            "total / n_windows AS mean_imbalance",
        )


class WalkSessions(_RunsJob):
    """Sessionizes each subject's readings into walks, split at inactivity gaps of more than 30 seconds."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, readings.SESSION_RUNS, "cell")

    def summarise(self, readings_df: DataFrame) -> DataFrame:
        return readings.aggregate_session_buckets(readings_df).selectExpr(
            "*", f"{_epoch_minute_sql('first')} AS minute"
        )

    def result(self) -> DataFrame:
        return readings.with_session_times(self.standing_runs())
