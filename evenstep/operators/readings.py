"""Validate readings streamed from phones and aggregate them into windows, alerts and walking sessions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.columns import AXIS_COLUMNS, SIDES
from evenstep.functions.sql import (
    double,
    unpivot_axes,
    finite_or,
    zero_noise_variance,
    floor_div,
    is_finite,
    named_exprs,
    symmetry_index,
)
from evenstep.operators.activity import MIN_ACTIVE_LINES, MIN_ENERGY
from evenstep.operators.groups import Groups, apply_per_group
from evenstep.operators.skew import Fold, merge_runs, with_preceding
from evenstep.settings import STANDARD, Protocol

VALUES = tuple(AXIS_COLUMNS.values())
READING_KEYS = ("folder_id", "side", "sampled_at", *VALUES)

IS_VALID = f"coalesce(side IN ('L', 'R') AND sampled_at IS NOT NULL AND ({' OR '.join(map(is_finite, VALUES))}), false)"
IS_LATE = "unix_micros(received_at) - unix_micros(sampled_at) > 10 * 60 * 1000000"

WINDOW_MICROS = 2_000_000
SESSION_GAP_MICROS = 30_000_000

# An alert requires ALERT_WINDOWS consecutive windows with at least ALERT_IMBALANCE toward the same side.
ALERT_WINDOWS = 5
ALERT_IMBALANCE = 30


@dataclass(frozen=True)
class RunSpec:
    """Configuration for merging time intervals (``first`` to ``last``, in microseconds) into runs."""

    keys: Sequence[str]
    max_step: int
    folds: Mapping[str, Fold]

    def of(self, intervals: DataFrame) -> DataFrame:
        """Merge ``intervals`` into maximal runs with their ``first``, ``last`` and aggregate columns."""
        return merge_runs(intervals, self.keys, self.max_step, **self.folds)


IMBALANCE_RUNS = RunSpec(
    ["folder_id", "dominant_side"],
    WINDOW_MICROS,
    {"n_windows": ("sum", "1"), "total": ("sum", "imbalance")},
)
SESSION_RUNS = RunSpec(
    ["folder_id"],
    SESSION_GAP_MICROS,
    {name: ("sum", name) for name in ("n_left", "n_right", "n_late")},
)


def deduplicate_readings(raw_readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the earliest ``received_at``, and add a ``status``: ``ok``, ``late`` or ``invalid``."""
    # Grouping normalizes -0.0 to 0.0, so take the values from the original columns instead of the grouping keys.
    grouped = raw_readings.groupBy(
        "folder_id",
        "side",
        "sampled_at",
        *named_exprs(**{f"key_{c}": c for c in VALUES}),
    )
    readings = grouped.agg(
        *named_exprs(received_at="min(received_at)", **{c: f"min({c})" for c in VALUES})
    )
    status = f"CASE WHEN NOT {IS_VALID} THEN 'invalid' WHEN {IS_LATE} THEN 'late' ELSE 'ok' END"
    return readings.selectExpr(*READING_KEYS, "received_at", f"{status} AS status")


def _aggregate_windows(
    readings: DataFrame, keys: list[str], **aggregates: str
) -> DataFrame:
    windows = readings.groupBy(
        *keys, F.window("sampled_at", f"{WINDOW_MICROS} microseconds")
    ).agg(*named_exprs(**aggregates))
    return windows.selectExpr(*keys, "window.start AS window_start", *aggregates)


def window_variances(readings: DataFrame) -> DataFrame:
    """Compute the variance per foot and axis over two-second tumbling windows of event time (the phone's clock)."""
    counts = {f"n_{c}": f"count({finite_or(c)})" for c in VALUES}
    variances = {
        f"variance_{c}": zero_noise_variance(f"var_samp({finite_or(c)})")
        for c in VALUES
    }
    windows = _aggregate_windows(readings, ["folder_id", "side"], **counts, **variances)
    unpivoted = windows.selectExpr(
        "folder_id",
        "side",
        "window_start",
        unpivot_axes(n="n_{0}", variance="variance_{0}"),
    )
    return unpivoted.filter("n > 1")


def foot_energies(readings: DataFrame) -> DataFrame:
    """Compute each foot's energy and their ``imbalance`` per window, in a single aggregation to avoid a join."""

    def energy_expr(side: str) -> str:
        values = [f"if(side = '{side}', {finite_or(c)}, NULL)" for c in VALUES]
        has_enough_samples = " AND ".join(
            f"count({value}) >= {MIN_ACTIVE_LINES}" for value in values
        )
        return f"if({has_enough_samples}, {' + '.join(zero_noise_variance(f'var_samp({value})') for value in values)}, NULL)"

    return (
        _aggregate_windows(
            readings,
            ["folder_id"],
            **{f"energy_{name}": energy_expr(side) for name, side in SIDES.items()},
        )
        .filter("coalesce(energy_left, energy_right) IS NOT NULL")
        .selectExpr(
            "*", f"{symmetry_index('energy_left', 'energy_right')} AS imbalance"
        )
    )


def find_imbalanced_windows(energies: DataFrame) -> DataFrame:
    """Return windows where both feet are active and one clearly dominates, as intervals for ``IMBALANCE_RUNS``."""
    is_imbalanced = f"least(energy_left, energy_right) > {double(MIN_ENERGY)} AND abs(imbalance) >= {ALERT_IMBALANCE}"
    return energies.filter(is_imbalanced).selectExpr(
        "*",
        "if(imbalance > 0, 'left', 'right') AS dominant_side",
        "unix_micros(window_start) AS first",
        "first AS last",
    )


_SESSION_BUCKET = floor_div("unix_micros(sampled_at)", SESSION_GAP_MICROS)


def aggregate_session_buckets(readings: DataFrame) -> DataFrame:
    """Count readings in time buckets as wide as the session gap, returning intervals for ``SESSION_RUNS``.

    A bucket never spans two sessions, so sessions can be built from buckets without sorting all of a subject's readings.
    """
    return readings.groupBy("folder_id", *named_exprs(cell=_SESSION_BUCKET)).agg(
        *named_exprs(
            first="min(unix_micros(sampled_at))",
            last="max(unix_micros(sampled_at))",
            **{
                f"n_{name}": f"count_if(side = '{side}')"
                for name, side in SIDES.items()
            },
            n_late="count_if(status = 'late')",
        )
    )


def with_session_times(sessions: DataFrame) -> DataFrame:
    """Convert the session bounds from ``SESSION_RUNS`` to timestamps."""
    timestamp_exprs = (
        "timestamp_micros(first) AS first_sampled",
        "timestamp_micros(last) AS last_sampled",
    )
    return sessions.selectExpr("folder_id", *timestamp_exprs, *SESSION_RUNS.folds)


def number_trials(readings: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Sessionize each subject's readings and assign a ``trial`` number to sessions with enough data for both feet."""
    is_trial = f"least(n_left, n_right) >= {protocol.head_rows + protocol.min_values}"

    def count_preceding_trials(sessions: DataFrame, subjects: Groups) -> DataFrame:
        return subjects.with_preceding(
            sessions, ["first"], trial=("sum", f"int({is_trial})")
        )

    counted = apply_per_group(
        SESSION_RUNS.of(aggregate_session_buckets(readings)),
        ["folder_id"],
        count_preceding_trials,
    )
    return counted.withColumn("trial", F.expr(f"if({is_trial}, trial + 1, NULL)"))


def as_sensor_lines(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Convert the readings of each trial from ``number_trials`` to numbered lines of a left and a right sensor file."""
    buckets_expr = f"explode(sequence({', '.join(floor_div(bound, SESSION_GAP_MICROS) for bound in ('first', 'last'))})) AS cell"
    trials = sessions.filter("trial IS NOT NULL").selectExpr(
        "folder_id", "trial", "first", buckets_expr
    )
    trial_readings = readings.selectExpr("*", f"{_SESSION_BUCKET} AS cell").join(
        trials, ["folder_id", "cell"]
    )
    lines = trial_readings.selectExpr(
        "folder_id",
        "format_string('%s_sensor_%02d.csv', side, trial) AS file_name",
        "unix_micros(sampled_at) - first AS micros",
        *(f"{finite_or(c)} AS {c}" for c in VALUES),
    )
    order = ["micros", *VALUES]
    bucket = f"micros div {SESSION_GAP_MICROS}"
    return with_preceding(
        lines, ["folder_id", "file_name"], order, bucket, n_earlier=("sum", "1")
    ).selectExpr(
        "folder_id",
        "file_name",
        "n_earlier + 1 AS line_no",
        "format_string('%d.%03d', micros div 1000000, micros div 1000 % 1000) AS time_text",
        *VALUES,
    )
