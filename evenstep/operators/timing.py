"""Sample rate validation and resampling based on logged timestamps, which the main analysis ignores."""

from pyspark.sql import DataFrame

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS, SERIES_KEYS
from evenstep.functions.sql import unpivot_axes, finite_or, named_exprs
from evenstep.operators.groups import Groups, apply_per_group, ranked_quantile
from evenstep.operators.lines import with_preceding_lines
from evenstep.settings import SAMPLE_RATE_HZ

STEP_MS = 1000 // SAMPLE_RATE_HZ
STEP_TOLERANCE_MS = 5

# Loggers write either elapsed seconds (12.304) or the time of day (14:03:22:104).
TIME_MS = r"""CASE
    WHEN time_text RLIKE r'\A[0-9]{1,9}\.[0-9]{3}\z' THEN bigint(replace(time_text, '.', ''))
    WHEN time_text RLIKE r'\A[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}\z'
    THEN 3600000L * int(substr(time_text, 1, 2)) + 60000 * int(substr(time_text, 4, 2))
        + 1000 * int(substr(time_text, 7, 2)) + int(substr(time_text, 10, 3))
END"""


def audit_rates(samples: DataFrame) -> DataFrame:
    """Summarise the intervals between parseable timestamps per recording, using a histogram for the exact median."""

    def summarise_intervals(histogram: DataFrame, recordings: Groups) -> DataFrame:
        ranked = recordings.with_preceding(
            histogram, ["value"], n_below=("sum", "copies")
        )
        return (
            recordings.with_totals(ranked, n="sum(copies)")
            .groupBy(*RECORDING_KEYS)
            .agg(
                *named_exprs(
                    n_rows="sum(n_rows)",
                    n_unreadable="sum(n_unreadable)",
                    n_backward="sum(if(value <= 0, copies, 0))",
                    median_step_ms=ranked_quantile("0.5d"),
                    max_step_ms="max(value)",
                )
            )
        )

    timestamped = samples.selectExpr(
        *RECORDING_KEYS, "line_no", f"{TIME_MS} AS time_ms"
    )
    histogram = (
        with_preceding_lines(timestamped, previous=("last", "time_ms"))
        .groupBy(*RECORDING_KEYS, *named_exprs(value="time_ms - previous"))
        .agg(
            *named_exprs(
                n_rows="count(*)",
                n_unreadable="count_if(time_ms IS NULL)",
                copies="count(time_ms, previous)",
            )
        )
    )
    interval_stats = apply_per_group(histogram, RECORDING_KEYS, summarise_intervals)
    return interval_stats.selectExpr(
        "*", f"abs(median_step_ms - {STEP_MS}) <= {STEP_TOLERANCE_MS} AS is_10hz"
    )


def resample(
    samples: DataFrame, step_ms: int = STEP_MS, max_gap_ms: int = 1000
) -> DataFrame:
    """Resample each axis to a uniform ``time_ms`` grid, linearly interpolating gaps of up to ``max_gap_ms``.

    A row is used only if its timestamp is later than all preceding ones, so after a backward clock jump, rows are
    dropped until the timestamp exceeds the previous maximum.
    """
    columns = AXIS_COLUMNS.values()
    timestamped = samples.selectExpr(
        *RECORDING_KEYS,
        "line_no",
        f"{TIME_MS} AS logged",
        *(f"{finite_or(c)} AS {c}" for c in columns),
    )
    # Interpolate from the preceding row with the latest timestamp, breaking ties by lowest line number.
    previous_point_aggs = {
        f"last_{c}": (
            "max",
            f"if({c} IS NULL OR logged IS NULL, NULL, struct(logged, -line_no AS earliness, {c} AS value))",
        )
        for c in columns
    }
    first_tick = f"if(logged - last.logged <= {max_gap_ms}, last.logged + {step_ms}, logged + {step_ms - 1}) div {step_ms}"
    weight = "(time_ms - last.logged) / (logged - last.logged)"
    return (
        with_preceding_lines(timestamped, **previous_point_aggs)
        .selectExpr(
            *RECORDING_KEYS,
            "logged",
            unpivot_axes(value="double({0})", last="last_{0}"),
        )
        .filter("value IS NOT NULL AND logged > coalesce(last.logged, -1)")
        .selectExpr(
            "*", f"{first_tick} AS first_tick", f"logged div {step_ms} AS last_tick"
        )
        .filter("first_tick <= last_tick")
        .selectExpr(
            "*",
            f"explode(sequence(first_tick * {step_ms}, logged, {step_ms})) AS time_ms",
        )
        .selectExpr(
            *SERIES_KEYS,
            "time_ms",
            f"if(time_ms = logged, value, last.value + (value - last.value) * {weight}) AS accel",
            "time_ms != logged AS is_interpolated",
        )
    )
