"""Daily ingestion volume and active subject counts for the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenstep.functions.sql import named_exprs

_MICROS_PER_DAY = 86_400_000_000
# HyperLogLog sketches with 2**15 registers have a standard error of 0.6%.
_SKETCH_BITS = 15


def _estimate_distinct(sketch: str) -> str:
    # Union the sketch with itself: the estimate depends on insertion order unless the sketch has been merged.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def daily_activity(
    samples: DataFrame, trailing_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return the row count and approximate distinct recording and subject counts for each UTC day with data.

    Subjects are also counted over trailing windows by merging daily HyperLogLog sketches.
    """
    epoch_day = f"(unix_micros(received_at) - pmod(unix_micros(received_at), {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    window_days = {"n_subjects": 1} | {
        f"n_subjects_{days}d": days for days in trailing_days
    }
    return (
        samples.groupBy(*named_exprs(day=epoch_day))
        .agg(
            *named_exprs(
                n_rows="count(*)",
                n_recordings=_estimate_distinct(
                    f"hll_sketch_agg(xxhash64(folder_id, file_name), {_SKETCH_BITS})"
                ),
                subjects=f"hll_sketch_agg(folder_id, {_SKETCH_BITS})",
            )
        )
        .selectExpr(
            "*", f"explode(sequence(0, {max(window_days.values()) - 1})) AS age"
        )
        .groupBy(*named_exprs(received_on="date_from_unix_date(int(day + age))"))
        .agg(
            *named_exprs(
                n_rows="max(n_rows) FILTER (WHERE age = 0)",
                n_recordings="max(n_recordings) FILTER (WHERE age = 0)",
                **{
                    name: _estimate_distinct(
                        f"hll_union_agg(subjects) FILTER (WHERE age < {days})"
                    )
                    for name, days in window_days.items()
                },
            )
        )
        .filter("n_rows IS NOT NULL")
    )
