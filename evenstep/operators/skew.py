"""Window operations and repartitioning for skewed keys.

``Window.partitionBy(key)`` sends all rows of a key to one task. These helpers compute the same results
over bounded buckets of each key, and combine only one summary row per bucket. Keys must not be null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.operators.lookups import Lookup
from evenstep.settings import Limits
from evenstep.workspace import materialize, get_shuffle_partitions

# An aggregate function that can merge its own partial results, and its SQL argument. The function is "sum", "min",
# "max" or, for ordered rows, "last" (the latest non-null value).
Fold = tuple[str, str]

# Salted keys are hash-partitioned across tasks, so the load is balanced only if each task receives several.
_PARTITIONS_PER_TASK = 4

_COMBINE = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "last": "coalesce({0}, {1})",
}


def over_clause(keys: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    order_clause = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause} {frame})"


def aggregate_preceding(
    fold: Fold, keys: Sequence[str], order: Sequence[str], initial: str = "NULL"
) -> str:
    """Build SQL that applies ``fold`` to the preceding rows of a window partition, starting from ``initial``."""
    function, argument = fold
    window = over_clause(
        keys, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    nulls_clause = "IGNORE NULLS" if function == "last" else ""
    return _COMBINE[function].format(
        f"{function}({argument}) {nulls_clause} {window}", initial
    )


def _aggregate_all(fold: Fold, order: Sequence[str]) -> str:
    function, argument = fold
    if function == "last":
        return f"max_by({argument}, if({argument} IS NULL, NULL, ({', '.join(order)})))"
    return f"{function}({argument})"


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    **folds: Fold,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, sorted by ``order``. An empty sum is zero.

    ``bucket`` is a SQL expression that must be non-decreasing in ``order`` and assign a bounded number
    of a key's rows to each bucket. ``rows`` is scanned twice.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed = rows.selectExpr("*", f"{bucket} AS _bucket")
    prefix_aggregates = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            *named_exprs(
                **{name: _aggregate_all(fold, order) for name, fold in folds.items()}
            )
        )
        .selectExpr(
            *bucket_keys,
            *(
                f"{aggregate_preceding((fold[0], name), keys, ['_bucket'])} AS _{name}"
                for name, fold in folds.items()
            ),
        )
    )
    joined = spread(bucketed, *bucket_keys).join(prefix_aggregates, bucket_keys)
    return joined.selectExpr(
        *rows.columns,
        *(
            f"{aggregate_preceding(fold, bucket_keys, order, f'_{name}')} AS {name}"
            for name, fold in folds.items()
        ),
    )


def with_preceding_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Apply ``with_preceding`` to an ordering with no natural buckets. Ties are broken arbitrarily.

    Range partitioning produces balanced buckets for any distribution. Its boundaries come from sampling,
    so the partitioned rows are materialized to ensure that a retried task sees the same buckets.
    """
    with_tiebreaker = materialize(
        rows.withColumn("_tie", F.monotonically_increasing_id())
    )
    partitioned = with_tiebreaker.repartitionByRange(
        *keys, *map(F.expr, order), "_tie"
    ).withColumn("_range", F.spark_partition_id())
    return with_preceding(
        materialize(partitioned), keys, [*order, "_tie"], "_range", **folds
    ).drop("_tie", "_range")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], position: str, output_column: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by an integer ``position`` that is unique within the key."""
    bucket = f"{position} div {Limits.GROUP_ROWS.of(rows)}"
    counted = with_preceding(
        materialize(rows), keys, [position], bucket, **{output_column: ("sum", "1")}
    )
    return counted.withColumn(output_column, F.expr(f"int({output_column} + 1)"))


def with_totals(
    rows: DataFrame, keys: Sequence[str], salt: str, **aggregates: str
) -> DataFrame:
    """Add per-key SQL aggregates to each row, using a join salted by ``salt`` to avoid skew.

    A key's totals are replicated only to the salt values it uses, so small keys add no overhead.
    ``rows`` is scanned twice.
    """
    salted = rows.selectExpr("*", f"{salt} AS _salt")
    totals = salted.groupBy(*keys).agg(
        *named_exprs(_salt="collect_set(_salt)", **aggregates)
    )
    return salted.join(
        totals.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that AQE does not coalesce small but compute-heavy rows into a few tasks."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def required_partitions(rows: DataFrame, n_rows: int) -> int:
    """Return the partition count that fits ``n_rows`` within the per-task limit, at least the session's shuffle partitions."""
    return max(
        math.ceil(n_rows / Limits.TASK_ROWS.of(rows)),
        get_shuffle_partitions(rows.sparkSession),
    )


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for about ``n_rows`` rows, counted after any later explode.

    AQE sizes partitions by compressed bytes, but sensor lines take many times that space in a hash table or sort.
    """
    return rows.repartition(required_partitions(rows, n_rows), *keys)


def repartition_skewed_keys(
    rows: DataFrame, sizes: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Apply ``repartition_by_row_count``, keeping small keys co-located and salting large ones by ``salt_columns``.

    ``n_rows`` in ``sizes`` sums to each key's row count after exploding. The salt is added as the ``part`` column.
    """
    key_sizes = Lookup.of(sizes.groupBy(*keys).agg(*named_exprs(_n_rows="sum(n_rows)")))
    n_salts = f"coalesce(_n_rows, 0) * {_PARTITIONS_PER_TASK} div {Limits.TASK_ROWS.of(rows)} + 1"
    salt_expr = f"pmod(xxhash64({', '.join(salt_columns)}), {n_salts}) AS part"
    n_rows = key_sizes.rows.selectExpr("coalesce(sum(_n_rows), 0)").first()[0]
    return repartition_by_row_count(
        key_sizes.join_to(rows, keys, "left").selectExpr(*rows.columns, salt_expr),
        n_rows,
        *keys,
        "part",
    )


def merge_runs(
    intervals: DataFrame, keys: Sequence[str], max_step: int = 1, **folds: Fold
) -> DataFrame:
    """Merge each key's disjoint intervals (``first`` to ``last``) into maximal runs, aggregating their columns.

    An interval extends a run if it starts at most ``max_step`` after the run ends. Runs are first merged within
    buckets, sized assuming one interval per step. Only the first and last run of each bucket are then merged
    across the key's buckets.
    """
    bucket_keys = [*keys, "_bucket"]
    window = over_clause(bucket_keys, ["first"])

    def merge_within_buckets(rows: DataFrame, arguments: dict[str, str]) -> DataFrame:
        aggregates = {
            name: f"{folds[name][0]}({argument})"
            for name, argument in arguments.items()
        }
        return (
            rows.selectExpr(
                "*",
                f"first - lag(last) {window} AS _step",
                f"lead(first) {window} IS NULL AS _is_last",
            )
            .selectExpr("*", f"count_if(_step > {max_step}) {window} AS _run")
            .groupBy(*bucket_keys, "_run")
            .agg(
                *named_exprs(
                    first="min(first)",
                    last="max(last)",
                    _is_last="bool_or(_is_last)",
                    **aggregates,
                )
            )
        )

    bucket_width = Limits.GROUP_ROWS.of(intervals) * max_step
    local_runs = merge_within_buckets(
        intervals.selectExpr("*", f"first div {bucket_width} AS _bucket"),
        {name: fold[1] for name, fold in folds.items()},
    )
    rebucketed = local_runs.withColumn(
        "_bucket", F.expr("if(_run = 0 OR _is_last, NULL, _bucket)")
    ).drop("_run", "_is_last")
    return merge_within_buckets(rebucketed, {name: name for name in folds}).select(
        *keys, "first", "last", *folds
    )
