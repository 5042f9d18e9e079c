"""Skew-tolerant ranks, running totals and exact quantiles per key.

``apply_per_group`` counts the rows per key. Regular keys use plain window functions, which share one shuffle.
Skewed keys too large for one task are processed separately across several tasks, with the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from evenstep.functions.sql import double, double_array, named_exprs
from evenstep.operators.lookups import KeySet, Lookup
from evenstep.operators.skew import (
    Fold,
    aggregate_preceding,
    over_clause,
    with_preceding_by_range,
)
from evenstep.settings import Limits
from evenstep.workspace import materialize

_SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class Groups:
    """Per-key operations for groups that fit in one task."""

    keys: Sequence[str]

    def by(self, *extra_keys: str) -> "Groups":
        """Return a copy that also groups by ``extra_keys``."""
        return type(self)([*self.keys, *extra_keys])

    def with_totals(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Add a column for each aggregate function call, evaluated over the whole group."""
        return rows.selectExpr(
            "*",
            *(
                f"{expr} {over_clause(self.keys)} AS {name}"
                for name, expr in aggregates.items()
            ),
        )

    def with_preceding(
        self, rows: DataFrame, order_by: Sequence[str], **aggregates: Fold
    ) -> DataFrame:
        """Add running aggregates over the group's preceding rows, sorted by ``order_by``."""
        return rows.selectExpr(
            "*",
            *(
                f"{aggregate_preceding(agg, self.keys, order_by)} AS {name}"
                for name, agg in aggregates.items()
            ),
        )

    def with_median(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add the group's exact median of ``value``."""
        return self.with_totals(rows, **{name: f"percentile({value}, 0.5)"})


class SplitGroups(Groups):
    """``Groups`` operations for skewed keys that must be distributed across tasks."""

    def with_totals(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        return Lookup.of(
            rows.groupBy(*self.keys).agg(*named_exprs(**aggregates))
        ).join_to(rows, self.keys)

    def with_preceding(
        self, rows: DataFrame, order_by: Sequence[str], **aggregates: Fold
    ) -> DataFrame:
        return with_preceding_by_range(rows, self.keys, order_by, **aggregates)

    def with_median(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        return Lookup.of(
            exact_quantiles(rows, self.keys, value, **{name: 0.5})
        ).join_to(rows, self.keys)


def split_by_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups with at most ``max_rows`` rows and larger groups (``None`` if there are none).

    Unless ``counts`` provides the ``count`` per key, the keys are counted eagerly, so they should be cheap to read.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    skewed_keys = KeySet(counts.filter(f"count > {max_rows}").select(*keys))
    return (
        (rows, None)
        if skewed_keys.is_empty
        else (skewed_keys.outside(rows), skewed_keys.within(rows))
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which must process each key independently using the ``Groups`` passed to it."""
    regular_rows, skewed_rows = split_by_size(
        materialize(rows), keys, Limits.GROUP_ROWS.of(rows)
    )
    result = transform(regular_rows.repartition(*keys), Groups(keys))
    return (
        result
        if skewed_rows is None
        else result.unionByName(transform(skewed_rows, SplitGroups(keys)))
    )


def ranked_quantile(fraction: str) -> str:
    """Build a SQL aggregate for a quantile of distinct ``value`` rows with ``copies``, ``n_below`` and group size ``n``."""
    index = f"{fraction} * (n - 1)"
    low = f"max(if(n_below <= floor({index}), value, NULL))"
    high = f"min(if(n_below + copies > ceil({index}), value, NULL))"
    return f"{low} + ({high} - {low}) * (max({index}) % 1)"


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Return one row per key with the exact, linearly interpolated quantiles of ``value``, for very large groups.

    A sketch with a guaranteed rank error bounds each quantile. A second pass counts the values below the lower
    bound and keeps those within the bounds, so only a small fraction of each group is sorted.
    """
    rank_margin = 2 / _SKETCH_ACCURACY
    values = rows.selectExpr(*keys, f"double({value}) AS value")
    bound_fractions = [
        min(max(fraction + sign * rank_margin, 0), 1)
        for fraction in fractions.values()
        for sign in (-1, 1)
    ]
    sketches = values.groupBy(*keys).agg(
        *named_exprs(
            n="count(*)",
            borders=f"percentile_approx(value, {double_array(bound_fractions)}, {_SKETCH_ACCURACY})",
        )
    )
    # The margin covers the neighbouring ranks only in groups with several values per unit of sketch error.
    bound_exprs = ", ".join(
        f"{double(fraction)}, if(is_narrowed, borders[{2 * i}], double('-infinity')), "
        f"if(is_narrowed, borders[{2 * i + 1}], double('infinity'))"
        for i, fraction in enumerate(fractions.values())
    )
    bounds = sketches.selectExpr(
        "*", f"n > {4 * _SKETCH_ACCURACY} AS is_narrowed"
    ).selectExpr(
        *keys, "n", f"stack({len(fractions)}, {bound_exprs}) AS (fraction, low, high)"
    )
    counts = (
        Lookup.of(bounds)
        .join_to(values, keys)
        .filter("value <= high")
        .groupBy(
            *keys,
            "fraction",
            "n",
            *named_exprs(value="if(value < low, double('-infinity'), value)"),
        )
        .agg(*named_exprs(copies="count(*)"))
    )

    def count_below(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_preceding(df, ["value"], n_below=("sum", "copies"))

    ranked = apply_per_group(counts, [*keys, "fraction"], count_below)
    return (
        ranked.groupBy(*keys, "fraction")
        .agg(*named_exprs(quantile=ranked_quantile("fraction")))
        .groupBy(*keys)
        .agg(
            *named_exprs(
                **{
                    name: f"max(if(fraction = {double(f)}, quantile, NULL))"
                    for name, f in fractions.items()
                }
            )
        )
    )
