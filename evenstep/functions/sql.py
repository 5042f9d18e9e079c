"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenstep.columns import AXIS_COLUMNS
from evenstep.settings import ZERO_VARIANCE_THRESHOLD


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(number: float) -> str:
    """Format a double literal; without the suffix Spark would parse it as a decimal."""
    return f"{float(number)!r}d"


def double_array(numbers: Iterable[float]) -> str:
    """Format an array of double literals."""
    return f"array({', '.join(map(double, numbers))})"


def floor_div(number: str, divisor: int) -> str:
    """Build an exact integer floor division, which also rounds negative values down."""
    return f"(({number}) - pmod({number}, {divisor})) div {divisor}"


def explode_literals(values: Iterable[str | int]) -> str:
    """Build an ``explode`` expression that yields one row per literal in a short list."""
    return f"explode(array({', '.join(map(repr, values))}))"


def case_by_axis(values_by_axis: Mapping[str, str | float]) -> str:
    """Build a ``CASE`` that selects the expression or number for the row's ``axis``."""
    cases = (
        f"WHEN '{axis}' THEN {v if isinstance(v, str) else double(v)}"
        for axis, v in values_by_axis.items()
    )
    return f"CASE axis {' '.join(cases)} END"


def unpivot_axes(**templates: str) -> str:
    """Build a ``stack`` that unpivots to one row per ``axis``; ``{0}`` in a template is that axis's column name."""
    rows = (
        ", ".join(
            [f"'{axis}'", *(template.format(column) for template in templates.values())]
        )
        for axis, column in AXIS_COLUMNS.items()
    )
    return f"stack({len(AXIS_COLUMNS)}, {', '.join(rows)}) AS (axis, {', '.join(templates)})"


def pivot_axes(prefix: str, value: str) -> dict[str, str]:
    """Build aggregates that pivot one row per axis into the columns ``<prefix>_x`` to ``<prefix>_z``."""
    return {
        f"{prefix}_{axis.lower()}": f"max(if(axis = '{axis}', {value}, NULL))"
        for axis in AXIS_COLUMNS
    }


def is_finite(value: str) -> str:
    """Build a predicate that is true when ``value`` is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < float('infinity'), false)"


def finite_or(value: str, default: str = "NULL") -> str:
    """Build an expression that returns ``value`` if it is finite, and ``default`` otherwise."""
    return f"if({is_finite(value)}, {value}, {default})"


def zero_noise_variance(variance: str) -> str:
    """Build an expression that zeroes ``variance`` if it is within the rounding error of a constant signal."""
    return f"if({variance} < {double(ZERO_VARIANCE_THRESHOLD)}, 0d, {variance})"


def symmetry_index(left: str, right: str) -> str:
    """Build the difference of two non-negative values as a percentage of their mean; null if both are zero."""
    return f"200 * try_divide({left} - {right}, {left} + {right})"
