"""Build the text report for each subject."""

from pyspark.sql import DataFrame

from evenstep.columns import AXES

_DIRECTIONS = {
    "x": "forward and back",
    "y": "up and down",
    "z": "toward and away from the body",
}
_FINDINGS = {
    "symmetric": "no clear difference between the feet",
    "left": "the left foot may move more than the right",
    "right": "the right foot may move more than the left",
}

REPORT_TEXTS = {
    "title": "Gait symmetry report",
    "symmetric": "Verdict: symmetric",
    "message": "Your two feet move very much alike, which points to a well-balanced walk.",
    "asymmetric": "Verdict: asymmetric",
    "warning": "The recordings do not show that your two feet move alike.",
    **{
        f"{axis}_{finding}": f"Movement {direction}: {text}."
        for axis, direction in _DIRECTIONS.items()
        for finding, text in _FINDINGS.items()
    },
    "causes": "An uneven walk can come from an injury, from tight or unequal muscles, from the skeleton or from habit.",
    "advice": "Please see a doctor if ordinary walking hurts.",
    "closing": "End of report. This screening does not replace a medical examination.",
}

_AXIS_CODES = ", ".join(
    f"concat('{axis.lower()}_', finding_{axis.lower()})" for axis in AXES
)
_CODES = f"""if(is_symmetric,
    array('title', 'symmetric', 'message', 'closing'),
    array('title', 'asymmetric', 'warning', {_AXIS_CODES}, 'causes', 'advice', 'closing'))"""
_TEXTS = (
    f"map({', '.join(f'{code!r}, {text!r}' for code, text in REPORT_TEXTS.items())})"
)


def build_reports(verdicts: DataFrame) -> DataFrame:
    """Return one row per subject with the ``result``, the report's line ``codes`` and the rendered ``report``.

    Only asymmetric reports include per-axis findings. An inconclusive walk is reported as asymmetric.
    """
    return verdicts.selectExpr(
        "folder_id AS subject_id",
        "if(is_symmetric, 'symmetric', 'asymmetric') AS result",
        f"{_CODES} AS codes",
    ).selectExpr(
        "*", rf"array_join(transform(codes, code -> {_TEXTS}[code]), '\n') AS report"
    )


def report_lines(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per line, numbered from 1."""
    lines = reports.selectExpr("subject_id", "posexplode(codes) AS (i, code)")
    return lines.selectExpr(
        "subject_id", "i + 1 AS line_no", "code", f"{_TEXTS}[code] AS line_text"
    )
