"""Deduplicate uploaded sensor CSV files and parse their contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.sql import finite_or
from evenstep.operators.skew import over_clause, spread
from evenstep.settings import Limits

SENSOR_SCHEMA = StructType(
    [
        StructField("time_text", StringType()),
        StructField("x_axis", FloatType()),
        StructField("y_axis", FloatType()),
        StructField("z_axis", FloatType()),
    ]
)

NOT_BLANK = r"btrim(line, ' \t') != ''"

# Stricter than Java's parser, which also accepts hexadecimal and suffixes such as 1.5f; loggers never write those.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_FIELD_PATTERN = r'(?:"[^"]*+"|[^,])*+'


def _split_lines_sql(text_expr: str) -> str:
    """Return SQL that splits ``text_expr`` into an array of non-blank lines."""
    without_bom = rf"regexp_replace({text_expr}, r'\A\x{{FEFF}}', '')"
    return (
        rf"filter(split(replace({without_bom}, '\r', '\n'), '\n'), line -> {NOT_BLANK})"
    )


def _parse_fields_sql(line_expr: str) -> str:
    """Return SQL that parses ``line_expr`` into a struct of the ``SENSOR_SCHEMA`` fields, all as strings."""
    string_schema = ", ".join(f"{name} string" for name in SENSOR_SCHEMA.names)
    # The CSV parser fails on lines with too many fields, so drop the unused trailing fields first.
    leading_fields = rf"regexp_extract({line_expr}, r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(SENSOR_SCHEMA) - 1}}}', 0)"
    return f"""from_csv(if(octet_length({line_expr}) > 1000, {leading_fields}, {line_expr}), '{string_schema}', map('escape', '"'))"""


def _parse_float_sql(field_expr: str) -> str:
    """Return SQL that parses ``field_expr`` as a float, or null if it is invalid. Overflow yields infinity."""
    return f"if({field_expr} RLIKE r'{_NUMBER_PATTERN}', try_cast({field_expr} AS float), NULL)"


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file, breaking ties by the highest ``upload_id``."""
    rank_sql = f"row_number() {over_clause(RECORDING_KEYS, ['uploaded_at DESC', 'upload_id DESC'])}"
    return (
        uploads.selectExpr("*", f"{rank_sql} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def split_lines(
    files: DataFrame, keep_cols: Sequence[str] = RECORDING_KEYS, rebalance: bool = True
) -> DataFrame:
    """Explode each ``csv_text`` into one row per non-blank ``line``, with a 1-based ``line_no``.

    A file with no lines is preserved as one row with ``line_no`` 0 and a null line. With ``rebalance``, lines are
    repartitioned in bounded batches, so that a large file is not parsed entirely by the task that read it.
    """
    batch_size = Limits.CHUNK_SIZE.of(files)
    batches = (
        files.selectExpr(*keep_cols, f"{_split_lines_sql('csv_text')} AS lines")
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, greatest(size(lines) - 1, 0), {batch_size})) AS skipped",
        )
        .selectExpr(
            *keep_cols, "skipped", f"slice(lines, skipped + 1, {batch_size}) AS lines"
        )
    )
    if rebalance:
        batches = spread(batches, *keep_cols, "skipped")
    numbered = batches.selectExpr("*", "posexplode_outer(lines) AS (i, line)")
    return numbered.selectExpr(
        *keep_cols, "coalesce(skipped + i + 1L, 0) AS line_no", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``SENSOR_SCHEMA`` columns. A missing or malformed field is null; others are unaffected."""
    time_col, *axis_cols = SENSOR_SCHEMA.names
    return (
        lines.selectExpr("*", f"{_parse_fields_sql('line')} AS fields")
        .selectExpr(
            *lines.columns,
            f"fields.{time_col}",
            *(f"{_parse_float_sql(f'fields.{axis}')} AS {axis}" for axis in axis_cols),
        )
        .withColumns({axis: F.expr(finite_or(axis)) for axis in axis_cols})
    )


def pack_files(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row with arrays for ``line_nos`` and each axis, using NaN for missing values.

    Parsing follows ``split_lines`` and ``parse_lines`` but happens within the row, so no regrouping is needed.
    """
    value_sql = f"coalesce({_parse_float_sql('field')}, float('NaN'))"
    parsed = files.selectExpr(
        *RECORDING_KEYS,
        f"transform({_split_lines_sql('csv_text')}, line -> {_parse_fields_sql('line')}) AS fields",
    )
    axis_exprs = (
        f"transform(fields.{column}, field -> {value_sql}) AS {axis}"
        for axis, column in AXIS_COLUMNS.items()
    )
    return parsed.selectExpr(
        *RECORDING_KEYS,
        "transform(fields, (own, i) -> i + 1L) AS line_nos",
        *axis_exprs,
    )


def parse_uploads(
    uploads: DataFrame, keep_cols: Sequence[str] = RECORDING_KEYS
) -> DataFrame:
    """Parse ``uploads`` into one row per sensor line."""
    return parse_lines(split_lines(uploads, keep_cols).filter("line IS NOT NULL")).drop(
        "line"
    )


def filter_non_empty_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that contain at least one non-blank line."""
    return uploads.filter(r"csv_text RLIKE r'\A\x{FEFF}?+[ \t\r\n]*+[^ \t\r\n]'")
