"""Validation of uploads before ingestion into the archive."""

from pyspark.sql import DataFrame

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.names import IS_VALID_FILE_NAME
from evenstep.functions.sql import named_exprs
from evenstep.settings import STANDARD, Protocol
from evenstep.sources.uploads import (
    SENSOR_SCHEMA,
    get_latest_uploads,
    parse_lines,
    split_lines,
)

UPLOAD_KEYS = ("upload_id", "kind")

_N_FIELDS = """1 + if(contains(line, '"'),
    regexp_count(regexp_replace(line, '"[^"]*"', ''), ','),
    octet_length(line) - octet_length(replace(line, ',', '')))"""


def validate_uploads(uploads: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Return line counts and the first matching validation ``status`` for each upload, including superseded ones."""
    keys = [*RECORDING_KEYS, "upload_id"]
    columns = AXIS_COLUMNS.values()
    usable_count_exprs = (
        f"count_if({column} IS NOT NULL AND line_no > {protocol.head_rows})"
        for column in columns
    )
    line_counts = (
        parse_lines(split_lines(uploads, keys))
        .selectExpr("*", f"{_N_FIELDS} AS n_fields")
        .groupBy(*keys)
        .agg(
            *named_exprs(
                n_lines="count(line)",
                n_short=f"count_if(n_fields < {len(SENSOR_SCHEMA)})",
                n_long=f"count_if(n_fields > {len(SENSOR_SCHEMA)})",
                n_complete=f"count({', '.join(columns)})",
                n_usable=f"least({', '.join(usable_count_exprs)})",
            )
        )
    )
    latest_uploads = get_latest_uploads(uploads.drop("csv_text")).selectExpr(
        *UPLOAD_KEYS, "true AS is_current"
    )
    status = f"""CASE WHEN NOT {IS_VALID_FILE_NAME} THEN 'bad_name' WHEN n_lines = 0 THEN 'empty'
        WHEN n_complete = 0 THEN 'unreadable' WHEN n_usable < {protocol.min_values} THEN 'too_short' ELSE 'ok' END"""
    upload_stats = line_counts.join(latest_uploads, list(UPLOAD_KEYS), "left").fillna(
        {"is_current": False}
    )
    return upload_stats.selectExpr("*", f"{status} AS status").drop("n_usable")


def quarantine(uploads: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, unchanged except for an added ``status`` column."""
    return uploads.join(
        validation_results.filter("status != 'ok'").select(*UPLOAD_KEYS, "status"),
        list(UPLOAD_KEYS),
    )
