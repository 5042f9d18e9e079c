"""Track each folder's verdict history as its files are uploaded and replaced."""

from pyspark.sql import DataFrame

from evenstep.columns import AXES, FOLDER_KEYS, RECORDING_KEYS
from evenstep.functions.sql import floor_div, named_exprs
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import over_clause
from evenstep.operators.slices import sliced_chunks
from evenstep.operators.symmetry import axis_findings, compare_slices, verdicts
from evenstep.settings import STANDARD, Protocol
from evenstep.sources.sinks import save_table
from evenstep.sources.uploads import parse_lines, split_lines
from evenstep.workspace import new_temp_path

_FINDINGS = [f"finding_{axis.lower()}" for axis in AXES]
_UTC_DAY = (
    f"date_from_unix_date(int({floor_div('unix_micros(uploaded_at)', 86_400_000_000)}))"
)


def _get_effective_days(uploads: DataFrame) -> DataFrame:
    """Return each ``upload_id`` with its folder (``owner``) and the folder's upload ``days`` on which it is in effect."""
    dated = uploads.selectExpr(
        *RECORDING_KEYS, "upload_id", "uploaded_at", f"{_UTC_DAY} AS day"
    )
    folder_days = Lookup.of(
        dated.groupBy(*FOLDER_KEYS).agg(*named_exprs(days="collect_set(day)"))
    )
    with_next_day = dated.selectExpr(
        "*",
        f"lead(day) {over_clause(RECORDING_KEYS, ['uploaded_at', 'upload_id'])} AS next_day",
    )
    days_expr = (
        "filter(days, own -> own >= day AND (own >= next_day) IS NOT TRUE) AS days"
    )
    effective_days = folder_days.join_to(with_next_day, FOLDER_KEYS).selectExpr(
        "upload_id", "folder_id AS owner", days_expr
    )
    return effective_days.filter("size(days) > 0")


def daily_verdicts(uploads: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Compute each folder's verdict at the end of every ``day`` on which it received an upload. Upload ids must be unique.

    Each upload is parsed and filtered once. Only its slice variances are replicated across its effective days.
    """
    effective_days = Lookup.of(_get_effective_days(uploads))
    effective_uploads = effective_days.join_to(
        uploads, ["upload_id"], "left_semi"
    ).drop("folder_id")
    # Keep an empty upload's single blank line, so that a day with no other data still gets a verdict.
    lines = parse_lines(
        split_lines(effective_uploads.withColumnRenamed("upload_id", "folder_id"))
    ).drop("line", "time_text")
    sliced = sliced_chunks(
        save_table(lines, new_temp_path(uploads.sparkSession, "upload-lines")), protocol
    )
    by_day = effective_days.join_to(
        sliced.withColumnRenamed("folder_id", "upload_id"), ["upload_id"]
    ).selectExpr(
        "explode(transform(days, day -> struct(owner, day))) AS folder_id",
        "* EXCEPT (upload_id, owner, days)",
    )
    verdicts_by_day = verdicts(
        axis_findings(compare_slices(by_day, protocol), protocol), protocol
    )
    return verdicts_by_day.selectExpr(
        "folder_id.owner AS folder_id", "folder_id.day", "* EXCEPT (folder_id)"
    )


def verdict_versions(verdicts_by_day: DataFrame) -> DataFrame:
    """Collapse runs of ``daily_verdicts`` with equal outcome and findings into SCD Type 2 rows, [``valid_from``, ``valid_to``)."""
    state = f"struct(outcome, {', '.join(_FINDINGS)})"
    day_window = over_clause(FOLDER_KEYS, ["day"])
    changes = verdicts_by_day.selectExpr(
        "*", f"{state} IS DISTINCT FROM lag({state}) {day_window} AS is_new"
    ).filter("is_new")
    return changes.selectExpr(
        *FOLDER_KEYS,
        f"row_number() {day_window} AS version_no",
        "day AS valid_from",
        f"lead(day) {day_window} AS valid_to",
        "n_pairs",
        "outcome AS result",
        *_FINDINGS,
    )
