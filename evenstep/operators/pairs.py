"""Build the recording catalog and pair left and right recordings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenstep.columns import FOLDER_KEYS, PAIR_KEYS, RECORDING_KEYS, SIDES
from evenstep.functions.names import with_name_parts
from evenstep.functions.sql import named_exprs
from evenstep.operators.chunks import label_chunks
from evenstep.operators.groups import Groups, apply_per_group
from evenstep.operators.layout import count_lines
from evenstep.operators.skew import over_clause
from evenstep.settings import STANDARD, Protocol
from evenstep.workspace import materialize

IS_PAIR = "(left IS NOT NULL AND right IS NOT NULL)"


def _is_candidate(protocol: Protocol) -> str:
    """Return a SQL predicate for pairing candidates: validly named recordings longer than the head trim."""
    return f"(side IS NOT NULL AND n_rows > {protocol.head_rows})"


def pair_number(protocol: Protocol) -> str:
    """Return a SQL expression for a recording's pair number, which is null if it cannot be paired."""
    return f"if({_is_candidate(protocol)}, {protocol.pairing}, NULL)"


def with_ordinal(
    df: DataFrame, folders: Groups, protocol: Protocol = STANDARD, part: str = "0"
) -> DataFrame:
    """Add the parsed file name fields and ``ordinal``, the rank by file name among candidates of a cohort and side.

    A recording may span several rows, numbered from 0 by ``part``.
    """
    is_candidate = _is_candidate(protocol)
    labelled = with_name_parts(df).selectExpr(
        "*", "concat_ws('_', side, cohort) AS _family", f"-{part} AS _part"
    )
    counted = folders.by("_family").with_preceding(
        labelled,
        ["file_name", "_part"],
        _earlier=("sum", f"int({is_candidate} AND _part = 0)"),
    )
    numbered = counted.selectExpr(
        "*", f"if({is_candidate}, int(_earlier + 1), NULL) AS ordinal"
    )
    return numbered.drop("_family", "_part", "_earlier")


def build_catalog(recordings: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Add ``side``, ``cohort``, ``trial`` and ``ordinal``. Expects one row per recording, with ``n_rows``."""
    return apply_per_group(
        recordings, FOLDER_KEYS, lambda df, folders: with_ordinal(df, folders, protocol)
    )


def side_struct_aggregates(*columns: str) -> dict[str, str]:
    """Return SQL aggregates ``left`` and ``right``, each a struct of that recording's ``file_name`` and ``columns``.

    If several files for one foot map to the same pair, the first by file name is used.
    """
    struct_expr = f"struct({', '.join(['file_name', *columns])})"
    return {
        name: f"min(if(side = '{side}' AND pair_no IS NOT NULL, {struct_expr}, NULL))"
        for name, side in SIDES.items()
    }


def match_sides(
    recordings: DataFrame,
    protocol: Protocol = STANDARD,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair of catalogued recordings, with each side's ``extra_columns`` as ``<column>_<side>``."""
    return (
        recordings.selectExpr("*", f"{pair_number(protocol)} AS pair_no")
        .groupBy(*FOLDER_KEYS, "cohort", "pair_no")
        .agg(*named_exprs(**side_struct_aggregates("trial", "n_rows", *extra_columns)))
        .filter(IS_PAIR)
        .selectExpr(
            *FOLDER_KEYS,
            "cohort",
            "pair_no",
            "left.file_name AS left_file",
            "right.file_name AS right_file",
            "left.trial = right.trial AS same_trial",
            "greatest(left.n_rows, right.n_rows) AS max_length",
            *(
                f"{side}.{column} AS {column}_{side}"
                for column in extra_columns
                for side in SIDES
            ),
        )
    )


def pair_recordings(
    recordings: DataFrame,
    protocol: Protocol = STANDARD,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``match_sides`` to recordings that have row counts but are not yet catalogued."""
    labelled = (
        build_catalog(recordings, protocol)
        if protocol.pairing == "ordinal"
        else with_name_parts(recordings)
    )
    return match_sides(labelled, protocol, extra_columns)


def find_pairs(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Find the recording pairs in ``samples``, reading only names and line numbers."""
    return pair_recordings(count_lines(samples), protocol)


def members(pairs: DataFrame, label_columns: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Unpivot each pair to one row per foot, with ``label_columns``, ``side`` and ``file_name``."""
    return pairs.selectExpr(
        *label_columns, "stack(2, 'L', left_file, 'R', right_file) AS (side, file_name)"
    )


def with_pair(
    chunks: DataFrame, pairs: DataFrame, label_columns: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the chunks of paired recordings, with their ``side`` and their pair's ``label_columns``."""
    return label_chunks(chunks, members(pairs, [*label_columns, "max_length"]))


def by_side(agg_expr: str, prefix: str = "") -> dict[str, str]:
    """Return the SQL aggregate ``agg_expr`` filtered to each side, keyed as ``<prefix>left`` and ``<prefix>right``."""
    return {
        f"{prefix}{name}": f"{agg_expr} FILTER (WHERE side = '{side}')"
        for name, side in SIDES.items()
    }


def find_rejects(lengths: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Return the exclusions from the analysis, with one row per recording, ``reason`` and ``axis``.

    ``lengths`` must contain the ``n_rows`` and ``length`` of every recording and axis.
    """
    recordings = lengths.groupBy(*RECORDING_KEYS).agg(
        *named_exprs(
            n_rows="max(n_rows)", short_axes="collect_set(if(length = 0, axis, NULL))"
        )
    )
    pair_window = over_clause(
        [*FOLDER_KEYS, "cohort", "pair_no", "if(pair_no IS NULL, file_name, NULL)"]
    )
    reasons = """if(side IS NULL, array(struct('bad_name' AS reason, 'all' AS axis)), concat(
        transform(short_axes, a -> struct('too_short' AS reason, a AS axis)),
        if(pair_no IS NOT NULL AND NOT is_paired, array(struct('unpaired' AS reason, 'all' AS axis)), array())))"""
    return (
        build_catalog(recordings, protocol)
        .selectExpr("*", f"{pair_number(protocol)} AS pair_no")
        .selectExpr(
            "*",
            *(
                f"{agg_expr} {pair_window} AS {name}"
                for name, agg_expr in side_struct_aggregates().items()
            ),
        )
        .selectExpr(
            "*",
            f"{IS_PAIR} AND file_name IN (left.file_name, right.file_name) AS is_paired",
        )
        .selectExpr(*RECORDING_KEYS, f"inline({reasons})")
    )


def sample_pairs(
    pairs: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Draw a uniform random sample of ``size`` pairs per stratum, deterministic for a given ``seed``.

    Pairs are ranked by a hash of their keys. Spark keeps only each task's top-ranked rows before the shuffle.
    """
    materialized = materialize(pairs)
    hash_expr = f"xxhash64({seed}, folder_id, cohort, pair_no)"
    sampled = materialized.selectExpr(
        "*", f"row_number() {over_clause(strata, [hash_expr, *PAIR_KEYS])} AS draw_no"
    ).filter(f"draw_no <= {size}")
    return sampled.join(
        materialized.groupBy(*strata).agg(*named_exprs(n_pairs="count(*)")),
        list(strata),
    )
