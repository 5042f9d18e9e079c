"""Detect duplicate recordings, including copies with missing lines.

Recordings are compared only by joining on shared fingerprints, one per epoch (``stretch``). Three optimisations keep
that join close to the size of the final result:

* Token merging: epochs shared by exactly the same recordings are merged into one weighted *token*, so that two
  copies match once rather than once per epoch.
* Prefix filtering: each recording excludes its most frequent tokens while their total weight is below the match
  threshold. True matches still join on another token, and very common epochs do not generate candidate pairs.
* Tiling: the recordings sharing a token are hashed into tiles, which spreads a large group of copies over many tasks.
"""

from pyspark.sql import DataFrame

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.sql import named_exprs
from evenstep.operators.activity import LINES_PER_EPOCH, get_complete_lines
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import over_clause, spread
from evenstep.workspace import materialize

_TILE_SIZE = 256


def _set_hash(*columns: str) -> str:
    """Build a SQL aggregate for an order-independent 128-bit hash of a set of rows."""
    halves = (
        f"bit_xor(xxhash64({seed}, {', '.join(columns)})) AS half_{seed}"
        for seed in (1, 2)
    )
    return f"struct({', '.join(halves)})"


def fingerprints(samples: DataFrame) -> DataFrame:
    """Return each complete, non-constant epoch's ``recording`` and a ``token`` hashed from its line numbers and values."""
    columns = AXIS_COLUMNS.values()
    return (
        get_complete_lines(samples)
        .groupBy(*RECORDING_KEYS, "stretch")
        .agg(
            *named_exprs(
                counts=f"count(*) = {LINES_PER_EPOCH} AND ({' OR '.join(f'min({c}) < max({c})' for c in columns)})",
                token=_set_hash("line_no", *(f"{column} + 0d" for column in columns)),
            )
        )
        .filter("counts")
        .selectExpr(f"struct({', '.join(RECORDING_KEYS)}) AS recording", "token")
    )


def _shared_tokens(epoch_fingerprints: DataFrame) -> DataFrame:
    """Return one row per recording and merged token shared with another recording, with ``n_holders`` and ``weight``."""
    tokens = (
        epoch_fingerprints.groupBy("token")
        .agg(*named_exprs(n_holders="count(*)", holders=_set_hash("recording")))
        .filter("n_holders > 1")
        .groupBy("holders", "n_holders")
        .agg(*named_exprs(token="min(token)", weight="count(*)"))
    )
    return Lookup.of(tokens.drop("holders")).join_to(epoch_fingerprints, ["token"])


def _build_token_profiles(
    epoch_fingerprints: DataFrame, recording_tokens: DataFrame, min_shared: int
) -> DataFrame:
    """Return ``n_stretches`` and the excluded suffix tokens (``withheld``, rarest first) per recording with a shared token."""
    frequency_window = over_clause(["recording"], ["n_holders DESC", "token DESC"])
    suffix_tokens = (
        recording_tokens.selectExpr("*", f"row_number() {frequency_window} AS place")
        .filter(f"place <= {min_shared}")
        .selectExpr(
            "*", f"sum(weight) {frequency_window} < {min_shared} AS is_withheld"
        )
        .groupBy("recording")
        .agg(
            *named_exprs(
                withheld="sort_array(collect_list(struct(n_holders, token)) FILTER (WHERE is_withheld))"
            )
        )
    )
    return suffix_tokens.join(
        epoch_fingerprints.groupBy("recording").agg(
            *named_exprs(n_stretches="count(*)")
        ),
        "recording",
    )


def _find_candidate_pairs(prefix_tokens: DataFrame) -> DataFrame:
    """Return the recording pairs (``a_id``, ``b_id``) that share prefix tokens, with the total weight of those tokens."""
    tiled = prefix_tokens.selectExpr(
        "token",
        "weight",
        "id",
        f"n_holders div {_TILE_SIZE} AS last_tile",
        "pmod(xxhash64(id), last_tile + 1) AS own",
    ).selectExpr("*", "explode(sequence(0L, last_tile)) AS other")
    join_keys = ["token", "tile_a", "tile_b"]
    left = tiled.selectExpr(
        "token", "own AS tile_a", "other AS tile_b", "id AS a_id", "weight"
    )
    right = tiled.selectExpr("token", "other AS tile_a", "own AS tile_b", "id AS b_id")
    joined = spread(left, *join_keys).join(
        spread(right, *join_keys).hint("merge"), join_keys
    )
    deduplicated = joined.filter(
        "tile_a <= tile_b AND (tile_a < tile_b OR a_id < b_id)"
    )
    pair_keys = named_exprs(a_id="least(a_id, b_id)", b_id="greatest(a_id, b_id)")
    return deduplicated.groupBy(*pair_keys).agg(*named_exprs(offered="sum(weight)"))


def find_duplicates(samples: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find all recording pairs ``a`` < ``b`` with at least ``min_shared`` identical epochs at the same positions."""
    epoch_fingerprints = materialize(fingerprints(samples))
    recording_tokens = materialize(_shared_tokens(epoch_fingerprints))
    profiles = Lookup.of(
        _build_token_profiles(
            epoch_fingerprints, recording_tokens, min_shared
        ).selectExpr("*", "monotonically_increasing_id() AS id")
    )
    candidates = _find_candidate_pairs(
        profiles.join_to(recording_tokens, ["recording"]).filter(
            "NOT array_contains(withheld.token, token)"
        )
    )
    for alias in ("a", "b"):
        candidates = profiles.reshaped(
            f"id AS {alias}_id", f"struct(*) AS {alias}"
        ).join_to(candidates, [f"{alias}_id"])
    # All suffixes come from the frequent end of one global token order, so any shared token that is not in both
    # prefixes must be in the suffix that starts earlier.
    a_suffix_starts_first = (
        "size(b.withheld) = 0 OR get(a.withheld, 0) <= get(b.withheld, 0)"
    )
    probes = candidates.selectExpr(
        "least(a.recording, b.recording) AS earlier",
        "greatest(a.recording, b.recording) AS later",
        "least(a.n_stretches, b.n_stretches) AS n_stretches",
        "offered",
        f"if({a_suffix_starts_first}, b.recording, a.recording) AS recording",
        f"explode_outer(if({a_suffix_starts_first}, a.withheld.token, b.withheld.token)) AS token",
    )
    return (
        probes.join(recording_tokens, ["recording", "token"], "left")
        .groupBy("earlier", "later", "n_stretches", "offered")
        .agg(*named_exprs(n_shared="offered + coalesce(sum(weight), 0)"))
        .filter(f"n_shared >= {min_shared}")
        .selectExpr(
            "earlier AS a",
            "later AS b",
            "n_shared",
            "n_shared / n_stretches AS overlap_share",
        )
    )
