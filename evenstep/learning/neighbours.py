"""Sort-based approximate k-nearest-neighbour join that finds the most similar walks from other subjects.

Each pass sorts the recordings along a Z-order curve through a randomly rotated and shifted feature space, and compares
every recording with a fixed number of its neighbours on the curve (after Zhang, Li and Jestes, 2012). The cost is
linear in the number of recordings, however tightly they cluster.

Each pass also splits the subjects into two groups (``team``), and recordings are only compared across groups. This
prevents a subject with many similar walks from filling its candidate windows with its own recordings.

With a fixed number of passes, recall drops as the archive grows. An exact search is therefore run for a sample of
recordings, and passes are added until recall on that sample is high enough.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenstep.columns import RECORDING_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import explode_literals, is_finite, named_exprs
from evenstep.operators.features import FEATURES
from evenstep.operators.groups import Groups, apply_per_group
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import over_clause, spread
from evenstep.workspace import materialize

# Z-order grid cells per m/s^2. Each dimension has 32 bits, with a random origin in the second quarter of that range.
_CELLS_PER_UNIT = 2**16

_MAX_WINDOW = 1024
_MAX_SEARCHES = 64
_N_PROBES = 400


def _z_order_key(n_passes: int, seed: int) -> Column:
    """Return the Z-order key of ``point`` for ``pass_no``, built by interleaving the bits of its grid coordinates."""
    rng = np.random.default_rng(seed)
    rotations = (
        np.linalg.qr(rng.normal(size=(n_passes, len(FEATURES), len(FEATURES)))).Q
        * _CELLS_PER_UNIT
    )
    shifts = rng.uniform(2**30, 2**31, size=(n_passes, len(FEATURES)))

    @F.arrow_udf("binary")
    def z_order(points: pa.Array, pass_nos: pa.Array) -> pa.Array:
        n, passes = len(points), pass_nos.to_numpy()
        coords = (
            np.einsum(
                "nij,nj->ni",
                rotations[passes],
                points.flatten().to_numpy().reshape(n, -1),
            )
            + shifts[passes]
        )
        bits = np.unpackbits(
            coords.clip(0, 2**32 - 1).astype(">u4").view(np.uint8)
        ).reshape(n, len(FEATURES), -1)
        return pa.array(
            map(bytes, np.packbits(bits.transpose(0, 2, 1)).reshape(n, -1)), pa.binary()
        )

    return z_order("point", "pass_no")


def _team_code(points: DataFrame, k: int, seed: int) -> Column:
    """Return a per-subject bitmask in which bit ``i`` is the subject's ``team`` in pass ``i``.

    The first ``k + 1`` subjects get distinct low bits, so each subject is placed opposite at least ``k`` others (or
    all of them, if there are fewer).
    """
    low_bits = F.pmod(F.xxhash64("folder_id", F.lit(seed)), F.lit(1 << k.bit_length()))
    for i, (subject_id,) in enumerate(
        points.select("folder_id").distinct().orderBy("folder_id").take(k + 1)
    ):
        low_bits = F.when(F.col("folder_id") == subject_id, i).otherwise(low_bits)
    return F.shiftleft(F.xxhash64(F.lit(seed), "folder_id"), k.bit_length()).bitwiseOR(
        low_bits
    )


def _rank_by_team(rows: DataFrame, passes: Groups) -> DataFrame:
    with_counts = passes.with_preceding(
        rows, ["position", "lot"], n_earlier=("sum", "1"), n_of_team_1=("sum", "team")
    )
    own_rank_expr = "if(team = 1, n_of_team_1, n_earlier - n_of_team_1)"
    return with_counts.selectExpr(
        "pass_no",
        "team",
        "id",
        "point",
        f"{own_rank_expr} AS own_rank",
        "n_earlier - own_rank AS rival_rank",
    )


def _pack_points(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    packed = rows.groupBy(*keys).agg(
        *named_exprs(members="collect_list(struct(id, point))")
    )
    return packed.selectExpr(
        *keys, f"members.id AS {prefix}ids", f"flatten(members.point) AS {prefix}points"
    )


def _search_candidates(
    points: DataFrame, k: int, n_passes: int, window: int, seed: int
) -> DataFrame:
    """Return the ``k`` nearest candidates (``other_id``, ``distance``) for each ``id`` in each pass."""

    def find_nearest_in_tile(
        ids: np.ndarray,
        points: np.ndarray,
        other_ids: np.ndarray,
        other_points: np.ndarray,
    ) -> Iterator[tuple]:
        query_vecs = points.reshape(len(ids), -1)
        other_vecs = other_points.reshape(len(other_ids), -1)
        origin = np.median(query_vecs, axis=0)
        n = min(k, len(other_vecs))
        partial_sq_dist = ((other_vecs - origin) ** 2).sum(axis=1) - 2 * (
            query_vecs - origin
        ) @ (other_vecs - origin).T
        top_idx = partial_sq_dist.argpartition(n - 1, axis=1)[:, :n]
        yield ids.repeat(n), other_ids[top_idx].ravel(), np.linalg.norm(
            other_vecs[top_idx] - query_vecs[:, None], axis=2
        ).ravel()

    points_by_pass = (
        points.withColumn("code", _team_code(points, k, seed))
        .withColumn("pass_no", F.expr(explode_literals(range(n_passes))))
        .selectExpr(
            "id",
            "point",
            "pass_no",
            "int(getbit(code, pass_no)) AS team",
            "xxhash64(folder_id, file_name) AS lot",
        )
        .withColumn("position", _z_order_key(n_passes, seed))
    )
    ranked = materialize(apply_per_group(points_by_pass, ["pass_no"], _rank_by_team))
    join_keys = ["pass_no", "team", "block"]
    blocks_expr = f"sequence(greatest(own_rank - {window // 2}, 0) div {window}, (own_rank + {window // 2}) div {window})"
    candidates = _pack_points(
        ranked.selectExpr("*", f"explode({blocks_expr}) AS block"), join_keys, "other_"
    )
    queries = ranked.selectExpr(
        "id",
        "point",
        "pass_no",
        "1 - team AS team",
        f"rival_rank div {window} AS block",
        f"own_rank div {window} AS tile",
    )
    tiles = Lookup.of(candidates).join_to(
        _pack_points(spread(queries, *join_keys, "tile"), [*join_keys, "tile"], ""),
        join_keys,
    )
    neighbours = flat_map_rows(
        tiles,
        [],
        find_nearest_in_tile,
        "id array<bigint>, other_id array<bigint>, distance array<double>",
    )
    return neighbours.selectExpr("inline(arrays_zip(id, other_id, distance))")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return (
        candidates.groupBy("id")
        .agg(
            *named_exprs(
                best=f"slice(sort_array(collect_set(struct(distance, other_id))), 1, {k})"
            )
        )
        .selectExpr("id", "posexplode(best) AS (i, found)")
        .selectExpr("id", "i + 1 AS place", "found.*")
    )


def _exact_kth_distances(points: DataFrame, k: int, seed: int) -> DataFrame:
    """For a sample of ids, compute the exact distance (``reach``) to the k-th nearest point in other folders."""
    probes = (
        points.orderBy(F.xxhash64(F.lit(seed), *RECORDING_KEYS))
        .select("id", "folder_id", "point")
        .take(_N_PROBES)
    )

    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(probes), k), np.inf)
        for batch in batches:
            folder_ids = batch["folder_id"].to_numpy(zero_copy_only=False)
            vectors = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            for probe_top_k, probe in zip(top_k, probes):
                distances = np.linalg.norm(
                    vectors[folder_ids != probe.folder_id] - probe.point, axis=1
                )
                probe_top_k[:] = np.partition(np.append(probe_top_k, distances), k - 1)[
                    :k
                ]
        ids = np.array([probe.id for probe in probes], np.int64)
        yield pa.record_batch({"id": ids.repeat(k), "reach": top_k.ravel()})

    return (
        points.select("folder_id", "point")
        .mapInArrow(compute_partition_top_k, "id bigint, reach double")
        .filter(is_finite("reach"))
        .selectExpr("*", f"row_number() {over_clause(['id'], ['reach'])} AS place")
        .filter(f"place <= {k}")
        .groupBy("id")
        .agg(*named_exprs(reach="max(reach)"))
    )


def find_nearest_neighbours(
    features: DataFrame,
    k: int = 5,
    n_passes: int = 12,
    window: int = 512,
    min_recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Find each recording's approximate ``k`` nearest neighbours in other folders (``other``, ``distance``, ``place``).

    Each pass compares a recording with up to ``2 * window`` candidates. Passes run in rounds of ``n_passes``, with a
    growing window, until recall@k on a sample of recordings reaches ``min_recall``.
    """
    if not k.bit_length() <= n_passes <= 64 or not min_recall < 1:
        raise ValueError(
            f"n_passes must be from {k.bit_length()} to 64, and min_recall below 1"
        )
    points = materialize(
        features.selectExpr(
            *RECORDING_KEYS,
            f"array({', '.join(FEATURES)}) AS point",
            "monotonically_increasing_id() AS id",
        )
    )
    probes = F.broadcast(materialize(_exact_kth_distances(points, k, seed)))
    recall_expr = F.expr("coalesce(avg(int(distance <= reach * (1 + 1e-9) + 1e-7)), 1)")
    neighbours = materialize(
        _select_top_k(_search_candidates(points, k, n_passes, window, seed), k)
    )
    for n_searches in count(1):
        if (
            recall := neighbours.join(probes, "id").agg(recall_expr).first()[0]
        ) >= min_recall:
            break
        if n_searches == _MAX_SEARCHES:
            raise RuntimeError(
                f"the recall is only {recall:.2f} after {n_searches * n_passes} passes"
            )
        window = max(window, min(4 * window, _MAX_WINDOW))
        new_candidates = _search_candidates(
            points, k, n_passes, window, seed + n_searches
        )
        neighbours = materialize(
            _select_top_k(neighbours.drop("place").unionByName(new_candidates), k)
        )
    neighbour_keys = points.selectExpr(
        "id AS other_id", f"struct({', '.join(RECORDING_KEYS)}) AS other"
    )
    with_keys = Lookup.of(neighbour_keys).join_to(
        neighbours.join(points, "id"), ["other_id"]
    )
    return with_keys.select(*RECORDING_KEYS, "place", "other", "distance")
