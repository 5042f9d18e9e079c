"""Verifies links between candidate shingle sets by exact Jaccard similarity, without shuffling pairs of sets.

Likely matches form a family, which is split into small blocks. Each block is compared with itself and with the blocks
that share a signature with it. When a large group of blocks shares one signature, comparing all pairs is quadratic.
Such a group is therefore first partitioned, and a partition is *pruned* if its internal pairs need no verification:

* sets that are already connected cannot change the connected components. They are found iteratively: each block is
  compared with a few blocks of the largest neighboring partition, components are merged, and the next round compares
  only different components;
* when links must be counted, sets with a non-negative proximity score (``shell``) are so similar to the group's
  majority set that any two of them must be linked;
* outlier sets (``is_aloof``) have so many unique shingles that no two of them can be linked.

Finally, all remaining pairs are verified, so the rounds can save work but never miss a link.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.llm.arrays import Batches, run_lengths, run_starts
from evenstep.llm.components import find_component_roots
from evenstep.llm.frames import salt_expr, salted_join, store
from evenstep.operators.skew import spread, with_totals
from evenstep.settings import Limit

# Documents per verification block; a long document counts once per thousand shingles.
BLOCK_DOCUMENTS = Limit("spark.evenstep.llm.blockDocuments", 256)
# Blocks of one signature collected into a single row, and pairs handled by one replica of a block.
TILE_BLOCKS = Limit("spark.evenstep.llm.tileBlocks", 64)

_DOCUMENT_WEIGHT = "n_shingles div 1000 + 1"
_COLUMN_BATCH_SIZE = 4096
# Groups with more blocks than this are considered for pruning.
_LARGE_GROUP_BLOCKS = 8
# Factor by which the number of comparisons per block grows each round.
_FANOUT_GROWTH = 4
# Proximity score of a group's majority set. Retained scores range from this value down to its negative.
_CENTRE = 8

# Fields that record why a partition is pruned; all null if it is not.
_PRUNING_FIELDS = {
    "component": "long",
    "all_aloof": "boolean",
    "centre": "long",
    "shell": "long",
}
_NEEDS_VERIFICATION = """(own.component = other.component OR own.all_aloof AND other.all_aloof
    OR own.centre = other.centre AND own.shell + other.shell >= 0) IS NOT TRUE"""


@dataclass(frozen=True)
class _Division:
    """An assignment of sets to blocks. A *unit* is one unpruned block, or all consecutive blocks of a pruned partition.

    Attributes:
        places: each ``key`` with its ``block`` and ``unit``, and the ``first_block`` and ``n_blocks`` of its partition.
        holders: the units (``own``) of each shared ``signature``, with its total ``n_units`` and ``n_blocks``.
    """

    places: DataFrame
    holders: DataFrame

    @staticmethod
    def of(
        sets: DataFrame, postings: DataFrame, pruning_info: DataFrame | None = None
    ) -> "_Division":
        """Partition keys by ``pruning_info`` if present, else by family. Larger partitions get higher block numbers."""
        members = sets.select("key", "family", "n_shingles")
        members = (
            members
            if pruning_info is None
            else members.join(pruning_info, "key", "left")
        )
        null_cols = (
            f"cast(NULL AS {dtype}) AS {name}"
            for name, dtype in _PRUNING_FIELDS.items()
            if name not in members.columns
        )
        members = members.selectExpr("*", *null_cols).selectExpr(
            "*",
            "coalesce(all_aloof, coalesce(component, centre) IS NOT NULL) AS is_settled",
            "xxhash64(coalesce(component, family), component IS NULL, all_aloof IS NULL, shell) AS part",
        )
        assignments = with_totals(
            members, ["part"], salt_expr(sets, "key"), load=f"sum({_DOCUMENT_WEIGHT})"
        ).selectExpr(
            "key",
            "is_settled AND (shell < 0) IS NOT TRUE AS needs_no_look",
            f"(load - 1) div {BLOCK_DOCUMENTS.of(sets)} + 1 AS n_blocks",
            "shiftleft(bigint(log2(load)), 56) | shiftrightunsigned(part, 8) AS first_block",
            "first_block + if(key = family, 0L, pmod(xxhash64(key), n_blocks)) AS block",
            "if(needs_no_look, first_block, block) AS first",
            f"(first, if(needs_no_look, n_blocks, 1) AS size, first_block, n_blocks, {', '.join(_PRUNING_FIELDS)}) AS unit",
        )
        assignments = store(assignments.drop("first"), "places")
        units = (
            postings.select("key", "signature")
            .join(assignments, "key")
            .selectExpr("signature", "unit AS own")
            .distinct()
        )
        totals = {"n_units": "count(*)", "n_blocks": "sum(own.size)"}
        candidates = with_totals(
            units, ["signature"], salt_expr(sets, "own.first"), **totals
        ).filter("n_units > 1")
        return _Division(assignments, store(candidates, "signature-holders"))

    def spokes(self, reach: int) -> DataFrame:
        """Pair each large-group ``block`` with up to ``reach`` ``other`` blocks of the largest neighboring partition.

        If that partition is not pruned, all are paired with the same blocks, which become the core of a large
        component. A group is skipped if at most two blocks lie outside the hub unit, or if it has few blocks relative
        to ``reach``, since a round would gain nothing.
        """
        large_groups = self.holders.filter(
            f"n_blocks > {max(_LARGE_GROUP_BLOCKS, _FANOUT_GROWTH * reach)}"
        )
        rank = f"own.all_aloof IS NULL, own.n_blocks, shiftright(own.first, 56), xxhash64(own.first, {reach})"
        with_hub = with_totals(
            large_groups,
            ["signature"],
            salt_expr(large_groups, "own.first"),
            hub=f"max(({rank}, own AS unit))",
        )
        is_candidate = (
            f"own != other AND n_blocks > other.size + 2 AND {_NEEDS_VERIFICATION}"
        )
        by_unit = (
            with_hub.selectExpr("*", "hub.unit AS other")
            .filter(is_candidate)
            .groupBy("own")
        )
        start = f"other.first - other.first_block + pmod(xxhash64(block, {reach}), other.size)"
        offsets = f"sequence(0, least({reach}, other.n_blocks) - 1)"
        targets = f"explode(transform({offsets}, i -> other.first_block + ({start} + i) % other.n_blocks)) AS other"
        by_block = by_unit.agg(*named_exprs(other="max(hub).unit")).selectExpr(
            "other", f"{_explode_blocks('own')} AS block"
        )
        return by_block.selectExpr("block", targets).filter("block != other")

    def open_pairs(self) -> DataFrame:
        """Return the distinct (``block``, ``other``) pairs that share a signature and still need verification.

        Each signature's units are collected into tiles and paired by a self-join, so no row or task holds them all.
        """
        n_tiles = f"(n_units - 1) div {TILE_BLOCKS.of(self.holders)} + 1"
        tiles = self.holders.groupBy(
            "signature",
            *named_exprs(n=n_tiles, tile=f"pmod(xxhash64(own.first), {n_tiles})"),
        )
        tiles = tiles.agg(*named_exprs(units="sort_array(collect_list(own))"))
        rows = tiles.selectExpr(
            "signature", "tile AS row", "explode(sequence(0, n - 1)) AS column", "units"
        )
        columns = rows.selectExpr(
            "signature", "column AS row", "row AS column", "units AS others"
        )
        unit_pairs = (
            rows.join(columns, ["signature", "row", "column"])
            .select("units", "others")
            .distinct()
            .selectExpr("others", "explode(units) AS own")
            .selectExpr(
                "own",
                f"explode(filter(others, other -> own < other AND {_NEEDS_VERIFICATION})) AS other",
            )
            .distinct()
        )
        by_block = spread(
            unit_pairs.selectExpr("own", f"{_explode_blocks('other')} AS other"),
            "other",
            "own",
        )
        return by_block.selectExpr(f"{_explode_blocks('own')} AS block", "other")


def _explode_blocks(unit: str) -> str:
    return f"explode(sequence({unit}.first, {unit}.first + {unit}.size - 1))"


def _intersection_sizes(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute the pairwise intersection sizes between ``sets[left]`` and ``sets[right]``."""
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    doc_freq = run_lengths(hashes[order])
    set_idx = set_idx[np.repeat(doc_freq > 1, doc_freq)]
    doc_freq = doc_freq[doc_freq > 1]
    batch_idx, col_idx = np.divmod(
        np.repeat(np.arange(len(doc_freq)), doc_freq), _COLUMN_BATCH_SIZE
    )
    overlaps = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    for entries in np.split(np.arange(len(batch_idx)), run_starts(batch_idx)[1:]):
        incidence = np.zeros(
            (len(sets), min(len(doc_freq), _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[set_idx[entries], col_idx[entries]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_local_roots(keys: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest key in each key's connected component, given a symmetric ``adjacency`` matrix."""
    roots = keys
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        roots = next_roots
    return roots


def _verify_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``key``, ``n_links`` and smallest reachable key (``root``) of each linked set within each tile.

    A tile compares ``sets`` with ``other_sets``, or with themselves if there are no others.
    """

    def verify_tile(left_members: list[dict], right_members: list[dict]) -> np.ndarray:
        members = left_members + right_members
        sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
        keys, copies = (
            np.array([member[name] for member in members]) for name in ("key", "copies")
        )
        sizes = np.array([len(shingles) for shingles in sets])
        left = slice(len(left_members))
        right = slice(len(left_members) if right_members else 0, None)
        overlaps = _intersection_sizes(sets, left, right)
        unions = sizes[left, None] + sizes[right] - overlaps
        adjacency = np.zeros((len(sets), len(sets)), bool)
        adjacency[left, right] = (
            overlaps * threshold.denominator >= unions * threshold.numerator
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        return np.array([keys, adjacency @ copies, _find_local_roots(keys, adjacency)])[
            :, adjacency.any(axis=1)
        ]

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                verify_tile(left.as_py(), right.as_py() or [])
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(results)), ["key", "n_links", "root"])

    return tiles.select("sets", "other_sets").mapInArrow(
        verify_batches, "key long, n_links long, root long"
    )


def _links(
    sets: DataFrame, places: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify links within each unpruned block of ``places`` and across the materialized block ``pairs``."""
    by_block = sets.join(places.select("key", "block", "needs_no_look"), "key").groupBy(
        "block"
    )
    agg_exprs = named_exprs(
        sets="collect_list(struct(key, copies, shingles))",
        needs_no_look="min(needs_no_look)",
    )
    block_sets = store(by_block.agg(*agg_exprs), "shingle-blocks")
    # Replicate a block that appears in many pairs, once per tile of pairs.
    n_copies = f"count(*) div {TILE_BLOCKS.of(sets)} + 1"
    for side, other_side in (("block", "other"), ("other", "block")):
        with_counts = with_totals(
            pairs, [side], salt_expr(pairs, other_side), n_copies=n_copies
        )
        pairs = with_counts.selectExpr(
            *pairs.columns, f"pmod(xxhash64({other_side}), n_copies) AS {side}_copy"
        )
    pairs = store(pairs, "block-pairs")
    paired = salted_join(pairs, block_sets, "block", "block_copy")
    other_sets = block_sets.selectExpr("block AS other", "sets AS other_sets")
    # The larger block of a pair is joined last, so only the smaller one is shuffled once per pair.
    paired = salted_join(paired, other_sets, "other", "other_copy", outline=pairs)
    tiles = block_sets.filter("NOT needs_no_look").unionByName(
        paired, allowMissingColumns=True
    )
    return store(_verify_tiles(tiles, threshold), "links")


def majority_shingles(sample: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sampled sets."""
    shingles, counts = np.unique(np.concatenate(sample), return_counts=True)
    return shingles[2 * counts > len(sample)]


def proximity_score(
    shingles: np.ndarray, typical: np.ndarray, threshold: Fraction
) -> int:
    """Score a set's similarity to the ``typical`` set. Two sets whose scores sum to 0 or more are linked.

    Sets with a and b of the n typical shingles share at least a + b - n, and a link requires an overlap of
    t / (1 + t) times their combined size. The score is one set's contribution to that margin, scaled and rounded down.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    n_typical = len(np.intersect1d(shingles, typical, assume_unique=True))
    margin = (denominator + numerator) * (
        2 * n_typical - len(typical)
    ) - 2 * numerator * len(shingles)
    return _CENTRE * margin // max((denominator - numerator) * len(typical), 1)


def _score_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each member's proximity score (``shell``), dropping members too far from their ``centre``.

    The reference set for a ``centre`` is the majority set of the family's first block.
    """

    def compute_majority_sets(batches: Batches) -> Batches:
        for batch in batches:
            samples = (
                [np.frombuffer(packed, np.int64) for packed in sample.as_py()]
                for sample in batch["sample"]
            )
            yield pa.record_batch(
                {
                    "family": batch["family"],
                    "typical": [majority_shingles(s).tobytes() for s in samples],
                }
            )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            cols = (
                [np.frombuffer(packed.as_buffer(), np.int64) for packed in batch[n]]
                for n in ("shingles", "typical")
            )
            scores = pa.array(
                [
                    proximity_score(shingles, typical, threshold)
                    for shingles, typical in zip(*cols)
                ],
                pa.int64(),
            )
            yield pa.record_batch(
                [batch["key"], batch["family"], batch["copies"], scores], names
            )

    names = ["key", "centre", "copies", "shell"]
    samples = (
        members.filter("block = first_block")
        .groupBy("family")
        .agg(*named_exprs(sample="collect_list(shingles)"))
    )
    joined = salted_join(
        members,
        samples.mapInArrow(compute_majority_sets, "family long, typical binary"),
        "family",
        "key",
    )
    return joined.mapInArrow(
        score_batches, ", ".join(f"{name} long" for name in names)
    ).filter(f"shell >= {-_CENTRE}")


def _infer_links(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the links implied by proximity scores, counted per score, and each scored key's ``centre`` and ``shell``.

    Any key with an implied link is also linked to the smallest key with the top score, which thus connects them all.
    """
    scored = store(_score_members(members, threshold), "shells")
    score_groups = scored.groupBy("centre", "shell").agg(
        *named_exprs(size="sum(copies)", first="min(key)")
    )
    match_counts = (
        score_groups.select("centre", "shell")
        .join(score_groups.withColumnRenamed("shell", "other_shell"), "centre")
        .filter("shell + other_shell >= 0")
        .groupBy(*named_exprs(part="xxhash64(centre, shell)"))
        .agg(*named_exprs(n_partners="sum(size)", hub="max_by(first, other_shell)"))
    )
    partitioned = scored.selectExpr(
        "*", "xxhash64(centre, shell) AS part", "shell >= 0 AS is_settled"
    )
    count_row = "key, n_partners - if(is_settled, copies, 0), key"
    hub_edge = "greatest(key, hub), 0L, least(key, hub)"
    linked = store(
        salted_join(partitioned, match_counts, "part", "key"), "proven-links"
    )
    return linked.selectExpr(
        f"stack(2, {count_row}, {hub_edge}) AS (key, n_links, root)"
    ), scored.drop("copies")


def _pruning_fields_by_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Give a component its own partition once it fills a block. Smaller ones would only inflate the block count."""
    with_roots = members.select("key", "n_shingles", "all_aloof").join(
        roots, "key", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "key"))
    with_sizes = with_totals(
        with_roots, ["root"], salt_expr(members, "key"), load=f"sum({_DOCUMENT_WEIGHT})"
    )
    component = f"if(load >= {BLOCK_DOCUMENTS.of(members)}, root, NULL) AS component"
    return store(with_sizes.selectExpr("key", "all_aloof", component), "crowd-parts")


def _connect_components(
    members: DataFrame, postings: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Iteratively merge components by comparing blocks with hub blocks.

    Returns the ``root`` of each key that was connected to a smaller key, and the resulting pruning fields.
    """
    members = store(members, "crowds")
    postings = store(postings.join(members, "key", "left_semi"), "crowd-postings")
    roots = members.selectExpr("key", "key AS root").filter("false")
    pruning_info = members.select("key", "all_aloof")
    reach, n_merged = 1, 0
    while True:
        partitioning = _Division.of(members, postings, pruning_info)
        if (hub_pairs := store(partitioning.spokes(reach), "spokes")).isEmpty():
            return roots, pruning_info
        links = (
            _links(members, partitioning.places, hub_pairs, threshold)
            .filter("root < key")
            .select("key", "root")
        )
        roots = find_component_roots(links.union(roots))
        if n_merged == (n_merged := roots.count()):
            return roots, pruning_info
        pruning_info = _pruning_fields_by_component(members, roots)
        reach = reach * _FANOUT_GROWTH


def verify_links(
    sets: DataFrame, postings: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return rows of ``key``, a partial link count ``n_links``, and a reachable ``root`` no larger than the key.

    The rows define the exact connected components. If ``count_links``, a key's ``n_links`` also sum to the total
    ``copies`` of all other sets linked to it.

    Args:
        sets: a materialized table of ``key, family, copies, is_aloof, n_shingles, shingles``.
        postings: a materialized table of ``key`` and ``signature``, in which linked sets must share a signature.
    """
    partitioning = _Division.of(sets, postings)
    known_links = None
    if count_links:
        large_groups = partitioning.places.filter(f"n_blocks > {_LARGE_GROUP_BLOCKS}")
    else:
        hot_blocks = (
            partitioning.holders.filter(f"n_blocks > {_LARGE_GROUP_BLOCKS}")
            .selectExpr("own.first AS block")
            .distinct()
        )
        large_groups = partitioning.places.join(hot_blocks, "block")
    if large_groups.count():
        members = sets.join(large_groups, "key").selectExpr(
            "*", "nullif(is_aloof, false) AS all_aloof"
        )
        if count_links:
            known_links, scores = _infer_links(
                members.filter("NOT is_aloof"), threshold
            )
            pruning_info = scores.unionByName(
                members.filter("is_aloof").select("key", "all_aloof"),
                allowMissingColumns=True,
            )
        else:
            known_links, pruning_info = _connect_components(
                members.select(*sets.columns, "all_aloof"), postings, threshold
            )
        partitioning = _Division.of(sets, postings, pruning_info)
    links = _links(
        sets,
        partitioning.places,
        store(partitioning.open_pairs(), "open-pairs"),
        threshold,
    )
    return (
        links
        if known_links is None
        else links.unionByName(known_links, allowMissingColumns=True)
    )
