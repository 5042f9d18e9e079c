"""Partition documents into shards of roughly equal byte size, using the leaves of a k-d tree over their metadata.

Apart from a heavy point on its boundary, each shard covers a box in the metadata space, so readers filtering by
language, source or length range can skip most shards. Identical texts form a single weighted point, so duplicates never
span shards. All nodes on a tree level are split together, and only metadata is shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from evenstep.functions.sql import double, finite_or, named_exprs
from evenstep.llm.frames import Keyed, salted_join, store, with_slots
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import with_preceding
from evenstep.workspace import materialize

# Per-document overhead in a shard, in addition to the text.
_ROW_BYTES = 8
# A point is heavy if fewer than this many points of its size would fill a shard.
_HEAVY_PER_SHARD = 100


def _coordinate(value: Column, data_type: DataType) -> Column:
    """Convert a value to a coordinate. Numbers and timestamps keep their order; categorical values are hashed."""
    return (
        value
        if isinstance(data_type, NumericType | TimestampType)
        else F.xxhash64(value)
    ).cast("double")


def _scale_to_unit_cube(points: DataFrame, n_dimensions: int) -> DataFrame:
    """Min-max scale the points to the unit cube so that widths are comparable across dimensions."""
    values = [finite_or(f"point[{i}]") for i in range(n_dimensions)]
    lows, highs = (
        ", ".join(f"coalesce({agg_func}({value}), 0d)" for value in values)
        for agg_func in ("min", "max")
    )
    bounds = points.selectExpr(
        f"array({lows}) AS lows", f"array({highs}) AS highs"
    ).first()
    scaled = ", ".join(
        f"coalesce(try_divide({value} / 2 - {double(low / 2)}, {double(high / 2 - low / 2)}), 0d)"
        for value, low, high in zip(values, bounds.lows, bounds.highs)
    )
    return points.withColumn("point", F.expr(f"array({scaled})"))


def _find_oversized(
    points: DataFrame, total_size: int, n_shards: int
) -> tuple[list[int], int | None]:
    """Return the keys of oversized points, largest first, and the size above which a remaining point is heavy.

    A point is oversized if it exceeds the mean shard size after all larger points get dedicated shards. The threshold
    is None if no remaining point is heavy.
    """
    keys = []
    for key, size in (
        points.orderBy(F.desc("size"), "key").select("key", "size").take(n_shards - 1)
    ):
        if size <= (shard_size := total_size // (n_shards - len(keys))):
            return keys, (
                shard_size // _HEAVY_PER_SHARD
                if size > shard_size // _HEAVY_PER_SHARD
                else None
            )
        keys.append(key)
        total_size -= size
    return keys, None


def _split_tree_level(
    points: DataFrame, n_dimensions: int, heavy_size: int | None
) -> DataFrame:
    """Split every node on the current tree level. A node covers ``n_leaves`` shards starting at ``shard``.

    Each node is split at the weighted median of its widest dimension. An odd leaf count shifts the split
    proportionally, and each point goes to the side containing its midpoint. A point larger than ``heavy_size`` that
    spans the split would unbalance either side, so it goes right and later points shift to fill the gap. The median is
    exact: separate tasks sum the node's range partitions, and ties are broken by key.
    """
    widths = ", ".join(
        f"max(point[{i}]) - min(point[{i}])" for i in range(n_dimensions)
    )
    nodes = points.groupBy("shard").agg(
        *named_exprs(node_size="sum(size)", widths=f"array({widths})")
    )
    nodes = nodes.selectExpr(
        "shard", "node_size", "int(array_position(widths, array_max(widths))) AS widest"
    )
    projected = (
        Lookup.of(nodes)
        .join_to(points, ["shard"])
        .selectExpr("*", "element_at(point, widest) AS coordinate")
    )
    # Range partition boundaries are sampled, so materialize the partitions before anything depends on them.
    order_cols = ["coordinate", "key"]
    partitioned = projected.repartitionByRange("shard", *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    cumulative = with_preceding(
        materialize(partitioned), ["shard"], order_cols, "range", below=("sum", "size")
    )
    splits = cumulative.selectExpr(
        "*", "int(n_leaves div 2) AS n_left", "2BD * node_size * n_left AS cut"
    )
    if heavy_size is not None:
        spans_split = f"size > {heavy_size} AND 2BD * below * n_leaves < cut AND 2BD * (below + size) * n_leaves > cut"
        gaps = Lookup.of(
            splits.filter(spans_split).selectExpr(
                "shard", "below AS gap_start", "size AS gap"
            )
        )
        shifted = "CASE WHEN below = gap_start THEN node_size WHEN below > gap_start THEN below - gap ELSE below END"
        splits = gaps.join_to(splits, ["shard"], "left").withColumn(
            "below", F.expr(shifted)
        )
    splits = splits.selectExpr("*", "(2BD * below + size) * n_leaves < cut AS is_left")
    return splits.selectExpr(
        *points.drop("shard", "n_leaves").columns,
        "if(is_left, shard, shard + n_left) AS shard",
        "if(is_left, n_left, n_leaves - n_left) AS n_leaves",
    )


def _assign_leaf_shards(
    points: DataFrame, n_dimensions: int, total_size: int, n_shards: int
) -> DataFrame:
    """Assign each ``group`` a ``shard``. Oversized groups get the last shards, one each; the tree assigns the rest."""
    oversized, heavy_size = _find_oversized(points, total_size, n_shards)
    dedicated = [(key, n_shards - 1 - rank) for rank, key in enumerate(oversized)]
    dedicated = F.broadcast(
        points.sparkSession.createDataFrame(dedicated, "key long, shard int")
    )
    n_leaves = n_shards - len(oversized)
    tree_df = points.join(dedicated, "key", "left_anti") if oversized else points
    # A literal root shard id would be constant-folded out of the join between points and their node.
    tree_df = _scale_to_unit_cube(tree_df, n_dimensions).selectExpr(
        "*", "int(size < 0) AS shard", f"{n_leaves} AS n_leaves"
    )
    for _ in range((n_leaves - 1).bit_length()):
        tree_df = store(
            _split_tree_level(tree_df, n_dimensions, heavy_size), "shard-level"
        )
    leaves = tree_df.select("group", "shard")
    return (
        leaves.union(points.join(dedicated, "key").select("group", "shard"))
        if oversized
        else leaves
    )


def _assign_shard_slots(
    keyed: Keyed,
    dimensions: Sequence[str],
    n_shards: int | None,
    target_bytes: int | None,
    group_copies: bool,
) -> DataFrame:
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and either a positive n_shards or positive target_bytes"
        )
    row_schema = keyed.rows.schema["row"].dataType
    text = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    rows = keyed.rows.select(
        "key",
        (F.length(text).cast("long") + _ROW_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        # Hash collisions are harmless: the colliding texts just share a shard.
        (F.xxhash64(text) if group_copies else F.col("key")).alias("group"),
        F.array(
            *(
                _coordinate(F.col("row")[name], row_schema[name].dataType)
                for name in dimensions
            )
        ).alias("point"),
    )
    rows = store(rows, "shard-rows")
    points = rows.groupBy("group").agg(
        *named_exprs(size="sum(size)", point="min_by(point, key)", key="min(key)")
    )
    total_size = rows.agg(F.sum("size")).first()[0] or 0
    n_shards = n_shards or max(1, math.ceil(total_size / target_bytes))
    leaves = _assign_leaf_shards(
        store(points, "shard-points"), len(dimensions), total_size, n_shards
    )
    assignments = salted_join(rows, leaves, "group", "key").select(
        "key", "size", "text_crc32", "shard"
    )
    return with_slots(store(assignments, "shard-members"), "shard", ["key"])


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    group_copies: bool = True,
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and consecutive ``slot`` in that shard.

    Creates ``n_shards`` shards, or enough to keep the mean shard size within ``target_bytes``. A document's size is its
    UTF-8 byte length plus eight. Identical texts form one group, which uses the first document's metadata and is never
    split. If ``group_copies`` is false, each row is its own group. A group larger than the target shard size gets a
    dedicated shard. The other shards deviate from their mean size by at most about their largest group, and some may
    be empty if there are very few groups. Groups with identical metadata can go to different shards, so a skewed source
    cannot produce an oversized shard.

    Null text is treated as empty, a missing number as the minimum, and a null category as its own category. Duplicate
    rows and rows without an id each get a slot.
    """
    keyed = Keyed.of(docs)
    return keyed.with_ids(
        _assign_shard_slots(keyed, dimensions, n_shards, target_bytes, group_copies)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    group_copies: bool = True,
) -> None:
    """Shard as in ``assign_shards`` and write ``slot`` and ``document`` as Parquet to the new directory ``path``."""
    keyed = Keyed.of(docs)
    slots = _assign_shard_slots(
        keyed, dimensions, n_shards, target_bytes, group_copies
    ).select("key", "shard", "slot")
    sharded_docs = (
        Lookup.of(slots)
        .join_to(keyed.rows, ["key"])
        .selectExpr("shard", "slot", "row AS document")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
