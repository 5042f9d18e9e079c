"""Join a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.settings import Limits
from evenstep.workspace import materialize, get_shuffle_partitions

# Maximum number of keys to keep on the driver or treat as hot keys.
_SMALL_KEY_SET_LIMIT = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that uses a broadcast join if its measured size allows, and a salted join otherwise."""

    rows: DataFrame
    is_small: bool

    @staticmethod
    def of(df: DataFrame) -> "Lookup":
        """Materialize ``df`` and check its size against the broadcast threshold."""
        materialized = materialize(df)
        size_bytes = materialized.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        return Lookup(materialized, size_bytes <= Limits.BROADCAST_BYTES.of(df))

    def reshaped(self, *expressions: str) -> "Lookup":
        """Return a copy projected with ``expressions``, without measuring its size again."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def join_to(
        self, large_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``large_df`` to this lookup table. Supports inner joins and all left join types."""
        keys = list(keys)
        if self.is_small:
            return large_df.join(F.broadcast(self.rows), keys, how)
        # Salt only the hottest keys to limit row replication. Any other key is a tiny fraction of the table.
        max_rows = Limits.GROUP_ROWS.of(large_df)
        hot_key_counts = (
            large_df.groupBy(*keys)
            .count()
            .filter(f"count > {max_rows}")
            .orderBy(F.desc("count"))
            .limit(_SMALL_KEY_SET_LIMIT)
        )
        max_salt_expr = f"least(count div {max_rows}, {get_shuffle_partitions(large_df.sparkSession)}) AS _last_salt"
        hot_keys = F.broadcast(
            materialize(hot_key_counts.selectExpr(*keys, max_salt_expr))
        )
        left, right = (
            df.join(hot_keys, keys, "left").fillna({"_last_salt": 0})
            for df in (large_df, self.rows)
        )
        salted = left.selectExpr(
            *large_df.columns, "pmod(xxhash64(*), _last_salt + 1) AS _salt"
        )
        replicated = right.selectExpr(
            *self.rows.columns, "explode(sequence(0L, _last_salt)) AS _salt"
        )
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )


class KeySet:
    """The distinct rows of ``keys``, used to split a larger table into matched and unmatched rows."""

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys.distinct()
        collected = self._keys.limit(_SMALL_KEY_SET_LIMIT + 1).toArrow()
        is_small = (
            collected.num_rows <= _SMALL_KEY_SET_LIMIT
            and collected.nbytes <= Limits.BROADCAST_BYTES.of(keys)
        )
        self._fetched = collected if is_small else None
        self.is_empty = collected.num_rows == 0

    @cached_property
    def _lookup(self) -> Lookup:
        if self._fetched is None:
            return Lookup.of(self._keys)
        return Lookup(
            self._keys.sparkSession.createDataFrame(self._fetched, self._keys.schema),
            is_small=True,
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join). Small key sets push a folder filter down to the scan."""
        if self._fetched and ("folder_id", "bigint") in self._keys.dtypes:
            folder_ids = self._fetched["folder_id"].unique().to_pylist()
            df = df.filter(f"folder_id IN ({', '.join(map(str, folder_ids))})")
        return self._lookup.join_to(df, self._keys.columns, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        return self._lookup.join_to(df, self._keys.columns, "left_anti")
