"""Versioned Parquet tables that store each change in its own directory, ``<path>/version=<n>``.

A version is committed once Spark writes its ``_SUCCESS`` marker, and rewriting a version overwrites the previous
attempt. Writes are therefore idempotent: rerunning an interrupted job neither loses nor duplicates rows. The cost of
a write depends only on its own size, and existing data is never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import over_clause
from evenstep.sources import keyed_files
from evenstep.workspace import materialize

# Index scans are pruned to the zones (ranges of 2**10 keys) containing a requested key, unless there are too many.
_ZONE_BITS = 10
_MAX_PUSHDOWN_ZONES = 64


def _covering_indexes(first_version: int, last_version: int) -> list[int]:
    """Return the index versions that together cover ``first_version`` through ``last_version``.

    As in a Fenwick tree, index n covers versions ``n & (n + 1)`` through n. The index is therefore compacted on write,
    and a history of n versions is covered by about log n directories, found without any directory listing.
    """
    index_versions = []
    while last_version >= first_version:
        index_versions.append(last_version)
        last_version = (last_version & last_version + 1) - 1
    return index_versions


def _build_pushdown_predicate(keys: DataFrame, column: str) -> str:
    """Build a range predicate on a bigint ``column`` that matches all ``keys`` and enables Parquet data skipping."""
    if (column, "bigint") not in keys.dtypes:
        return "true"
    zones = (
        keys.selectExpr(f"{column} & {-1 << _ZONE_BITS}")
        .distinct()
        .take(_MAX_PUSHDOWN_ZONES + 1)
    )
    range_predicates = (
        f"{column} >= {low} AND {column} <= {low + (1 << _ZONE_BITS) - 1}"
        for (low,) in zones
    )
    return (
        " OR ".join(["false", *range_predicates])
        if len(zones) <= _MAX_PUSHDOWN_ZONES
        else "true"
    )


class AppendTable:
    """A versioned, append-only table. ``key`` names its sort columns.

    With ``lookup`` columns, the table maintains an index from their values to row groups, so that ``part`` reads only
    the requested rows; ``n_fetched`` counts them. An indexed table's versions must be written in order, without gaps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        lookup: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.lookup = list(lookup)
        self._index = AppendTable(spark, f"{path}/index") if lookup else None
        self.n_fetched = spark.sparkContext.accumulator(0) if lookup else None
        self._schemas = {}

    def _complete(self, base_path: str) -> list[int]:
        marker_glob = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{base_path}/version=*/_SUCCESS"
        )
        statuses = (
            marker_glob.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
                marker_glob
            )
            or []
        )
        return sorted(
            int(status.getPath().getParent().getName().removeprefix("version="))
            for status in statuses
        )

    def _save(
        self, base_path: str, version: int, rows: DataFrame, **options: int | str
    ) -> None:
        writer = rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options).parquet(f"{base_path}/version={version}")
        self._schemas[base_path] = rows.schema

    def _files(self, base_path: str, versions: Sequence[int]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schemas[base_path])
            if base_path in self._schemas
            else self.spark.read
        )
        if self.lookup:
            reader = reader.options(**keyed_files.READ_OPTIONS)
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/version={n}" for n in versions)
        )

    def _load(self, base_path: str, versions: Sequence[int]) -> DataFrame:
        return keyed_files.unpack(self._files(base_path, versions))

    def _entries(self) -> DataFrame:
        """Read the latest snapshot and all versions written after it."""
        snapshot_versions = self._complete(f"{self.path}/snapshots")[-1:]
        newer_versions = [
            n
            for n in self.versions()
            if not snapshot_versions or n > snapshot_versions[0]
        ]
        if not snapshot_versions:
            return self._load(self.path, newer_versions)
        snapshot = self._load(f"{self.path}/snapshots", snapshot_versions)
        return (
            snapshot.unionByName(self._load(self.path, newer_versions))
            if newer_versions
            else snapshot
        )

    def _current(self, entries: DataFrame) -> DataFrame:
        return entries

    def _places(self, index_versions: Sequence[int]) -> DataFrame:
        return self._index._load(self._index.path, index_versions).drop("version")

    def _keys_of(self, version: int) -> DataFrame:
        return self._places([version]).filter(f"place = {version}").select(*self.lookup)

    def _fetch(self, keys: DataFrame, version: int) -> DataFrame:
        index = self._places(_covering_indexes(0, version)).filter(
            _build_pushdown_predicate(keys, self.lookup[0])
        )
        locations = index.join(keys, keys.columns, "left_semi").withColumnRenamed(
            "place", "version"
        )
        schema = self._files(self.path, [version]).drop("version").schema
        return keyed_files.fetch_row_groups(
            locations, self.path, schema, self.n_fetched
        )

    def _entries_of(self, keys: DataFrame, version: int) -> DataFrame:
        return keyed_files.unpack(self._fetch(keys, version))

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._complete(self.path)

    def folder_of(self, version: int) -> str:
        """Return the directory containing the files of ``version``."""
        return f"{self.path}/version={version}"

    def next_version(self) -> int:
        """Return the next version number, reusing that of an uncommitted write."""
        return max(self.versions(), default=-1) + 1

    def write(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as the given ``version``."""
        if self._index is None:
            self._save(self.path, version, rows)
            return
        self._save(
            self.path,
            version,
            keyed_files.pack(rows, self.lookup),
            **keyed_files.WRITE_OPTIONS,
        )
        location_exprs = (
            "version AS place",
            "_metadata.file_name AS file",
            "_metadata.row_index AS row_group",
        )
        locations = self._files(self.path, [version]).selectExpr(
            *self.lookup, *location_exprs
        )
        if indexes_to_merge := _covering_indexes(version & version + 1, version - 1):
            locations = locations.unionByName(self._places(indexes_to_merge))
        self._index.write(
            version, locations.hint("rebalance").sortWithinPartitions(*self.lookup)
        )

    def written(self, version: int) -> DataFrame:
        """Return the rows written in ``version``."""
        return self._load(self.path, [version]).drop("version")

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        if not self.versions():
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self._current(self._entries()).drop("version", "_is_marker")

    def part(self, keys: DataFrame, version: int) -> DataFrame:
        """Return the rows matching ``keys`` as of ``version``. ``keys`` has a subset of the lookup columns."""
        return self._current(self._entries_of(keys, version)).drop(
            "version", "_is_marker"
        )

    def touched_by(self, version: int, columns: Sequence[str] = ()) -> DataFrame:
        """Return the rows as of ``version`` for the keys it changed, matched on lookup ``columns`` (default: all)."""
        entries = self._load(self.path, [version])
        if version:
            keys = self._keys_of(version).select(*(columns or self.lookup))
            entries = entries.unionByName(self._entries_of(keys, version - 1))
        return self._current(entries).drop("version", "_is_marker")

    def packed_history(self, version: int) -> DataFrame:
        """Return the history through ``version`` of the keys it changed, in ``keyed_files.pack`` format.

        Earlier rows are materialized, so they are fetched only once even if the result is read several times.
        """
        new_rows = self._files(self.path, [version])
        return (
            new_rows.unionByName(
                materialize(self._fetch(self._keys_of(version), version - 1))
            )
            if version
            else new_rows
        )

    def compact(self) -> None:
        """Write the current state as one snapshot, sorted by key, which readers use instead of earlier versions."""
        version = self.versions()[-1]
        if version not in self._complete(f"{self.path}/snapshots"):
            rows = self._current(self._entries()).drop("version")
            self._save(
                f"{self.path}/snapshots",
                version,
                rows.orderBy(*self.key, F.xxhash64(*rows.columns)),
            )


class UpsertTable(AppendTable):
    """A versioned table that keeps the latest row for each ``key``."""

    def _current(self, entries: DataFrame) -> DataFrame:
        ranked = entries.selectExpr(
            "*", f"row_number() {over_clause(self.key, ['version DESC'])} AS _rank"
        )
        return ranked.filter("_rank = 1").drop("_rank")


class ReplaceTable(AppendTable):
    """A versioned table with any number of rows per ``key``, which a write can replace atomically."""

    def write(
        self, version: int, rows: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Write ``rows``, plus a tombstone that deletes the earlier rows of each key in ``replaced``."""
        entries = rows.withColumn("_is_marker", F.lit(False))
        if replaced is not None:
            tombstones = (
                replaced.select(*self.key)
                .distinct()
                .withColumn("_is_marker", F.lit(True))
            )
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        super().write(version, entries)

    def _current(self, entries: DataFrame) -> DataFrame:
        latest_tombstones = (
            entries.filter("_is_marker")
            .groupBy(*self.key)
            .agg(*named_exprs(_replaced_in="max(version)"))
        )
        rows = Lookup.of(latest_tombstones).join_to(
            entries.filter("NOT _is_marker"), self.key, "left"
        )
        return rows.filter("_replaced_in IS NULL OR version >= _replaced_in").drop(
            "_replaced_in"
        )
