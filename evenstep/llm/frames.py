"""DataFrame helpers for checkpointing, skew-resistant joins and row numbering, and unique row keys."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.operators.skew import with_preceding, with_preceding_by_range
from evenstep.workspace import new_temp_path, get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writes_lock = threading.Lock()
# Per session: the number of active writes and the config value from before the first one started.
_active_writes: dict[SparkSession, tuple[int, str]] = {}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so it is restored only when the last thread exits."""
    with _writes_lock:
        n_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writes[spark] = n_writes + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writes_lock:
            if n_remaining := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = n_remaining, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so the result survives executor loss.

    The upstream shuffle files are no longer needed for recomputation, so Spark is told to remove them immediately.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def salt_expr(df: DataFrame, *columns: str) -> str:
    """Return SQL for a salt that hashes ``columns`` to distribute rows evenly across the shuffle partitions."""
    return f"pmod(xxhash64({', '.join(columns)}), {get_shuffle_partitions(df.sparkSession)})"


def salted_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_col: str,
    how: str = "inner",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a possibly skewed ``large_df`` to a lookup table with one row per join ``key``.

    Rows are salted by ``salt_col``. Each lookup row is replicated only for the salts its key uses, so rare keys add
    no overhead. ``large_df`` is read twice unless ``outline`` provides a cheaper source of those two columns.
    """
    salt = f"{salt_expr(large_df, salt_col)} AS _salt"
    replicated = (
        (large_df if outline is None else outline)
        .selectExpr(key, salt)
        .distinct()
        .join(lookup_df, key)
    )
    return (
        large_df.selectExpr("*", salt)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def with_slots(df: DataFrame, group_col: str, id_cols: Sequence[str]) -> DataFrame:
    """Add ``slot``, a zero-based row number per ``group_col``, in a pseudorandom order determined only by ``id_cols``.

    Each group is numbered in parallel across tasks, whatever its size. ``df`` is read twice.
    """
    sort_hash = f"shiftrightunsigned(xxhash64({', '.join(id_cols)}), 1)"
    bucket = f"shiftright({sort_hash}, {63 - get_shuffle_partitions(df.sparkSession).bit_length()})"
    return with_preceding(
        df, [group_col], [sort_hash, *id_cols], bucket, slot=("sum", "1")
    )


@dataclass(frozen=True)
class Keyed:
    """A table whose ``rows`` have a unique ``key``, with the original columns in a ``row`` struct to avoid name clashes.

    Keys preserve id order. Ids that are all unique and non-null are used as the keys. Otherwise, surrogate keys are
    assigned by sorting all rows by id (nulls last), then by content hash.
    """

    rows: DataFrame
    id_column: str
    is_renumbered: bool

    @staticmethod
    def of(
        df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
    ) -> "Keyed":
        """Eagerly check ``df`` for duplicate or null ids and assign unique keys."""
        packed = df.select(
            F.col(id_column).cast("long").alias("key"), F.struct("*").alias("row")
        )
        if (
            packed.groupBy("key").count().filter("count > 1 OR key IS NULL").count()
            == 0
        ):
            return Keyed(packed, id_column, is_renumbered=False)
        hashed = packed.selectExpr(
            "0 AS whole",
            "key AS id",
            f"xxhash64(row.{content_column}) AS content",
            "row",
        )
        numbered = with_preceding_by_range(
            hashed, ["whole"], ["id IS NULL", "id", "content"], key=("sum", "1")
        )
        return Keyed(
            store(numbered.select("key", "row"), "keyed"), id_column, is_renumbered=True
        )

    def texts(self) -> DataFrame:
        """Return the ``key`` and ``text`` of each document, replacing null text with an empty string."""
        return self.rows.selectExpr("key", "coalesce(string(row.text), '') AS text")

    def with_ids(self, result: DataFrame, *foreign_keys: str) -> DataFrame:
        """Map the ``key`` and ``foreign_keys`` columns of ``result`` back to the original ids."""
        columns = result.columns
        for name in (*foreign_keys, "key") if self.is_renumbered else ():
            ids = self.rows.selectExpr(
                f"key AS {name}", f"bigint(row.{self.id_column}) AS _id"
            )
            joined = salted_join(
                store(result, "keyed-result"), ids, name, "key", "left"
            )
            result = joined.withColumn(name, F.col("_id")).select(columns)
        return result.withColumnRenamed("key", self.id_column)
