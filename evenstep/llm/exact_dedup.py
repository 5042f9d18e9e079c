"""Exact deduplication using composable polynomial fingerprints, verified by comparing texts chunk by chunk.

The fingerprint of bytes ``b`` is the sum of ``b[i] * base ** i`` modulo a prime. A chunk that starts at byte ``s``
contributes its own fingerprint times ``base ** s``, so the chunks of a large document can be hashed by different tasks
and summed in any order. Matching fingerprints only identify candidate duplicates: every chunk of a candidate is then
compared with the same chunk of the group's first document, so a hash collision never causes a text to be dropped.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.llm import WHITESPACE_CHARS
from evenstep.llm.arrays import Batches
from evenstep.llm.frames import Keyed, salt_expr, salted_join, store
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import spread, with_totals


@dataclass(frozen=True)
class FingerprintConfig:
    """Hash parameters: one polynomial per base, modulo a ``prime`` below 2 ** 31, over chunks of ``chunk_bytes``."""

    prime: int = 2**31 - 1
    bases: tuple[int, ...] = (742_938_285, 950_706_376, 1_226_874_159)
    chunk_bytes: int = 1 << 16

    def __post_init__(self) -> None:
        if not (1 < self.prime < 2**31 and 0 < self.chunk_bytes <= 2**24):
            raise ValueError("the sums over a chunk must fit in 64 bits")

    def powers(self) -> np.ndarray:
        """Return ``base ** i`` modulo ``prime`` for each base and each position in a chunk."""
        powers = np.ones((len(self.bases), 1), np.int64)
        while powers.shape[1] < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * self.shift(powers.shape[1])[:, None] % self.prime]
            )
        return powers

    def shift(self, n_bytes: int) -> np.ndarray:
        """Return the per-base multipliers that offset a fingerprint by ``n_bytes`` bytes."""
        return np.array([pow(base, n_bytes, self.prime) for base in self.bases])


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as empty. The regex skips single spaces."""
    return F.regexp_replace(
        F.coalesce(text.cast("string"), F.lit("")),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))",
        " ",
    )


def _split_into_chunks(
    texts: DataFrame, chunk_bytes: int, *extra_exprs: str
) -> DataFrame:
    """Normalise ``text`` and split it into one ``chunk`` per ``start`` offset. An empty text yields one empty chunk.

    ``extra_exprs`` are additional output columns, as SQL over the normalised ``bytes`` and ``start``.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    starts = (
        f"explode(sequence(0, greatest(length(bytes) - 1, 0), {chunk_bytes})) AS start"
    )
    return (
        texts.select(
            *other_cols,
            normalise_whitespace(F.col("text")).cast("binary").alias("bytes"),
        )
        .selectExpr("*", starts)
        .selectExpr(
            *other_cols,
            "start",
            f"substring(bytes, start + 1, {chunk_bytes}) AS chunk",
            *extra_exprs,
        )
    )


def fingerprints(
    texts: DataFrame, config: FingerprintConfig, with_sha256: bool = False
) -> DataFrame:
    """Compute ``n_bytes``, ``fingerprint`` and optionally a binary ``sha256`` for the ``text`` of each ``key``.

    Each text is normalised once for all three. Only multi-chunk texts are shuffled.
    """

    def hash_chunks(batches: Batches) -> Batches:
        powers = config.powers()
        for batch in batches:
            terms, lengths = [], []
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                coeffs = np.frombuffer(chunk.as_buffer(), np.uint8).astype(np.int64)
                terms.append(
                    powers[:, : len(coeffs)]
                    @ coeffs
                    % config.prime
                    * config.shift(start)
                    % config.prime
                )
                lengths.append(len(coeffs))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_bytes": lengths,
                    "terms": terms,
                    "sha256": batch["sha256"],
                }
            )

    is_long = F.octet_length("text") > config.chunk_bytes
    sha256 = f"if({with_sha256} AND start = 0, unhex(sha2(bytes, 256)), NULL) AS sha256"
    short_df, long_df = (
        _split_into_chunks(texts.filter(condition), config.chunk_bytes, sha256)
        for condition in (~is_long, is_long)
    )
    hashed = short_df.unionByName(spread(long_df, "key", "start")).mapInArrow(
        hash_chunks, "key long, n_bytes long, terms array<long>, sha256 binary"
    )
    sums = ", ".join(
        f"sum(terms[{i}]) % {config.prime}" for i in range(len(config.bases))
    )
    return hashed.groupBy("key").agg(
        *named_exprs(
            n_bytes="sum(n_bytes)", fingerprint=f"array({sums})", sha256="max(sha256)"
        )
    )


def _find_hash_collisions(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of ``candidates`` whose text differs from that of ``keep_id``, comparing chunk by chunk."""
    chunks = _split_into_chunks(
        Lookup.of(candidates).join_to(texts, ["key"]), chunk_bytes
    )
    chunks = store(
        chunks.selectExpr("key", "struct(keep_id, start) AS place", "chunk"),
        "nominated-chunks",
    )
    canonical_chunks = chunks.filter("key = place.keep_id").selectExpr(
        "place", "chunk AS expected"
    )
    pairs = salted_join(
        chunks.filter("key != place.keep_id"), canonical_chunks, "place", "key"
    )
    return pairs.filter("chunk != expected").select("key").distinct()


def _group_duplicates(
    texts: DataFrame, hashes: DataFrame, config: FingerprintConfig
) -> DataFrame:
    """Map each ``key`` to the ``keep_id`` of its duplicate group, regrouping hash collisions until none remain."""
    unresolved, resolved = hashes.drop("sha256"), []
    while True:
        grouped = with_totals(
            unresolved,
            ["n_bytes", "fingerprint"],
            salt_expr(texts, "key"),
            keep_id="min(key)",
            n_nominees="count(*)",
        )
        grouped = store(grouped, "fingerprint-groups")
        candidates = grouped.filter("n_nominees > 1").select("key", "keep_id")
        collisions = store(
            _find_hash_collisions(texts, candidates, config.chunk_bytes), "collisions"
        )
        resolved.append(
            grouped.join(collisions, "key", "left_anti").select("key", "keep_id")
        )
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        unresolved = grouped.join(collisions, "key", "left_semi").select(
            unresolved.columns
        )


def find_exact_duplicates(
    docs: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    with_sha256: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are duplicates if they are identical after whitespace normalisation; null equals empty. Exactly one row per
    group is kept: the one with the smallest id (nulls last), even if that row is itself repeated.
    ``with_sha256`` adds ``text_sha256``, the lowercase hex digest of the normalised text.
    """
    keyed = Keyed.of(docs.select("doc_id", "text"))
    texts = keyed.texts()
    hashes = store(fingerprints(texts, config, with_sha256), "fingerprints")
    groups = with_totals(
        _group_duplicates(texts, hashes, config),
        ["keep_id"],
        salt_expr(docs, "key"),
        group_size="count(*)",
    )
    groups = groups.selectExpr("key", "keep_id", "group_size", "key = keep_id AS kept")
    if with_sha256:
        groups = groups.join(
            hashes.selectExpr("key", "lower(hex(sha256)) AS text_sha256"), "key"
        )
    return keyed.with_ids(groups, "keep_id")


def drop_exact_duplicates(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, unchanged and with all their columns."""
    keyed = Keyed.of(docs)
    hashes = store(fingerprints(keyed.texts(), config), "fingerprints")
    duplicates = (
        _group_duplicates(keyed.texts(), hashes, config)
        .filter("key != keep_id")
        .select("key")
    )
    return (
        Lookup.of(duplicates).join_to(keyed.rows, ["key"], "left_anti").select("row.*")
    )
