"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with token combinations.

1. Deduplicate identical shingle sets, keeping the first document as the representative.
2. Count shingle frequencies across the corpus to order each set and assign shingles to frequency classes.
3. Index each set by its prefix signatures (see ``shingles``).
4. Verify sets that share a signature in small blocks, which spreads a near-duplicate cluster over many tasks. Large
   groups are verified in rounds that skip already connected sets (see ``verification``).
5. Compute connected components from the links.

Shingles are compared as 64-bit hashes. Candidates, posting lists and matches are never capped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.llm.arrays import Batches, as_binaries, blocks
from evenstep.llm.buckets import CELL_SCHEMA, Buckets, BucketReader
from evenstep.llm.components import find_component_roots
from evenstep.llm.frames import Keyed, salt_expr, salted_join, store
from evenstep.llm.shingles import has_low_overlap, prefix_signatures, shingle_sets
from evenstep.llm.verification import verify_links
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import with_totals

# A shingle is hot if it makes up at least 1 / _MAX_HOT_SHINGLES of all shingles, counting only the blocks in which it
# occurs at least _HOT_BLOCK_THRESHOLD times. There can therefore be at most _MAX_HOT_SHINGLES hot shingles.
_HOT_BLOCK_THRESHOLD = 4
_MAX_HOT_SHINGLES = 1 << 21


@dataclass(frozen=True)
class Similarity:
    """Settings that determine when two documents are linked as near duplicates.

    Attributes:
        shingle_words: the number of words per shingle.
        threshold: the minimum Jaccard similarity (intersection over union) for a link, inclusive.
        class_bounds: the frequency cutoffs at which shingles are indexed in pairs, triples and so on. They affect the
            number of candidates, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_bounds: tuple[int, ...] = (16, 1024)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.exact_threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and at most at 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that ties are resolved with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _profile_documents(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each document's ``n_shingles`` and set ``digest``, plus separate rows for shingles frequent in a block."""

    def profile_batches(batches: Batches) -> Batches:
        for block in blocks(batches, "text"):
            hashes, sizes = shingle_sets(block["text"], n_words)
            digests = [
                xxhash.xxh3_128_digest(shingle_set.as_buffer())
                for shingle_set in as_binaries(hashes, sizes)
            ]
            distinct, counts = np.unique(hashes, return_counts=True)
            is_frequent = counts >= _HOT_BLOCK_THRESHOLD
            sets = pa.table(
                {"key": block["key"], "n_shingles": sizes, "digest": digests}
            )
            frequent = pa.table(
                {"shingle": distinct[is_frequent], "frequency": counts[is_frequent]}
            )
            yield from pa.concat_tables(
                [sets, frequent], promote_options="default"
            ).to_batches()

    return texts.mapInArrow(
        profile_batches,
        "key long, n_shingles long, digest binary, shingle long, frequency long",
    )


def _shared_shingles(
    texts: DataFrame, n_words: int, hot: pa.Table, buckets: Buckets
) -> DataFrame:
    """Return (key, shingle, frequency) cells, bucketed by key, for shingles that occur in more than one document.

    Hot shingles already have a frequency and go directly to their document's bucket, which avoids skew when counting.
    Hashes are truncated to a bucket id plus 32 bits; a collision only adds a candidate.
    """

    def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
        return hashes % (buckets.count << 32)

    hot_counts = (
        pd.Series(hot["frequency"].to_numpy())
        .groupby(truncate_hashes(hot["shingle"].to_numpy()))
        .sum()
    )
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        (hot_counts.index, np.append(hot_counts.to_numpy(), 0))
    )

    def partition_shingles(batches: Batches) -> Batches:
        hot_shingles, hot_frequencies = hot_broadcast.value
        for block in blocks(batches, "text"):
            hashes, sizes = shingle_sets(block["text"], n_words)
            keys = block["key"].to_numpy()
            shingle = truncate_hashes(hashes)
            frequency = hot_frequencies[hot_shingles.get_indexer(shingle)]
            bucket = np.where(
                frequency > 0, np.repeat(buckets.of(keys), sizes), shingle >> 32
            )
            yield buckets.deal(bucket, np.repeat(keys, sizes), shingle, frequency)

    def count_shingles(_: int, reader: BucketReader) -> Batches:
        key, shingle, frequency = reader.whole(3)
        distinct, counts = np.unique(shingle[frequency == 0], return_counts=True)
        frequency += np.append(counts[counts > 1], 0)[
            pd.Index(distinct[counts > 1]).get_indexer(shingle)
        ]
        key, shingle, frequency = (
            field[frequency > 0] for field in (key, shingle, frequency)
        )
        yield buckets.deal(buckets.of(key), key, shingle, frequency)

    return buckets.delivered(
        buckets.each(
            count_shingles,
            CELL_SCHEMA,
            buckets.delivered(texts.mapInArrow(partition_shingles, CELL_SCHEMA)),
        )
    )


def _index(
    unique_sets: DataFrame,
    shared_shingles: DataFrame,
    config: Similarity,
    buckets: Buckets,
) -> DataFrame:
    """Build an inverted index with one row per ``key`` and ``signature``. ``is_aloof`` flags low-overlap sets."""

    def partition_sizes(batches: Batches) -> Batches:
        for batch in batches:
            keys = batch["key"].to_numpy()
            yield buckets.deal(buckets.of(keys), keys, batch["n_shingles"].to_numpy())

    def compute_signatures(_: int, reader: BucketReader) -> Batches:
        keys, sizes = reader.whole(2)
        key, shingle, frequency = reader.whole(3)
        set_idx = pd.Index(keys).get_indexer(key)
        matched = (field[set_idx >= 0] for field in (set_idx, shingle, frequency))
        signature_set_idx, signature = prefix_signatures(
            sizes, *matched, config.exact_threshold, config.class_bounds
        )
        is_low_overlap = has_low_overlap(
            sizes,
            np.bincount(set_idx[set_idx >= 0], minlength=len(keys)),
            config.exact_threshold,
        )
        yield pa.record_batch(
            {
                "key": keys[signature_set_idx],
                "signature": signature,
                "is_aloof": is_low_overlap[signature_set_idx],
            }
        )

    sizes = buckets.delivered(
        unique_sets.select("key", "n_shingles").mapInArrow(partition_sizes, CELL_SCHEMA)
    )
    return buckets.each(
        compute_signatures,
        "key long, signature long, is_aloof boolean",
        sizes,
        shared_shingles,
    )


def _candidate_sets(
    texts: DataFrame, postings: DataFrame, unique_sets: DataFrame, n_words: int
) -> DataFrame:
    """Return ``shingles``, ``copies`` and ``family`` for each ``key`` that shares a signature with another.

    ``family`` groups sets by the smallest key found under any of their signatures.
    """

    def compute_shingles(batches: Batches) -> Batches:
        for block in blocks(batches, "text"):
            shingles = as_binaries(*shingle_sets(block["text"], n_words))
            yield block.drop_columns("text").append_column("shingles", shingles)

    families = Lookup.of(
        postings.groupBy("key", "is_aloof")
        .agg(F.min("first").alias("family"))
        .join(unique_sets, "key")
    )
    candidates = families.join_to(texts, ["key"]).select(
        "key", "family", "copies", "is_aloof", "n_shingles", "text"
    )
    schema = "key long, family long, copies long, is_aloof boolean, n_shingles long, shingles binary"
    return candidates.mapInArrow(compute_shingles, schema)


def _similarity_join(
    texts: DataFrame, config: Similarity, count_links: bool
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each (``key``, ``text``) row."""
    n_words = config.shingle_words
    salt = salt_expr(texts, "key")
    profile = store(_profile_documents(texts, n_words), "shingle-profile")
    sets = profile.where("n_shingles > 0").select("key", "n_shingles", "digest")
    members = store(
        with_totals(sets, ["digest"], salt, leader="min(key)", copies="count(*)").drop(
            "digest"
        ),
        "sets",
    )
    unique_sets = members.where("key = leader").drop("leader")

    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = (
        profile.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    hot = frequent.where(
        F.col("frequency") >= math.ceil(total_shingles / _MAX_HOT_SHINGLES)
    ).toArrow()
    buckets = Buckets.for_records(total_shingles, texts)
    index = store(
        _index(
            unique_sets, _shared_shingles(texts, n_words, hot, buckets), config, buckets
        ),
        "signatures",
    )

    postings = with_totals(
        index,
        ["signature"],
        salt,
        first="min(key)",
        last="max(key)",
        all_aloof="min(is_aloof)",
    )
    postings = store(
        postings.where("first < last AND NOT all_aloof").drop("last", "all_aloof"),
        "postings",
    )
    candidates = store(
        _candidate_sets(texts, postings, unique_sets, n_words), "candidates"
    )
    verified = verify_links(candidates, postings, config.exact_threshold, count_links)

    roots = find_component_roots(verified.where("root < key"))
    link_counts = (
        verified.where(F.lit(count_links))
        .groupBy("key")
        .agg(F.sum("n_links").alias("n_links"))
    )
    linked = link_counts.join(roots, "key", "full")
    clustered = salted_join(
        members, linked.withColumnRenamed("key", "leader"), "leader", "key", "left"
    ).selectExpr(
        "key",
        "n_shingles",
        "coalesce(root, leader) AS component_id",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    empty_docs = profile.where("n_shingles = 0").selectExpr(
        "key", "n_shingles", "key AS component_id", "0L AS n_links"
    )
    result = clustered.unionByName(empty_docs)
    return result if count_links else result.drop("n_links")


def find_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the document's connected component. ``count_links`` adds an ``n_links``
    column with the number of other rows linked to the document. This requires comparing already connected sets too,
    which is quadratic for a large group with pairs both above and below the threshold.

    A text shorter than one shingle is treated as a single shingle, and long texts are never truncated. Null texts and
    texts without words have no links. Duplicate rows are linked to each other. A null id becomes the ``component_id``
    only if the component has no non-null id.
    """
    keyed = Keyed.of(docs)
    return keyed.with_ids(
        _similarity_join(keyed.texts(), config, count_links), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep the first row of each ``find_near_duplicates`` component, with all of its columns unchanged."""
    keyed = Keyed.of(docs)
    duplicates = (
        _similarity_join(keyed.texts(), config, count_links=False)
        .where("key != component_id")
        .select("key")
    )
    return (
        Lookup.of(duplicates).join_to(keyed.rows, ["key"], "left_anti").select("row.*")
    )
