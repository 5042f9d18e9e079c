"""Per-language collocation mining using the stripes pattern.

Phrases are extended by one word per corpus scan. Each frequent phrase is the key of a stripe that counts the words
following it (see ``stripes``). In the merged stripe, the frequent entries are the longer phrases, the sum is the count
of the phrase itself, and the largest entry shows whether the phrase is subsumed by a longer one.

A phrase can only be frequent if both its prefix and its suffix are (the Apriori property). A Bloom filter of frequent
phrases therefore keeps most of the corpus out of the stripes without affecting any count. Words and phrases are
identified by 64-bit hashes that include the language.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from evenstep.functions.sql import named_exprs
from evenstep.llm.arrays import Batches, blocks, splitmix64
from evenstep.llm.frames import salted_join, store
from evenstep.llm.sieve import Sieve
from evenstep.llm.stripes import (
    OTHER_WORD_ID,
    STRIPE_SCHEMA,
    count_stripes,
    merge_stripes,
)
from evenstep.llm.words import WordSpans
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import over_clause
from evenstep.settings import Limit
from evenstep.workspace import get_shuffle_partitions

# Number of prefix occurrences per stripe shard.
STRIPE_OCCURRENCES = Limit("spark.evenstep.llm.stripeOccurrences", 1 << 20)

# Phrases never span these delimiters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
# Maximum number of sharded prefixes. Shards may exceed their size limit to stay within it.
_MAX_SHARDED = 1 << 20
_BLOCK_BYTES = 8 << 20
# Number of partial top-N lists merged by one task.
_FAN_IN = 256
# Bits to rotate a phrase hash by before XORing in the next word's hash. This gives the same result in NumPy and SQL.
_ROTATION_BITS = 17


@dataclass(frozen=True)
class PhraseConfig:
    """Thresholds for selecting candidate phrases.

    Attributes:
        max_words: maximum phrase length in words; the minimum is two.
        min_count: minimum number of occurrences within a language.
        subsumed_percent: a phrase is dropped if one longer candidate accounts for this percentage of its occurrences.
    """

    max_words: int = 4
    min_count: int = 30
    subsumed_percent: int = 80

    def __post_init__(self) -> None:
        if not 2 <= self.max_words <= 8 or self.min_count < 1:
            raise ValueError("phrases have two to eight words, and occur at least once")


def _extend_phrase_hash(phrase_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return (
        phrase_ids << _ROTATION_BITS
        | (phrase_ids.view(np.uint64) >> 64 - _ROTATION_BITS).view(np.int64)
    ) ^ word_ids


def _extend_phrase_hash_sql(phrase: str, word: str) -> str:
    return f"(shiftleft({phrase}, {_ROTATION_BITS}) | shiftrightunsigned({phrase}, {64 - _ROTATION_BITS})) ^ {word}"


def _read_words(block: pa.RecordBatch) -> tuple[WordSpans, np.ndarray]:
    words = WordSpans.of(block["text"], b" \t" + _PHRASE_DELIMITERS)
    return words, splitmix64(
        words.hashes() ^ np.repeat(block["lang_hash"].to_numpy(), words.counts)
    )


def _build_vocabulary(texts: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent ``word`` per ``lang`` with its ``id`` and count ``a``. The null word holds the total."""

    def count_words(batches: Batches) -> Batches:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            words, hashes = _read_words(block)
            codes, ids = pd.factorize(hashes)
            sample_idx = np.empty(len(ids), np.int64)
            sample_idx[codes] = np.arange(len(codes))
            langs = block["lang"].take(
                np.repeat(np.arange(len(block)), words.counts)[sample_idx]
            )
            yield pa.record_batch(
                [
                    langs,
                    ids,
                    words.excerpts(sample_idx, sample_idx),
                    np.bincount(codes),
                ],
                columns,
            )
            null_arrays = (
                pa.nulls(len(block), dtype) for dtype in (pa.int64(), pa.binary())
            )
            yield pa.record_batch([block["lang"], *null_arrays, words.counts], columns)

    columns = ["lang", "id", "word", "a"]
    counts = texts.mapInArrow(
        count_words, "lang string, id long, word binary, a long"
    ).groupBy("lang", "id", "word")
    return counts.agg(*named_exprs(a="sum(a)")).where(
        f"a >= {min_count} OR word IS NULL"
    )


def _build_stripes(
    texts: DataFrame, prefixes: DataFrame, n_words: int, shard_size: int
) -> DataFrame:
    """Build partial stripes, per block of texts, for the frequent ``prefixes`` of ``n_words`` words."""
    bloom_filter = Sieve.of(prefixes, "id")
    hot_keys = (
        prefixes.where(f"a > {shard_size}")
        .selectExpr("id", f"a div {shard_size} + 1 AS n")
        .toArrow()
    )
    n_shards = texts.sparkSession.sparkContext.broadcast(
        pd.Series(hot_keys["n"].to_numpy(), hot_keys["id"].to_numpy())
    )

    def count_next_words(batches: Batches) -> Batches:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            spans, word_ids = _read_words(block)
            continues = np.pad(~spans.open_a_piece(_PHRASE_DELIMITERS), (0, n_words))
            phrase_ids = word_ids
            is_valid = np.ones(len(word_ids), bool)
            word_ids = np.pad(word_ids, (0, n_words))
            for shift in range(1, n_words):
                phrase_ids = _extend_phrase_hash(
                    phrase_ids, word_ids[shift:][: len(phrase_ids)]
                )
                is_valid &= continues[shift:][: len(phrase_ids)]
            is_frequent = np.append(is_valid & bloom_filter.passes(phrase_ids), False)
            idx = np.flatnonzero(is_frequent)
            next_ids = np.where(
                continues[idx + n_words] & is_frequent[idx + 1],
                word_ids[idx + n_words],
                OTHER_WORD_ID,
            )
            yield count_stripes(phrase_ids[idx], next_ids, n_shards.value)

    return texts.drop("lang").mapInArrow(count_next_words, STRIPE_SCHEMA)


def _extend_phrases(phrases: DataFrame, stripes: DataFrame) -> DataFrame:
    """Return the frequent one-word extensions of ``phrases``, given their merged ``stripes``.

    Each new phrase is joined to its ``prefix`` (last word removed) and ``suffix`` (first word removed). These supply
    the counts of the left part, ``heads``, and the right part, ``tails``, at each split point.
    """
    totals = stripes.groupBy("prefix").agg(*named_exprs(prefix_total="sum(total)"))
    prefixes = phrases.selectExpr(
        "id AS prefix", "lang", "words[0] AS first_word", "heads", "suffix AS inner"
    )
    extensions = (
        stripes.where("size(extensions) > 0")
        .join(totals.join(prefixes, "prefix"), "prefix")
        .selectExpr("*", "explode(extensions) AS (word, a)")
        .selectExpr(
            "* EXCEPT (extensions)",
            f"{_extend_phrase_hash_sql('inner', 'word')} AS suffix",
        )
    )
    suffixes = phrases.selectExpr(
        "id AS suffix", "words", "array_prepend(tails, a) AS tails"
    )
    return salted_join(extensions, suffixes, "suffix", "prefix").selectExpr(
        "lang",
        f"{_extend_phrase_hash_sql('prefix', 'word')} AS id",
        "array_prepend(words, first_word) AS words",
        "a",
        "array_append(heads, prefix_total) AS heads",
        "tails",
        "suffix",
    )


def _drop_subsumed(
    phrases: DataFrame, stripes: DataFrame, extended: DataFrame, percent: int
) -> DataFrame:
    """Drop ``phrases`` that are subsumed by a longer candidate. Checking one-word extensions is sufficient."""
    right_counts = stripes.selectExpr(
        "prefix AS id", "array_max(map_values(extensions)) AS a"
    ).dropna()
    max_counts = (
        right_counts.union(extended.select("suffix", "a"))
        .groupBy("id")
        .agg(*named_exprs(largest="max(a)"))
    )
    return phrases.join(max_counts, "id", "left").where(
        f"(100BD * largest >= {percent}BD * a) IS NOT TRUE"
    )


def find_phrases(docs: DataFrame, config: PhraseConfig = PhraseConfig()) -> DataFrame:
    """Find the frequent phrases in ``docs`` (``text``, ``lang``) that are not subsumed by a longer phrase.

    Columns:
        lang, phrase: the ASCII-lowercased words, joined by spaces. Phrases never span punctuation or a line break.
        a, n: the phrase count, including overlapping occurrences, and the total word count of the language.
        score: the minimum Dice coefficient over all splits of the phrase into two parts, in millionths, rounded
            down. Ties go to the first split.
        l, r: the counts of the left and right parts at that split.

    A null language becomes ``und``. Null and empty texts have no words, long texts are not truncated, and duplicate
    rows are each counted. Other columns are ignored. Empty input yields no phrases.
    """
    texts = docs.selectExpr(
        "string(text) AS text", "coalesce(string(lang), 'und') AS lang"
    )
    texts = texts.selectExpr("*", "xxhash64(lang) AS lang_hash")
    vocabulary = store(_build_vocabulary(texts, config.min_count), "vocabulary")
    lang_totals = Lookup.of(
        vocabulary.where("word IS NULL").selectExpr("lang", "a AS n")
    )
    n_total = lang_totals.rows.selectExpr("coalesce(sum(n), 0)").first()[0]
    balanced_size = n_total // (4 * get_shuffle_partitions(docs.sparkSession))
    shard_size = max(
        min(STRIPE_OCCURRENCES.of(docs), balanced_size),
        math.ceil(n_total / _MAX_SHARDED),
        1,
    )

    empty_splits = (
        f"cast(array() AS array<bigint>) AS {name}" for name in ("heads", "tails")
    )
    words, results = vocabulary.dropna(), []
    phrases = words.selectExpr(
        "lang", "id", "array(string(word)) AS words", "a", *empty_splits, "0L AS suffix"
    )
    for n_words in range(1, config.max_words):
        stripes = store(
            merge_stripes(
                _build_stripes(texts, phrases, n_words, shard_size), config.min_count
            ),
            "stripes",
        )
        extended = store(_extend_phrases(phrases, stripes), "phrases")
        if n_words > 1:
            results.append(
                _drop_subsumed(
                    phrases, stripes, extended, config.subsumed_percent
                ).select(phrases.columns)
            )
        phrases = extended

    score = "2000000BD * a div (l + tails[cut])"
    min_split = f"array_min(transform(heads, (l, cut) -> struct({score} AS score, cut, l, tails[cut] AS r))) AS weakest"
    candidates = reduce(DataFrame.union, results, phrases)
    scored = candidates.selectExpr(
        "lang", "array_join(words, ' ') AS phrase", "a", min_split
    )
    joined = lang_totals.join_to(scored, ["lang"])
    return joined.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def select_top_phrases(phrases: DataFrame, n_best: int) -> DataFrame:
    """Return the top ``n_best`` ``find_phrases`` rows per language, with a ``rank`` by score, count, then bytes."""

    def select_top_n(df: DataFrame, *keys: str) -> DataFrame:
        rank = f"bigint(row_number() {over_clause(keys, ['score DESC', 'a DESC', 'phrase'])}) AS rank"
        return df.selectExpr("lang", rank, *df.drop("lang", "rank").columns).where(
            f"rank <= {n_best}"
        )

    # Phrases may be skewed towards one language, so take the top N over progressively fewer buckets.
    n_buckets = get_shuffle_partitions(phrases.sparkSession)
    while n_buckets > 1:
        phrases = select_top_n(phrases, "lang", f"pmod(xxhash64(phrase), {n_buckets})")
        n_buckets = math.ceil(n_buckets / _FAN_IN)
    return select_top_n(phrases, "lang")
