"""Benchmark decontamination using a prefix-filtered containment join (Chaudhuri et al., 2006; Xiao et al., 2008).

A *probe* is a span of a benchmark item, represented as a set of word shingles. It matches a document window of the
same length if the window contains enough of that set.

1. A single scan extracts the *passages* in which benchmark shingles are dense enough for a probe to match.
   Passages are deduplicated, so each is processed once regardless of how many documents contain it.
2. Shingles are ordered by ascending frequency in those passages. A matching window must contain at least one of the
   probe's rarest shingles (its prefix), so only these are joined to the passages.
3. A candidate is pruned if its passage has too few shingles, too few ordered after the joined shingle, or no room
   for the probe at that position.
4. The remaining windows are verified against the actual words.

Hashes are only used to select candidates, so the result is exact. The benchmark may be of any size.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.llm.arrays import (
    Batches,
    blocks,
    lengths_to_offsets,
    positions_in_runs,
    splitmix64,
)
from evenstep.llm.frames import Keyed, salted_join, store
from evenstep.llm.sieve import Sieve
from evenstep.llm.urls import ascii_lower
from evenstep.llm.words import WordSpans
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import aggregate_preceding, over_clause

# Every non-alphanumeric ASCII character is a word separator.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Long passages are split into overlapping ones, each covering this many window start positions.
_PASSAGE_WINDOWS = 256


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria for benchmark leaks.

    Attributes:
        window_words: size in words of the sliding window that splits an item into probes. A shorter item is a single
            probe. If None, every item is a single probe.
        shingle_words: number of words per shingle. A shorter probe is a single shingle.
        containment: minimum fraction (inclusive) of a probe's shingles that a window must contain. If None, the
            window must match the probe verbatim.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    containment: float | None = None

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.window_words is not None
            and self.window_words < 1
            or not 0 < self.share <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and the containment must lie above 0 and at most at 1"
            )

    @property
    def is_verbatim(self) -> bool:
        """Whether probes must match word for word."""
        return self.containment is None

    @property
    def share(self) -> Fraction:
        """The containment threshold as a fraction, so that boundary cases use exact integer arithmetic."""
        return Fraction(1 if self.is_verbatim else self.containment).limit_denominator(
            10**6
        )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        ascii_lower(text.cast("string")), F.lit(_WORD_PATTERN), 0
    )


def _ngrams_sql(words: str, width: str) -> str:
    """Return SQL for all n-grams of length ``width`` in ``words``, as strings."""
    return f"transform(sequence(1, size({words}) - {width} + 1), i -> array_join(slice({words}, i, {width}), ' '))"


def _ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each position."""
    hashes, padded = words, np.pad(words, (0, width))
    for shift in range(1, width):
        hashes = splitmix64(hashes) ^ padded[shift : shift + len(words)]
    return hashes


def _build_probes(
    benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct probes (ordered ``shingles``, minimum overlap ``needed``) and a probe-to-item mapping."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).filter(
        "size(words) > 0"
    )
    length = f"least(size(words), {overlap.window_words or 'NULL'})"
    windows = items.selectExpr(
        "item_id", f"explode({_ngrams_sql('words', length)}) AS text"
    )
    windows = store(
        windows.selectExpr("*", "unhex(sha2(text, 256)) AS probe").distinct(),
        "benchmark-windows",
    )
    threshold = overlap.share
    probes = (
        windows.select("probe", "text")
        .distinct()
        .selectExpr(
            "probe",
            "split(text, ' ') AS words",
            f"least(size(words), {overlap.shingle_words}) AS width",
        )
        .selectExpr("probe", "width", f"{_ngrams_sql('words', 'width')} AS shingles")
        .selectExpr(
            "*",
            "bigint(size(array_distinct(shingles))) AS n_shingles",
            f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator} + 1 AS needed",
        )
    )
    return store(probes, "benchmark-probes"), windows.select("probe", "item_id")


def _build_bloom_filter(probes: DataFrame) -> Sieve:
    def hash_shingles(batches: Batches) -> Batches:
        for block in blocks(batches, "shingle"):
            words = WordSpans.of(block["shingle"], _SEPARATORS)
            hashes = words.hashes()
            starts = lengths_to_offsets(words.counts)[:-1]
            for width in np.unique(words.counts):
                yield pa.record_batch(
                    {
                        "hash": _ngram_hashes(hashes, width)[
                            starts[words.counts == width]
                        ]
                    }
                )

    shingles = probes.selectExpr("explode(shingles) AS shingle").distinct()
    return Sieve.of(
        store(shingles.mapInArrow(hash_shingles, "hash long"), "benchmark-shingles"),
        "hash",
    )


def _density_thresholds(probes: DataFrame, overlap: OverlapConfig) -> list[Row]:
    """Return the minimum density per probe size bucket: ``n_hits`` ``width``-word shingles in ``span`` positions."""
    sizes = probes.selectExpr(
        "width",
        "size(shingles) AS span",
        f"{'span' if overlap.is_verbatim else 'needed'} AS n",
    )
    buckets = sizes.groupBy("width", F.floor(F.log2("span")), F.floor(F.log2("n")))
    return (
        buckets.agg(*named_exprs(n_hits="min(n)", span="max(span)"))
        .select("width", "n_hits", "span")
        .collect()
    )


def _find_dense_spans(
    hits: np.ndarray, doc_idx: np.ndarray, n_hits: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive range bounds such that any ``n_hits`` or more hits in ``span`` positions fall in one range."""
    n_groups = max(len(hits) - n_hits + 1, 0)
    first, last = hits[:n_groups], hits[n_hits - 1 :]
    is_dense = (last - first < span) & (doc_idx[first] == doc_idx[last])
    first, last = first[is_dense], last[is_dense]
    is_start = np.ones(len(first), bool)
    is_start[1:] = (first[1:] - last[:-1] >= span) | (
        doc_idx[first[1:]] != doc_idx[last[:-1]]
    )
    first = first[is_start]
    last = last[np.roll(is_start, -1)]
    step = max(_PASSAGE_WINDOWS, span)
    n_parts = np.maximum(last - first + 1 - span, 0) // step + 1
    first = np.repeat(first, n_parts) + positions_in_runs(n_parts) * step
    return first, np.minimum(np.repeat(last, n_parts), first + step + span - 2)


def _scan_passages(
    texts: DataFrame, bloom_filter: Sieve, thresholds: list[Row]
) -> DataFrame:
    """For each ``key``, emit one row with its ``n_words`` and one row per passage with its word ``offset``."""

    def extract_passages(batches: Batches) -> Batches:
        for block in blocks(batches, "text"):
            words = WordSpans.of(block["text"], _SEPARATORS)
            hashes = words.hashes()
            doc_offsets = lengths_to_offsets(words.counts)
            doc_idx = np.repeat(np.arange(len(block)), words.counts)
            tables = [pa.table({"key": block["key"], "n_words": words.counts})]
            hits = {}
            for width, n_hits, span in thresholds:
                if width not in hits:
                    positions = np.flatnonzero(
                        bloom_filter.passes(_ngram_hashes(hashes, width))
                    )
                    hits[width] = positions[
                        positions + width <= doc_offsets[doc_idx[positions] + 1]
                    ]
                first, last = _find_dense_spans(hits[width], doc_idx, n_hits, span)
                passages = {
                    "key": block["key"].take(doc_idx[first]),
                    "offset": first - doc_offsets[doc_idx[first]],
                    "width": np.full(len(first), width, np.int32),
                    "text": words.excerpts(first, last + width - 1),
                }
                tables.append(pa.table(passages))
            yield from pa.concat_tables(
                [schema.empty_table(), *tables], promote_options="default"
            ).to_batches()

    schema = pa.schema(
        dict(
            key=pa.int64(),
            n_words=pa.int64(),
            offset=pa.int64(),
            width=pa.int32(),
            text=pa.binary(),
        )
    )
    scanned = texts.mapInArrow(
        extract_passages, "key long, n_words long, offset long, width int, text binary"
    )
    return scanned.selectExpr(
        "*", "unhex(sha2(concat(binary(concat(width, ' ')), text), 256)) AS passage"
    )


def _find_candidates(
    passages: DataFrame, probes: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the (``passage``, ``probe``, ``start``) candidates that pass the prefix, length and position filters."""
    postings = passages.selectExpr(
        "passage",
        "size(shingles) AS n_places",
        "posexplode(shingles) AS (place, shingle)",
    )
    frequencies = Lookup.of(
        postings.groupBy("shingle").agg(*named_exprs(frequency="count(*)"))
    )
    tokens = probes.selectExpr(
        "*", "explode(array_distinct(shingles)) AS shingle"
    ).selectExpr(
        "* EXCEPT (shingles)",
        "size(shingles) AS span",
        "int(array_position(shingles, shingle)) - 1 AS lead",
    )
    # Shingles absent from all passages rank as the rarest and still count towards the prefix length.
    prefixes = (
        frequencies.join_to(tokens, ["shingle"], "left")
        .selectExpr(
            "*",
            f"row_number() {over_clause(['probe'], ['frequency NULLS FIRST', 'shingle'])} AS rank",
        )
        .filter("rank <= n_shingles - needed + 1 AND frequency IS NOT NULL")
        .select("shingle", "probe", "needed", "span", "lead")
    )
    ranked = frequencies.join_to(postings, ["shingle"]).selectExpr(
        "*",
        f"dense_rank() {over_clause(['passage'], ['frequency DESC', 'shingle DESC'])} AS n_from_here",
    )
    joined = (
        Lookup.of(prefixes)
        .join_to(ranked, ["shingle"])
        .filter("n_places >= needed AND n_from_here >= needed")
    )
    if overlap.is_verbatim:
        in_bounds = joined.filter("place - lead BETWEEN 0 AND n_places - span")
        return in_bounds.selectExpr("passage", "probe", "place - lead AS start")
    starts = "explode(sequence(greatest(place - span + 1, 0), place)) AS start"
    return joined.selectExpr("passage", "probe", starts).distinct()


def _verified(
    candidates: DataFrame,
    passages: DataFrame,
    probes: DataFrame,
    overlap: OverlapConfig,
) -> DataFrame:
    """Return the verified matches, each spanning from its first shared word, ``start``, to ``end`` (exclusive)."""
    windows = (
        Lookup.of(probes)
        .join_to(candidates, ["probe"])
        .join(passages.toDF("passage", "own"), "passage")
    )
    windows = windows.selectExpr("*", "slice(own, start + 1, size(shingles)) AS window")
    if overlap.is_verbatim:
        is_match = "window = shingles"
        length = "size(window)"
    else:
        # Skip windows that start with a non-matching shingle: the next window covers the same matches.
        is_match = "array_contains(shingles, window[0]) AND size(array_intersect(shingles, window)) >= needed"
        length = "size(window) + 1 - array_position(reverse(window), array_intersect(reverse(window), shingles)[0])"
    return windows.filter(is_match).selectExpr(
        "passage", "probe", "start", f"start + {length} + width - 1 AS end"
    )


def _merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans for each ``key``."""
    order_by = ["start", "end"]
    return (
        spans.select(key, *order_by)
        .distinct()
        .selectExpr(
            "*", f"{aggregate_preceding(('max', 'end'), [key], order_by)} AS reached"
        )
        .selectExpr(
            "*", f"count_if(start > reached) {over_clause([key], order_by)} AS run"
        )
        .groupBy(key, "run")
        .agg(*named_exprs(start="min(start)", end="max(end)"))
        .groupBy(key)
        .agg(
            *named_exprs(
                spans="sort_array(collect_list(struct(start, end)))",
                n_hit="sum(end - start)",
            )
        )
    )


def _compute_leak_stats(
    texts: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    probes, probe_items = _build_probes(benchmark, overlap)
    scanned = store(
        _scan_passages(
            texts, _build_bloom_filter(probes), _density_thresholds(probes, overlap)
        ),
        "suspect-passages",
    )
    occurrences = scanned.filter("passage IS NOT NULL")
    deduped = (
        occurrences.select("passage", "width", "text")
        .distinct()
        .withColumn("words", _words(F.col("text")))
    )
    passages = store(
        deduped.selectExpr("passage", f"{_ngrams_sql('words', 'width')} AS shingles"),
        "distinct-passages",
    )

    matches = store(
        _verified(
            _find_candidates(passages, probes, overlap), passages, probes, overlap
        ),
        "leaked-windows",
    )
    leaked_items = Lookup.of(probe_items).join_to(
        matches.select("passage", "probe").distinct(), ["probe"]
    )
    passage_leaks = leaked_items.groupBy("passage").agg(
        *named_exprs(item_ids="collect_set(item_id)")
    )
    passage_leaks = passage_leaks.join(_merge_spans(matches, "passage"), "passage")
    leaks = store(
        salted_join(
            occurrences.select("key", "offset", "passage"),
            passage_leaks,
            "passage",
            "key",
        ),
        "leaks",
    )

    spans = leaks.selectExpr("key", "offset", "inline(spans)")
    spans = _merge_spans(
        spans.selectExpr("key", "offset + start AS start", "offset + end AS end"), "key"
    )
    ids = (
        leaks.selectExpr("key", "explode(item_ids) AS id")
        .groupBy("key")
        .agg(*named_exprs(ids="collect_set(id)"))
    )
    word_counts = scanned.filter("passage IS NULL").select("key", "n_words")
    return word_counts.join(spans.join(ids, "key", "left"), "key", "left").selectExpr(
        "key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(sort_array(ids), array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    Columns:
        doc_id, n_words: the document id and word count. Matching ignores ASCII punctuation and ASCII case.
        spans: the sorted leaked spans, as zero-based word offsets from ``start`` to ``end`` (exclusive).
        n_hit: the number of words in those spans.
        item_ids: the sorted, distinct ids of the matched items.

    Null and empty texts on either side have no words and never match; long texts are not truncated. Duplicate
    documents and those with a null id each get a row. Items that share an id are listed once, and an item with a null
    id contributes spans but is not listed. An empty benchmark yields no matches.
    """
    keyed = Keyed.of(docs)
    return keyed.with_ids(_compute_leak_stats(keyed.texts(), benchmark, overlap))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` reports as contaminated. Other rows keep all their columns, unchanged."""
    keyed = Keyed.of(docs)
    contaminated = (
        _compute_leak_stats(keyed.texts(), benchmark, overlap)
        .filter("n_hit > 0")
        .select("key")
    )
    return (
        Lookup.of(contaminated)
        .join_to(keyed.rows, ["key"], "left_anti")
        .select("row.*")
    )
