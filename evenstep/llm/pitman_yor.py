"""Scores documents with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus itself.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose dishes are the
target words that follow it and whose customers are their occurrences. Each table adds a customer to a shared parent
restaurant, whose base distribution is uniform over the training vocabulary plus one unknown word. Table counts are
drawn by Gibbs sampling, and a token's probability is averaged over the samples after burn-in.

The model is not pruned, so it grows with the corpus and always stays distributed. Bigrams (pairs) are partitioned
into tiles by their rarer word, which spreads a frequent word's restaurant across all tiles. In each sweep, every tile
emits partial counts per word, the word's bucket aggregates them and resamples its table count in the parent
restaurant, and every tile then resamples its bigrams. All table counts are updated in parallel, each conditioned on
the previous values of the others.

For scoring, the most frequent bigrams are broadcast, up to a size limit, so their tokens are scored map-side. All
other tokens are shuffled to their bigram's tile. Both paths produce the same terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.llm.arrays import (
    Batches,
    blocks,
    lengths_to_offsets,
    run_lengths,
    run_starts,
    splitmix64,
    sum_by,
)
from evenstep.llm.buckets import (
    BUCKET_RECORDS,
    CELL_SCHEMA,
    Buckets,
    BucketReader,
    pack_single_cell,
)
from evenstep.llm.frames import Keyed, store
from evenstep.llm.seating import TableCountSampler
from evenstep.llm.words import hash_words
from evenstep.settings import Limits

# Id of the end-of-text token, which is also the context of a text's first word.
_BOUNDARY_ID = 0
# Words with a relative frequency of at least 1/N get compact ids to reduce shuffle size. At most N words can qualify.
_MAX_FREQUENT = 1 << 22
# Maximum number of skewed tiles to split across tasks. Any other tile holds a negligible share of the tokens.
_MAX_HOT_KEYS = 10_000
# Logarithms are summed in fixed point with these units, so results do not depend on summation order.
_BASE_UNIT, _SCORE_UNIT = 2.0**-32, 2.0**-20
# Metrics summed per document.
_SUM_COLUMNS = "n_tokens", "n_unknown", "log_counts", "surprise"
# Sentinel ids that no word uses. In the context field, they mark a record as a partial sum of one of these metrics.
_SUM_IDS = 2 * _MAX_FREQUENT + np.arange(len(_SUM_COLUMNS))
# Size of one broadcast bigram: its key and its surprisal.
_PAIR_BYTES = 16


@dataclass(frozen=True)
class PitmanYorConfig:
    """Prior hyperparameters and Gibbs sampler settings: ``burn_in`` samples are discarded and ``n_samples`` are used.

    A dish with up to ``exact_customers`` customers is resampled from its exact conditional, at a cost quadratic in the
    size of the largest such dish. Larger dishes use a normal approximation. Set it to None to make every draw exact.
    """

    discount: float = 0.75
    strength: float = 1.0
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 0
    exact_customers: int | None = 512

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie strictly between 0 and 1, and the strength be positive"
            )
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError("at least one seating must be used")

    def seating(self) -> TableCountSampler:
        """Create the table count sampler for a restaurant's Gibbs step."""
        return TableCountSampler(self.discount, self.strength, self.exact_customers)


class _Totals(NamedTuple):
    """Corpus-wide counts for each word in a tile.

    The last two fields are constant and are only populated in the final sweep. During burn-in, a tile only receives
    totals for the words in its repeated bigrams.
    """

    context_tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    context_customers: np.ndarray | None = None
    count: np.ndarray | None = None

    @staticmethod
    def read(reader: BucketReader, n_words: int) -> "_Totals":
        records = reader.whole(4)
        totals = np.zeros((len(records) - 1, n_words), np.int64)
        totals[:, records[0]] = records[1:]
        return _Totals(*totals)


class _ParentRestaurant(NamedTuple):
    """Aggregate counts for the parent restaurant."""

    n_customers: int
    n_tables: int
    n_dishes: int

    def unknown_weight(self, config: PitmanYorConfig) -> float:
        return (config.strength + config.discount * self.n_tables) / (self.n_dishes + 1)

    def weights(self, totals: _Totals, config: PitmanYorConfig) -> np.ndarray:
        """Return each word's unnormalized probability. Divide by strength + n_customers to normalize."""
        return (
            totals.parent_customers
            - config.discount * totals.parent_tables
            + self.unknown_weight(config)
        )


class _GibbsSample(NamedTuple):
    """One Gibbs sample: packed table counts per repeated bigram, packed totals per word, and the parent's counts."""

    tables: DataFrame
    totals: DataFrame
    parent: _ParentRestaurant


def _tokenize_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct token ids, each token's index into those ids, and the token count of each text."""
    words, lengths = hash_words(texts)
    token_idx, ids = pd.factorize(
        np.insert(
            words & (1 << 62) - 1 | 1 << 62,
            lengths_to_offsets(lengths)[1:],
            _BOUNDARY_ID,
        )
    )
    return ids, token_idx, lengths + 1


def _compact_ids(ids: np.ndarray, frequent_words: Broadcast) -> np.ndarray:
    """Replace the ids of frequent words with their frequency rank, so that more frequent words get smaller ids."""
    rank = frequent_words.value.get_indexer(ids) + 1
    return np.where(rank > 0, rank, ids)


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in all texts (``n_all``) and in the training texts (``n_train``)."""

    def count_words(batches: Batches) -> Batches:
        for block in blocks(batches, "text"):
            ids, token_idx, lengths = _tokenize_block(block["text"])
            is_training = np.repeat(
                block["is_training"].to_numpy(zero_copy_only=False), lengths
            )
            n_all, n_train = (
                np.bincount(idx, minlength=len(ids))
                for idx in (token_idx, token_idx[is_training])
            )
            yield pa.record_batch({"word": ids, "n_all": n_all, "n_train": n_train})

    counts = texts.mapInArrow(count_words, "word long, n_all long, n_train long")
    return counts.groupBy("word").agg(
        *named_exprs(n_all="sum(n_all)", n_train="sum(n_train)")
    )


def _build_tiles(
    texts: DataFrame, frequent_words: Broadcast, buckets: Buckets
) -> DataFrame:
    """Partition bigram counts into tiles. Return one row per tile, with ``n_tokens`` and these packed cells:

    * ``pairs``: sorted (context, target, customer count) records, with words as indices into ``words``. A bigram that
      never occurs in training has no customers.
    * ``repeated``: the bigrams with more than one customer, the only ones whose table count can vary.
    * ``words``: each word's id and its fixed table counts from the remaining bigrams, as context and as target.
    * ``tables``: the initial table counts of the repeated bigrams, all 1.
    """

    def partition_pairs(batches: Batches) -> Batches:
        for block in blocks(batches, "text"):
            ids, token_idx, lengths = _tokenize_block(block["text"])
            ids, inverse = np.unique(
                _compact_ids(ids, frequent_words), return_inverse=True
            )
            is_training = np.repeat(
                block["is_training"].to_numpy(zero_copy_only=False), lengths
            )
            flagged_keys = np.sort(
                (np.roll(inverse[token_idx], 1) * len(ids) + inverse[token_idx]) * 2
                + is_training
            )
            starts = run_starts(flagged_keys >> 1)
            context, target = (
                ids[idx] for idx in np.divmod(flagged_keys[starts] >> 1, len(ids))
            )
            customers = np.add.reduceat(flagged_keys & 1, starts)
            tile = buckets.of(np.maximum(context, target))
            yield buckets.deal(
                tile,
                context,
                target,
                customers,
                run_lengths(flagged_keys >> 1) - customers,
            )

    def merge_pair_counts(tile: int, reader: BucketReader) -> Batches:
        merged, n_tokens = np.empty((3, 0), np.int64), 0
        # Most tiles are merged in one iteration. Only tiles skewed by a very frequent bigram need more.
        for block in reader.blocks(2 * BUCKET_RECORDS.default):
            n_tokens += int(block[2:].sum())
            records = np.hstack([merged, block[:3]])
            word_idx, words = pd.factorize(records[:2].ravel(), sort=True)
            pair_keys = (
                word_idx[: len(records[0])] * len(words) + word_idx[len(records[0]) :]
            )
            # Each cell is already sorted, so a stable sort only has to merge the runs.
            starts = run_starts(
                pair_keys := pair_keys[order := np.argsort(pair_keys, kind="stable")]
            )
            context, target = np.divmod(pair_keys[starts], len(words))
            merged = np.array(
                [
                    words[context],
                    words[target],
                    np.add.reduceat(records[2][order], starts),
                ]
            )
        customers = merged[2]
        fixed_tables = (
            np.bincount(idx[customers == 1], minlength=len(words))
            for idx in (context, target)
        )
        repeated = [field[customers > 1] for field in (context, target, customers)]
        contents = (
            (context, target, customers),
            repeated,
            (words, *fixed_tables),
            (np.ones(len(repeated[0])),),
        )
        cells = {
            name: pack_single_cell(tile, *fields)["cell"]
            for name, fields in zip(cell_columns, contents)
        }
        yield pa.record_batch({"bucket": [tile], "n_tokens": [n_tokens], **cells})

    cell_columns = "pairs", "repeated", "words", "tables"
    schema = ", ".join(
        ["bucket long, n_tokens long", *(f"{name} binary" for name in cell_columns)]
    )
    return buckets.each(
        merge_pair_counts,
        schema,
        buckets.delivered(texts.mapInArrow(partition_pairs, CELL_SCHEMA)),
    )


def _cells(tiles: DataFrame, *cell_columns: str) -> list[DataFrame]:
    return [tiles.selectExpr("bucket", f"{name} AS cell") for name in cell_columns]


def _seat_parent(
    tiles: DataFrame,
    tables: DataFrame,
    previous: _ParentRestaurant,
    config: PitmanYorConfig,
    sweep: int,
    buckets: Buckets,
) -> _GibbsSample:
    """Aggregate the table counts in ``tables`` by word, then resample the parent restaurant's table counts."""
    sampler = config.seating()
    is_last_sweep = sweep + 1 == config.burn_in + config.n_samples

    def emit_partial_counts(tile: int, reader: BucketReader) -> Batches:
        (pair_tables,), (words, *fixed_tables), (*pair_words, _) = (
            reader.whole(1),
            reader.whole(3),
            reader.whole(3),
        )
        partials = [
            fixed + sum_by(idx, len(words), pair_tables)
            for fixed, idx in zip(fixed_tables, pair_words)
        ]
        if is_last_sweep:
            *all_pair_words, customers = reader.whole(3)
            partials += (sum_by(idx, len(words), customers) for idx in all_pair_words)
        needs_totals = np.full(len(words), sweep >= config.burn_in)
        needs_totals[np.concatenate(pair_words)] = True
        routing_fields = np.full(len(words), tile), np.arange(len(words)), needs_totals
        yield buckets.deal(buckets.of(~words), words, *routing_fields, *partials)

    def aggregate_and_resample(_: int, reader: BucketReader) -> Batches:
        word_ids, tile, position, needs_totals, *partials = reader.whole(6)
        word_idx, words = pd.factorize(word_ids)
        context_tables, customers, *counts = (
            sum_by(word_idx, len(words), partial) for partial in partials
        )
        other_tables = np.full(len(words), max(previous.n_tables - 1, 0))
        uniform = np.full(len(words), 1 / (previous.n_dishes + 1))
        parent_tables = sampler.draw(
            customers,
            other_tables,
            uniform,
            0,
            splitmix64(splitmix64(words) + config.seed) + sweep,
        )
        requested = np.flatnonzero(needs_totals)
        word_totals = (
            total[word_idx[requested]]
            for total in (context_tables, customers, parent_tables, *counts)
        )
        cells = pa.table(
            buckets.deal(tile[requested], position[requested], *word_totals)
        )
        parent = pa.table(
            {"n_customers": [customers.sum()], "n_tables": [parent_tables.sum()]}
        )
        yield from pa.concat_tables(
            [cells, parent], promote_options="default"
        ).to_batches()

    inputs = (
        tables,
        *_cells(tiles, "words", "repeated"),
        *(_cells(tiles, "pairs") if is_last_sweep else ()),
    )
    partial_counts = buckets.delivered(
        buckets.each(emit_partial_counts, CELL_SCHEMA, *inputs)
    )
    totals = store(
        buckets.each(
            aggregate_and_resample,
            f"{CELL_SCHEMA}, n_customers long, n_tables long",
            partial_counts,
        ),
        "word-totals",
    )
    n_customers, n_tables = totals.agg(F.sum("n_customers"), F.sum("n_tables")).first()
    parent = _ParentRestaurant(n_customers or 0, n_tables or 0, previous.n_dishes)
    return _GibbsSample(
        tables, buckets.delivered(totals.where("bucket IS NOT NULL")), parent
    )


def _seat_contexts(
    tiles: DataFrame,
    previous: _GibbsSample,
    config: PitmanYorConfig,
    sweep: int,
    buckets: Buckets,
) -> DataFrame:
    """Resample the table counts of all context restaurants."""
    sampler = config.seating()
    parent = previous.parent

    def resample_tile(tile: int, reader: BucketReader) -> Batches:
        words, (context, target, customers), (tables,) = (
            reader.whole(3)[0],
            reader.whole(3),
            reader.whole(1),
        )
        totals = _Totals.read(reader, len(words))
        min_weight = 1 - config.discount + parent.unknown_weight(config)
        weight = np.maximum(
            parent.weights(totals, config)[target] - (tables - 1), min_weight
        )
        scale = 1 / (config.strength + parent.n_customers)
        seeds = (
            splitmix64(
                splitmix64(splitmix64(words[context]) + words[target]) + config.seed
            )
            + sweep
        )
        other_tables = totals.context_tables[context] - tables
        yield pack_single_cell(
            tile, sampler.draw(customers, other_tables, weight * scale, scale, seeds)
        )

    inputs = *_cells(tiles, "words", "repeated"), previous.tables, previous.totals
    return store(buckets.each(resample_tile, CELL_SCHEMA, *inputs), "seating")


def _run_gibbs_sampler(
    tiles: DataFrame, vocab_size: int, config: PitmanYorConfig, buckets: Buckets
) -> Iterator[_GibbsSample]:
    """Run the Gibbs sweeps and yield the samples after burn-in."""
    # A sweep reads only a small part of each tile, so each task can process more tiles.
    buckets = replace(buckets, n_tasks=math.ceil(buckets.n_tasks / 3))
    sample = _seat_parent(
        tiles,
        *_cells(tiles, "tables"),
        _ParentRestaurant(0, vocab_size, vocab_size),
        config,
        0,
        buckets,
    )
    for sweep in range(1, config.burn_in + config.n_samples):
        if sweep > config.burn_in:
            yield sample
        tables = _seat_contexts(tiles, sample, config, sweep, buckets)
        sample = _seat_parent(tiles, tables, sample.parent, config, sweep, buckets)
    yield sample


def _sampled_cells(samples: list[_GibbsSample]) -> list[DataFrame]:
    return [cells for sample in samples for cells in (sample.tables, sample.totals)]


def _compute_surprisal(
    pairs: np.ndarray,
    n_words: int,
    reader: BucketReader,
    parents: list[_ParentRestaurant],
    config: PitmanYorConfig,
) -> tuple[np.ndarray, _Totals]:
    """Return the surprisal of a tile's ``pairs`` over all ``_sampled_cells`` in ``reader``, and its word totals."""
    context, target, customers = pairs
    weight = np.zeros(len(target))
    tables = np.minimum(customers, 1)
    for parent in parents:
        tables[customers > 1], totals = reader.whole(1)[0], _Totals.read(
            reader, n_words
        )
        parent_prob = parent.weights(totals, config) / (
            config.strength + parent.n_customers
        )
        backoff = (config.strength + config.discount * totals.context_tables)[
            context
        ] * parent_prob[target]
        weight += customers - config.discount * tables + backoff
    probability = (
        weight / len(parents) / (config.strength + totals.context_customers)[context]
    )
    return np.rint(-np.log10(probability) / _SCORE_UNIT).astype(np.int64), totals


def _base_terms(counts: np.ndarray) -> np.ndarray:
    """Return each word's per-token contribution to ``n_unknown`` and ``log_counts``."""
    return np.array([counts == 0, np.rint(np.log10(counts + 1) / _BASE_UNIT)], np.int64)


def _encode_pair_keys(context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Encode each pair of compact ids as a single integer key."""
    return context * (_MAX_FREQUENT + 1) + target


def _build_common_pair_lookup(
    tiles: DataFrame,
    samples: list[_GibbsSample],
    n_train: int,
    config: PitmanYorConfig,
    buckets: Buckets,
) -> pd.Series:
    """Build a key-to-surprisal lookup for the most common bigrams of frequent words, within the broadcast size limit.

    Half the capacity is reserved for bigrams above a training frequency threshold, set high enough that they always
    fit. The other half is split among the tiles, each of which selects its own most common bigrams.
    """
    half_capacity = Limits.BROADCAST_BYTES.of(tiles) // _PAIR_BYTES // 2
    parents = [sample.parent for sample in samples]

    def select_top_pairs(_: int, reader: BucketReader) -> Batches:
        words = reader.whole(3)[0]
        repeated = reader.whole(3)
        (context, target), customers = words[repeated[:2]], repeated[2]
        compact_idx = np.flatnonzero(np.maximum(context, target) <= _MAX_FREQUENT)
        top_k = max(
            half_capacity // buckets.count,
            np.count_nonzero(customers[compact_idx] > n_train // (half_capacity + 1)),
        )
        top_idx = compact_idx[
            np.argsort(-customers[compact_idx], kind="stable")[:top_k]
        ]
        surprisal = _compute_surprisal(repeated, len(words), reader, parents, config)[0]
        yield pa.record_batch(
            {
                "pair": _encode_pair_keys(context[top_idx], target[top_idx]),
                "surprise": surprisal[top_idx],
            }
        )

    inputs = *_cells(tiles, "words", "repeated"), *_sampled_cells(samples)
    top_pairs = store(
        buckets.each(select_top_pairs, "pair long, surprise long", *inputs),
        "common-pairs",
    ).toArrow()
    return pd.Series(top_pairs["surprise"].to_numpy(), top_pairs["pair"].to_numpy())


def _score_common(
    context: np.ndarray, target: np.ndarray, lengths: np.ndarray, lookups: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's partial ``_SUM_COLUMNS`` from ``lookups``, and a mask of the tokens with no surprisal yet.

    ``lookups`` holds the ``_base_terms`` of the frequent words and the result of ``_build_common_pair_lookup``.
    """
    base_terms, pair_lookup = lookups.value
    compact_idx = np.flatnonzero(np.maximum(context, target) <= _MAX_FREQUENT)
    lookup_idx = pair_lookup.index.get_indexer(
        _encode_pair_keys(context[compact_idx], target[compact_idx])
    )
    matched_idx = compact_idx[lookup_idx >= 0]
    surprisal = np.zeros(len(target), np.int64)
    is_unscored = np.ones(len(target), bool)
    surprisal[matched_idx], is_unscored[matched_idx] = (
        pair_lookup.to_numpy()[lookup_idx[lookup_idx >= 0]],
        False,
    )
    terms = (
        *(
            term.take(target, mode="clip") * (target <= _MAX_FREQUENT)
            for term in base_terms
        ),
        surprisal,
    )
    return (
        np.array(
            [
                lengths,
                *(
                    np.add.reduceat(term, lengths_to_offsets(lengths)[:-1])
                    for term in terms
                ),
            ]
        ),
        is_unscored,
    )


def _log_probabilities(
    texts: DataFrame,
    frequent_words: Broadcast,
    lookups: Broadcast,
    tiles: DataFrame,
    samples: list[_GibbsSample],
    config: PitmanYorConfig,
    buckets: Buckets,
) -> DataFrame:
    """Compute ``n_tokens``, ``n_unknown`` and the fixed-point ``log_counts`` and ``surprise`` for each ``key``.

    Tokens that ``lookups`` cannot score are shuffled to their bigram's tile. Partial sums for the rest are routed to
    the tile of their text's last token. Tiles skewed by a very frequent bigram are replicated and salted by document.
    """
    mean_tokens = (tiles.agg(F.sum("n_tokens")).first()[0] or 0) // buckets.count + 1
    skewed = tiles.selectExpr(
        "bucket", f"n_tokens div {mean_tokens} AS n_copies"
    ).where("n_copies > 1")
    skewed = skewed.orderBy(F.desc("n_copies"), "bucket").limit(_MAX_HOT_KEYS).toArrow()
    skewed_tiles = pd.Index(skewed["bucket"].to_numpy())
    replica_counts = np.append(skewed["n_copies"].to_numpy(), 1)
    # Extra replicas get the bucket ids after those of the original tiles.
    replica_offsets = buckets.count + lengths_to_offsets(replica_counts - 1)
    salted_buckets = replace(buckets, count=int(replica_offsets[-1]))
    parents = [sample.parent for sample in samples]

    def partition_tokens(batches: Batches) -> Batches:
        for block in blocks(batches, "text"):
            ids, token_idx, lengths = _tokenize_block(block["text"])
            target = _compact_ids(ids, frequent_words)[token_idx]
            key = np.repeat(block["key"].to_numpy(), lengths)
            context = np.roll(target, 1)
            tile = buckets.of(rarer_id := np.maximum(context, target))
            if len(skewed_tiles):
                skewed_idx = skewed_tiles.get_indexer(tile)
                salt = splitmix64(key) % replica_counts[skewed_idx]
                tile = np.where(salt > 0, replica_offsets[skewed_idx] + salt - 1, tile)
            sums, is_unscored = _score_common(context, target, lengths, lookups)
            last_idx = np.tile(lengths_to_offsets(lengths)[1:] - 1, len(_SUM_COLUMNS))
            token_fields = tile, context, target, key
            sum_fields = (
                tile[last_idx],
                np.repeat(_SUM_IDS, len(lengths)),
                sums.ravel(),
                key[last_idx],
            )
            # Compact ids pack much more efficiently in separate cells.
            compact_idx, rare_idx = map(
                np.flatnonzero,
                (is_unscored & (rarer_id <= _MAX_FREQUENT), rarer_id > _MAX_FREQUENT),
            )
            yield salted_buckets.deal(*(field[compact_idx] for field in token_fields))
            yield salted_buckets.deal(
                *(
                    np.append(field[rare_idx], sum_field)
                    for field, sum_field in zip(token_fields, sum_fields)
                )
            )

    def score_tokens(_: int, reader: BucketReader) -> Batches:
        words, pairs = reader.whole(3)[0], reader.whole(3)
        surprisal, totals = _compute_surprisal(
            pairs, len(words), reader, parents, config
        )
        rare_terms = _base_terms(totals.count) * (words > _MAX_FREQUENT)
        word_index = pd.Index(words)
        pair_index = pd.Index(pairs[0] * len(words) + pairs[1])
        for context, target, key in reader.blocks():
            doc_idx, keys = pd.factorize(key)
            is_token = (context < _SUM_IDS[0]) | (context > _SUM_IDS[-1])
            sums = np.zeros((len(_SUM_COLUMNS), len(keys)), np.int64)
            sums[context[~is_token] - _SUM_IDS[0], doc_idx[~is_token]] = target[
                ~is_token
            ]
            context_idx, target_idx = (
                word_index.get_indexer(ids[is_token]) for ids in (context, target)
            )
            terms = (
                *(term[target_idx] for term in rare_terms),
                surprisal[
                    pair_index.get_indexer(context_idx * len(words) + target_idx)
                ],
            )
            sums[1:] += [sum_by(doc_idx[is_token], len(keys), term) for term in terms]
            yield buckets.deal(buckets.of(keys), keys, *sums)

    def aggregate_scores(_: int, reader: BucketReader) -> Batches:
        key, *partials = reader.whole(5)
        doc_idx, keys = pd.factorize(key)
        sums = (sum_by(doc_idx, len(keys), partial) for partial in partials)
        yield pa.record_batch([keys, *sums], ["key", *_SUM_COLUMNS])

    replicas = texts.sparkSession.createDataFrame(
        skewed.append_column("first", pa.array(replica_offsets[: len(skewed)]))
    )
    bucket_expr = "explode(if(first IS NULL, array(bucket), concat(array(bucket), sequence(first, first + n_copies - 2))))"
    model_cells = (
        cells.join(F.broadcast(replicas), "bucket", "left").selectExpr(
            f"{bucket_expr} AS bucket", "cell"
        )
        for cells in (*_cells(tiles, "words", "pairs"), *_sampled_cells(samples))
    )
    partial_scores = buckets.each(
        score_tokens,
        CELL_SCHEMA,
        *model_cells,
        salted_buckets.delivered(texts.mapInArrow(partition_tokens, CELL_SCHEMA)),
    )
    if buckets.count > buckets.fan_out:
        # Materialize to release the token shuffle data before the multi-stage shuffle of the partial sums.
        partial_scores = store(partial_scores, "partial-scores")
    schema = ", ".join(f"{name} long" for name in ("key", *_SUM_COLUMNS))
    return buckets.each(aggregate_scores, schema, buckets.delivered(partial_scores))


def score_documents(
    docs: DataFrame, is_training: Column, config: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) where ``is_training`` is true, then score all rows.

    Texts are tokenized into words, with A to Z lowercased, followed by an end-of-text token. A null or empty text has
    only that token. Duplicate rows are counted and scored separately. With no training rows, every token is the
    unknown word and has probability 1. Words are identified by 62-bit hashes. The result depends on the seed but not
    on the input partitioning.

    Columns:
        doc_id, n_tokens
        n_known: the number of the document's tokens that are in the training vocabulary.
        train_tokens: the total number of training tokens.
        base_score: the text's log10 probability under an add-one smoothed unigram model, as a baseline.
        score, perplexity: the text's log10 probability and per-token perplexity under the Pitman-Yor model.
    """
    keyed = Keyed.of(
        docs.select(
            "doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("is_training")
        )
    )
    texts = keyed.rows.selectExpr("key", "string(row.text) AS text", "row.is_training")
    vocabulary = store(_build_vocabulary(texts), "vocabulary")
    boundary_count_expr = f"sum(n_train) FILTER (WHERE word = {_BOUNDARY_ID})"
    counts = vocabulary.selectExpr(
        "sum(n_all)", "sum(n_train)", "count_if(n_train > 0)", boundary_count_expr
    ).first()
    n_all, n_train, vocab_size, n_boundaries = (count or 0 for count in counts)

    frequent_words = vocabulary.where(
        f"word != {_BOUNDARY_ID} AND n_all >= {max(2, math.ceil(n_all / _MAX_FREQUENT))}"
    )
    ranked = frequent_words.toArrow().sort_by(
        [("n_all", "descending"), ("word", "ascending")]
    )
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        pd.Index(ranked["word"].to_numpy())
    )

    buckets = Buckets.for_records(n_all, docs)
    tiles = store(_build_tiles(texts, frequent_words, buckets), "word-pairs")
    samples = list(_run_gibbs_sampler(tiles, vocab_size, config, buckets))
    base_terms = _base_terms(np.append(n_boundaries, ranked["n_train"].to_numpy()))
    pair_lookup = _build_common_pair_lookup(tiles, samples, n_train, config, buckets)
    lookups = docs.sparkSession.sparkContext.broadcast((base_terms, pair_lookup))
    sums = _log_probabilities(
        texts, frequent_words, lookups, tiles, samples, config, buckets
    )
    n_tokens = F.col("n_tokens")
    score = -F.col("surprise") * _SCORE_UNIT
    scores = sums.select(
        "key",
        n_tokens,
        (n_tokens - F.col("n_unknown")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") * _BASE_UNIT
            - n_tokens * math.log10(n_train + vocab_size + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )
    return keyed.with_ids(scores)
