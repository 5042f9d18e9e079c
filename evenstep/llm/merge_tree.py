"""Byte-pair encoding (BPE) using a segment tree over the byte positions of a piece of text.

The leaf at each token's first byte stores ``rank * width + position`` for the pair formed with the next token, so the
root holds the leftmost pair with the lowest rank. A merge changes three leaves: the previous token and the left and
right tokens of the pair. Each change is a point update along one path, so encoding n bytes takes O(n log n).
"""

from array import array

import numpy as np
import pandas as pd

from evenstep.llm.arrays import lengths_to_offsets, positions_in_runs

_NO_RANK = 1 << 30
# Trees up to this width are processed in vectorised NumPy batches. Wider trees are rare, and faster one at a time.
_NARROW = 64
_LEAVES_PER_BATCH = 1 << 17


def build_merge_table(ranks: dict[bytes, int]) -> pd.Series:
    """Return the rank of every token pair that merges into a token. ``ranks`` maps each token's bytes to its id."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {
        ranks[token[:split]] * _NO_RANK + ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return pd.Series(merges, dtype=np.int64)


class BpeMerger:
    """Encodes pieces of text using ``ranks`` and the corresponding table from ``build_merge_table``."""

    def __init__(self, ranks: dict[bytes, int], merges: pd.Series) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = merges.index
        # Unknown pairs get index -1, which selects the trailing _NO_RANK sentinel.
        self._pair_ranks = np.append(merges.to_numpy(), _NO_RANK)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per piece. Pieces in the vocabulary skip merging."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        vocab_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int64)
        # The id of the token that starts at each byte, or -1.
        ids = np.full(len(data), -1)
        ids[offsets[:-1][lengths > 0]] = vocab_ids[lengths > 0]
        widths = np.where(
            (vocab_ids < 0) & (lengths > 0),
            1 << np.frexp(lengths - 1)[1].astype(np.int64),
            0,
        )
        for width in np.unique(widths[(widths > 0) & (widths <= _NARROW)]).tolist():
            piece_indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                piece_indices, len(piece_indices) * width // _LEAVES_PER_BATCH + 1
            ):
                byte_indices = np.repeat(
                    offsets[batch], lengths[batch]
                ) + positions_in_runs(lengths[batch])
                ids[byte_indices] = self._merge_side_by_side(
                    data[byte_indices], lengths[batch], width
                )
        for i in np.flatnonzero(widths > _NARROW):
            ids[offsets[i] : offsets[i + 1]] = self._merge_alone(
                pieces[i], int(widths[i])
            )
        return ids[ids >= 0], np.diff(lengths_to_offsets(ids >= 0)[offsets])

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left * _NO_RANK + right)]

    def _merge_side_by_side(
        self, data: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge a batch of pieces and return the id of the token starting at each byte, or -1.

        Each iteration applies one merge to every piece that still has a mergeable pair.
        """
        # Each piece has a row of 2 * width entries per array. Nodes are 1-indexed, so the leaves are the second half.
        position = np.arange(-width, width)
        is_byte = ((position >= 0) & (position < lengths[:, None])).ravel()
        ids = np.full(len(is_byte) + 1, -1)
        ids[:-1][is_byte] = self._byte_ids[data]
        prev_pos = np.arange(-1, len(is_byte))
        next_pos = np.arange(1, len(is_byte) + 2)
        leaves = np.flatnonzero(is_byte)
        tree = np.full(len(is_byte), _NO_RANK * width)
        tree[leaves] = (
            self._rank_of(ids[leaves], ids[leaves + 1]) * width + leaves % width
        )
        _fill_upper_levels(tree.reshape(-1, 2 * width))

        row_offsets = np.arange(len(lengths)) * 2 * width
        while len(row_offsets := row_offsets[tree[row_offsets + 1] < _NO_RANK * width]):
            rank, merge_pos = np.divmod(tree[row_offsets + 1], width)
            left = row_offsets + width + merge_pos
            right = next_pos[left]
            ids[left], ids[right] = rank, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for leaf in (right, left, np.where(merge_pos > 0, prev_pos[left], left)):
                node = leaf - row_offsets
                tree[leaf] = min_value = (
                    self._rank_of(ids[leaf], ids[next_pos[leaf]]) * width + node - width
                )
                for _ in range(width.bit_length() - 1):
                    min_value = np.minimum(min_value, tree[row_offsets + (node ^ 1)])
                    node >>= 1
                    tree[row_offsets + node] = min_value
        return ids[leaves]

    def _merge_alone(self, piece: bytes, width: int) -> np.ndarray:
        """Merge a single piece of any length and return the id of the token starting at each byte, or -1."""
        size = len(piece)
        byte_ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        nodes = np.full(2 * width, _NO_RANK * width)
        nodes[width : width + size - 1] = self._rank_of(
            byte_ids[:-1], byte_ids[1:]
        ) * width + np.arange(size - 1)
        _fill_upper_levels(nodes[None])
        tree = memoryview(nodes)
        ids = memoryview(byte_ids)
        prev_pos = array("q", range(-1, size))
        next_pos = array("q", range(1, size + 1))

        def update_leaf(pos: int) -> None:
            has_pair = ids[pos] >= 0 and next_pos[pos] < size
            rank = (
                self._ranks.get(piece[pos : next_pos[next_pos[pos]]], _NO_RANK)
                if has_pair
                else _NO_RANK
            )
            node, min_value = width + pos, rank * width + pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        while tree[1] < _NO_RANK * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = rank, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_leaf(pos)
        return byte_ids


def _fill_upper_levels(trees: np.ndarray) -> None:
    """Set every internal node in each row to the minimum of its two children."""
    level = trees.shape[1] // 2
    while level > 1:
        trees[:, level // 2 : level] = np.minimum(
            trees[:, level : 2 * level : 2], trees[:, level + 1 : 2 * level : 2]
        )
        level //= 2
