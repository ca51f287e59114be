"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf `i` of a word's tree holds `rank * width + i` for the pair that starts at symbol `i`, and each
internal node holds the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves in O(log n) each, so a word of n bytes takes O(n log n).
"""

from collections.abc import Sequence

import numpy as np

from fullyear.llm.ragged import Ragged, concat_ranges

_TOMBSTONE = -1
# Words up to these widths are merged in vectorized batches, with one tree per matrix row.
_LOCKSTEP_WIDTHS = (4, 8, 16, 32, 64, 128, 256)
_LOCKSTEP_SYMBOLS = 1 << 16


class MergeTable:
    """A vocabulary's BPE merge rules as `(left id, right id, merged id)`, lowest rank first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._no_rank = len(merges)
        self._rank_of = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pair_keys = sorted(self._rank_of)
        self._pairs = np.array([*pair_keys, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(self._rank_of.get, pair_keys), self._no_rank])

    def merge(self, words: Ragged) -> Ragged:
        """Merge the symbols of each word until no merge rule applies."""
        symbols = words.values.astype(np.int64)
        lengths = words.lengths
        prev_width = 1
        for width in _LOCKSTEP_WIDTHS:
            word_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for start in range(
                0, len(word_indices), batch_size := _LOCKSTEP_SYMBOLS // width
            ):
                batch = word_indices[start : start + batch_size]
                positions = concat_ranges(words.starts[batch], lengths[batch])
                symbol_mask = np.arange(width + 1) < lengths[batch, None]
                matrix = np.full(symbol_mask.shape, _TOMBSTONE)
                matrix[symbol_mask] = symbols[positions]
                self._merge_in_lockstep(matrix)
                symbols[positions] = matrix[symbol_mask]
            prev_width = width
        for word_index in np.flatnonzero(lengths > prev_width):
            positions = slice(*words.offsets[word_index : word_index + 2])
            symbols[positions] = self._merge_one(symbols[positions].tolist())
        live_positions = np.flatnonzero(symbols != _TOMBSTONE)
        return Ragged(
            symbols[live_positions].astype(words.values.dtype),
            live_positions.searchsorted(words.offsets),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left << 32) + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._no_rank
        )

    def _merge_in_lockstep(self, matrix: np.ndarray) -> None:
        """Merge each row in place. The last column is a sentinel meaning "no symbol"."""
        n_words, width = len(matrix), matrix.shape[1] - 1
        trees = np.empty((n_words, 2 * width), np.int64)
        trees[:, width:] = self._rank(
            matrix[:, :-1], matrix[:, 1:]
        ) * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1], out=trees[:, node])
        symbols, tree = matrix.ravel(), trees.ravel()
        next_pos = np.tile(np.arange(1, width + 2), n_words)
        prev_pos = np.tile(np.arange(-1, width).clip(0), n_words)

        active_words = np.arange(n_words)
        while len(
            active_words := active_words[
                tree[active_words * 2 * width + 1] < self._no_rank * width
            ]
        ):
            row_start = active_words * (width + 1)
            tree_start = active_words * 2 * width
            rank, left = np.divmod(tree[tree_start + 1], width)
            right = next_pos[row_start + left]
            successor = next_pos[row_start + right]
            symbols[row_start + left], symbols[row_start + right] = (
                self._merged[rank],
                _TOMBSTONE,
            )
            next_pos[row_start + left], prev_pos[row_start + successor] = (
                successor,
                left,
            )

            changed = np.stack([prev_pos[row_start + left], left])
            ranks = self._rank(
                symbols[row_start + changed],
                symbols[row_start + next_pos[row_start + changed]],
            )
            tree[tree_start + width + changed] = ranks * width + changed
            tree[tree_start + width + right] = self._no_rank * width
            nodes = np.vstack([changed, right]) + width
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                children = tree_start + 2 * nodes
                tree[tree_start + nodes] = np.minimum(
                    tree[children], tree[children + 1]
                )

    def _merge_one(self, word: list[int]) -> list[int]:
        """Merge one long word in pure Python, since NumPy's per-call overhead would dominate."""
        width = 1 << len(word).bit_length()
        symbols = [*word, _TOMBSTONE]
        unmergeable = self._no_rank * width
        next_pos = list(range(1, len(word) + 2))
        prev_pos = [0, *range(len(word))]
        tree = [unmergeable] * (2 * width)

        def update_tree(pos: int) -> None:
            rank = self._rank_of.get((symbols[pos] << 32) + symbols[next_pos[pos]])
            node = width + pos
            min_key = unmergeable if rank is None else rank * width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(len(word)):
            update_tree(pos)
        while tree[1] < unmergeable:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                update_tree(pos)
        return symbols[:-1]
