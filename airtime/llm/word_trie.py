"""Exact matching of word id sequences, using a trie traversal vectorized over all start positions."""

from collections.abc import Iterator

import numpy as np

from airtime.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    parent_indices,
    concat_ranges,
)


class WordTrie:
    """A trie of word id sequences.

    ``offsets`` splits ``word_ids`` into sequences, and ``items`` selects the ones to index, which must be non-empty.
    Each level stores its nodes as sorted (parent, word id) keys, along with the items that end at each node.
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray, items: np.ndarray):
        self._levels = []
        positions = offsets[items]
        nodes = np.zeros(len(items), np.int64)
        while len(items):
            keys, nodes = np.unique(
                nodes << 32 | word_ids[positions], return_inverse=True
            )
            is_terminal = positions + 1 == offsets[items + 1]
            item_offsets = lengths_to_offsets(
                np.bincount(nodes[is_terminal], minlength=len(keys))
            )
            self._levels.append(
                (keys, item_offsets, items[is_terminal][np.argsort(nodes[is_terminal])])
            )
            items = items[~is_terminal]
            positions = positions[~is_terminal] + 1
            nodes = nodes[~is_terminal]

    def search(
        self, word_ids: np.ndarray, text_lengths: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each distinct (text index, item) pair where the text contains the item."""
        if not self._levels:
            return
        text_ids = parent_indices(text_lengths)
        text_ends = lengths_to_offsets(text_lengths)[1:]
        positions = np.arange(len(word_ids))
        nodes = np.zeros(len(word_ids), np.int64)
        for keys, item_offsets, items in self._levels:
            nodes = find_sorted(keys, nodes << 32 | word_ids[positions])
            matched_texts, matched_nodes = np.divmod(
                np.unique((text_ids * len(keys) + nodes)[nodes >= 0]), len(keys)
            )
            item_counts = item_offsets[matched_nodes + 1] - item_offsets[matched_nodes]
            yield from zip(
                np.repeat(matched_texts, item_counts).tolist(),
                items[concat_ranges(item_offsets[matched_nodes], item_counts)].tolist(),
            )
            active = (nodes >= 0) & (positions + 1 < text_ends[text_ids])
            text_ids = text_ids[active]
            positions = positions[active] + 1
            nodes = nodes[active]
