"""Find passages within a word-level edit distance of indexed items, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the current
word, and a random bit derived from the step and the word decides whether to advance. Walks over similar sequences
diverge at an edit and soon realign, so a small edit distance gives a small Hamming distance. Hashing a few sampled
positions then makes a matching window and item collide with moderate probability, which repetition amplifies.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airtime.llm.arrays import (
    lengths_to_offsets,
    find_strings,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix_bits,
    rolling_hashes,
)
from airtime.llm.word_trie import WordTrie
from airtime.llm.words import EncodedWords

_UNKNOWN, _PAST_THE_END, _FIRST_WORD = 1, 0, 2
_SAMPLES_PER_WALK = 4
_POSITIONS_PER_SAMPLE = 3
_WALK_COUNTS = (8, 16, 32, 64, 128, 256)
_RECALL_TRIALS = 300
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class MatchSettings:
    """Fuzzy matching settings.

    A passage matches an item if their word-level edit distance is at most ``edit_percent`` of the item's length.
    Items with fewer than ``min_words`` words are *short* and require an exact match. The index adds random walks until
    it reaches the target ``recall`` on synthetic passages with the maximum number of edits. Exact matches are always
    found.
    """

    edit_percent: int = 20
    min_words: int = 6
    recall: float = 0.98
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.edit_percent <= 30 or self.min_words < 2:
            raise ValueError(
                "Up to 30 percent of an item may be edited, and it must have at least two words."
            )

    def max_edits(self, length: int) -> int:
        return length * self.edit_percent // 100


class EditIndex:
    """Edit-distance index of items, identified by their position in ``texts``.

    ``measured_recall`` is the recall achieved on the synthetic passages.
    """

    def __init__(self, texts: pa.Array, matching: MatchSettings):
        words = EncodedWords.split_letters(texts)
        self._matching = matching
        self._vocabulary = words.vocabulary
        self._symbols = (words.codes + _FIRST_WORD).astype(np.uint32)
        self._bounds = lengths_to_offsets(words.counts)
        self._searched = np.flatnonzero(words.counts >= matching.min_words)
        self.short = (words.counts > 0) & (words.counts < matching.min_words)
        self._short_items = WordTrie(
            self._symbols, self._bounds, np.flatnonzero(self.short)
        )
        self._lengths = np.unique(words.counts[self._searched]).tolist()
        self._pair_marks = np.zeros(
            1 << (8 * len(self._symbols)).bit_length(), np.uint64
        )
        lengths = words.counts[parent_indices(words.counts)][:-1]
        np.bitwise_or.at(
            self._pair_marks,
            self._pair_slots(self._symbols),
            1 << (lengths % 64).astype(np.uint64),
        )
        for num_walks in _WALK_COUNTS:
            self._build(num_walks, words.counts)
            self.measured_recall = self._try_out()
            if self.measured_recall >= matching.recall:
                break
        else:
            raise ValueError(
                f"A recall of {matching.recall} is out of reach; {self.measured_recall:.3f} is possible."
            )

    def search(self, texts: pa.Array) -> list[dict[int, int]]:
        """Return, for each text, a mapping from matched item index to edit distance."""
        words = EncodedWords.split_letters(texts)
        symbols = (
            find_strings(self._vocabulary, words.vocabulary) + _FIRST_WORD
        ).astype(np.uint32)[words.codes]
        matches = self._search(symbols, words.counts)
        for text_id, item in self._short_items.search(symbols, words.counts):
            matches[text_id][item] = 0
        return matches

    def _search(
        self, symbols: np.ndarray, word_counts: np.ndarray
    ) -> list[dict[int, int]]:
        offsets = lengths_to_offsets(word_counts)
        matches = [{} for _ in word_counts]
        for length, starts in self._possible_starts(symbols):
            for batch in self._parts(starts, length):
                text_ids = np.searchsorted(offsets, batch, "right") - 1
                windows, items = self._collisions(
                    self._signatures(symbols, batch, offsets[text_ids + 1], length)
                )
                text_ids = text_ids[windows]
                lows = np.maximum(batch[windows] - length, offsets[text_ids])
                highs = np.minimum(batch[windows] + 2 * length, offsets[text_ids + 1])
                is_start = run_start_mask(items, text_ids) | (lows > np.roll(highs, 1))
                for text_id, item, low, high in zip(
                    text_ids[is_start],
                    items[is_start],
                    lows[is_start],
                    highs[np.roll(is_start, -1)],
                ):
                    edits = substring_edit_distance(
                        self._item(item).tolist(), symbols[low:high].tolist()
                    )
                    if edits <= matches[text_id].get(
                        item, self._matching.max_edits(length)
                    ):
                        matches[text_id][int(item)] = edits
        return matches

    def _possible_starts(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate window starts for each item length, using a bigram count filter.

        An edit changes at most two bigrams, so the filter has no false negatives.
        """
        length_masks = self._pair_marks[self._pair_slots(symbols)]
        positions = np.flatnonzero(length_masks)
        length_masks = length_masks[positions]
        for length in self._lengths:
            max_edits = self._matching.max_edits(length)
            hits = positions[length_masks & (1 << length % 64) != 0]
            min_hits = length - 1 - 2 * max_edits
            lows = hits[min_hits - 1 :] - (length + max_edits - 2)
            highs = hits[: len(lows)] + 1
            lows, highs = lows[lows < highs], highs[lows < highs]
            if len(lows):
                lows = np.maximum(lows, np.append(0, highs[:-1]))
                yield length, concat_ranges(lows, highs - lows)

    def _signatures(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute the LSH signatures of each window: one hash per sample of positions in each walk's embedding."""
        indices = starts[:, None] + np.arange(2 * length)
        windows = np.where(
            indices < ends[:, None],
            symbols[np.minimum(indices, len(symbols) - 1)],
            _UNKNOWN,
        )
        windows[:, length:] = _PAST_THE_END
        word_hashes = mix_bits(windows + 1).ravel()
        num_walks = self._coins.shape[1]
        pointers = np.repeat(
            np.arange(len(starts))[None] * 2 * length, num_walks, axis=0
        )
        embeddings = np.empty((2 * length, num_walks, len(starts)), np.uint32)
        for step in range(2 * length):
            embeddings[step] = word_hashes[pointers]
            pointers += (embeddings[step] * self._coins[step, :, None]) >> 31
        sampled = embeddings[
            (self._positions * 2 * length).astype(int), np.arange(num_walks)[:, None]
        ]
        keys = (
            np.arange(num_walks * _SAMPLES_PER_WALK, dtype=np.uint64) << 32 | length
        ).reshape(num_walks, -1, 1)
        for position_hashes in sampled:
            keys = mix_bits(keys) + position_hashes
        return keys.reshape(-1, len(starts)).T

    def _collisions(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, item) pairs that share a signature, ordered by item."""
        lows, highs = (
            np.searchsorted(self._keys, signatures.ravel(), side)
            for side in ("left", "right")
        )
        windows = parent_indices(highs - lows) // signatures.shape[1]
        pairs = np.unique(
            self._key_items[concat_ranges(lows, highs - lows)]
            * np.int64(len(signatures))
            + windows
        )
        return pairs % len(signatures), pairs // len(signatures)

    def _build(self, num_walks: int, word_counts: np.ndarray) -> None:
        rng = np.random.default_rng(self._matching.seed)
        self._coins = (
            rng.integers(
                1 << 32,
                size=(2 * max(self._lengths, default=0), num_walks),
                dtype=np.uint32,
            )
            | 1
        )
        offsets = rng.random((_POSITIONS_PER_SAMPLE, num_walks, _SAMPLES_PER_WALK))
        self._positions = (
            np.arange(_POSITIONS_PER_SAMPLE)[:, None, None] + offsets
        ) / _POSITIONS_PER_SAMPLE
        keys = [np.zeros(0, np.uint64)]
        key_items = [np.zeros(0, np.int32)]
        for length in self._lengths:
            for items in self._parts(np.flatnonzero(word_counts == length), length):
                signatures = self._signatures(
                    self._symbols, self._bounds[items], self._bounds[items + 1], length
                )
                keys.append(signatures.ravel())
                key_items.append(np.repeat(items.astype(np.int32), signatures.shape[1]))
        order = np.argsort(np.concatenate(keys))
        self._keys, self._key_items = (
            np.concatenate(keys)[order],
            np.concatenate(key_items)[order],
        )

    def _try_out(self) -> float:
        """Estimate recall by searching for randomly edited items."""
        if not len(self._searched):
            return 1.0
        rng = np.random.default_rng([self._matching.seed, 1])
        items = rng.choice(self._searched, _RECALL_TRIALS).tolist()
        passages = []
        for item in items:
            passage = self._item(item).tolist()
            for _ in range(self._matching.max_edits(len(passage))):
                position = rng.integers(len(passage))
                passage[position : position + 1] = (
                    [],
                    [_UNKNOWN],
                    [_UNKNOWN, passage[position]],
                )[rng.integers(3)]
            passages.append(passage)
        results = self._search(
            np.fromiter(itertools.chain(*passages), np.uint32),
            np.array([*map(len, passages)]),
        )
        return (
            sum(item in matches for item, matches in zip(items, results))
            / _RECALL_TRIALS
        )

    def _item(self, item: int) -> np.ndarray:
        return self._symbols[self._bounds[item] : self._bounds[item + 1]]

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        return rolling_hashes(symbols, 2) & (len(self._pair_marks) - 1)

    def _parts(self, windows: np.ndarray, length: int) -> list[np.ndarray]:
        batch_size = max(1, _CELLS_PER_BATCH // (2 * length * self._coins.shape[1]))
        return [
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        ]


def substring_edit_distance(pattern: list[int], sequence: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``sequence``.

    Uses Myers's bit-vector algorithm (1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(pattern) - 1
    v_pos = all_ones = (2 << last_bit) - 1
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in sequence:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_ones
        v_neg = h_pos << 1 & diag_zero & all_ones
    return min_distance
