"""Parity sketches of shingle sets, and a sketch-based similarity join over a bounded number of texts.

Each shingle flips one bit of a sketch. Shingles that two sets share flip the same bits, so the Hamming distance of
two sketches is at most the size of the sets' symmetric difference. If that size is at most ``d``, then by the
pigeonhole principle the sketches agree on at least one of any ``d + 1`` blocks.

The join uses a 2^64-bit sketch to avoid collisions between unrelated blocks, and fingerprints each block as the XOR
of the positions of its set bits. For distance computation, the sketch is folded to a few bits per shingle.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airtime.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    mix_bits,
    to_contiguous_array,
    rolling_hashes,
    window_ranks,
)
from airtime.llm.words import EncodedWords

BANDS = 32
_LOWEST_BAND = 6
_FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if their sets of ``shingle``-word shingles have a Jaccard index of at least ``percent``."""

    shingle: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the percentage is from 1 to 100."
            )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the size of each set."""
        words = EncodedWords.split_lowered(texts)
        padded, starts, counts = self._lay_out(words.hashes(), words.counts)
        return _distinct_per_row(rolling_hashes(padded, self.shingle)[starts], counts)

    def block_keys(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's text index, join key and slack (how many of its sketch's blocks the join can drop).

        Band ``b`` holds the sets of 2^b to 2^(b+1) shingles and determines the number of blocks. A pair is found in the
        band of its smaller set, so each set is also emitted for the lower bands that could contain a match. Empty
        blocks would match everywhere, so they are emitted only when there are too few non-empty ones. The low bits of
        a key encode its band.
        """
        shingles, all_sizes = self.hashed_sets(texts)
        max_bands = _size_band(all_sizes)
        min_bands = _size_band(-(-all_sizes * self.percent // 100))
        block_factor = 1 + 250 * (100 - self.percent) // self.percent**2
        for band_offset in range(int((max_bands - min_bands).max()) + 1):
            text_indices = np.flatnonzero(
                (max_bands - band_offset >= min_bands) & (all_sizes > 0)
            )
            sizes = all_sizes[text_indices]
            bands = max_bands[text_indices] - band_offset
            block_counts = block_factor << bands
            blocks = _split_into_blocks(
                shingles[
                    concat_ranges(lengths_to_offsets(all_sizes)[text_indices], sizes)
                ],
                sizes,
                block_counts,
            )
            row_indices = parent_indices(block_counts)
            emit_mask = blocks != 0
            slack = row_sums(emit_mask, block_counts) - (
                sizes * (100 - self.percent) // self.percent + 1
            )
            for start, n_missing in zip(
                lengths_to_offsets(block_counts)[:-1][slack < 0], -slack[slack < 0]
            ):
                emit_mask[start + np.flatnonzero(~emit_mask[start:])[:n_missing]] = True
            keys = mix_bits(
                blocks ^ mix_bits(concat_ranges(0, block_counts).astype(np.uint64))
            )[emit_mask].view(np.int64)
            row_indices = row_indices[emit_mask]
            yield text_indices[row_indices], keys // BANDS * BANDS + bands[
                row_indices
            ], np.maximum(slack, 0)[row_indices]

    def link(self, docs: pa.Table) -> pa.Table:
        """Merge the clusters of matching texts that share one of their ``keys``, mapping each merged ``root`` to its new root.

        Candidates are tried in order of sketch distance and verified on exact sets. Those already in the same cluster
        are skipped, so a group of near-duplicates costs about one verification per text. The text with the most keys
        has the least unique content, so it becomes the cluster's representative.
        """
        docs = docs.take(
            np.lexsort(
                (
                    docs["root"].to_numpy(),
                    -list_lengths(to_contiguous_array(docs["keys"])),
                )
            )
        )
        sets = _ShingleSets(*self._exact_sets(docs["text"]), self.percent)
        roots = docs["root"].to_numpy()
        _, first_indices, inverse = np.unique(
            roots, return_index=True, return_inverse=True
        )
        clusters = first_indices[inverse]
        for text_index, candidates in enumerate(
            _earlier_candidates(to_contiguous_array(docs["keys"]))
        ):
            candidates = sets.possible(
                text_index, candidates[clusters[candidates] != clusters[text_index]]
            )
            while len(candidates):
                nearest = candidates[:1]
                candidates = candidates[1:]
                if sets.verify(text_index, nearest).any():
                    target_cluster, source_cluster = sorted(
                        (clusters[text_index], clusters[nearest[0]])
                    )
                    clusters[clusters == source_cluster] = target_cluster
                    candidates = candidates[clusters[candidates] != target_cluster]
        merged_indices = first_indices[clusters[first_indices] != first_indices]
        return pa.table(
            {"root": roots[merged_indices], "merged": roots[clusters[merged_indices]]}
        )

    def list_links(self, docs: pa.Table) -> pa.Table:
        """Return both ids and the Jaccard index of every matching pair within one ``pack``, or between two."""
        sets, (ids, packs) = _ShingleSets(
            *self._exact_sets(docs["text"]), self.percent
        ), columns_to_numpy(docs, "id", "pack")
        is_cross_pack = packs.min() != packs.max()
        pairs = []
        for text_index, candidates in enumerate(
            _earlier_candidates(to_contiguous_array(docs["keys"]))
        ):
            candidates = sets.possible(
                text_index,
                candidates[(packs[candidates] != packs[text_index]) == is_cross_pack],
            )
            jaccard = sets.verify(text_index, candidates)
            matched_ids = ids[candidates[jaccard > 0]]
            pairs.append(
                (
                    np.minimum(ids[text_index], matched_ids),
                    np.maximum(ids[text_index], matched_ids),
                    jaccard[jaccard > 0],
                )
            )
        return pa.table(
            [*map(np.concatenate, zip(*pairs))], ["doc_a", "doc_b", "jaccard"]
        )

    def _exact_sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.split_lowered(texts)
        padded, starts, counts = self._lay_out(words.codes + 1, words.counts)
        return _distinct_per_row(window_ranks(padded, starts, self.shingle), counts)

    def _lay_out(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad short texts to one shingle. Return the padded words, shingle offsets and shingle count per text."""
        padded_lengths = np.maximum(counts, self.shingle)
        offsets = lengths_to_offsets(padded_lengths)
        shingle_counts = (padded_lengths - self.shingle + 1) * (counts > 0)
        padded = np.zeros(offsets[-1], words.dtype)
        padded[concat_ranges(offsets[:-1], counts)] = words
        return padded, concat_ranges(offsets[:-1], shingle_counts), shingle_counts


class _ShingleSets:
    """Sets of collision-free shingle ids, with their folded sketches."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, percent: int):
        self._shingles = shingles
        self._sizes = sizes
        self._bounds = lengths_to_offsets(sizes)
        self._percent = percent
        self._sketches = _folded_sketches(shingles, sizes)
        self._marks = np.zeros(len(shingles), bool)

    def possible(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose sketches are close enough to match, by ascending Hamming distance."""
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[text_index]
        ).sum(axis=1, dtype=np.int64)
        is_close = (100 + self._percent) * distances <= (100 - self._percent) * (
            self._sizes[candidates] + self._sizes[text_index]
        )
        return candidates[is_close][np.argsort(distances[is_close])]

    def verify(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard index for each candidate, or zero if it is below the threshold."""
        shingles = self._shingles[
            self._bounds[text_index] : self._bounds[text_index + 1]
        ]
        sizes = self._sizes[candidates]
        self._marks[shingles] = True
        intersection_sizes = row_sums(
            self._marks[self._shingles[concat_ranges(self._bounds[candidates], sizes)]],
            sizes,
        )
        self._marks[shingles] = False
        union_sizes = len(shingles) + sizes - intersection_sizes
        return np.where(
            100 * intersection_sizes >= self._percent * union_sizes,
            intersection_sizes / union_sizes,
            0,
        )


def _distinct_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in itertools.pairwise(lengths_to_offsets(counts).tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values, parent_indices(counts))
    return values[is_run_start], row_sums(is_run_start, counts)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1].astype(np.int64) - 1, _LOWEST_BAND)


def _split_into_blocks(
    positions: np.ndarray, sizes: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Split each full-width sketch, given as sorted bit positions, into blocks and return their XOR fingerprints."""
    local_indices = (
        (positions >> 33).astype(np.int64) * np.repeat(block_counts, sizes)
    ) >> 31
    block_indices = (
        np.repeat(lengths_to_offsets(block_counts)[:-1], sizes) + local_indices
    )
    block_starts = np.flatnonzero(run_start_mask(block_indices))
    blocks = np.zeros(block_counts.sum(), np.uint64)
    blocks[block_indices[block_starts]] = np.bitwise_xor.reduceat(
        positions, block_starts
    )
    return blocks


def _folded_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each set's folded parity sketch as a row of 64-bit words."""
    width = 64 * (1 + int(_FOLDED_BITS_PER_SHINGLE * sizes.mean()) // 64)
    bit_positions = (mix_bits(shingles.astype(np.uint64)) % width).astype(
        np.int64
    ) + width * parent_indices(sizes)
    parities = np.bincount(bit_positions, minlength=width * len(sizes)) % 2 == 1
    return np.packbits(parities).view(np.uint64).reshape(len(sizes), -1)


def _earlier_candidates(keys: pa.ListArray) -> Iterator[np.ndarray]:
    """For each row, yield the indices of earlier rows that share at least one key with it."""
    counts = list_lengths(keys)
    flat_keys = keys.flatten().to_numpy()
    order = np.argsort(flat_keys, kind="stable")
    row_indices = parent_indices(counts)[order]
    ranks = np.argsort(order)
    run_starts = np.searchsorted(flat_keys[order], flat_keys)
    for row_slice in itertools.starmap(
        slice, itertools.pairwise(lengths_to_offsets(counts))
    ):
        yield np.flatnonzero(
            np.bincount(
                row_indices[
                    concat_ranges(
                        run_starts[row_slice], ranks[row_slice] - run_starts[row_slice]
                    )
                ]
            )
        )
