"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from airtime.llm.arrays import parent_indices, concat_ranges, run_start_mask

BLOCK_SIZE = 64
_INITIAL_BATCH_BLOCKS = 4


class BlockMaxIndex:
    """Inverted index over sparse rows, given as flat arrays of ``terms`` (ascending per row) and positive ``weights``.

    ``row_lengths`` is the number of terms in each row. Rows are grouped into blocks, and each posting list is split
    into per-block segments that store their maximum weight. This gives an upper bound on the dot product of a query
    with any row in a block, without scanning the block.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        row_lengths: np.ndarray,
        term_count: int,
    ):
        order = np.argsort(terms, kind="stable")
        self._rows = parent_indices(row_lengths)[order]
        self._weights = weights[order]
        starts = np.flatnonzero(run_start_mask(terms[order], self._rows // BLOCK_SIZE))
        self._part_starts = starts
        self._part_sizes = np.diff(starts, append=len(order))
        self._part_blocks, self._part_maxima = self._rows[
            starts
        ] // BLOCK_SIZE, np.maximum.reduceat(self._weights, starts)
        self._term_parts = np.searchsorted(
            terms[order][starts], np.arange(term_count + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, and their scores. Ties go to the lowest row index.

        Blocks are scanned in batches of doubling size, highest upper bound first, until no remaining block can reach
        the k-th best score.
        """
        segment_counts = self._term_parts[terms + 1] - self._term_parts[terms]
        segments = concat_ranges(self._term_parts[terms], segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        blocks = self._part_blocks[segments]
        upper_bounds = np.bincount(blocks, self._part_maxima[segments] * query_weights)
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = _INITIAL_BATCH_BLOCKS
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        while len(pending):
            slots = np.full(len(upper_bounds), -1)
            slots[pending[:batch_size]] = np.arange(len(pending[:batch_size]))
            in_batch = slots[blocks] >= 0
            sizes = self._part_sizes[segments[in_batch]]
            postings = concat_ranges(self._part_starts[segments[in_batch]], sizes)
            batch_rows = (
                np.repeat(slots[blocks[in_batch]] * BLOCK_SIZE, sizes)
                + self._rows[postings] % BLOCK_SIZE
            )
            batch_scores = np.bincount(
                batch_rows,
                self._weights[postings] * np.repeat(query_weights[in_batch], sizes),
            )
            hits = np.flatnonzero(batch_scores)
            rows = np.concatenate(
                (rows, pending[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE)
            )
            scores = np.concatenate((scores, batch_scores[hits]))
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores
