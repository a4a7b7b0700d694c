"""Depth-limited two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) and LCP array construction."""

import itertools

import numpy as np

from airtime.llm.arrays import duplicate_run_mask, run_start_mask

_STEP = 8


class SuffixArray:
    """Suffix array over a zero-padded byte string, comparing suffixes by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self._depth = depth
        self._bytes = np.concatenate((data, np.zeros(depth + 2 * _STEP, np.uint8)))
        self._eights = np.ndarray(
            len(self._bytes) - _STEP, "<u8", self._bytes, strides=(1,)
        )
        self._smaller = _s_type_mask(self._bytes[: len(data) + 1])

    def sort(self, mask: np.ndarray) -> np.ndarray:
        """Return the start offsets of the suffixes selected by ``mask``, in lexicographic order.

        Only S-type suffixes (those smaller than their successors, about half) are sorted directly. The position of an
        L-type suffix is induced from its successor, which must therefore be sorted even if it is not selected.
        """
        mask = np.append(mask, False)
        is_required = mask.copy()
        missing = (
            np.flatnonzero((is_required & ~self._smaller)[:-1] & ~is_required[1:]) + 1
        )
        while len(missing):
            is_required[missing] = True
            missing = missing[~self._smaller[missing]] + 1
            missing = missing[~is_required[missing]]
        order = self._induce(
            self._sort_directly(np.flatnonzero(is_required & self._smaller)),
            is_required & ~self._smaller,
        )
        return order[mask[order]]

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with the previous suffix in ``order``.

        Lengths are in bytes and capped at ``depth``. The first entry is zero.
        """
        lcp = np.zeros(len(order), np.int32)
        prefixes = self._eights[order]
        lcp[1:] = _count_equal_low_bytes(prefixes[1:], prefixes[:-1])
        unresolved = np.flatnonzero(lcp == _STEP)
        for offset in range(_STEP, self._depth, _STEP):
            current, previous = (
                self._eights[order[unresolved - lag] + offset] for lag in (0, 1)
            )
            lcp[unresolved] += _count_equal_low_bytes(current, previous)
            unresolved = unresolved[current == previous]
        return np.minimum(lcp, self._depth)

    def _sort_directly(self, starts: np.ndarray) -> np.ndarray:
        """Radix sort suffixes eight bytes at a time, re-sorting only those still tied after each pass."""
        keys = self._eights[starts].byteswap()
        order = np.argsort(keys)
        starts, is_run_start, positions = (
            starts[order],
            run_start_mask(keys[order]),
            np.arange(len(starts)),
        )
        for offset in range(_STEP, self._depth, _STEP):
            tied = np.flatnonzero(duplicate_run_mask(is_run_start))
            positions = positions[tied]
            is_run_start = is_run_start[tied]
            keys = self._eights[starts[positions] + offset].byteswap()
            key_order = np.argsort(keys)
            order = key_order[
                np.sort(
                    np.cumsum(is_run_start)[key_order] << 32 | np.arange(len(positions))
                )
                & 0xFFFFFFFF
            ]
            starts[positions] = starts[positions[order]]
            is_run_start |= run_start_mask(keys[order])
        return starts

    def _induce(self, sorted_s_type: np.ndarray, l_type_mask: np.ndarray) -> np.ndarray:
        """Induce the order of the L-type suffixes from the sorted S-type suffixes.

        First-byte buckets are scanned in ascending order, appending each suffix's predecessor to its own bucket.
        Within a bucket, L-type suffixes come before S-type ones. An L-type suffix never starts with a zero byte, so
        zero is the sentinel for a predecessor that should be skipped.
        """
        predecessor_buckets = np.append(
            np.uint8(0), self._bytes[: len(l_type_mask)] * l_type_mask
        )
        queues: list[list[np.ndarray]] = [[] for _ in range(256)]
        sorted_chunks = [sorted_s_type[:0]]

        def scan(suffixes: np.ndarray) -> None:
            sorted_chunks.append(suffixes)
            buckets = predecessor_buckets[suffixes]
            order = np.argsort(buckets, kind="stable")
            buckets = buckets[order]
            predecessors = suffixes[order] - 1
            for start, end in itertools.pairwise(
                [*np.flatnonzero(run_start_mask(buckets)).tolist(), len(buckets)]
            ):
                if bucket := buckets[start]:
                    queues[bucket].append(predecessors[start:end])

        bucket_offsets = np.searchsorted(self._bytes[sorted_s_type], np.arange(257))
        for bucket, (start, end) in enumerate(itertools.pairwise(bucket_offsets)):
            while pending := queues[bucket]:
                queues[bucket] = []
                scan(np.concatenate(pending))
            if start < end:
                scan(sorted_s_type[start:end])
        return np.concatenate(sorted_chunks)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than their successors.

    A run of equal bytes takes the type of its last position. The final suffix is always S-type.
    """
    is_s_type = np.append(data[:-1] < data[1:], True)
    tied = np.flatnonzero(data[:-1] == data[1:])
    is_run_start = run_start_mask(tied - np.arange(len(tied)))
    is_s_type[tied] = is_s_type[tied[np.roll(is_run_start, -1)] + 1][
        np.cumsum(is_run_start) - 1
    ]
    return is_s_type


def _count_equal_low_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - 1)) >> 3
