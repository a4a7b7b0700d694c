"""Exact byte-level substring deduplication across documents using suffix arrays.

No global suffix array is built. Suffixes are partitioned by minimiser, along with the bytes needed to check a match,
so matching suffixes always land in the same bucket. Each bucket builds its own suffix array and LCP array.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    lengths_to_offsets,
    strings_from_bytes,
    duplicate_run_mask,
    parent_indices,
    make_struct_array,
    to_bytes,
)
from airtime.llm.documents import (
    key,
    repartition_if_small,
    unused_column_name,
    text,
    make_text_udf,
    with_struct_fields,
    join_results,
)
from airtime.llm.fragments import WindowSearch, find_repeated_ranges
from airtime.llm.spans import SPANS_SCHEMA, Spans
from airtime.llm.suffix_array import SuffixArray

# This byte never occurs in UTF-8. Inserting it between fragments stops runs of equal bytes from spanning them.
_SEPARATOR = 0xFF


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Matches never cross document boundaries, may overlap, and are found in the original input. Each bucket is sorted
    in memory and holds about ``bucket_bytes`` suffixes; its size does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal byte ranges, end exclusive) and ``kept_bytes``, which is
    binary because a removed range may split a character. Nothing is removed from null, empty or short texts. Rows with
    the same id are not deduplicated against each other, and null ids sort last. Other columns pass through unless an
    output column replaces them, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("A match has at least one byte.")
    minimiser_lengths = tuple(
        sorted({max(1, length // 4), -(-2 * length // 3), length})
    )
    search = WindowSearch(
        _ByteSequences.split,
        _find_duplicate_prefixes,
        length,
        minimiser_lengths,
        False,
        bucket_bytes,
    )
    ranges_col = unused_column_name(docs, "ranges")
    joined_df = join_results(
        repartition_if_small(docs),
        find_repeated_ranges(docs, search).withColumnRenamed("ranges", ranges_col),
        key(),
    )
    dedup_udf = make_text_udf(
        _remove_repeated_bytes,
        f"n_bytes long, n_removed long, removed {SPANS_SCHEMA}, kept_bytes binary",
    )
    return with_struct_fields(joined_df, dedup_udf(text(), F.col(ranges_col))).drop(
        ranges_col
    )


@dataclass(frozen=True)
class _ByteSequences:
    data: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        return cls(*to_bytes(texts))

    def hashes(self) -> np.ndarray:
        return self.data.astype(np.uint32)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        max_length = int(lengths.max(initial=1))
        padded = np.append(self.data, np.zeros(max_length, np.uint8))
        windows = np.lib.stride_tricks.sliding_window_view(padded, max_length)[starts]
        return strings_from_bytes(
            windows[np.tri(max_length + 1, max_length, -1, bool)[lengths]], lengths
        )


def _find_duplicate_prefixes(
    fragments: _ByteSequences, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and group ids of suffixes that share a ``length``-byte prefix, excluding shorter suffixes."""
    counts = fragments.counts
    suffix_array = SuffixArray(
        np.insert(fragments.data, lengths_to_offsets(counts)[1:], _SEPARATOR), length
    )
    run_lengths = np.column_stack(
        (counts - length + 1, np.full(len(counts), length))
    ).ravel()
    order = suffix_array.sort(
        np.repeat(np.tile([True, False], len(counts)), run_lengths)
    )
    is_group_start = suffix_array.common_prefixes(order) < length
    duplicate_indices = np.flatnonzero(duplicate_run_mask(is_group_start))
    starts = order[duplicate_indices]
    return starts - parent_indices(counts + 1)[starts], np.cumsum(
        is_group_start[duplicate_indices]
    )


def _remove_repeated_bytes(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    data, lengths = to_bytes(texts)
    spans = Spans.merge(repeats, lengths)
    kept_bytes = spans.cut_from(data).cast(pa.binary())
    return make_struct_array(
        n_bytes=lengths,
        n_removed=spans.sizes(),
        removed=spans.per_text(),
        kept_bytes=kept_bytes,
    )
