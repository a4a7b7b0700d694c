"""Vectorised merging and removal of spans in a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from airtime.llm.arrays import (
    lengths_to_offsets,
    strings_from_bytes,
    list_lengths,
    make_list_array,
    parent_indices,
    make_struct_array,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Spans:
    """Sorted ranges, non-overlapping and non-adjacent within each text. Offsets refer to the concatenated texts."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    @classmethod
    def merge(cls, ranges: pa.ListArray, lengths: np.ndarray) -> Self:
        """Merge overlapping or adjacent (``start``, ``end``) ranges within each text, given the text lengths."""
        text_indices = parent_indices(list_lengths(ranges))
        flat_ranges = ranges.flatten()
        starts, ends = (
            flat_ranges.field(name).to_numpy()
            + lengths_to_offsets(lengths)[text_indices]
            for name in ("start", "end")
        )
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            text_indices[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
            lengths,
        )

    def sizes(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(
            self.owners, self.ends - self.starts, len(self.lengths)
        ).astype(np.int64)

    def per_text(self) -> pa.ListArray:
        """Return each text's spans, with offsets relative to the start of that text."""
        text_offsets = lengths_to_offsets(self.lengths)[self.owners]
        spans = make_struct_array(
            start=self.starts - text_offsets, end=self.ends - text_offsets
        )
        return make_list_array(
            spans, np.bincount(self.owners, minlength=len(self.lengths))
        )

    def cut_from(self, data: np.ndarray) -> pa.Array:
        """Return each text with its spans removed, treating the spans as byte ranges."""
        boundaries = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel(), [len(data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return strings_from_bytes(data[keep_mask], self.lengths - self.sizes())
