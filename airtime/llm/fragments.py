"""Find every window that duplicates an earlier one in a corpus, by partitioning windows on their minimisers.

A window's minimiser is the smallest hash among its k-mers. Equal windows have equal minimisers, and so do most
adjacent ones. A run of windows sharing a minimiser is therefore shuffled to that minimiser's bucket as a single text
*fragment* (a super-k-mer), and each bucket can be searched independently.

Two techniques limit bucket size. Fragments are deduplicated map-side within each input chunk, so only the earliest
copy's text is shuffled. Bucket sizes are also measured up front, and fragments in hot buckets are split again with a
longer minimiser, up to the whole window. Both depend only on a window's content, so no match is lost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    columns_to_numpy,
    parent_indices,
    pieces,
    concat_ranges,
    run_start_mask,
    mix_bits,
    rolling_hashes,
    rolling_min,
)
from airtime.llm.documents import DOC_KEY, select_keyed_texts, total_text_bytes
from airtime.llm.parcels import (
    MESSAGE_SCHEMA,
    BucketReader,
    MessageType,
    bucket_count,
    apply_per_bucket,
)
from airtime.sources.scratch import ScratchDir, materialize, short_lived_shuffles

# A bucket is hot when its load exceeds this multiple of the mean. At most a quarter of MAX_BUCKETS can therefore be
# hot, which bounds the hot bucket list sent to every task.
SKEW_FACTOR = 4
MAX_BUCKETS = 1 << 26
_MIN_HOT_BUCKET_SIZE = 5_000
_PORTION_FRAGMENTS = 100_000

_RESOLVED_RANGES = MessageType(
    0, {"id": "i8", "variant": "i4", "start": "i4", "end": "i4"}
)
_FRAGMENTS = MessageType(
    1, {"id": "i8", "variant": "i4", "start": "i4", "text": "text"}
)


class UnitSequences(Protocol):
    """Texts as sequences of units (words or bytes). Positions index into the concatenation of all texts."""

    counts: np.ndarray

    def hashes(self) -> np.ndarray: ...

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array: ...


@dataclass(frozen=True)
class WindowSearch:
    """Window definition and per-bucket search strategy.

    ``equal_windows`` takes a bucket's units and the window length, and returns the start of every duplicated window
    with a group id that only equal windows share. ``minimisers`` lists ascending lengths, ending with ``length``.
    """

    split: Callable[[pa.Array], UnitSequences]
    equal_windows: Callable[[UnitSequences, int], tuple[np.ndarray, np.ndarray]]
    length: int
    minimisers: tuple[int, ...]
    within_documents: bool
    bucket_bytes: int

    def are_later(
        self,
        groups: np.ndarray,
        ids: np.ndarray,
        variants: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the occurrences that have an earlier occurrence in their group."""
        is_first = np.ones(len(groups), bool)
        for sort_key in (ids, variants, starts) if self.within_documents else (ids,):
            group_min = np.full(
                groups.max(initial=0) + 1, np.iinfo(sort_key.dtype).max, sort_key.dtype
            )
            np.minimum.at(group_min, groups[is_first], sort_key[is_first])
            is_first &= sort_key == group_min[groups]
        return ~is_first


def find_repeated_ranges(docs: DataFrame, search: WindowSearch) -> DataFrame:
    """Return the ``DOC_KEY`` of each document with repeated windows, and their possibly overlapping ``ranges``."""
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs).withColumn("start", F.lit(0))
    num_buckets = min(
        MAX_BUCKETS, bucket_count(spark, total_text_bytes(docs), search.bucket_bytes)
    )
    partitioner = FragmentPartitioner(search, num_buckets).balanced(texts_df)
    messages_df = texts_df.mapInArrow(partitioner.parcels, MESSAGE_SCHEMA)
    ranges_df = apply_per_bucket(
        messages_df,
        num_buckets,
        partitioner.search_bucket,
        "id long, variant int, start int, end int",
    )
    with short_lived_shuffles(spark):
        return materialize(
            ranges_df.groupBy(*DOC_KEY).agg(
                F.collect_set(F.struct("start", "end")).alias("ranges")
            )
        )


@dataclass(frozen=True)
class _MinimiserRuns:
    """Runs of windows that share a minimiser, with each run's text index, start position, window count and bucket."""

    texts: pa.RecordBatch
    units: UnitSequences
    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray

    def fragments(
        self, length: int, selection: np.ndarray | slice = slice(None)
    ) -> pa.RecordBatch:
        row_indices = self.owners[selection]
        starts = self.starts[selection]
        ids, variants, offsets = (
            column[row_indices]
            for column in columns_to_numpy(self.texts, *DOC_KEY, "start")
        )
        offsets = (
            offsets + starts - lengths_to_offsets(self.units.counts)[row_indices]
        ).astype(np.int32)
        excerpts = self.units.excerpts(starts, self.windows[selection] + length - 1)
        return pa.record_batch(
            {"id": ids, "variant": variants, "start": offsets, "text": excerpts}
        )


@dataclass(frozen=True)
class FragmentPartitioner:
    """Assigns fragments to buckets. ``crowded`` lists the hot buckets to avoid for each minimiser length."""

    search: WindowSearch
    buckets: int
    crowded: tuple[np.ndarray, ...] = ()

    def balanced(self, texts_df: DataFrame) -> Self:
        """Return a partitioner that avoids the input's hot buckets, using one pass per minimiser length as needed."""
        partitioner, threshold = self, None
        with ScratchDir(texts_df.sparkSession) as scratch:
            for _ in self.search.minimisers[:-1]:
                partial_loads_df = texts_df.mapInArrow(
                    partitioner.loads, "bucket int, units long"
                )
                loads_df = scratch.store(
                    partial_loads_df.groupBy("bucket").agg(
                        F.sum("units").alias("units")
                    )
                )
                if threshold is None:
                    threshold = max(
                        _MIN_HOT_BUCKET_SIZE,
                        SKEW_FACTOR
                        * (loads_df.agg(F.sum("units")).first()[0] or 0)
                        / self.buckets,
                    )
                hot_buckets = (
                    loads_df.filter(F.col("units") > threshold)
                    .select("bucket")
                    .toArrow()["bucket"]
                    .to_numpy()
                )
                if not len(hot_buckets):
                    break
                partitioner = replace(
                    partitioner, crowded=(*partitioner.crowded, hot_buckets)
                )
        return partitioner

    def loads(
        self, batches: Iterator[pa.RecordBatch], level: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-bucket unit counts for the first minimiser length whose hot buckets are not yet known."""
        for chunk in self._pieces(batches, level):
            runs = self._cut(chunk, level)
            if level < len(self.crowded):
                hot_fragments = runs.fragments(
                    self.search.length, self._are_crowded(runs.buckets, level)
                )
                yield from self.loads([hot_fragments], level + 1)
            else:
                buckets, bucket_indices = np.unique(runs.buckets, return_inverse=True)
                unit_counts = np.bincount(
                    bucket_indices, runs.windows + self.search.length - 1
                ).astype(np.int64)
                yield pa.record_batch({"bucket": buckets, "units": unit_counts})

    def parcels(
        self, batches: Iterator[pa.RecordBatch], level: int = 0
    ) -> Iterator[pa.RecordBatch]:
        for chunk in self._pieces(batches, level):
            runs = self._cut(chunk, level)
            fragments = runs.fragments(self.search.length)
            ids, variants, starts = columns_to_numpy(fragments, *DOC_KEY, "start")
            text_codes = fragments["text"].dictionary_encode().indices.to_numpy()
            is_duplicate = self.search.are_later(text_codes, ids, variants, starts)
            ends = pa.array(starts + runs.windows + self.search.length - 1)
            doc_buckets = (
                mix_bits((ids ^ variants)[is_duplicate].astype(np.uint64))
                % self.buckets
            )
            yield _RESOLVED_RANGES.deal(
                fragments.append_column("end", ends).filter(is_duplicate), doc_buckets
            )
            is_hot = self._are_crowded(runs.buckets, level)
            yield _FRAGMENTS.deal(
                fragments.filter(~is_duplicate & ~is_hot),
                runs.buckets[~is_duplicate & ~is_hot],
            )
            if is_hot.any():
                yield from self.parcels(
                    [fragments.filter(~is_duplicate & is_hot)], level + 1
                )

    def search_bucket(self, reader: BucketReader) -> Iterator[pa.RecordBatch]:
        """Yield the ranges of a bucket's repeated windows. Only fragments with a first occurrence stay in memory."""
        for resolved_ranges in reader.portions(_RESOLVED_RANGES):
            yield from resolved_ranges.to_batches()
        length = self.search.length
        fragments = _FRAGMENTS.open([])
        for batch in reader.portions(_FRAGMENTS, _PORTION_FRAGMENTS):
            fragments = pa.concat_tables([fragments, batch])
            units = self.search.split(fragments["text"])
            positions, groups = self.search.equal_windows(units, length)
            order = np.argsort(positions)
            positions = positions[order]
            groups = groups[order]
            row_offsets = lengths_to_offsets(units.counts)
            row_indices = np.searchsorted(row_offsets, positions, "right") - 1
            ids, variants, offsets = columns_to_numpy(fragments, *DOC_KEY, "start")
            starts = (
                offsets[row_indices] + positions - row_offsets[row_indices]
            ).astype(np.int32)
            is_duplicate = self.search.are_later(
                groups, ids[row_indices], variants[row_indices], starts
            )
            row_indices = row_indices[is_duplicate]
            starts = starts[is_duplicate]
            is_start = run_start_mask(row_indices, starts - np.arange(len(starts)))
            ranges = {
                "start": starts[is_start],
                "end": starts[np.roll(is_start, -1)] + length,
            }
            yield pa.record_batch(
                {
                    "id": ids[row_indices[is_start]],
                    "variant": variants[row_indices[is_start]],
                    **ranges,
                }
            )
            fragments = fragments.filter(
                np.bincount(row_indices, minlength=len(fragments))
                <= units.counts - length
            )

    def _pieces(
        self, batches: Iterator[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        """Split batches into chunks. Longer minimisers produce more fragment text, so they use smaller chunks."""
        kmers_per_window = self.search.length - self.search.minimisers[level] + 1
        return pieces(
            batches,
            min(CHUNK_BYTES, 2 * CHUNK_BYTES * kmers_per_window // self.search.length),
        )

    def _are_crowded(self, buckets: np.ndarray, level: int) -> np.ndarray:
        return np.isin(
            buckets, self.crowded[level] if level < len(self.crowded) else []
        )

    def _cut(self, texts: pa.RecordBatch, level: int) -> _MinimiserRuns:
        length = self.search.length
        minimiser_length = self.search.minimisers[level]
        units = self.search.split(texts["text"])
        minimisers = rolling_min(
            rolling_hashes(units.hashes(), minimiser_length),
            length - minimiser_length + 1,
        )
        offsets = lengths_to_offsets(units.counts)
        stops = np.maximum(offsets[:-1], offsets[1:] - length + 1)
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[: len(minimisers)] = run_start_mask(minimisers)
        is_boundary[offsets] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = parent_indices(np.diff(np.searchsorted(boundaries, offsets)))
        # Only periodic text has runs longer than a window. Split those runs to bound the fragment length.
        fragment_counts = np.where(
            boundaries[:-1] < stops[row_indices], -(-np.diff(boundaries) // length), 0
        )
        run_ids = parent_indices(fragment_counts)
        starts = boundaries[run_ids] + concat_ranges(0, fragment_counts) * length
        buckets = (
            mix_bits(minimisers[starts].astype(np.uint64)) % self.buckets
        ).astype(np.int32)
        return _MinimiserRuns(
            texts,
            units,
            row_indices[run_ids],
            starts,
            np.minimum(boundaries[run_ids + 1] - starts, length),
            buckets,
        )
