"""Exact passage deduplication using super-k-mer partitioning of word windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    lengths_to_offsets,
    duplicate_run_mask,
    concat_ranges,
    run_start_mask,
    mix_bits,
    make_struct_array,
    to_bytes,
    rolling_hashes,
    window_ranks,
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
from airtime.llm.words import EncodedWords


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 3 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Words are split
    on ASCII whitespace and compared without normalisation. All windows are matched against the original input. Each
    bucket is searched in memory and holds the windows of about ``bucket_bytes`` of text; its size does not affect the
    result.

    Adds ``n_words``, ``n_removed``, ``removed`` (word ranges, end exclusive) and ``kept_text``, which preserves
    formatting: each word is removed with its trailing whitespace. Nothing is removed from null, empty or short texts.
    Duplicate rows count as one document and are not deduplicated against each other. Different texts with the same id
    are ordered by checksum, and null ids sort last. Other columns pass through unless an output column replaces them,
    and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    minimiser_lengths = tuple(sorted({-(-window // 7), -(-window // 2), window}))
    search = WindowSearch(
        EncodedWords.split,
        _find_duplicate_windows,
        window,
        minimiser_lengths,
        True,
        bucket_bytes,
    )
    ranges_col = unused_column_name(docs, "ranges")
    joined_df = join_results(
        repartition_if_small(docs),
        find_repeated_ranges(docs, search).withColumnRenamed("ranges", ranges_col),
        key(),
    )
    dedup_udf = make_text_udf(
        _remove_repeated_words,
        f"n_words long, n_removed long, removed {SPANS_SCHEMA}, kept_text string",
    )
    return with_struct_fields(joined_df, dedup_udf(text(), F.col(ranges_col))).drop(
        ranges_col
    )


def _find_duplicate_windows(
    words: EncodedWords, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of a bucket's windows that share a hash, and their ranks by exact word sequence."""
    starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1], words.counts - length + 1
    )
    hashes = rolling_hashes(mix_bits(words.codes.astype(np.uint64)), length)[starts]
    order = np.argsort(hashes)
    candidate_starts = starts[order[duplicate_run_mask(run_start_mask(hashes[order]))]]
    return candidate_starts, window_ranks(words.codes, candidate_starts, length)


def _remove_repeated_words(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    data, lengths = to_bytes(texts)
    text_offsets = lengths_to_offsets(lengths)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_boundary = np.append(True, is_whitespace)
    after_boundary[text_offsets] = True
    word_starts = np.append(
        np.flatnonzero(after_boundary[:-1] & ~is_whitespace), len(data)
    )
    word_spans = Spans.merge(
        repeats, np.diff(np.searchsorted(word_starts, text_offsets))
    )
    byte_ends = np.minimum(
        word_starts[word_spans.ends], text_offsets[word_spans.owners + 1]
    )
    kept_text = Spans(
        word_spans.owners, word_starts[word_spans.starts], byte_ends, lengths
    ).cut_from(data)
    return make_struct_array(
        n_words=word_spans.lengths,
        n_removed=word_spans.sizes(),
        removed=word_spans.per_text(),
        kept_text=kept_text,
    )
