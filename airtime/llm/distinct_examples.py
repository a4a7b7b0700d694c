"""Remove exact and near duplicates from labelled examples."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import lengths_to_offsets, make_list_array, mix_bits
from airtime.llm.documents import make_text_udf
from airtime.llm.sketches import SimilaritySettings
from airtime.operators.joins import salted_join
from airtime.sources.scratch import Materializer

_BANDS, _MINIMA_PER_BAND = 16, 3
# Two texts that each have 80% Jaccard similarity to a third are at least 60% similar to each other.
_DUPLICATE_SIMILARITY = SimilaritySettings(percent=60)


def deduplicate_examples(
    labelled_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``doc_id`` of rows whose ``text`` does not duplicate a row with a lower id and the same ``toxic`` flag.

    MinHash LSH yields a few candidate originals per text, so large clusters are never expanded into all pairs.
    Candidates are verified on their shingle sets, so only true duplicates are dropped. Exact duplicates are always
    detected, and near duplicates with high probability.
    """
    keys = F.array_append(
        make_text_udf(_band_keys, "array<long>")("text"), F.xxhash64("text")
    )
    bands_df = labelled_df.select("doc_id", "toxic", F.explode(keys).alias("key"))
    postings_df = materialize(
        bands_df.select("doc_id", F.xxhash64("key", "toxic").alias("key"))
    )
    buckets_df = postings_df.groupBy("key").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    collisions_df = salted_join(
        postings_df,
        materialize(buckets_df.filter("holders > 1")),
        ["key"],
        F.col("doc_id"),
    )
    candidates_df = materialize(
        collisions_df.filter("original < doc_id")
        .select("doc_id", "original")
        .distinct()
    )
    originals_df = labelled_df.selectExpr(
        "doc_id AS original", "text AS original_text"
    ).join(candidates_df, "original", "semi")
    pairs_df = salted_join(
        labelled_df.join(candidates_df, "doc_id"),
        materialize(originals_df),
        ["original"],
        F.col("doc_id"),
    )
    duplicates_df = pairs_df.filter(
        make_text_udf(_are_near_duplicates, "boolean")("original_text", "text")
    )
    return labelled_df.select("doc_id").join(
        materialize(duplicates_df.select("doc_id")), "doc_id", "anti"
    )


def _band_keys(texts: pa.Array) -> pa.Array:
    shingles, sizes = _DUPLICATE_SIMILARITY.hashed_sets(texts)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        mix_bits(np.arange(1, 1 + _BANDS * _MINIMA_PER_BAND, dtype=np.uint64)) | 1
    )
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    keys = mix_bits(minhashes).reshape(-1, _MINIMA_PER_BAND).sum(axis=1)
    return make_list_array(keys.view(np.int64), _BANDS * (sizes > 0))


def _are_near_duplicates(originals: pa.Array, texts: pa.Array) -> pa.Array:
    is_duplicate = []
    for original, candidate in zip(_shingle_sets(originals), _shingle_sets(texts)):
        overlap = len(np.intersect1d(original, candidate, assume_unique=True))
        is_duplicate.append(
            100 * overlap
            >= _DUPLICATE_SIMILARITY.percent
            * (len(original) + len(candidate) - overlap)
        )
    return pa.array(is_duplicate, pa.bool_())


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    shingles, sizes = _DUPLICATE_SIMILARITY.hashed_sets(texts)
    return [
        shingles[start:end]
        for start, end in itertools.pairwise(lengths_to_offsets(sizes).tolist())
    ]
