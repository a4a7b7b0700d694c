"""Feature selection and TF-IDF vectors for toxicity classification.

A small fraction of abusive words makes a text toxic. Cosine similarity over all words would measure topic and language
instead, so the vectors have one dimension per term selected using the labels, and one for all out-of-vocabulary (OOV)
words. Counts are normalised by text length, so an isolated match carries less weight in a longer text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    find_strings,
    columns_to_numpy,
    parent_indices,
    pieces,
    to_contiguous_array,
)
from airtime.llm.calibration import logistic
from airtime.llm.words import EncodedWords

_PREFIX_LENGTHS = range(4, 9)
_MIN_SUPPORT = 2
# Prior odds that a term indicates toxicity.
_PRIOR_ODDS = 1e-4
# Smooth term rankings with a non-toxic pseudocount: a constant plus an amount per toxic example. This penalises rare
# words and ranks a stem above the words derived from it.
_DOUBT, _DOUBT_PER_TOXIC = 2, 0.25
_RATE_WORDS = 1000
# An all-OOV text has about the same weight as a common insult that occurs once per ``_RATE_WORDS`` words.
_OOV_WEIGHT = 3


@dataclass(frozen=True)
class TermVectorizer:
    """TF-IDF vectorizer over a vocabulary of toxic terms.

    ``terms`` holds whole words (marked by a trailing ".") and word prefixes, most predictive first. ``idf`` is scaled
    by each term's confidence and has one extra entry for OOV words.
    """

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse vectors as sorted term ids, weights and the number of terms per text."""
        text_indices, term_ids, counts = _term_counts(self.terms, texts)
        tf = counts / np.bincount(text_indices, counts)[text_indices]
        scaled_tf = np.where(
            term_ids == len(self.terms), _OOV_WEIGHT * tf, np.log1p(_RATE_WORDS * tf)
        )
        weights = scaled_tf * self.idf[term_ids]
        norms = np.sqrt(np.bincount(text_indices, weights**2))
        return (
            term_ids,
            weights / norms[text_indices],
            np.bincount(text_indices, minlength=len(texts)),
        )


def fit_term_vectorizer(examples: DataFrame, corpus: DataFrame) -> TermVectorizer:
    """Select terms from the examples' ``text`` using their ``toxic`` labels, and compute IDF over the whole corpus."""
    term_stats = _find_supported_terms(examples)
    terms = to_contiguous_array(term_stats["term"])
    confidence = np.append(_term_confidence(examples, term_stats), 1)

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count documents per term. The last two term ids count documents with any OOV word, and all documents."""
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in pieces(batches):
            totals += np.bincount(
                _term_counts(terms, batch["text"])[1], minlength=len(totals)
            )
            totals[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    totals = _sum_term_counts(
        corpus.mapInArrow(count_document_frequencies, "term long, count long"),
        len(terms) + 2,
    )
    return TermVectorizer(
        terms, confidence * (1 + np.log((1 + totals[-1]) / (1 + totals[:-1])))
    )


def _words_and_prefixes(words: pa.Array) -> pa.Array:
    """Return all words with a trailing ".", followed by their prefixes grouped by prefix length."""
    terminated = pc.binary_join_element_wise(words, "", ".")
    return pa.concat_arrays(
        [
            terminated,
            *(
                pc.utf8_slice_codeunits(terminated, 0, length)
                for length in _PREFIX_LENGTHS
            ),
        ]
    )


def _term_counts(
    terms: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term ids and counts. Each word maps to its first matching term, or ``len(terms)`` if OOV."""
    words = EncodedWords.split_letters(texts)
    oov_id = len(terms)
    candidate_ids = find_strings(terms, _words_and_prefixes(words.vocabulary)) % (
        oov_id + 1
    )
    term_ids = candidate_ids.reshape(len(_PREFIX_LENGTHS) + 1, -1).min(axis=0)
    keys, counts = np.unique(
        parent_indices(words.counts) * (oov_id + 1) + term_ids[words.codes],
        return_counts=True,
    )
    return keys // (oov_id + 1), keys % (oov_id + 1), counts


def _find_supported_terms(examples: DataFrame) -> pa.Table:
    """Return each ``term`` that meets the minimum toxic support and occurs mostly in toxic examples.

    Rows include the ``toxic`` and total ``examples`` counts, and are sorted by descending smoothed toxicity rate.
    """

    def count_examples_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = EncodedWords.split_letters(batch["text"])
            candidates = _words_and_prefixes(words.vocabulary).dictionary_encode()
            candidate_ids = candidates.indices.to_numpy().reshape(
                len(_PREFIX_LENGTHS) + 1, -1
            )
            keys = np.unique(
                parent_indices(words.counts) << 32 | candidate_ids[:, words.codes],
                return_counts=True,
            )[0]
            term_ids, is_toxic = (
                keys & 0xFFFFFFFF,
                batch["toxic"].to_numpy(zero_copy_only=False)[keys >> 32],
            )
            counts = (
                np.bincount(ids, minlength=len(candidates.dictionary))
                for ids in (term_ids[is_toxic], term_ids)
            )
            yield pa.record_batch(
                [candidates.dictionary, *counts], ["term", "toxic", "examples"]
            )

    counts_df = examples.select("text", "toxic").mapInArrow(
        count_examples_per_term, "term string, toxic long, examples long"
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("examples").alias("examples")
    )
    supported_df = totals_df.filter(f"toxic >= {_MIN_SUPPORT} AND 2 * toxic > examples")
    pseudocount = _DOUBT + _DOUBT_PER_TOXIC * examples.filter("toxic").count()
    ranked_df = supported_df.orderBy(
        F.desc(F.col("toxic") / (F.col("examples") + pseudocount)),
        F.desc(F.length("term")),
        "term",
    )
    return ranked_df.toArrow()


def _term_confidence(examples: DataFrame, term_stats: pa.Table) -> np.ndarray:
    """Return the posterior probability that each term indicates toxicity, as many rare words correlate by chance.

    A term gets full confidence, however rare it is, if it occurs in at least ``_MIN_SUPPORT`` toxic examples that
    contain no term with a posterior above 0.5.
    """
    terms, (toxic_counts, total_counts) = to_contiguous_array(
        term_stats["term"]
    ), columns_to_numpy(term_stats, "toxic", "examples")
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    base_rate = (bytes_by_label.get(True, 0) + 1) / (sum(bytes_by_label.values()) + 2)
    toxic_rate = np.maximum((toxic_counts + 1) / (total_counts + 2), base_rate)
    log_likelihood_ratio = toxic_counts * np.log(toxic_rate / base_rate) + (
        total_counts - toxic_counts
    ) * np.log((1 - toxic_rate) / (1 - base_rate))
    confidence = logistic(log_likelihood_ratio + np.log(_PRIOR_ODDS))
    is_confident = np.append(confidence > 0.5, False)

    def count_unexplained_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text_indices, term_ids, _ = _term_counts(terms, batch["text"])
            remaining_ids, counts = np.unique(
                term_ids[~np.isin(text_indices, text_indices[is_confident[term_ids]])],
                return_counts=True,
            )
            yield pa.record_batch({"term": remaining_ids, "count": counts})

    counts_df = (
        examples.filter("toxic")
        .select("text")
        .mapInArrow(count_unexplained_examples, "term long, count long")
    )
    return np.where(
        _sum_term_counts(counts_df, len(terms) + 1)[:-1] >= _MIN_SUPPORT, 1, confidence
    )


def _sum_term_counts(counts_df: DataFrame, n_terms: int) -> np.ndarray:
    term_ids, sums = (
        column.to_numpy()
        for column in counts_df.groupBy("term").sum("count").toArrow().columns
    )
    return np.bincount(term_ids, sums, n_terms)
